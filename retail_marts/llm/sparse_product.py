"""Compute one tile of the product of an incidence matrix and its transpose within a task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retail_marts.llm.arrays import (
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
    iter_runs,
    stable_argsort,
)

# Dense multiplication is cheaper for columns that contribute to over this fraction of a tile.
_DENSITY_THRESHOLD = 1 / 512
_CELLS_PER_STEP = 1 << 21


def find_similar_rows(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the left index, right index and overlap of row pairs that meet a Jaccard threshold.

    Sets of sizes a and b have similarity >= t iff they share >= t / (1 + t) * (a + b) elements.
    """
    overlaps = _count_overlaps(left["columns"], right["columns"])
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    numerator, denominator = threshold.as_integer_ratio()
    i, j = np.nonzero(overlaps * (numerator + denominator) >= size_sums * numerator)
    return i, j, overlaps[i, j]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component, given an edge list."""
    root = np.arange(num_nodes)
    while len(unmerged_edges := np.flatnonzero(root[src] != root[dst])):
        src = root[src[unmerged_edges]]
        dst = root[dst[unmerged_edges]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows."""
    entries = [flatten_lists(left), flatten_lists(right)]
    unique_columns, column_indices = np.unique(
        np.concatenate(entries), return_inverse=True
    )
    left_csc = _CscBlock(left, column_indices[: len(entries[0])], len(unique_columns))
    right_csc = _CscBlock(right, column_indices[len(entries[0]) :], len(unique_columns))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    is_dense = pair_counts > overlaps.size * _DENSITY_THRESHOLD

    dense_columns = np.flatnonzero(is_dense)
    step = _CELLS_PER_STEP // max(*overlaps.shape, 1) + 1
    for start in range(0, len(dense_columns), step):
        columns = dense_columns[start : start + step]
        overlaps += (left_csc.panel(columns).T @ right_csc.panel(columns)).astype(
            np.int64
        )

    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for _, chunk in iter_runs(
        np.cumsum(pair_counts[sparse_columns]) // _CELLS_PER_STEP
    ):
        columns = sparse_columns[chunk]
        entry_columns = np.repeat(columns, left_csc.counts[columns])
        cells = np.repeat(
            left_csc.rows(columns), right_csc.counts[entry_columns]
        ) * len(right)
        cells += right_csc.rows(entry_columns)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps


class _CscBlock:
    """A block of rows in compressed sparse column (CSC) format."""

    def __init__(self, block: pa.ChunkedArray, columns: np.ndarray, width: int):
        rows = np.repeat(np.arange(len(block)), pc.list_value_length(block).to_numpy())
        self.counts = np.bincount(columns, minlength=width)
        self._height = len(block)
        self._rows = rows[stable_argsort(columns)]
        self._starts = sizes_to_offsets(self.counts)

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(columns), self._height), np.float32)
        dense[
            np.repeat(np.arange(len(columns)), self.counts[columns]), self.rows(columns)
        ] = 1
        return dense
