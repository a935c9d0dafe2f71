"""Build the sparse incidence matrix of documents by word shingles for a Jaccard similarity join.

Shingles are shuffled as arrays of 64-bit hashes, never one per Spark row. Only columns shared by at
least two documents are kept, and rarer shingles get lower column ids.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod
from xxhash import xxh3_128_digest

from retail_marts.llm.arrays import (
    find_sorted,
    build_list_array,
    sizes_to_offsets,
    run_start_mask,
    run_length_encode,
    mix64,
    slice_batches,
    stable_argsort,
)
from retail_marts.llm.cells import CELL_SCHEMA, ShuffleRouter, entries
from retail_marts.llm.runtime import choose_num_partitions, materialize
from retail_marts.llm.words import hash_shingles, split_words
from retail_marts.operators.joins import lookup_join

# Hot shingles (very high document frequency) are counted up front so their entries can be salted
# across tasks to avoid skew. The list is capped; any beyond the cap are counted the normal way.
_HOT_MIN_DOCUMENTS = 1024
_HOT_MIN_DOCUMENTS_PER_SLICE = 4
_MAX_HOT_SHINGLES = 1 << 17

_LARGE_PRIME = 2_147_483_647


class IncidenceMatrix(NamedTuple):
    """``members`` maps each text's ``key`` to its shingle set ``size`` and representative ``row``.

    ``rows`` has ``row``, ``size`` and the shared ``columns`` in ascending order. It only includes
    sets with enough shared shingles to potentially reach the similarity threshold with another set.
    """

    members: DataFrame
    rows: DataFrame


class _HotShingles(NamedTuple):
    hashes: np.ndarray
    documents: np.ndarray


def build_incidence_matrix(
    texts_df: DataFrame,
    width: int,
    threshold: Fraction,
    entries_per_task: int,
    work_dir: str,
) -> IncidenceMatrix:
    """Materialize the matrix in ``work_dir`` from rows with a unique ``key`` and UTF-8 ``data``."""
    stats_df = materialize(
        texts_df.mapInArrow(
            partial(_compute_shingle_stats, width=width),
            "key long, size long, digest binary",
        ),
        work_dir,
    )
    sets_df = stats_df.filter(col("digest").isNotNull())
    hot = _collect_hot_shingles(stats_df)
    representatives_df = (
        sets_df.filter(col("size") > 0).groupBy("digest").agg(F.min("key").alias("row"))
    )
    row_id = coalesce("row", "key").alias("row")
    members_df = materialize(
        lookup_join(sets_df, representatives_df, ["digest"]).select(
            "key", "size", row_id
        ),
        work_dir,
    )

    num_buckets = choose_num_partitions(
        texts_df.sparkSession,
        members_df.agg(F.sum("size")).first()[0],
        entries_per_task,
    )
    route = ShuffleRouter(num_buckets)
    cells_df = texts_df.mapInArrow(
        partial(_partition_by_shingle, width=width, route=route, hot=hot), CELL_SCHEMA
    )
    shared_df = route.deliver(cells_df).applyInArrow(
        lambda group: _index_shared_shingles(group, route, hot), CELL_SCHEMA
    )
    row_bucket = _assign_bucket(pmod("row", lit(_LARGE_PRIME)), num_buckets).alias(
        "bucket"
    )
    rows_df = (
        route.deliver(materialize(shared_df, work_dir))
        .cogroup(
            members_df.filter("key = row")
            .select(row_bucket, "row", "size")
            .groupBy("bucket")
        )
        .applyInArrow(
            lambda cells, sizes: _assemble_rows(cells, sizes, threshold),
            "row long, size long, columns array<long>",
        )
    )
    return IncidenceMatrix(members_df, materialize(rows_df, work_dir))


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the concatenated hash sets, each sorted."""
    counts, hashes = hash_shingles(split_words(texts), width)
    hashes = hashes.view(np.int64)
    offsets = sizes_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return np.diff(np.searchsorted(distinct_indices, offsets)), hashes[distinct_indices]


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text, plus a null-digest row per shingle that is frequent in a slice."""
    names = ["key", "size", "digest"]
    for batch in slice_batches(batches):
        sizes, hashes = _build_shingle_sets(batch["data"], width)
        digests = [
            xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
        ]
        yield pa.record_batch([batch["key"], sizes, pa.array(digests)], names=names)
        hashes, counts = run_length_encode(np.sort(hashes))
        frequent = np.flatnonzero(counts >= _HOT_MIN_DOCUMENTS_PER_SLICE)
        null_digests = pa.nulls(len(frequent), pa.binary())
        yield pa.record_batch(
            [hashes[frequent], counts[frequent], null_digests], names=names
        )


def _collect_hot_shingles(stats_df: DataFrame) -> _HotShingles:
    hot_df = (
        stats_df.filter(col("digest").isNull())
        .groupBy("key")
        .agg(F.sum("size").alias("documents"))
        .filter(col("documents") >= _HOT_MIN_DOCUMENTS)
        .orderBy(desc("documents"), "key")
        .limit(_MAX_HOT_SHINGLES)
    )
    return _HotShingles(
        *np.array(sorted(hot_df.collect()), np.int64).reshape(-1, 2).T.copy()
    )


def _assign_bucket[Keys: (np.ndarray, Column)](residue: Keys, num_buckets: int) -> Keys:
    """Hash keys (already modulo ``_LARGE_PRIME``) to buckets, identically in NumPy and Spark."""
    return residue * 950_706_376 % _LARGE_PRIME % num_buckets


def _partition_by_shingle(
    batches: Iterator[pa.RecordBatch],
    width: int,
    route: ShuffleRouter,
    hot: _HotShingles,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sizes, hashes = _build_shingle_sets(batch["data"], width)
        keys = np.repeat(batch["key"].to_numpy(), sizes)
        partition_hashes = hashes.astype(np.uint64)
        hot_indices, _ = find_sorted(hot.hashes, hashes)
        partition_hashes[hot_indices] = mix64(keys[hot_indices])
        yield from route.cells(
            (partition_hashes >> 32) * route.destinations >> 32, keys, hashes
        ).to_batches()


def _index_shared_shingles(
    cells: pa.Table, route: ShuffleRouter, hot: _HotShingles
) -> pa.Table:
    """Assign column ids to a bucket's shared shingles and repartition their entries by row."""
    (keys, hashes), num_buckets = entries(cells), route.destinations
    order = np.argsort(hashes)
    distinct_hashes, counts = run_length_encode(hashes[order])
    column_ids = _assign_column_ids(
        counts, cells["bucket"][0].as_py(), np.cumsum(counts > 1)
    )
    is_shared = counts > 1
    hot_indices, lookup_indices = find_sorted(hot.hashes, distinct_hashes)
    column_ids[hot_indices], is_shared[hot_indices] = (
        _assign_column_ids(hot.documents[lookup_indices], num_buckets, lookup_indices),
        True,
    )

    keys = keys[order[np.repeat(is_shared, counts)]]
    column_ids = np.repeat(column_ids[is_shared], counts[is_shared])
    return route.cells(
        _assign_bucket(keys % _LARGE_PRIME, num_buckets), keys, column_ids
    )


def _assign_column_ids(
    doc_frequencies: np.ndarray, bucket: int, index: np.ndarray
) -> np.ndarray:
    """Return unique column ids ordered by document frequency, binned in steps of about 40%."""
    return (2 * np.log2(doc_frequencies)).astype(np.int64) << 56 | bucket << 28 | index


def _assemble_rows(cells: pa.Table, sizes: pa.Table, threshold: Fraction) -> pa.Table:
    row_ids, sizes = (
        column.to_numpy() for column in sizes.select(["row", "size"]).sort_by("row")
    )
    keys, column_ids = entries(cells) if len(cells) else np.zeros((2, 0), np.int64)
    matched_indices, row_indices = find_sorted(row_ids, keys)
    counts = np.bincount(row_indices, minlength=len(row_ids))
    is_candidate = (counts > 0) & (
        counts * threshold.denominator >= sizes * threshold.numerator
    )

    entry_mask = is_candidate[row_indices]
    column_ids = column_ids[
        matched_indices[entry_mask][stable_argsort(row_indices[entry_mask])]
    ]
    for row_columns in np.split(column_ids, np.cumsum(counts[is_candidate])[:-1]):
        row_columns.sort()
    column_ids = build_list_array(column_ids, counts[is_candidate])
    return pa.table(
        {
            "row": row_ids[is_candidate],
            "size": sizes[is_candidate],
            "columns": column_ids,
        }
    )
