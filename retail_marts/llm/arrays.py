"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Working arrays are many times the size of their text, so tasks take this much at a time.
SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "data",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows, whole, in batches with about ``max_bytes`` in a column of texts or lists."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            item_bytes = values.type.value_type.byte_width
            sizes = pc.list_value_length(values).fill_null(0).to_numpy() * item_bytes
        else:
            sizes = pc.binary_length(values).to_numpy()
        for _, rows in iter_runs((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some non-null values end to end, and the offsets that bound each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Many ``arange(start, start + size)`` end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The value and extent of each run of equal values."""
    distinct, lengths = run_length_encode(values)
    bounds = sizes_to_offsets(lengths).tolist()
    return zip(distinct.tolist(), map(slice, bounds, bounds[1:]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers; much faster if key and index fit one word."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The index of one copy of each distinct row, in sorted order, and each row's rank there."""
    rank = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if int(rank.max(initial=0)) * radix >= 1 << 62:
            rank = np.unique(rank, return_inverse=True)[1]
        keys = rank * radix + column
        order = stable_argsort(keys)
        heads = run_start_mask(keys[order])
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(heads) - 1
    return order[heads], rank


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the values that a sorted table holds, and where it holds them."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    found = np.flatnonzero(table[at] == values)
    return found, at[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equally long columns of integers, to be shuffled as one value.

    Sorted columns become differences, and each byte position is entropy-coded on its own.
    """
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [stream.compress(len(columns[0]).to_bytes(8, "little"))]
    for column in columns:
        column = column.astype("<u8")
        ascending = bool(np.all(column[1:] >= column[:-1]))
        base = column[: int(ascending)].sum()
        if ascending:
            column = np.diff(column, prepend=base)
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(
            stream.compress(bytes([ascending, width]) + int(base).to_bytes(8, "little"))
        )
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """The columns given to ``pack``, as 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    length = int.from_bytes(data[:8], "little")
    at = 8
    columns = []
    while at < len(data):
        ascending, width = data[at : at + 2]
        base = int.from_bytes(data[at + 2 : at + 10], "little", signed=True)
        at = at + 10
        column = np.zeros(length, "<i8")
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = np.frombuffer(data, np.uint8, length, at)
            at += length
        columns.append(base + np.cumsum(column) if ascending else column)
    return columns
