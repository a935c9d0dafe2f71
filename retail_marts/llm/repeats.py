"""Remove exact duplicate substrings from a corpus using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* is its minimizer (the
lowest hash of its k-grams), so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Segments are partitioned by anchor, which puts all occurrences of a window
in one shard, where they appear as adjacent suffix array entries with a long common prefix.

Three optimizations limit shard size and skew. Identical segments are deduplicated and shuffled
once, with a count. An anchor is skipped if counts alone resolve it, that is, if it occurs once or
each of its segments has an exact duplicate. Finally, a skewed anchor with too many distinct
segments is split by re-segmenting them with longer anchors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from retail_marts.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
    slice_batches,
)
from retail_marts.llm.expressions import (
    gaps_between,
    let,
    runs_between,
    span,
    text_bytes,
)
from retail_marts.llm.runtime import (
    choose_num_partitions,
    ship_library,
    materialize,
    unique_column_name,
    with_row_key,
)
from retail_marts.llm.spill import SpillStore, task_folder
from retail_marts.llm.suffix_sort import sorted_suffixes
from retail_marts.llm.tables import read_documents
from retail_marts.operators.joins import lookup_join
from retail_marts.sources.storage import working_folder

_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENT_SCHEMA = (
    "key long, copies long, start long, size long, sites long, anchor long, digest long"
)
_REPEAT_SPAN_SCHEMA = "anchor long, digest long, first long, end long"

_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_PERIODS_PER_SEGMENT = 32
_HASH_BASE = 0x9E3779B97F4A7C15

# State of the window starting at each byte offset of a shard.
_NO_WINDOW, _SINGLE, _REPEATED = range(3)


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings for sharding. They do not affect the result.

    ``shard_bytes`` is the target input size per task. ``block`` limits task memory to that many
    suffix tuples, regardless of shard size. ``crowd`` is the skew threshold: an anchor with more
    distinct segments than this is split.
    """

    shard_bytes: int = 4 << 20
    block: int = 1 << 16
    crowd: int = 256


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove substrings of ``text`` that repeat in the corpus and span at least ``min_bytes``.

    All occurrences count, including overlapping ones and those within the same document. Matches
    never cross document boundaries. Every row is returned, with these columns added or replaced:

    - ``removed_spans``: the maximal repeated spans, as ``start`` and ``end`` UTF-8 byte offsets;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining text, excluding characters split by a span boundary.

    Null text is treated as empty, and its ``kept_text`` stays null. Each row is a separate document
    regardless of ``doc_id``, so duplicate rows count as repeated text.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_STEP:
        raise ValueError(f"min_bytes must be between 1 and {_WINDOWS_PER_STEP}")
    ship_library(docs.sparkSession)
    docs, key_col = with_row_key(docs)
    copies = lit(1).cast("long").alias("copies")
    texts = docs.select(col(key_col).alias("key"), copies, text_bytes())
    anchor_sizes = sorted({-(-min_bytes // 3), -(-min_bytes * 9 // 10), min_bytes})

    spans_col = unique_column_name(docs, "repeats")
    with working_folder(docs.sparkSession) as work_dir:
        repeated_spans = _find_repeated_spans(
            texts, min_bytes, anchor_sizes, sharding, work_dir
        )
        doc_spans = materialize(repeated_spans.toDF(key_col, spans_col))

    removed = coalesce(
        col(spans_col), array().cast(doc_spans.schema[spans_col].dataType)
    )
    kept_text = _remove_spans(removed, whole_characters=True)
    output_columns = {
        "removed_spans": removed,
        "kept_bytes": _remove_spans(removed, whole_characters=False).cast("binary"),
        "kept_text": when(col(spans_col).isNull(), col("text")).otherwise(kept_text),
    }
    # Use a shuffle hash join to avoid sorting the documents.
    joined = docs.join(doc_spans.hint("shuffle_hash"), key_col, "left")
    return joined.withColumns(output_columns).drop(key_col, spans_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeats of 200 bytes or more, and hash the remaining bytes."""
    num_bytes = length(text_bytes()).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    sharding: ShardingConfig,
    work_dir: str,
) -> DataFrame:
    """Return the ``key`` of each text with repeated windows and the maximal ``spans`` they cover.

    Spans are merged at each recursion level, so a re-segmented segment yields one row instead of
    one per sub-segment. This limits fan-out when it is joined back to its occurrences.
    """
    anchor_size, *longer_sizes = anchor_sizes
    candidates = _find_candidate_segments(texts, window, anchor_size, work_dir)
    deduped = _deduplicate_segments(candidates, work_dir)
    segments = _with_segment_data(deduped.filter("is_open"), texts, work_dir)
    is_skewed = (col("variants") > sharding.crowd) & lit(bool(longer_sizes))
    bytes_by_skew = dict(segments.groupBy(is_skewed).agg(F.sum("size")).collect())

    num_shards = choose_num_partitions(
        texts.sparkSession, bytes_by_skew.get(False), sharding.shard_bytes
    )
    repeats = materialize(
        segments.filter(~is_skewed)
        .select(*_SEGMENT_KEYS, "copies", "data")
        .repartition(num_shards, "anchor")
        .mapInArrow(
            partial(_search_shard, window=window, block=sharding.block),
            _REPEAT_SPAN_SCHEMA,
        ),
        work_dir,
    )
    full_span = lit(0).alias("first"), col("size").alias("end")
    repeats = repeats.unionByName(
        deduped.filter(~col("is_open")).select(*_SEGMENT_KEYS, *full_span)
    )
    if bytes_by_skew.get(True):
        skewed = segments.filter(is_skewed)
        subspans = _find_repeated_spans(
            skewed.select(*texts.columns), window, longer_sizes, sharding, work_dir
        )
        bounds = inline("spans").alias("first", "end")
        repeats = repeats.unionByName(
            subspans.join(skewed, "key").select(*_SEGMENT_KEYS, bounds)
        )

    spans = collect_list(span(col("start") + col("first"), col("start") + col("end")))
    merged = let(spans, lambda spans: let(gaps_between(spans, lit(0)), runs_between))
    return (
        lookup_join(candidates, repeats, _SEGMENT_KEYS, "inner")
        .groupBy("key")
        .agg(merged.alias("spans"))
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_size: int, work_dir: str
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    with working_folder(texts.sparkSession) as temp_dir:
        segment_fn = partial(_segment_batches, window=window, anchor_size=anchor_size)
        segments = materialize(texts.mapInArrow(segment_fn, _SEGMENT_SCHEMA), temp_dir)
        counts = segments.groupBy("anchor").agg(
            F.sum(col("copies") * col("sites")).alias("uses")
        )
        repeated_anchors = counts.filter(col("uses") > 1).select("anchor")
        return materialize(
            lookup_join(
                segments.drop("sites"), repeated_anchors, ["anchor"], "left_semi"
            ),
            work_dir,
        )


def _deduplicate_segments(candidates: DataFrame, work_dir: str) -> DataFrame:
    """Return one row per distinct segment, with its total ``copies`` and one of its locations.

    ``variants`` is the number of distinct segments with the same anchor. ``is_open`` is true if any
    of them occurs only once, in which case the anchor still needs to be searched.
    """
    deduped = materialize(
        candidates.groupBy(*_SEGMENT_KEYS).agg(
            F.sum("copies").alias("copies"),
            *[F.first(name).alias(name) for name in ("key", "start", "size")],
        ),
        work_dir,
    )
    anchor_stats = deduped.groupBy("anchor").agg(
        count("*").alias("variants"), (F.min("copies") == 1).alias("is_open")
    )
    return materialize(lookup_join(deduped, anchor_stats, ["anchor"]), work_dir)


def _with_segment_data(
    deduped: DataFrame, texts: DataFrame, work_dir: str
) -> DataFrame:
    """Extract each segment's ``data`` from its source text and assign it a unique ``key``."""
    fields = [*_SEGMENT_KEYS, "copies", "variants", "size"]
    slices = deduped.groupBy("key").agg(
        collect_list(struct(*fields, "start")).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "data", data.substr(seg["start"] + 1, seg["size"])
            ),
        )

    source_texts = texts.join(slices.hint("shuffle_hash"), "key")
    segments = source_texts.select(inline(let(col("data"), extract_segments))).drop(
        "start"
    )
    return materialize(
        segments.withColumn("key", monotonically_increasing_id()), work_dir
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, segments = [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
                chunk = data[offset : offset + _WINDOWS_PER_STEP + window - 1]
                starts, *other_fields = _split_into_segments(chunk, window, anchor_size)
                row_indices.append(row_index)
                segments.append((starts + offset, *other_fields))
        if row_indices:
            source_indices = np.repeat(
                row_indices, [len(starts) for starts, *_ in segments]
            )
            source_rows = batch.select(["key", "copies"]).take(source_indices)
            yield pa.record_batch(
                [*source_rows.columns, *map(np.concatenate, zip(*segments))],
                names=["key", "copies", "start", "size", "sites", *_SEGMENT_KEYS],
            )


def _split_into_segments(
    data: bytes, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return arrays of each segment's start, size, anchor occurrence count, anchor and digest."""
    powers, inverses, positions = _rolling_hash_tables()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * powers[2 : len(data) + 2], out=prefix_sums[1:]
    )
    hashes = prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
    hashes *= inverses[: len(hashes)]

    minimizers = hashes & ~_POSITION_MASK | positions[: len(hashes)]
    width = 1
    while step := min(width, window - anchor_size + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = run_start_mask(minimizers).nonzero()[0]
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    # Periodic text repeats the same anchor, so group several periods into one segment.
    splits = np.concatenate([run_start_mask(anchors), [True]])
    splits[::_PERIODS_PER_SEGMENT] = True
    splits = splits.nonzero()[0]
    bounds = np.concatenate([starts, [len(minimizers)]])[splits]
    starts, ends = bounds[:-1], bounds[1:] + window - 1
    digests = [
        xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    digests = np.array(digests, np.uint64).view(np.int64)
    return (
        starts,
        ends - starts,
        splits[1:] - splits[:-1],
        anchors[splits[:-1]],
        digests,
    )


@cache
def _rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = 2 * _WINDOWS_PER_STEP + 2
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
    return powers, inverses, np.arange(size, dtype=np.uint64)


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, block: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range ``[first, end)`` of each run of repeated windows within a segment."""
    with task_folder() as folder:
        store = SpillStore(folder, block)
        text, states, metadata = (
            store.spool(np.uint8),
            store.spool(np.uint8),
            store.spool(np.int64),
        )
        batch_sizes = []
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["data"])
            sizes = np.diff(offsets) + 1
            text.append(np.insert(data, offsets[1:], 0xFF))
            run_states = np.full((len(batch), 2), _NO_WINDOW, np.uint8)
            run_states[:, 0] = np.where(
                batch["copies"].to_numpy() > 1, _REPEATED, _SINGLE
            )
            run_lengths = np.column_stack([sizes - window, np.full(len(batch), window)])
            states.append(np.repeat(run_states.ravel(), run_lengths.ravel()))
            metadata.append(np.concatenate([batch["anchor"], batch["digest"], sizes]))
            batch_sizes.append(len(batch))

        states = states.into_array()
        _mark_repeats(text.into_array(), states, window, store)

        for batch_size in batch_sizes:
            anchors, digests, sizes = metadata.take_first(3 * batch_size).reshape(
                3, batch_size
            )
            starts = sizes_to_offsets(sizes)
            is_repeated, states = (
                states[: starts[-1]] == _REPEATED,
                states[starts[-1] :],
            )
            first, end = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            seg_idx = np.searchsorted(starts, first, "right") - 1
            bounds = first - starts[seg_idx], end + window - 1 - starts[seg_idx]
            yield pa.record_batch(
                [anchors[seg_idx], digests[seg_idx], *bounds],
                names=[*_SEGMENT_KEYS, "first", "end"],
            )


def _mark_repeats(
    text: np.ndarray, states: np.ndarray, window: int, store: SpillStore
) -> None:
    """Mark windows that share a suffix array LCP interval as repeated, updating ``states``."""
    window_intervals = positions = np.zeros(0, np.int64)
    last_interval = 0
    for suffixes in sorted_suffixes(text, window, store):
        suffix_intervals = last_interval + np.cumsum(suffixes["common"] < window)
        last_interval = suffix_intervals[-1]
        window_indices = np.flatnonzero(states[suffixes["position"]] != _NO_WINDOW)
        window_intervals = np.append(
            window_intervals[-1:], suffix_intervals[window_indices]
        )
        positions = np.append(positions[-1:], suffixes["position"][window_indices])
        duplicates = np.flatnonzero(window_intervals[1:] == window_intervals[:-1])
        states[positions[duplicates]] = states[positions[duplicates + 1]] = _REPEATED


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the text as a string with the given byte spans removed."""

    def extract_gap(data: Column, gap: Column) -> Column:
        start, end = gap["start"], gap["end"]
        if whole_characters:
            start = _snap_to_char_boundary(data, start, 1)
            end = _snap_to_char_boundary(data, end, -1)
        return data.substr(start + 1, end - start).cast("string")

    def concat_gaps(data: Column) -> Column:
        gaps = gaps_between(spans, length(data))
        return array_join(transform(gaps, lambda gap: extract_gap(data, gap)), "")

    return let(text_bytes(), concat_gaps)


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to ``offset`` in ``direction`` (1 or -1)."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        pos = offset + distance * direction
        is_continuation = data.substr(pos + 1, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(pos)
    return boundary
