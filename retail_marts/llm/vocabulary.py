"""Encode texts as word ids using a distributed vocabulary that is never collected to the driver.

Documents are processed in *blocks* of a few megabytes. Each block looks up its distinct words once
in the vocabulary's buckets, so frequent words cost no more than rare ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from retail_marts.llm.arrays import (
    find_sorted,
    pack_columns,
    slice_batches,
    stable_argsort,
    unpack_columns,
)
from retail_marts.llm.cells import (
    CELL_SCHEMA,
    ShuffleRouter,
    unpack_ordered_responses,
    entries,
    build_reply_address,
)
from retail_marts.llm.expressions import text_bytes
from retail_marts.llm.runtime import choose_num_partitions, materialize
from retail_marts.llm.words import split_words
from retail_marts.sources.storage import working_folder

_BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, tokens binary, words binary"

_END_HASH = 0


class Block(NamedTuple):
    """Concatenated tokens of a batch of documents, as indices into the block's distinct words.

    Each word has an id, a training count and a count of distinct words that follow it in training.
    All three are 0 for an out-of-vocabulary word. Every document ends with the end token.
    """

    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    followers: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> "Block":
        return cls(
            *unpack_columns(row["lengths"]),
            *unpack_columns(row["tokens"]),
            *unpack_columns(row["words"]),
        )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary stored as one row of packed hashes, counts and follower counts per ``bucket``.

    Buckets are sorted by descending frequency and their ids interleave, so frequent words get low
    ids.
    """

    table: DataFrame
    buckets: int


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def build_hashed_blocks(docs: DataFrame, work_dir: str) -> DataFrame:
    """Group documents into numbered blocks and hash their words.

    Each row has sorted ``hashes`` with their counts, ``n_tokens`` and ``n_words``. ``words`` maps
    each hash to its word index within the block.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    blocks = texts.mapInArrow(
        _hash_blocks, f"{_BLOCK_SCHEMA}, hashes binary, n_tokens long, n_words long"
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), work_dir
    )


def build_vocabulary(
    blocks: DataFrame, words_per_task: int, work_dir: str
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary of the hashed blocks, with their total and distinct token counts."""
    num_tokens, num_lookups = blocks.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    num_buckets = choose_num_partitions(
        blocks.sparkSession, num_lookups, words_per_task
    )
    table = materialize(
        _build_lookup_requests(blocks, num_buckets).applyInArrow(
            _count, f"{CELL_SCHEMA}, size long"
        ),
        work_dir,
    )
    vocab_size = table.agg(F.sum("size")).first()[0]
    return Vocabulary(table.drop("size"), num_buckets), num_tokens or 0, vocab_size or 0


def assign_word_ids(
    blocks: DataFrame, vocabulary: Vocabulary, work_dir: str
) -> DataFrame:
    """Look up the words of hashed blocks in the vocabulary and return ``Block.from_row`` rows."""
    num_buckets = vocabulary.buckets
    reply_router = ShuffleRouter(blocks.count())
    with working_folder(blocks.sparkSession) as temp_dir:
        requests = _build_lookup_requests(blocks, num_buckets).cogroup(
            vocabulary.table.groupBy("bucket")
        )
        responses = requests.applyInArrow(
            lambda cells, vocab_bucket: _look_up_words(
                cells, vocab_bucket, num_buckets, reply_router
            ),
            CELL_SCHEMA,
        )
        responses = reply_router.deliver(materialize(responses, temp_dir))
        cogrouped = blocks.drop("hashes").groupBy("block").cogroup(responses)
        return materialize(
            cogrouped.applyInArrow(_apply_word_ids, f"block long, {_BLOCK_SCHEMA}"),
            work_dir,
        )


def route_follower_counts(
    ids: np.ndarray, follower_counts: np.ndarray, route: ShuffleRouter
) -> pa.Table:
    """Route partial follower counts to their buckets, where ``with_follower_counts`` sums them."""
    index_in_bucket, bucket = np.divmod(ids - 1, route.destinations)
    return route.cells(bucket, index_in_bucket, follower_counts)


def with_follower_counts(vocabulary: Vocabulary, cells: GroupedData) -> DataFrame:
    def merge_counts(vocab_bucket: pa.Table, partial_counts: pa.Table) -> pa.Table:
        hashes, counts, follower_counts = unpack_columns(
            vocab_bucket["cell"][0].as_py()
        )
        np.add.at(follower_counts, *entries(partial_counts))
        return pa.table(
            {
                "bucket": vocab_bucket["bucket"],
                "cell": [pack_columns(hashes, counts, follower_counts)],
            }
        )

    cogrouped = vocabulary.table.groupBy("bucket").cogroup(cells)
    return cogrouped.applyInArrow(merge_counts, vocabulary.table.schema)


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["data"])
        encoded = pa.array(np.insert(words.hashes, np.cumsum(words.counts), _END_HASH))
        encoded = encoded.dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        tokens = encoded.indices.to_numpy()
        order = np.argsort(hashes)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [pack_columns(words.counts + 1)],
                "tokens": [pack_columns(tokens)],
                "words": [pack_columns(order)],
                "hashes": [pack_columns(hashes[order], np.bincount(tokens)[order])],
                "n_tokens": [len(tokens)],
                "n_words": [len(hashes)],
            }
        )


def _build_lookup_requests(blocks: DataFrame, num_buckets: int) -> GroupedData:
    """Group the blocks' word hashes and counts by bucket. Each bucket covers a hash range."""
    router = ShuffleRouter(num_buckets)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            hashes, counts = unpack_columns(row["hashes"])
            bucket = (hashes.view(np.uint64) >> 32) * num_buckets >> 32
            reply_address = build_reply_address(row["block"], len(hashes))
            yield from router.cells(bucket, hashes, counts, *reply_address).to_batches()

    return router.deliver(
        blocks.select("block", "hashes").mapInArrow(emit_requests, CELL_SCHEMA)
    )


def _count(cells: pa.Table) -> pa.Table:
    hashes, counts, *_ = entries(cells)
    hashes, word_idx = np.unique(hashes, return_inverse=True)
    counts = np.bincount(word_idx, counts).astype(np.int64)
    order = stable_argsort(counts.max() - counts)
    cell = pack_columns(hashes[order], counts[order], np.zeros_like(counts))
    return pa.table(
        {"bucket": cells["bucket"][:1], "cell": [cell], "size": [len(hashes)]}
    )


def _look_up_words(
    cells: pa.Table,
    vocab_bucket: pa.Table,
    num_buckets: int,
    reply_router: ShuffleRouter,
) -> pa.Table:
    """Return each requested word's id, count and follower count, or zeros if out of vocabulary."""
    if not len(cells):
        return cells
    hashes, *stats = (
        unpack_columns(vocab_bucket["cell"][0].as_py())
        if len(vocab_bucket)
        else np.zeros((3, 0), np.int64)
    )
    order = np.argsort(hashes)
    ids = 1 + order * num_buckets + vocab_bucket["bucket"].to_numpy()
    hashes, stats = hashes[order], np.array([ids, *(stat[order] for stat in stats)])

    requested_hashes, _, block_ids, positions = entries(cells)
    found, match_idx = find_sorted(hashes, requested_hashes)
    responses = np.zeros((len(stats), len(requested_hashes)), np.int64)
    responses[:, found] = stats[:, match_idx]
    return reply_router.cells(block_ids, positions, *responses)


def _apply_word_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace the hashes with their lookup results and sort the block's words by id."""
    ids, counts, follower_counts = unpack_ordered_responses(answers)
    ids, first_idx, rank = np.unique(ids, return_index=True, return_inverse=True)
    new_index = np.empty_like(rank)
    new_index[unpack_columns(block["words"][0].as_py())[0]] = rank
    (tokens,) = unpack_columns(block["tokens"][0].as_py())
    passthrough_cols = {name: block[name] for name in ("block", "doc_ids", "lengths")}
    words = pack_columns(ids, counts[first_idx], follower_counts[first_idx])
    return pa.table(
        {
            **passthrough_cols,
            "tokens": [pack_columns(new_index[tokens])],
            "words": [words],
        }
    )
