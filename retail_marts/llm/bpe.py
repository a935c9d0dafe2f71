"""Byte-level BPE encoding and decoding, with a merge queue that scales to very long pre-tokens.

Rescanning a pre-token for its best pair after every merge takes quadratic time. Instead, candidate
pairs are bucketed by rank, and a three-level bitmap finds the lowest non-empty bucket.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2

from retail_marts.llm.arrays import build_list_array, slice_batches
from retail_marts.llm.expressions import text_or_empty
from retail_marts.llm.runtime import ship_library
from retail_marts.llm.tables import read_documents, resolve_tokenizer_path
from retail_marts.llm.word_memory import WordTokenCache

# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


class RankQueue:
    """Bucketed min-priority queue of positions, ordered by rank and then by position."""

    __slots__ = ("_buckets", "_leaves", "_branches", "_root")

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` pairs until empty, including any pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (branch_bit := root & -root).bit_length() - 1
            leaf = (
                branch << 6
                | (leaf_bit := branches[branch] & -branches[branch]).bit_length() - 1
            )
            rank = (
                leaf << 6 | (rank_bit := leaves[leaf] & -leaves[leaf]).bit_length() - 1
            )
            position = heappop(buckets[rank])
            if not buckets[rank]:
                leaves[leaf] ^= rank_bit
                if not leaves[leaf]:
                    branches[branch] ^= leaf_bit
                    if not branches[branch]:
                        self._root ^= branch_bit
            yield rank, position


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes keyed by id (also the merge rank), and the pre-tokenization pattern."""

    tokens: dict[int, bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]))),
            pattern,
        )


class Codec:
    """In-process BPE encoder and decoder with lazily built lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.pattern = vocabulary.pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split = regex.compile(self.pattern).findall
        get_packed_ids = self._remembered.__getitem__
        pre_tokenized = (split(text, concurrent=False) for text in texts.to_pylist())
        packed = [
            b"".join(map(get_packed_ids, pre_tokens)) for pre_tokens in pre_tokenized
        ]
        ids = np.frombuffer(b"".join(packed), "<i4")
        return build_list_array(
            ids, np.fromiter(map(len, packed), np.int64) // ids.itemsize
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        token_bytes = self._bytes_by_id.take(ids.flatten())
        if token_bytes.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        return pc.binary_join(build_list_array(token_bytes, sizes), b"")

    def merge(self, pre_token: bytes) -> list[int]:
        """Return token ids by repeatedly merging the lowest-ranked pair, leftmost first.

        Segments form a linked list indexed by start byte offset. A queued pair is stale once the
        combined length of the two segments at its position no longer matches its token's length.
        """
        get_rank = self._ranks.get
        tokens = self.tokens
        size = len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return [token_id]
        push = self._queue.push
        for start in range(size - 1):
            if (rank := get_rank(pre_token[start : start + 2])) is not None:
                push(rank, start)

        # Position ``size`` is a sentinel with no successor: a segment pointing to it has no pair.
        next_pos = [*range(1, size + 1), -1]
        prev_pos = list(range(-1, size))
        for rank, start in self._queue.drain():
            middle = next_pos[start]
            end = next_pos[middle]
            if end - start != len(tokens[rank]):
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if (
                start
                and (rank := get_rank(pre_token[prev_pos[start] : end])) is not None
            ):
                push(rank, prev_pos[start])
            if (
                end < size
                and (rank := get_rank(pre_token[start : next_pos[end]])) is not None
            ):
                push(rank, start)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[pre_token[start : next_pos[start]]])
            start = next_pos[start]
        return ids

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in self.tokens.items()}

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(max(self.tokens) + 1)

    @cached_property
    def _remembered(self) -> "_PackedIds":
        return _PackedIds(self)

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        return pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())


class _PackedIds(WordTokenCache):
    """Cache of packed token ids per pre-token. BPE merges run only on a cache miss."""

    def __init__(self, codec: Codec):
        self._merge = codec.merge

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._merge(pre_token.encode())
        return self.keep(pre_token, pack(f"<{len(ids)}i", *ids))


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``ids`` per row. Null text yields an empty array.

    Special tokens are not recognized and are encoded as ordinary text.
    """
    encode = partial(
        _encode_batches, codec=_broadcast_codec(docs_df.sparkSession, vocabulary)
    )
    return _select_texts(docs_df).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    decode = partial(
        _decode_batches, codec=_broadcast_codec(encoded_df.sparkSession, vocabulary)
    )
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode, _DECODED_SCHEMA)


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in the same worker, so a corpus can be verified as it is encoded."""
    codec = _broadcast_codec(docs_df.sparkSession, vocabulary)
    return _select_texts(docs_df).mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, codec), codec),
        _DECODED_SCHEMA,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _broadcast_codec(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast a fixed-size vocabulary's codec. Workers reuse it and its cache across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Codec(vocabulary))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.value.encode(batch["text"])}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], codec: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        yield batch.append_column("decoded", codec.value.decode(batch["ids"]))
