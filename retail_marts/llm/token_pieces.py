"""Tokenize documents with the ``tokenizers`` library and split them for sequence packing."""

import json
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from retail_marts.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
)
from retail_marts.llm.expressions import text_bytes
from retail_marts.llm.runtime import ship_library
from retail_marts.llm.word_memory import WordTokenCache

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNKS_PER_CALL = 256


class ChunkTokenizer:
    """Produces the same token ids as ``tokenizers``, caching the ids of frequent words.

    The byte-level pre-tokenizer never merges a space with a preceding visible character, so a text
    can be split there and each chunk encoded independently. With any other configuration, each text
    is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._remembered = WordTokenCache()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets delimiting each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_visible = (data > ord(" ")) & (data < 0x80)
            is_boundary[1:-1] = is_visible[:-1] & (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = _binary_array(data, bounds).dictionary_encode()
        packed = pa.array(self._packed_ids(chunks.dictionary), pa.large_binary())
        ids, id_offsets = flatten_bytes(packed.take(chunks.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, distinct_chunks: pa.Array) -> list[bytes]:
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._remembered.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for indices in batched(cache_misses, _CHUNKS_PER_CALL):
            words = [chunks[index].decode(errors="replace") for index in indices]
            encoding = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            bounds = (bounds * TOKEN_ID_DTYPE.itemsize).tolist()
            for index, start, end in zip(indices, bounds, bounds[1:]):
                packed[index] = self._remembered.keep(chunks[index], ids[start:end])
        return packed

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    Only documents longer than ``max_tokens`` are split, with the remainder in the first piece. Null
    or empty text yields only ``end_id``. Special token strings in the input are encoded as ordinary
    text. Other input columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast(ChunkTokenizer(tokenizer_json))
    tokenize = partial(
        _tokenize_batches, tokenizer=tokenizer, max_tokens=max_tokens, end_id=end_id
    )
    return docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, offsets = tokenizer.value.encode(batch["data"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // max_tokens)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        end = sizes[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": _binary_array(
                    ids, sizes_to_offsets(end - start) * ids.itemsize
                ).cast(pa.binary()),
            }
        )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
