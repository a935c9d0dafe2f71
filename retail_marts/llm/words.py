"""Vectorized word splitting and 64-bit word hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from retail_marts.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts.

    ``counts`` has one entry per text. ``hashes``, ``starts`` and ``lengths`` have one per word, and
    describe byte ranges of ``data``.
    """

    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    data, offsets = flatten_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = (
        data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * 0x20
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        counts, _hash_ranges(lowercased, starts, lengths), starts, lengths, data
    )


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of ``width``-word shingles per text, and the shingle hashes in order.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    offsets = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[shift : shift - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return counts, mix64(hashes[concat_ranges(offsets[:-1], counts)])


def _hash_ranges(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in eight-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = concat_ranges(1, extra_chunks) * 8
        chunks = (
            uint64_view[starts[word_idx] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), sizes_to_offsets(extra_chunks)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64))
