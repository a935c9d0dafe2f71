"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value ``i`` sets bit
``high + i``. This takes about ``2 + log2(max_value / count)`` bits per value.
"""

import numpy as np

_NTH_SET_BIT = np.array(
    [
        ([bit for bit in range(8) if byte >> bit & 1] + [0] * 8)[:8]
        for byte in range(256)
    ],
    np.uint8,
)
_ONE_PER_BYTE = 0x0101010101010101
_HIGH_BIT_PER_BYTE = 0x8080808080808080


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as 64-bit words: header, low bits, high bits and a high-bit rank directory."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    lows = np.zeros((count * low_bits // 64 + 2) * 64, np.uint8)
    for bit in range(low_bits):
        lows[bit : count * low_bits : low_bits] = values >> bit & 1
    highs = np.zeros(((count + (max_value >> low_bits)) // 64 + 2) * 64, np.uint8)
    highs[(values >> low_bits) + np.arange(count)] = 1
    lows, highs = (
        np.packbits(bits, bitorder="little").view("<u8") for bits in (lows, highs)
    )

    ones_before = np.zeros(len(highs) + len(highs) % 2, "<u4")
    ones_before[1 : len(highs)] = np.cumsum(np.bitwise_count(highs[:-1]))
    header = np.array([count, max_value, low_bits, len(lows), len(highs)], "<u8")
    return np.concatenate([header, lows, highs, ones_before.view("<u8")])


class EliasFano:
    """Reads the output of ``encode`` in place, with vectorized lookups by index or value."""

    def __init__(self, words: np.ndarray):
        self._count, self._largest, self._low_bits, num_low_words, num_high_words = (
            words[:5].tolist()
        )
        self._lows, self._highs, directory = np.split(
            words[5:], [num_low_words, num_low_words + num_high_words]
        )
        self._ones_before = directory.view("<u4")[:num_high_words].astype(np.int64)
        self._zeros_before = np.arange(num_high_words) * 64 - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._select(index, of_ones=True) - index << self._low_bits | self._low(
            index
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values, self._largest) >> self._low_bits
        low = values - (high << self._low_bits)
        bucket_end = self._select(high, of_ones=False) - high
        start = (self._select(np.maximum(high - 1, 0), of_ones=False) - high + 1) * (
            high > 0
        )

        stop = bucket_end.copy()
        active = np.flatnonzero(start < bucket_end)
        while len(active):
            left, right = start[active], stop[active]
            middle = left + right >> 1
            too_low = self._low(middle) < low[active]
            start[active] = left = np.where(too_low, middle + 1, left)
            stop[active] = right = np.where(too_low, right, middle)
            active = active[left < right]
        return start, (start < bucket_end) & (self._low(start) == low)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._low_bits
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (
            self._lows[word_index] >> shift
            | self._lows[1:][word_index] << 1 << 63 - shift
        )
        return bits.view(np.int64) & (1 << self._low_bits) - 1

    def _select(self, rank: np.ndarray, of_ones: bool) -> np.ndarray:
        """Return the position of the set (or clear) high bit with the given zero-based ``rank``."""
        word_ranks = self._ones_before if of_ones else self._zeros_before
        word_index = np.searchsorted(word_ranks, rank, "right") - 1
        bits = self._highs[word_index] if of_ones else ~self._highs[word_index]
        rank = (rank - word_ranks[word_index]).view(np.uint64)
        prefix_sums = np.bitwise_count(bits.view(np.uint8)).view("<u8") * _ONE_PER_BYTE
        skip_mask = (
            rank * _ONE_PER_BYTE | _HIGH_BIT_PER_BYTE
        ) - prefix_sums & _HIGH_BIT_PER_BYTE
        shift = np.bitwise_count(skip_mask).astype(np.uint64) * 8
        rank -= prefix_sums << 8 >> shift & 0xFF
        bit_in_byte = _NTH_SET_BIT.take(
            ((bits >> shift & 0xFF) * 8 + rank).view(np.int64)
        )
        return word_index * 64 + shift.view(np.int64) + bit_in_byte
