"""Build the suffix array and LCP array of one shard with external-memory induced sorting.

This is a blockwise implementation of Bingmann, Fischer and Osipov (ALENEX 2013). A suffix is
*L-type* if the next suffix is smaller, and *S-type* otherwise. An *LMS* (leftmost S-type) suffix is
an S-type suffix that follows an L-type one.

1. Name the LMS substrings by rank, and sort the resulting reduced text recursively.
2. From the sorted LMS suffixes, an ascending pass induces the order of all L-type suffixes.
3. From those, a descending pass induces the order of the S-type suffixes.

Both passes use a disk-backed priority queue. Each record holds a suffix, its preceding symbols and
the length of its longest common prefix (LCP) with its neighbour. Only a few blocks of records are
in memory at a time. Each recursion level's text is memory-mapped, and is read when a record is
created or runs out of buffered symbols.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from retail_marts.llm.arrays import run_start_mask, stable_argsort
from retail_marts.llm.spill import BandQueue, SpillStore, SpillFile, external_sort

SUFFIX_DTYPE = np.dtype(
    [
        ("position", np.int64),
        ("before", np.uint64),
        ("symbol", np.uint32),
        ("common", np.int32),
    ]
)

# Longer LMS substrings are split so that sort keys have a fixed size.
_NAME_SYMBOLS = 6

# Suffixes with the same first symbol are processed in this order of origin.
_QUEUED, _INDUCED_IN_BLOCK, _SEED = range(3)

Blocks = Iterator[np.ndarray]


def sorted_suffixes(data: np.ndarray, max_lcp: int, store: SpillStore) -> Blocks:
    """Return all suffixes of a byte array in descending order, as blocks of ``SUFFIX_DTYPE``.

    ``common`` is each suffix's LCP with the previous one, in bytes and capped at ``max_lcp``.
    """
    padded = store.zeros(len(data) + 8, np.uint8)
    histogram = np.zeros(256, np.int64)
    padded[8:] = data
    for start in range(0, len(data), store.block):
        histogram += np.bincount(data[start : start + store.block], minlength=256)
    split_symbols = np.searchsorted(
        np.cumsum(histogram), range(store.block, len(data), store.block), "right"
    )
    return _sort_suffixes(
        _Text(padded, _compute_band_edges(split_symbols, 256), max_lcp), store
    )


@dataclass
class _Text:
    """The symbols of one recursion level, preceded by eight bytes of padding."""

    padded: np.ndarray
    edges: np.ndarray
    cap: int

    def __post_init__(self):
        itemsize = self.padded.itemsize
        self.symbols = self.padded[8 // itemsize :]
        self.symbol_bits, self.alphabet = 8 * itemsize, int(self.edges[-1])
        self.bytes_before = np.ndarray(
            len(self.symbols) + 1, "<u8", self.padded, strides=(itemsize,)
        )

    def suffixes(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        records = np.empty(len(positions), SUFFIX_DTYPE)
        records["position"], records["common"] = positions, lcp
        records["symbol"], records["before"] = (
            self.symbols[positions],
            self.bytes_before[positions],
        )
        return records

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the capped LCP of each suffix pair, given the lower bound ``known_lcp``."""
        max_lcp = np.minimum(len(self.symbols) - np.maximum(left, right), self.cap)
        lcp = np.minimum(known_lcp, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.symbols[left[active] + offsets]
                == self.symbols[right[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < max_lcp[active]]
        return lcp


def _compute_band_edges(split_symbols: Iterable[int], alphabet_size: int) -> np.ndarray:
    """Partition the alphabet into bands that hold one symbol or less than a block of suffixes.

    ``split_symbols`` holds the first symbol of the suffix at each block boundary in sorted order.
    """
    split_symbols = np.array(split_symbols, np.int64)
    return np.unique(
        np.concatenate([[0, alphabet_size], split_symbols, split_symbols + 1])
    )


def _sort_suffixes(text: _Text, store: SpillStore) -> Blocks:
    if not len(text.symbols):
        return
    ascending = _InducedSortPass(text, store, descending=False).run(
        _sort_lms_suffixes(text, store)
    )
    l_type_blocks = (block.compress(~is_seed) for block, is_seed in ascending)
    for block, _ in _InducedSortPass(text, store, descending=True).run(l_type_blocks):
        yield block


def _sort_lms_suffixes(text: _Text, store: SpillStore) -> Blocks:
    """Yield the LMS suffixes in descending order, mapping reduced-text LCPs back to ``text``."""
    reduced_text, samples = _build_reduced_text(text, store)
    prev_position = len(text.symbols)
    min_lcp_since_lms = 0
    for block in _sort_suffixes(reduced_text, store):
        lms_idx = np.flatnonzero(samples[block["position"]] & 1)
        lcp = np.append(block["common"], text.cap)
        lcp[0] = min(lcp[0], min_lcp_since_lms)
        lcp = np.minimum.reduceat(lcp, np.append(0, lms_idx + 1))
        min_lcp_since_lms = lcp[-1]
        if len(lms_idx):
            sample_idx = block["position"][lms_idx]
            positions = samples[sample_idx] >> 1
            known_lcp = (samples[sample_idx + lcp[:-1]] >> 1) - positions
            neighbours = np.append(prev_position, positions[:-1])
            prev_position = positions[-1]
            yield text.suffixes(
                positions, text.common_prefix(neighbours, positions, known_lcp)
            )


def _build_reduced_text(text: _Text, store: SpillStore) -> tuple[_Text, np.ndarray]:
    """Return the reduced text and ``2 * position + is_lms`` for each substring that it names."""
    samples = store.spool(np.int64)
    sorted_blocks = external_sort(_iter_substring_records(text, store, samples), store)
    padded = store.zeros(len(samples) + 2, np.uint32)
    split_symbols = []
    alphabet_size = 0
    rank = 0
    prev_key = None
    for block in sorted_blocks:
        is_new = run_start_mask(block["key"])
        is_new[0] = block["key"][0] != prev_key
        names = alphabet_size - 1 + np.cumsum(is_new)
        padded[block["index"] + 2] = names
        split_symbols.extend(names[(-rank - 1) % store.block :: store.block])
        alphabet_size = int(names[-1]) + 1
        rank = rank + len(block)
        prev_key = block["key"][-1]
    if alphabet_size >= 1 << 32:
        raise OverflowError(
            "The shard has over four billion distinct substrings; use smaller ones"
        )
    return (
        _Text(padded, _compute_band_edges(split_symbols, alphabet_size), text.cap),
        samples.into_array(),
    )


def _classify_suffix_types(symbols: np.ndarray, store: SpillStore) -> np.ndarray:
    is_s_type = store.zeros(len(symbols), bool)
    for stop in range(len(symbols) - 1, 0, -store.block):
        start = max(stop - store.block, 0)
        current = symbols[start:stop]
        following = symbols[start + 1 : stop + 1]
        is_s_type[start:stop] = current < following
        ties = start + np.flatnonzero(current == following)
        if len(ties):
            run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
            is_s_type[ties] = np.repeat(
                is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
            )
    return is_s_type


def _iter_substring_records(
    text: _Text, store: SpillStore, samples: SpillFile
) -> Blocks:
    """Yield a sort key for each LMS position or split point, and add its position to ``samples``."""
    is_s_type = _classify_suffix_types(text.symbols, store)
    last_lms = -1
    for start in range(0, len(is_s_type), store.block):
        length = min(store.block, len(is_s_type) - start)
        window = slice(start, start + length + _NAME_SYMBOLS)
        s_mask = is_s_type[window]
        codes = np.zeros(length + _NAME_SYMBOLS, np.uint64)
        codes[: len(s_mask)] = text.symbols[window].astype(np.uint64) * 2 + s_mask + 1
        is_lms = np.zeros(len(codes), bool)
        is_lms[: len(s_mask)] = s_mask & ~np.append(
            start == 0 or is_s_type[start - 1], s_mask[:-1]
        )

        bounds = np.append(last_lms - start, np.flatnonzero(is_lms[:length]))
        last_lms = start + bounds[-1]
        lms_distance = np.arange(length) - np.repeat(
            bounds, np.diff(bounds.clip(0), append=length)
        )
        starts = np.flatnonzero(
            lms_distance // (_NAME_SYMBOLS - 1) * (_NAME_SYMBOLS - 1) == lms_distance
        )

        keys = _substring_keys(codes, is_lms, starts, (2 * text.alphabet).bit_length())
        records = np.empty(len(starts), [("key", keys.dtype), ("index", np.int64)])
        records["key"], records["index"] = keys, len(samples) + np.arange(len(starts))
        samples.append((start + starts) * 2 + is_lms[starts])
        yield records


def _substring_keys(
    codes: np.ndarray, is_lms: np.ndarray, starts: np.ndarray, bits: int
) -> np.ndarray:
    """Pack codes from each start through the next LMS position as an integer or big-endian bytes."""
    codes_per_word = 64 // bits
    words = np.zeros((-(-_NAME_SYMBOLS // codes_per_word), len(starts)), np.uint64)
    active = np.ones(len(starts), bool)
    for offset in range(_NAME_SYMBOLS):
        word = words[offset // codes_per_word]
        word <<= bits
        word |= codes[offset:][starts] * active
        if offset:
            active &= ~is_lms[offset:][starts]
    if len(words) == 1:
        return words[0]
    return np.ascontiguousarray(words.T, ">u8").view(f"S{8 * len(words)}").ravel()


class _InducedSortPass:
    """Scans suffixes in sorted order, enqueuing the suffix that starts one position before each.

    A descending pass reverses the alphabet so that it can reuse the ascending logic.
    """

    def __init__(self, text: _Text, store: SpillStore, descending: bool):
        self.text = text
        self.disk = store
        self.descending = descending
        self.edges = text.alphabet - text.edges[::-1] if descending else text.edges
        self.queue = BandQueue(store, SUFFIX_DTYPE, "symbol", self.edges)
        self.last_met = (-1, 0, True)
        # Logical clock that counts processed suffixes: 0 means never, and 1 is the empty suffix.
        self.time = 2
        self.induced_at = store.zeros(text.alphabet, np.int64)
        self.last_common_at_most = np.zeros(text.cap, np.int64)
        if not descending:
            last_suffix = text.suffixes(np.array([len(text.symbols) - 1]), 0)
            self.induced_at[last_suffix["symbol"]] = 1
            self.queue.push(last_suffix)

    def run(self, seeds: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(block, is_seed)`` in sorted order. ``seeds`` must be in the opposite order."""
        stack, seed_counts = self.disk.spool(SUFFIX_DTYPE), np.zeros(
            len(self.edges) - 1, np.int64
        )
        for block in seeds:
            block["symbol"] = self._oriented(block["symbol"])
            seed_counts += np.diff(np.searchsorted(block["symbol"][::-1], self.edges))
            stack.append(block)

        empty, carried_lcp = np.zeros(0, SUFFIX_DTYPE), 0

        def pop_seeds(count: int) -> np.ndarray:
            nonlocal carried_lcp
            block = stack.take_last(count)
            shifted = np.append(carried_lcp, block["common"])
            block["common"], carried_lcp = shifted[:-1], shifted[-1]
            return block

        for band, (low, high) in enumerate(pairwise(self.edges.tolist())):
            if high - low == 1:
                while len(queued := self.queue.pop(band)):
                    yield self._meet(queued, empty, 0)
                for remaining in range(seed_counts[band], 0, -self.disk.block):
                    yield self._meet(
                        empty, pop_seeds(min(remaining, self.disk.block)), 0
                    )
            elif len(queued := self.queue.pop(band)) or seed_counts[band]:
                yield self._meet(queued, pop_seeds(seed_counts[band]), high)

    def _oriented(self, symbols: np.ndarray) -> np.ndarray:
        return self.text.alphabet - 1 - symbols if self.descending else symbols

    def _meet(self, queued: np.ndarray, seeds: np.ndarray, symbol_limit: int) -> tuple:
        """Process a block: merge in induced suffixes below ``symbol_limit`` and enqueue the rest."""
        origin = np.repeat(np.uint8([_QUEUED, _SEED]), [len(queued), len(seeds)])
        if symbol_limit:
            block, origin = self._closure(
                np.concatenate([queued, seeds]), origin, symbol_limit
            )
        else:
            block = queued if len(queued) else seeds
        is_seed = origin == _SEED
        in_block_idx = np.flatnonzero(origin == _INDUCED_IN_BLOCK)
        lcp = block["common"].astype(np.min_scalar_type(self.text.cap))
        lcp[in_block_idx] = self.text.cap
        self._mend_borders(block, is_seed, lcp)

        source_idx, induced = self._induce(block, is_seed, self.text.alphabet)
        if len(induced):
            induced["common"] = self._induce_common(
                lcp, in_block_idx, source_idx, induced["symbol"]
            )
            self.queue.push(induced[len(in_block_idx) :])
        block["common"] = lcp

        trailing_min = np.minimum.accumulate(lcp[::-1])[::-1]
        ends = np.searchsorted(
            trailing_min, np.arange(self.text.cap, dtype=lcp.dtype), "right"
        )
        np.copyto(self.last_common_at_most, self.time + ends - 1, where=ends > 0)
        self.time += len(block)
        return block, is_seed

    def _induce(
        self, block: np.ndarray, is_seed: np.ndarray | bool, symbol_limit: int
    ) -> tuple:
        """Return the source indices and the records they induce, sorted by induced symbol."""
        bits = self.text.symbol_bits
        symbol = self._oriented((block["before"] >> 64 - bits).astype(np.uint32))
        can_induce = (
            (symbol >= block["symbol"] + is_seed)
            & (symbol < symbol_limit)
            & (block["position"] > 0)
        )
        source_idx = np.flatnonzero(can_induce)
        source_idx = source_idx[stable_argsort(symbol[source_idx])]
        induced = block.take(source_idx)
        induced["symbol"] = symbol[source_idx]
        induced["position"] -= 1
        induced["before"] <<= bits
        refill_idx = np.flatnonzero(induced["before"] == 0)
        induced["before"][refill_idx] = self.text.bytes_before[
            induced["position"][refill_idx]
        ]
        return source_idx, induced

    def _closure(
        self, block: np.ndarray, origin: np.ndarray, symbol_limit: int
    ) -> tuple:
        """Add all suffixes transitively induced within a multi-symbol band, and sort the result."""
        parts, parents = [block], [np.arange(len(block))]
        offset, is_seed = 0, origin == _SEED
        while len(parts[-1]):
            source_idx, induced = self._induce(parts[-1], is_seed, symbol_limit)
            parents.append(offset + source_idx)
            offset, is_seed = offset + len(parts[-1]), False
            parts.append(induced)
        records = np.concatenate(parts, dtype=SUFFIX_DTYPE)
        origin = np.append(
            origin, np.full(len(records) - len(block), _INDUCED_IN_BLOCK, np.uint8)
        )
        keys = records["symbol"].astype(np.int64) * 3 + origin
        order = _order_by_ancestors(
            keys, origin == _INDUCED_IN_BLOCK, np.concatenate(parents)
        )
        return records.take(order), origin[order]

    def _mend_borders(
        self, block: np.ndarray, is_seed: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Set the LCP in place at each symbol boundary and at each symbol's first seed."""
        symbols = block["symbol"]
        positions = block["position"]
        last_symbol, last_position, last_was_seed = self.last_met
        self.last_met = (int(symbols[-1]), int(positions[-1]), bool(is_seed[-1]))
        is_new_symbol = run_start_mask(symbols)
        is_new_symbol[0] = int(symbols[0]) != last_symbol
        lcp[is_new_symbol] = 0
        seed_starts = np.flatnonzero(
            is_seed & ~is_new_symbol & ~np.append(last_was_seed, is_seed[:-1])
        )
        neighbours = np.where(
            seed_starts > 0, positions[seed_starts - 1], last_position
        )
        lcp[seed_starts] = self.text.common_prefix(
            neighbours, positions[seed_starts], np.ones_like(seed_starts)
        )

    def _induce_common(
        self,
        lcp: np.ndarray,
        in_block_idx: np.ndarray,
        source_idx: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of adjacent induced suffixes: 1 + the minimum LCP between their sources.

        The first results belong to the records at ``in_block_idx`` and are also written to ``lcp``.
        """
        max_lcp = self.text.cap
        run_starts = np.flatnonzero(run_start_mask(symbols))
        prev_times = self.induced_at[symbols[run_starts]]
        self.induced_at[symbols[run_starts]] = (
            self.time + source_idx[np.append(run_starts[1:], len(source_idx)) - 1]
        )
        start = np.append(0, source_idx[:-1] + 1)
        bound = np.full(len(source_idx), max_lcp - 1, np.int32)
        min_lcp = np.searchsorted(self.last_common_at_most, prev_times, "right")
        start[run_starts], bound[run_starts] = 0, np.where(
            prev_times, np.minimum(min_lcp, max_lcp - 1), -1
        )

        if len(in_block_idx):
            _propagate_lcp(
                lcp,
                in_block_idx,
                start[: len(in_block_idx)],
                source_idx[: len(in_block_idx)],
                bound[: len(in_block_idx)],
            )
        return np.minimum(bound, _range_minima(lcp, start, source_idx)) + 1


def _propagate_lcp(
    lcp: np.ndarray,
    in_block_idx: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    bound: np.ndarray,
) -> None:
    """Fill in the interdependent LCPs of records induced within a block by iterative relaxation."""
    induced_lcp = np.minimum(bound, _range_minima(lcp, first, last)) + 1
    first = np.searchsorted(in_block_idx, first)
    end = np.searchsorted(in_block_idx, last, "right")
    updated = np.arange(len(in_block_idx))
    while len(updated):
        start = np.searchsorted(updated, first)
        stop = np.searchsorted(updated, end)
        affected = np.flatnonzero(start < stop)
        limit = (
            _range_minima(induced_lcp[updated], start[affected], stop[affected] - 1) + 1
        )
        updated = affected[limit < induced_lcp[affected]]
        induced_lcp[affected] = np.minimum(induced_lcp[affected], limit)
    lcp[in_block_idx] = induced_lcp


def _order_by_ancestors(
    keys: np.ndarray, has_parent: np.ndarray, parent: np.ndarray
) -> np.ndarray:
    """Return a stable argsort by key, breaking ties by parent order where ``has_parent`` is set."""
    order = stable_argsort(keys)
    slots = np.arange(len(keys))
    rank = np.empty(len(keys), np.int64)
    is_group_start = run_start_mask(keys[order]) | ~has_parent[order]
    while True:
        rank[order[slots]] = np.maximum.accumulate(slots * is_group_start)
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        refined_keys = rank[tied] * len(keys) + rank[parent[tied]]
        refined_order = stable_argsort(refined_keys)
        order[slots], is_group_start = tied[refined_order], run_start_mask(
            refined_keys[refined_order]
        )
        parent[tied] = parent[parent[tied]]


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    sparse_table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    sparse_table[0] = values
    for k, (prev_row, row) in enumerate(pairwise(sparse_table)):
        np.minimum(prev_row[: -(1 << k)], prev_row[1 << k :], out=row[: -(1 << k)])
    base = level * len(values)
    return np.minimum(
        sparse_table.take(base + first),
        sparse_table.take(base + last + 1 - (1 << level)),
    )
