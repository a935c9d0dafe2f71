import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_marts.llm.repeats import ShardingConfig, remove_repeats, repeated_passages
from retail_marts.llm.spill import SpillStore, task_folder
from retail_marts.llm.suffix_sort import sorted_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_remove_repeats(texts, window=200) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def collect_spans_and_bytes(df) -> list[tuple[list, bytes]]:
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in collect_sorted_by_id(df)
    ]


repetitive_bytes = st.lists(
    st.tuples(st.binary(max_size=6), st.integers(1, 12)), max_size=12
).map(lambda parts: b"".join(part * count for part, count in parts))


@settings(deadline=None, max_examples=150)
@given(
    repetitive_bytes,
    st.integers(1, 2),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([2, 9, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, copies, max_lcp, block_size):
    data *= copies
    with task_folder() as spill_dir:
        blocks = sorted_suffixes(
            np.frombuffer(data, np.uint8), max_lcp, SpillStore(spill_dir, block_size)
        )
        actual = [
            entry
            for block in blocks
            for entry in block[["position", "common"]].tolist()
        ]
    suffixes = sorted((data[i:] for i in range(len(data))), reverse=True)
    assert actual == [
        (
            len(data) - len(suffix),
            min(len(os.path.commonprefix([suffix, previous])), max_lcp),
        )
        for suffix, previous in zip(suffixes, [b"", *suffixes])
    ]


def test_suffix_sort_peak_memory_is_below_suffix_array_size():
    data = np.frombuffer(prose(0, 100_000).encode(), np.uint8)
    with task_folder() as spill_dir:
        tracemalloc.start()
        count = sum(map(len, sorted_suffixes(data, 200, SpillStore(spill_dir, 4096))))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert not any(os.path.getsize(entry) for entry in os.scandir(spill_dir))
    assert count == len(data)
    assert peak_bytes < 4 * len(data)


def test_edge_case_texts_match_brute_force(spark):
    passage = prose(1, 60)
    long_text = prose(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["x" * 199, "y" * 200, "z" * 201, "ab" * 40_000, "\x00" * 500],
        *[prose(3), prose(3), replace_random_words(prose(3), 1), prose(4)],
        *[f"{prose(5)} {passage} {prose(6)}", passage + prose(7), prose(8, 50) * 2],
        *[prose(9)[:150], prose(9)[150:300], prose(9)],
        *[long_text, long_text[32_000:33_000]],
    ]
    result = remove_repeats(with_conflicting_columns(documents(spark, texts)))
    assert collect_spans_and_bytes(result) == brute_force_remove_repeats(texts)
    assert result.select("key", "row_key", "repeats").distinct().collect() == [
        ("extra",) * 3
    ]


def test_splitting_skewed_anchor_does_not_change_result(spark):
    shared_line = prose(0, 6)
    texts = [
        f"{prose(seed % 40, 4)} {shared_line} {prose(seed % 23, 4)}"
        for seed in range(150)
    ]
    tiny_sharding = ShardingConfig(shard_bytes=4000, block=256, crowd=2)
    assert collect_spans_and_bytes(
        remove_repeats(documents(spark, texts), 30, tiny_sharding)
    ) == brute_force_remove_repeats(texts, 30)


def test_near_duplicates_retain_only_edits_across_skew_splits(spark):
    texts = [replace_random_words(prose(1, 150), seed) for seed in range(300)] + [
        prose(1, 150)
    ] * 50
    result = remove_repeats(documents(spark, texts), sharding=ShardingConfig(crowd=8))
    assert collect_spans_and_bytes(result) == brute_force_remove_repeats(texts)


def test_kept_text_drops_partial_utf8_characters(spark):
    # In UTF-8, é and è share their first byte, and ä and Ĥ share their last.
    result = collect_sorted_by_id(
        remove_repeats(documents(spark, ["aä-shared-éb", "cĤ-shared-èd", None]), 8)
    )
    assert [bytes(row.kept_bytes) for row in result] == [
        b"a\xc3\xa9b",
        b"c\xc4\xa8d",
        b"",
    ]
    assert [row.kept_text for row in result] == ["ab", "cd", None]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    docs = documents(spark, [prose(1), prose(1), prose(2), prose(3)], [7, 7, 7, None])
    result = remove_repeats(docs).select("doc_id", "kept_text")
    assert_rows_equal(result, [(7, ""), (7, ""), (7, prose(2)), (None, prose(3))])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_shop):
    texts, expected = read_texts(small_shop), []
    for doc_id, (spans, kept_bytes) in zip(
        texts, brute_force_remove_repeats(texts.values())
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_removed + len(kept_bytes), n_removed, len(spans), digest)
        )
    assert_rows_equal(repeated_passages(spark, small_shop), expected)


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), 0)
