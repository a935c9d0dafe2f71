import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from retail_marts.llm.jaccard import (
    BlockingConfig,
    SimilarityConfig,
    group_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from retail_marts.llm.sparse_product import find_similar_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TINY_BLOCKING = BlockingConfig(rows=7, entries=3000)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_links(shingle_sets: dict) -> list[tuple]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
    )
    pair_counts = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
    )
    return [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pair_counts
        if 4 * overlap >= 3 * union
    ]


def reference_components(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, *_ in brute_force_links(shingle_sets):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts() -> list:
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["ONE", "one two", "one\ntwo ", "É", "é"],
        *[
            make_numbered_words(0, 8, "tie"),
            make_numbered_words(0, 7, "tie"),
            make_numbered_words(0, 6, "tie"),
        ],
        *[
            make_numbered_words(start, start + 104, "chain")
            for start in range(140, -1, -14)
        ],
        *[replace_random_words(prose(1), seed, 1 + seed % 6) for seed in range(60)],
        *[f"{prose(2, 100)} {prose(seed, 10 + seed % 15)}" for seed in range(100, 130)],
        *[
            prose(3, 20_000),
            replace_random_words(prose(3, 20_000), 0, 300),
            prose(4),
            "again " * 300,
        ],
    ]


@pytest.mark.parametrize(
    ("blocking", "fan_out"), [(BlockingConfig(), 1024), (TINY_BLOCKING, 3)]
)
def test_components_match_brute_force(spark, texts, monkeypatch, blocking, fan_out):
    monkeypatch.setattr("retail_marts.llm.cells.FAN_OUT", fan_out)
    docs = with_conflicting_columns(documents(spark, texts))
    result = collect_sorted_by_id(group_near_duplicates(docs, blocking=blocking))
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in result]
    assert actual == reference_components(dict(enumerate(texts)))
    assert all(row.is_first == (row.doc_id == row.component_id) for row in result)


def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    shingle_sets = list(map(shingle_set, texts))
    members = [
        (i, len(shingles), shingle_sets.index(shingles) if shingles else i)
        for i, shingles in enumerate(shingle_sets)
    ]
    result = jaccard_join(documents(spark, texts), blocking=TINY_BLOCKING)
    assert_rows_equal(result.members, members)
    assert_rows_equal(
        result.pairs,
        brute_force_links(
            {canonical_id: shingle_sets[canonical_id] for *_, canonical_id in members}
        ),
    )


def test_distinguishes_large_duplicate_cluster_from_shared_passage(spark):
    near_duplicates = [replace_random_words(prose(1), seed) for seed in range(1500)]
    partial_overlaps = [f"{prose(2, 60)} {prose(seed, 60)}" for seed in range(10, 1510)]
    result = collect_sorted_by_id(
        group_near_duplicates(documents(spark, near_duplicates + partial_overlaps))
    )
    assert [row.component_id for row in result] == [0] * 1500 + list(range(1500, 3000))


def test_overlap_across_sparse_and_dense_columns_matches_matrix_product():
    rng = np.random.default_rng(0)
    matrix = rng.random((200, 900)) < np.repeat([0.5, 0.01], [20, 880])
    block = pa.table(
        {"columns": list(map(np.flatnonzero, matrix)), "size": matrix.sum(axis=1)}
    )
    i, j, overlap = find_similar_rows(
        block[:120], block[90:], SimilarityConfig(threshold=0.001).fraction
    )
    product = matrix[:120].astype(int) @ matrix[90:].T
    assert np.array_equal(overlap, product[i, j]) and len(i) == np.count_nonzero(
        product
    )


def test_marks_one_row_per_group_with_null_duplicate_and_negative_ids(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1),
        prose(2),
        prose(3),
        replace_random_words(prose(3), 0),
    ]
    groups = group_near_duplicates(documents(spark, texts, [None, 5, 5, 5, 9, -4]))
    assert_rows_equal(
        groups.select("doc_id", "component_id", "is_first"),
        [
            *[(None, 5, False), (5, 5, True), (5, 5, False)],
            *[(5, 5, True), (9, -4, False), (-4, -4, True)],
        ],
    )


def test_supports_full_int64_id_range(spark):
    ids = [2**63 - 1, -(2**63), 0]
    groups = group_near_duplicates(
        documents(spark, [prose(1), replace_random_words(prose(1), 0), "x"], ids)
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"), zip(ids, [ids[1], ids[1], 0])
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_shop):
    assert_rows_equal(
        near_duplicate_components(spark, small_shop),
        reference_components(read_texts(small_shop)),
    )
