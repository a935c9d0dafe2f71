import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retail_marts.llm.quality_classifier import (
    NEUTRAL_SCORE,
    fit_neighbours,
    quality_scores,
    score_quality,
    compute_term_weights,
)
from retail_marts.llm.quality_rules import Rule, apply_quality_rules, quality_verdicts
from retail_marts.llm.tables import read_documents, read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, physical_plan

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_corrupted_prose(seed: int, word_format: str, separator: str = " ") -> str:
    """Generate deliberately low-quality text by applying `word_format` to each word."""
    return separator.join(word_format.format(word) for word in prose(seed).split())


def test_counts_match_reference_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n \n \nx ",
        prose(1, 50_000),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts * 2, [None] * 26))
    )
    assert_rows_equal(result.select(BASE_COUNTS), map(plain_counts, texts * 2))


def test_each_rule_rejects_violating_text(spark):
    invalid_texts = {
        "n_words": prose(1, 49),
        "repeated_word_share": " ".join([prose(2, 60).replace("\n", " ")] * 2),
        "mean_word_length": make_corrupted_prose(3, "{0}{0}{0}{0}"),
        "symbols_per_word": make_corrupted_prose(4, "{} |"),
        "stop_word_share": make_corrupted_prose(5, "{}x"),
        "duplicate_line_share": make_corrupted_prose(6, "{}\nmenu", "\n"),
        "bullet_line_share": make_corrupted_prose(7, "• {}", "\n"),
        "ellipsis_line_share": make_corrupted_prose(8, "{} so... ", "\n"),
    }
    *invalid_rows, valid_row = collect_sorted_by_id(
        apply_quality_rules(documents(spark, [*invalid_texts.values(), prose(1, 50)]))
    )
    assert all(
        name in row.failed_rules and not row.kept
        for name, row in zip(invalid_texts, invalid_rows)
    )
    assert valid_row.kept and valid_row.failed_rules == []


def test_bounds_are_inclusive_and_unknown_metrics_are_rejected(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"])
    result = collect_sorted_by_id(apply_quality_rules(docs, [Rule("n_words", 2, 3)]))
    assert [row.kept for row in result] == [False, True, True, False]
    assert apply_quality_rules(documents(spark, []), []).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs, [Rule("beauty", 1)])


def test_rules_query_matches_labels_without_shuffles_or_udfs(spark, medium_shop):
    result = quality_verdicts(spark, medium_shop)
    texts = read_texts(medium_shop)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))
    labels = dict(read_labels(spark, medium_shop).select("doc_id", "quality").collect())
    for row in result.collect():
        assert row[1:6] == plain_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and bool(labels.get(row.doc_id, row.kept))
        )


def test_knn_scores_match_brute_force(spark):
    texts = [
        make_corrupted_prose(seed, "{}!!" if seed % 3 == 0 else "{}")
        for seed in range(60)
    ]
    labels = make_df(
        spark, "doc_id long, label int", [(i, int(i % 5 > 0)) for i in range(40)]
    )
    model = fit_neighbours(
        documents(spark, texts), labels, max_examples=30, dimensions=8
    )
    assert model.examples.shape == (30, 8)

    for row, text in zip(
        collect_sorted_by_id(score_quality(documents(spark, texts), model, 5)), texts
    ):
        vector = compute_term_weights(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-5:]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert row.score == pytest.approx(expected_score)


def test_classifier_handles_edge_case_rows_ties_and_missing_labels(spark):
    texts = [prose(1), prose(1), prose(1), None, "", prose(2, 50_000)]
    ids = [1, 1, 2, 3, 4, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 1), (4, None), (None, 0), (9, 0)]
    labels = make_df(spark, "doc_id long, label int", label_rows)

    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(docs, fit_neighbours(docs, labels), 1)
        )
    ]
    assert scores == [0.75, 0.75, 0.75, NEUTRAL_SCORE, NEUTRAL_SCORE, 0.75]
    empty_model = fit_neighbours(docs, labels.limit(0))
    assert {row.score for row in score_quality(docs, empty_model).collect()} == {
        NEUTRAL_SCORE
    }
    assert score_quality(documents(spark, []), empty_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium_shop, tmp_path):
    scores = quality_scores(spark, medium_shop)
    labels = read_labels(spark, medium_shop)
    labelled = scores.join(labels, "doc_id")
    held_out = labelled.filter("held_out").collect()
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality for row in held_out if row.quality == quality
        ]
        assert np.mean(is_correct) > 0.9

    flipped_labels = labelled.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, medium_shop).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)), map(tuple, scores.collect())
    )
