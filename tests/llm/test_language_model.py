import math
import re
import zlib
from collections import Counter

import pytest

from retail_marts.llm.language_model import (
    NgramModel,
    language_model_scores,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    prose,
    read_texts,
    with_conflicting_columns,
)


class ReferenceModel:
    """Dictionary-based reference n-gram model. None is the document boundary token."""

    def __init__(self, texts, order=3, quantised=True):
        self.order, self.quantised = order, quantised
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (
            None,
            *re.findall(WORD_PATTERN.encode(), (text or "").encode().lower()),
            None,
        )
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram) -> float:
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (self.followers[()] + 1))
        discounted_prob = self.rounded((count - 0.8) / total) if count else 0
        backoff = self.rounded(0.8 * self.followers[ngram[:-1]] / total) if total else 1
        return discounted_prob + backoff * self.probability(ngram[1:])

    def rounded(self, value: float) -> float:
        return 10 ** (round(math.log10(value) * 20) / 20) if self.quantised else value

    def scores(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(30)),
    *[prose(1), prose(99, 20_000)],
    *[f"common pair {word}" for word in prose(7, 3000).split()],
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:45],
    prose(500),
    "never seen",
    "COMMON PAIR unseen",
    "common pair",
]


@pytest.mark.parametrize(
    ("order", "shard_tokens", "fan_out"),
    [(3, 1 << 20, 1024), (3, 3000, 3), (4, 4000, 1024)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, monkeypatch, order, shard_tokens, fan_out
):
    monkeypatch.setattr("retail_marts.llm.cells.FAN_OUT", fan_out)
    training_df, scoring_df = (
        with_conflicting_columns(documents(spark, texts)).repartition(4)
        for texts in (TRAINING_TEXTS, SCORING_TEXTS)
    )
    trained_model = train_language_model(
        training_df, str(tmp_path), order, shard_tokens=shard_tokens
    )
    loaded_model = NgramModel.load(spark, str(tmp_path))
    result = collect_sorted_by_id(score_documents(scoring_df, loaded_model))

    reference = ReferenceModel(TRAINING_TEXTS, order)
    assert loaded_model == trained_model
    assert bool(loaded_model.spread_pairs[0]) == (shard_tokens < 10_000)
    assert [row[1:] for row in result] == [
        pytest.approx(reference.scores(text)) for text in SCORING_TEXTS
    ]


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    exact_model = ReferenceModel(TRAINING_TEXTS, quantised=False)
    words = [*(ngram[0] for ngram in exact_model.counts if len(ngram) == 1), b"unknown"]
    for context in [(None,), (b"common", b"pair"), (b"unknown", b"the")]:
        assert sum(
            exact_model.probability((*context, word)) for word in words
        ) == pytest.approx(1)
    assert ReferenceModel(TRAINING_TEXTS).scores(prose(500)) == pytest.approx(
        exact_model.scores(prose(500)), 0.005
    )


def test_handles_empty_input_and_null_or_duplicate_ids(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    result = collect_sorted_by_id(
        score_documents(documents(spark, ["a b", "a b", None], [3, 3, None]), model)
    )
    assert result == [(3, 3, 0, 0.0, 0.0), (3, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), model).collect() == []


def test_query_trains_on_90_percent_and_scores_all_documents(spark, small_shop):
    texts = read_texts(small_shop)
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )

    result = collect_sorted_by_id(language_model_scores(spark, small_shop))
    assert [row[:2] for row in result] == [
        (doc_id, doc_id in held_out) for doc_id in sorted(texts)
    ]
    for row in result:
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.scores(texts[row.doc_id]))
        assert row.train_tokens == reference.totals[()]
