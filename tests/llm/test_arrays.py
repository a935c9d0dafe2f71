import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_marts.llm.arrays import (
    distinct_rows,
    pack_columns,
    slice_batches,
    unpack_columns,
)
from retail_marts.llm.elias_fano import EliasFano, encode
from retail_marts.llm.words import split_words
from tests.llm.corpus import WORD_PATTERN

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_packed_columns_round_trip(values):
    columns = np.array(values, np.int64).reshape(-1, 2).T
    columns = [*columns, np.sort(columns[1])]
    assert np.array_equal(unpack_columns(pack_columns(*columns)), columns)


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**40, 2**41])] * 3), min_size=1))
def test_distinct_rows_are_sorted_and_ranked(values):
    first_indices, ranks = distinct_rows(np.array(values).T)
    distinct = sorted(set(values))
    assert [values[index] for index in first_indices] == distinct
    assert [distinct[index] for index in ranks] == values


@no_deadline
@given(st.lists(st.text("aAbÉé \t\n\x00\x1c", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(WORD_PATTERN.encode(), text.encode().lower()) for text in texts
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_slice_batches_keeps_rows_intact():
    batch = pa.record_batch({"data": [b"", b"x" * 25, b"abc", b"defg", b"hijk", b""]})
    slices = list(slice_batches([batch, batch[:0]], max_bytes=8))
    assert len(slices) > 1 and pa.Table.from_batches(slices) == pa.table(batch)


@no_deadline
@given(st.lists(st.integers(0, 200) | st.integers(0, 2**50), max_size=400).map(sorted))
def test_elias_fano_access_and_search_match_uncompressed_array(values):
    values = np.array(values, np.int64)
    sequence = EliasFano(encode(values))
    targets = np.concatenate([values, values + 1, [0, 7, 2**55]])
    indices, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_elias_fano_is_compact():
    values = np.arange(100_000) * 100
    assert encode(values).nbytes * 8 / len(values) < 10
