import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retail_marts.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    packed_sequences,
)
from retail_marts.llm.tables import resolve_tokenizer_path
from retail_marts.llm.token_pieces import (
    TOKEN_ID_DTYPE,
    ChunkTokenizer,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_chunks(texts, max_tokens: int = 2048) -> list[tuple]:
    tokenizer, pieces = reference_tokenizer(), []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        ends = list(range(len(ids), 0, -max_tokens))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def validate_sequences(packed_rows, capacity: SequenceCapacity) -> list[list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        lengths = [row.length for row in rows]
        assert [row.offset for row in rows] == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity.tokens and len(rows) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    tokenizer = reference_tokenizer(name)
    fragments = [
        *" \n\t\r\u00a0\u2003\x1c\x7f\x85'.1é漢",
        "  ",
        "s",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    ids, offsets = ChunkTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_best_fit_uses_weights_to_choose_among_feasible_sequences():
    lengths = np.array([7, 4, 1, 1, 1])
    token_weighted = SequenceCapacity(10, 4, 100, (1, 0, 0))
    assert pack_best_fit(lengths, token_weighted)[0].tolist() == [0, 1, 0, 0, 0]
    assert pack_best_fit(lengths, SequenceCapacity(10, 2, 100))[0].tolist() == [
        0,
        1,
        0,
        1,
        2,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(10, 4, 50))[0].tolist() == [
        0,
        1,
        0,
        1,
        1,
    ]
    doc_weighted = SequenceCapacity(10, 4, 100, (0, 1, 0))
    assert [
        pack_best_fit(np.array([2, 2, 7, 1]), capacity)[0][-1]
        for capacity in (token_weighted, doc_weighted)
    ] == [1, 0]
    with pytest.raises(ValueError, match="doesn't fit"):
        pack_best_fit(lengths, SequenceCapacity(10, 4, 48))


def test_packing_respects_capacity_limits_across_groups(spark):
    rng = random.Random(0)
    capacity = SequenceCapacity(100, 5, 3000, (1, 1, 1))
    rows = [(i // 2, 0, rng.randint(1, 50), "extra") for i in range(600)]
    pieces = make_df(spark, "doc_id long, piece int, length long, group", rows)
    packed = pack_pieces(pieces, capacity, group_pieces=150).collect()
    validate_sequences(packed, capacity)
    assert_rows_equal([row[:4] for row in packed], rows)
    assert_rows_equal(
        pack_pieces(pieces.repartition(5), capacity, group_pieces=150),
        map(tuple, packed),
    )


def test_edge_case_documents_are_split_packed_and_assembled(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        prose(1),
        prose(1),
        prose(2, 20_000),
    ]
    ids = [None, *range(len(texts) - 4), 50, 50, 51]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    capacity = SequenceCapacity(64)
    packed = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path("byte_bpe_50k.json"), 64),
        capacity,
    )

    assert_rows_equal(
        packed.drop("sequence_id", "offset"), reference_chunks(zip(ids, texts), 64)
    )
    expected = [
        (
            rows[0].sequence_id,
            b"".join(row.ids for row in rows),
            [row.offset for row in rows],
        )
        for rows in validate_sequences(packed.collect(), capacity)
    ]
    assert_rows_equal(assemble_sequences(packed), expected)


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert pack_pieces(pieces).collect() == []


def test_query_sequence_count_is_near_optimal(spark, medium_shop):
    result = packed_sequences(spark, medium_shop).collect()
    pieces = reference_chunks(read_texts(medium_shop).items())
    assert_rows_equal(
        [row[:5] for row in result],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lower_bound = sum(row.length for row in result) / 2048
    assert (
        len(validate_sequences(result, SequenceCapacity())) <= 1.005 * lower_bound + 1
    )


@pytest.mark.parametrize("doc_id", ["NULL", "7"])
def test_pieces_with_same_id_are_distributed_across_groups(spark, doc_id):
    # One long and one short piece fill a sequence exactly, so each group needs an even mix of both.
    pieces = spark.range(4000, numPartitions=4).selectExpr(
        f"bigint({doc_id}) AS doc_id",
        "0 AS piece",
        "bigint(if(id % 2 = 0, 1248, 800)) AS length",
    )
    packed = pack_pieces(pieces, group_pieces=500)
    token_counts = [
        total for _, total in packed.groupBy("sequence_id").sum("length").collect()
    ]
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert (
        sum(token_counts) == 2000 * 2048
        and max(token_counts) == 2048
        and len(token_counts) < 2100
    )
