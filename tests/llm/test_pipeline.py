import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, main
from retail_marts.llm.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks
from tests.support import assert_rows_equal

PASSAGE = prose(9, 60)

# The password below is a dummy value for testing.
INPUT_TEXTS = [
    prose(0),
    "too short",
    prose(0),
    replace_random_words(prose(0), 1),
    f"{prose(1)} ({PASSAGE})",
    f"{prose(2)} [{PASSAGE}]",
    f"{prose(3)} password=made-up-1 {prose(4)}",
]
EXPECTED_TEXTS = {
    0: prose(0),
    4: f"{prose(1)} ()",
    5: f"{prose(2)} []",
    6: f"{prose(3)} [REDACTED] {prose(4)}",
}


def test_stages_filter_and_clean_documents_preserving_schema(spark):
    docs = with_conflicting_columns(
        documents(spark, INPUT_TEXTS).withColumn("n_chars", length("text"))
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    assert ids_by_stage == [[0, 2, 3, 4, 5, 6], *[list(EXPECTED_TEXTS)] * 3]
    extra_values = ["extra"] * (len(input_dtypes) - 3)
    assert_rows_equal(
        docs,
        [
            (doc_id, text, len(text), *extra_values)
            for doc_id, text in EXPECTED_TEXTS.items()
        ],
    )


def test_pipeline_packs_cleaned_documents(spark, tmp_path, monkeypatch):
    documents(spark, INPUT_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/plan"]
    )
    main()

    result = spark.read.parquet(f"{tmp_path}/plan").select(
        "doc_id", "piece", "start", "length"
    )
    assert_rows_equal(
        result, [piece[:4] for piece in reference_chunks(EXPECTED_TEXTS.items())]
    )


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(dict(STAGES).values(), [2, 9, 8, 10, 10]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, stage, rows):
    ids = [None, None, *range(6), 9, 9]
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1), prose(1)], ids)
    docs = docs.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")
    assert len(stage(spark, docs, "").collect()) == rows
    assert stage(spark, docs.limit(0), "").collect() == []
