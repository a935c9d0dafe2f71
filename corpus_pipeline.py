"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER RESULT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from retail_marts.llm.jaccard import group_near_duplicates
from retail_marts.llm.packing import plan_sequences
from retail_marts.llm.quality_rules import apply_quality_rules
from retail_marts.llm.repeats import remove_repeats
from retail_marts.llm.runtime import materialize
from retail_marts.llm.secret_scan import find_secrets, redact
from retail_marts.llm.tables import read_documents
from retail_marts.sources.storage import discarding_scratch, working_folder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are rejected as too short."""
    return _restore_columns(
        apply_quality_rules(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group. Texts without words are always kept."""
    return _restore_columns(
        group_near_duplicates(_alias_passthrough_columns(docs)).filter("is_first"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and drop rows that become blank as a result.

    Rows without repeated passages are unchanged, even if their text is null or empty.
    """
    deduped_df = remove_repeats(_alias_passthrough_columns(docs))
    has_repeats = size("removed_spans") > 0
    filtered_df = deduped_df.filter(~has_repeats | col("kept_text").rlike(r"\S"))
    return _restore_columns(
        _update_text(filtered_df, has_repeats, col("kept_text")), docs
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Other rows are unchanged and none are dropped."""
    scanned_df = find_secrets(_alias_passthrough_columns(docs))
    redacted_text = redact(col("text"), col("secrets"))
    return _restore_columns(
        _update_text(scanned_df, size("secrets") > 0, redacted_text), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position. Null text yields only the EOS token."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with working_folder(spark) as work_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir)
        return materialize(packing_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("result", help="a new folder for the plan")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with discarding_scratch(spark):
        run(spark, args.corpus).write.parquet(args.result)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_internal_column_names(docs)).toDF(*docs.columns)


def _internal_column_names(docs: DataFrame) -> list[str]:
    operator_cols = ("doc_id", "text", "n_chars")
    return [
        name if name in operator_cols else f"aside_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _update_text(docs: DataFrame, is_changed: Column, new_text: Column) -> DataFrame:
    docs = docs.withColumn("text", new_text)
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(is_changed, length).otherwise(col("n_chars"))
    )


if __name__ == "__main__":
    main()
