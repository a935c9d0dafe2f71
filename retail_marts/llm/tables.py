"""Read the corpus tables at ``<folder>/<name>.parquet`` and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{folder}/conversations.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
