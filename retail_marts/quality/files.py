"""Detect malformed or duplicate order files that the load would misparse or double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    sha2,
    size,
    struct,
    transform,
    when,
)

from retail_marts.functions.csv_text import line_values, split_fields
from retail_marts.operators.joins import lookup_join
from retail_marts.schemas import ORDER_HEADERS
from retail_marts.sources.csv_archive import split_files
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint


def audit_files(files: DataFrame) -> DataFrame:
    """Check each file for a bad header, lines with the wrong field count, and duplicate content.

    Among identical files with at least one data line, the first to arrive is the original. Files
    are compared by SHA-256 digest to avoid shuffling their contents.
    """
    delimiter = lit(",")
    expected_headers = [header.lower() for header in ORDER_HEADERS.values()]
    actual_headers = transform(
        line_values(col("header"), delimiter), lambda name: lower(name)
    )
    short_widths = F.filter("widths", lambda width: width < len(expected_headers))
    long_widths = F.filter("widths", lambda width: width > len(expected_headers))
    file_stats = checkpoint(
        split_files(files)
        .withColumn(
            "widths",
            transform("body", lambda line: size(split_fields(line, delimiter))),
        )
        .select(
            "file_name",
            lit(expected_headers).eqNullSafe(actual_headers).alias("header_ok"),
            size("widths").cast("long").alias("data_lines"),
            size(short_widths).cast("long").alias("short_lines"),
            size(long_widths).cast("long").alias("long_lines"),
            struct("file_hour", "file_name").alias("arrival"),
            when(size("widths") > 0, sha2("csv_text", 256)).alias("digest"),
        )
    )
    originals = file_stats.groupBy("digest").agg(
        F.min("arrival")["file_name"].alias("original")
    )
    return (
        lookup_join(file_stats, originals, ["digest"])
        .withColumn("copy_of", nullif("original", "file_name"))
        .drop("arrival", "digest", "original")
    )


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived order file."""
    return audit_files(RawTables(spark, data_dir).order_files)
