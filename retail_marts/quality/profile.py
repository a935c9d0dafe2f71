"""Profile the raw columns before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, length, lit, when

from retail_marts.functions.parsing import PARSERS
from retail_marts.operators.joins import union_with_label
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources.raw_tables import RawTables


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column of an all-string DataFrame, even if it is empty.

    All columns share one scan and one shuffle, and each distinct value is examined only once.
    """
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )

    value = col("value")
    name = col("column_name")
    parse_failures = [
        when(name == column, parse(value).isNull()) for column, parse in PARSERS.items()
    ]

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            count_where(value.isNotNull() & coalesce(*parse_failures)).alias(
                "unreadable_count"
            ),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Return values of the given string columns whose share of all rows exceeds ``support``.

    A frequent-items sketch narrows each column to at most ``1 / support`` candidates with no false
    negatives. Only the candidates are counted, so the long tail of keys is never shuffled.
    """
    candidates = df.freqItems(list(columns), support).first()
    candidate_df = df.select(
        [
            when(col(c).isin(values), col(c)).alias(c)
            for c, values in zip(columns, candidates)
        ]
    )
    return (
        candidate_df.unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_lines"))
        .filter(col("estimated_lines") > df.select(count("*") * support).scalar())
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct, padded and unparseable values in every raw string column."""
    raw = RawTables(spark, data_dir)
    tables = {
        "orders_raw": raw.orders.select(ORDER_COLUMNS),
        "products_raw": raw.products,
        "customers_raw": raw.customers,
    }
    return union_with_label(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and customers that each account for over 0.5% of order lines."""
    return find_hot_keys(
        RawTables(spark, data_dir).orders, ["stock_code", "customer_id"]
    )
