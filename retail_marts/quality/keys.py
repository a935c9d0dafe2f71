"""Check the join keys between order lines and dimensions for orphans and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    load_star_schema,
)
from retail_marts.operators.joins import union_with_label
from retail_marts.operators.validation import check_rules
from retail_marts.sources.raw_tables import RawTables


def get_key_status(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per raw dimension key; ``published`` is true if any of its rows is valid."""
    validated = check_rules(raw_df, dimension.rules())
    return validated.groupBy(dimension.key).agg(bool_or("is_valid").alias("published"))


def find_orphans(
    orders: DataFrame, raw_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys referenced by orders but absent from the published dimension.

    ``cause`` shows where the fix belongs: a ``rejected`` key was exported but failed validation,
    while a ``missing`` key was never exported.
    """
    key = dimension.key
    referenced_keys = (
        cast_orders(orders)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("line_count"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
    )
    is_published = col("published")
    cause = when(is_published.isNull(), "missing").when(~is_published, "rejected")
    return (
        referenced_keys.join(get_key_status(raw_df, dimension), key, "left")
        .select(
            col(key).alias("key_value"),
            cause.alias("cause"),
            *referenced_keys.drop(key).columns
        )
        .filter(col("cause").isNotNull())
    )


def find_duplicates(
    orders: DataFrame, dimension_df: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Return duplicate dimension keys and the number of lines each adds through join fan-out.

    ``distinct_values`` counts the values of ``value_column``; more than one indicates a conflict.
    """
    duplicate_keys = (
        dimension_df.groupBy(key)
        .agg(
            count("*").alias("row_count"),
            count_distinct(value_column).alias("distinct_values"),
        )
        .filter(col("row_count") > 1)
    )
    referenced_keys = orders.groupBy(key).agg(count("*").alias("order_lines"))
    return (
        duplicate_keys.join(referenced_keys, key, "left")
        .fillna({"order_lines": 0})
        .withColumn("extra_lines", col("order_lines") * (col("row_count") - 1))
        .withColumnRenamed(key, "key_value")
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer keys on orders that have no valid dimension row."""
    raw = RawTables(spark, data_dir)
    orphans = {
        PRODUCTS.name: find_orphans(raw.orders, raw.products, PRODUCTS),
        CUSTOMERS.name: find_orphans(raw.orders, raw.customers, CUSTOMERS),
    }
    return union_with_label(orphans, "dimension")


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the published product and customer dimensions."""
    orders, products, customers = load_star_schema(spark, data_dir)
    duplicates = {
        PRODUCTS.name: find_duplicates(orders, products, PRODUCTS.key, "unit_price"),
        CUSTOMERS.name: find_duplicates(orders, customers, CUSTOMERS.key, "country"),
    }
    return union_with_label(duplicates, "dimension")
