"""Validate order lines and count the rejected rows in each feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from retail_marts.config import Zones
from retail_marts.operators.joins import union_with_label
from retail_marts.operators.validation import (
    Rules,
    check_rules,
    customer_rules,
    order_rules,
    product_rules,
    filter_rejected_rows,
)
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import write_rejects
from retail_marts.sources.storage import scratch_zones


def count_rejects(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rejected rows for each combination of failed rules."""
    return (
        filter_rejected_rows(df, rules)
        .groupBy("failed_rules")
        .agg(count("*").alias("row_count"))
    )


def validate_orders(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Overwrite the orders' error folder with rejects and return all lines with validation results.

    ``rules`` defaults to ``order_rules()``.
    """
    zones = zones or scratch_zones(spark)
    rules = order_rules() if rules is None else rules
    orders = RawTables(spark, data_dir).orders
    write_rejects(filter_rejected_rows(orders, rules), zones.errors_of("orders"))
    return check_rules(orders, rules)


def reject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would reject from each raw table, grouped by failed rules."""
    raw = RawTables(spark, data_dir)
    counts = {
        "orders_raw": count_rejects(raw.orders, order_rules()),
        "products_raw": count_rejects(raw.products, product_rules()),
        "customers_raw": count_rejects(raw.customers, customer_rules()),
    }
    return union_with_label(counts, "table_name")
