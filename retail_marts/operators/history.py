"""Reconstruct from the update batches the attribute history that the upsert overwrites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, when

from retail_marts.functions.dates import day_of
from retail_marts.functions.money import to_cents
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS, Dimension
from retail_marts.operators.joins import forward_fill
from retail_marts.operators.upsert import REFUSED, build_key_history


def get_price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's ``unit_price`` changes by ``day``, from raw rows and raw batches.

    The day is null for the initial export. A stock code with several rows uses their highest price.
    """
    return _get_attribute_changes(
        PRODUCTS, products, updates, "unit_price", col("highest")
    )


def get_country_changes(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's ``country`` changes by ``day``, taking the minimum on conflicts."""
    return _get_attribute_changes(
        CUSTOMERS, customers, updates, "country", col("lowest")
    )


def build_validity_periods(changes: DataFrame, key: str) -> DataFrame:
    """Convert changes into contiguous, non-overlapping validity periods (SCD Type 2).

    ``valid_to`` is exclusive and is null for the current period. ``valid_from`` is null for a
    period that dates from the initial export.
    """
    next_change_day = lead("day").over(Window.partitionBy(key).orderBy("day"))
    value_columns = changes.drop(key, "day").columns
    bounds = [col("day").alias("valid_from"), next_change_day.alias("valid_to")]
    return changes.select(key, *bounds, *value_columns)


def aggregate_daily_product_sales(
    order_lines: DataFrame,
    price_changes: DataFrame,
    time_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate typed order lines per product, ``day`` and ``group_by``.

    Returns ``line_count``, ``units`` and ``unit_cents``, the price from ``get_price_changes`` in
    effect on the day of ``time_column``. The ``group_by`` columns must have low cardinality,
    since each product's daily totals are sorted in one task.
    """
    daily_totals = order_lines.groupBy(
        "stock_code", day_of(col(time_column)).alias("day"), *group_by
    ).agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
    prices_in_cents = price_changes.select(
        "stock_code", "day", to_cents(col("unit_price")).alias("unit_cents")
    )
    return forward_fill(daily_totals, prices_in_cents, ["stock_code"], "day")


def aggregate_daily_sales(
    order_lines: DataFrame,
    price_changes: DataFrame,
    time_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Roll up daily product sales to ``line_count``, ``unpriced_lines`` and ``cents`` per day."""
    unpriced_lines = when(col("unit_cents").isNull(), col("line_count")).otherwise(0)
    return (
        aggregate_daily_product_sales(order_lines, price_changes, time_column, group_by)
        .groupBy("day", *group_by)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(unpriced_lines).alias("unpriced_lines"),
            F.sum(col("units") * col("unit_cents")).alias("cents"),
        )
    )


def _get_attribute_changes(
    dimension: Dimension,
    initial_export: DataFrame,
    updates: DataFrame,
    column: str,
    record: Column,
) -> DataFrame:
    key = dimension.key
    history = build_key_history(
        dimension.accepted(initial_export).select(key, column),
        dimension.accepted(updates).select(key, column, "batch_date"),
        key,
        [column],
    )
    previous_record = lag(record).over(Window.partitionBy(key).orderBy("batch_date"))
    return (
        history.filter(col("action") != REFUSED)
        .withColumn("differs", ~record.eqNullSafe(previous_record))
        .filter("differs")
        .select(key, col("batch_date").alias("day"), record[column].alias(column))
    )
