"""Audit the changes that each daily upsert batch made to a dimension."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct, when

from retail_marts.operators.dimensions import PRODUCTS, Dimension
from retail_marts.operators.ranking import compute_running_totals
from retail_marts.operators.upsert import (
    INSERTED,
    KEPT,
    REFUSED,
    UPDATED,
    build_key_history,
)
from retail_marts.sources.raw_tables import RawTables

INVALID, UNCHANGED = "invalid", "unchanged"
OUTCOMES = [INVALID, INSERTED, REFUSED, UNCHANGED, UPDATED]


def audit_batches(
    initial_load: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return raw row counts by outcome and the resulting table size for each ``batch_date``.

    A row is unchanged if every stored row it replaces already has the same values after casting.
    """
    key = dimension.key
    value_columns = [column for column in dimension.columns if column != key]
    history = build_key_history(
        dimension.accepted(initial_load),
        dimension.accepted(updates),
        key,
        value_columns,
    )

    action = col("action")
    state = struct("lowest", "highest")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_state = last(when(action != REFUSED, state), ignorenulls=True).over(
        preceding_window
    )
    outcome = when(
        (action == UPDATED) & (state == previous_state), UNCHANGED
    ).otherwise(action)
    valid = history.select("batch_date", outcome.alias("outcome"), "row_count")
    invalid = dimension.rejected(updates).select("batch_date", lit(INVALID), lit(1))

    def count_rows(*outcomes: str) -> Column:
        return F.sum(
            when(col("outcome").isin(*outcomes), col("row_count")).otherwise(0)
        )

    batch_stats = (
        valid.union(invalid)
        .groupBy("batch_date")
        .agg(
            count_rows(*OUTCOMES).alias("received"),
            *[count_rows(outcome).alias(outcome) for outcome in OUTCOMES],
            count_rows(KEPT, INSERTED).alias("growth"),
        )
    )
    batch_stats, _ = compute_running_totals(
        batch_stats, ["batch_date"], {"rows_before": col("growth")}
    )
    table_rows = col("rows_before") + col("growth")
    daily_stats = batch_stats.filter(col("batch_date").isNotNull())
    return daily_stats.select(
        "batch_date", "received", *OUTCOMES, table_rows.alias("table_rows")
    )


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every daily product batch."""
    raw = RawTables(spark, data_dir)
    return audit_batches(raw.products, raw.product_updates, PRODUCTS)
