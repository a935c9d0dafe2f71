"""Incrementally update revenue ledgers by month, by hour and by arrival date.

Each micro-batch is aggregated, and its totals are added to the stored ones in the same commit that
records the batch ID. The ledgers store unrounded cents, so batch boundaries don't affect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from retail_marts.config import Zones
from retail_marts.functions.dates import truncate_to_hour, year_and_month
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.operators.history import get_price_changes, aggregate_daily_sales
from retail_marts.operators.valuation import (
    aggregate_sales_by_country,
    sum_by_country,
    with_line_value,
)
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish
from retail_marts.sources.snapshots import SnapshotTable, month_partition
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.lateness import is_on_time
from retail_marts.streaming.ledgers import merge_by_sum, update_revenue_ledger
from retail_marts.streaming.runner import cached, for_each_batch


def update_monthly_revenue(
    lines: DataFrame, products: DataFrame, customers: DataFrame, zones: Zones
) -> DataFrame:
    """Add new lines to the revenue per month and country, and return the table.

    A late line updates the month of its invoice date. Months without new lines are not rewritten.
    """
    table_name = "monthly_revenue"
    sum_columns = ["line_count", "cents"]
    partitioning = month_partition(col("year"), col("month"))
    ledger = SnapshotTable(
        lines.sparkSession, zones.output_of(table_name), partitioning
    )
    max_file_hour = F.max("last_file_hour").alias("last_file_hour")
    merge_fn = merge_by_sum(["year", "month", "country"], sum_columns, max_file_hour)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        priced_lines = with_line_value(batch, products)
        totals = sum_by_country(
            priced_lines, customers, ["year", "month"], sum_columns, max_file_hour
        )
        update_revenue_ledger(ledger, totals, merge_fn, batch_id)

    projected = (
        cast_orders(lines)
        .withColumns(year_and_month(col("invoice_date")))
        .withColumnRenamed("file_hour", "last_file_hour")
        .select(
            "stock_code", "customer_id", "quantity", "year", "month", "last_file_hour"
        )
    )
    for_each_batch(projected, process_batch, zones.state_of(table_name))
    return ledger.read().select(
        "year", "month", "country", "line_count", "revenue", "last_file_hour"
    )


def update_hourly_sales(
    lines: DataFrame, products: DataFrame, customers: DataFrame, zones: Zones
) -> DataFrame:
    """Add new on-time lines to the sales per hour and country, and return the table.

    Late, future-dated and undated lines go to the error zone in raw form, one directory per batch.
    An hour is therefore final once the allowed delay has passed, and no watermark is needed.
    """
    table_name = "hourly_sales"
    partitioning = month_partition(**year_and_month(col("window_start")))
    ledger = SnapshotTable(
        lines.sparkSession, zones.output_of(table_name), partitioning
    )
    merge_fn = merge_by_sum(["window_start", "country"], ["line_count", "cents"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_lines = batch.filter(col("set_aside").isNotNull()).select(
                "set_aside.*"
            )
            publish(rejected_lines, f"{zones.errors_of(table_name)}/batch={batch_id}")
            on_time_lines = batch.filter(col("set_aside").isNull()).drop("set_aside")
            totals = aggregate_sales_by_country(
                on_time_lines, products, customers, ["window_start"]
            )
            update_revenue_ledger(ledger, totals, merge_fn, batch_id)

    ordered_at = col("invoice_date")
    classified_lines = cast_orders(
        lines.withColumn("as_sent", struct(*lines.columns))
    ).select(
        "stock_code",
        "customer_id",
        "quantity",
        truncate_to_hour(ordered_at).alias("window_start"),
        when(~is_on_time(ordered_at), col("as_sent")).alias("set_aside"),
    )
    for_each_batch(classified_lines, process_batch, zones.state_of(table_name))
    return ledger.read().select("window_start", "country", "line_count", "revenue")


def book_on_arrival(lines: DataFrame, prices: DataFrame, zones: Zones) -> DataFrame:
    """Book new lines at the price in effect on their arrival date, and return the daily totals.

    Prices come from the ``get_price_changes`` history rather than the current dimension, so a file
    gets the same prices regardless of when it is processed.
    """
    table_name = "revenue_on_arrival"
    ledger = SnapshotTable(lines.sparkSession, zones.output_of(table_name))
    merge_fn = merge_by_sum(["day"], ["line_count", "unpriced_lines", "cents"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        update_revenue_ledger(
            ledger,
            aggregate_daily_sales(batch, prices, "file_hour"),
            merge_fn,
            batch_id,
        )

    projected = cast_orders(lines).select("stock_code", "quantity", "file_hour")
    for_each_batch(projected, process_batch, zones.state_of(table_name))
    return ledger.read().drop("cents").withColumnRenamed("day", "arrival_date")


def incremental_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``update_monthly_revenue``, in three runs."""
    orders, products, customers = load_star_schema(spark, data_dir)
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(orders, count=3):
        table = update_monthly_revenue(lines, products, customers, zones)
    return table


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``update_hourly_sales``."""
    orders, products, customers = load_star_schema(spark, data_dir)
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(orders):
        table = update_hourly_sales(lines, products, customers, zones)
    return table


def stream_priced_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``book_on_arrival``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    prices = get_price_changes(raw.products, raw.product_updates)
    for lines in replay.replay_arrivals(raw.orders):
        table = book_on_arrival(lines, prices, zones)
    return table
