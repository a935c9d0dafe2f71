"""Monitor the hourly order feed for gaps and for late, future-dated or undated lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from retail_marts.functions.dates import HOUR, MINUTE, seconds_between, year_and_month
from retail_marts.operators.conform import filter_dated_orders, cast_orders
from retail_marts.operators.ranking import compute_running_totals
from retail_marts.sources.raw_tables import RawTables

COMPLETENESS_DELAY_HOURS = (1, 6, 24, 48, 7 * 24, 30 * 24)


def check_feed(orders: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Count late, future-dated and undated lines per ``file_hour``, and missing hours before it."""
    delay_minutes = floor(
        seconds_between(col("invoice_date"), col("file_hour")) / MINUTE
    )
    delay = col("delay")
    hourly_stats = (
        cast_orders(orders)
        .withColumn("delay", delay_minutes)
        .groupBy("file_hour")
        .agg(
            count("*").alias("line_count"),
            count_if(delay > late_after_minutes).alias("late_lines"),
            count_if(delay < 0).alias("future_lines"),
            count_if(delay.isNull()).alias("undated_lines"),
            F.max(delay).alias("max_delay_minutes"),
        )
    )
    numbered, _ = compute_running_totals(
        hourly_stats, ["file_hour"], {"number": lit(1)}
    )
    lagged = numbered.select(
        (col("number") + 1).alias("number"), col("file_hour").alias("previous_hour")
    )
    gap_hours = floor(seconds_between(col("previous_hour"), col("file_hour")) / HOUR)
    missing_hours = when(gap_hours == 0, 0).otherwise(gap_hours - 1)
    return numbered.join(lagged, "number", "left").select(
        *hourly_stats.columns, missing_hours.alias("missing_hours_before")
    )


def measure_completeness(
    orders: DataFrame, delay_hours: Sequence[int] = COMPLETENESS_DELAY_HOURS
) -> DataFrame:
    """Return the fraction of lines per order month that arrived within each of ``delay_hours``.

    This shows how long a report should wait and how much data a stream's allowed lateness excludes.
    Lines dated after their arrival are ignored. Completeness is overstated for recent months until
    their late data arrives.
    """
    delay_seconds = seconds_between(col("invoice_date"), col("file_hour"))
    arrival_counts = [
        struct(
            lit(hours).alias("within_hours"),
            count_if(delay_seconds <= hours * HOUR).alias("arrived"),
        )
        for hours in delay_hours
    ]
    return (
        filter_dated_orders(orders)
        .filter(delay_seconds >= 0)
        .withColumns(year_and_month(col("invoice_date")))
        .groupBy("year", "month")
        .agg(array(arrival_counts).alias("curve"), count("*").alias("line_count"))
        .select("year", "month", inline("curve"), "line_count")
        .withColumn("arrived_share", col("arrived") / col("line_count"))
    )


def hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for each hourly batch of raw orders."""
    return check_feed(RawTables(spark, data_dir).orders)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each month's orders at the default delay thresholds."""
    return measure_completeness(RawTables(spark, data_dir).orders)
