"""Detect anomalies in daily revenue by country.

Expected revenue is a seasonal level times a weekday factor. All steps operate on one row per
country and day, so the data size doesn't grow with order volume.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    signum,
    sqrt,
    try_divide,
    weekday,
    when,
)

from retail_marts.functions.dates import day_of
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.reports.trends import daily_revenue
from retail_marts.sources.storage import checkpoint

# A day's seasonal level is estimated from this many days on either side.
SEASON_DAYS = 14

# Days with sales needed before a country uses only its own weekly seasonality. With fewer, its
# weekday factors are shrunk towards the global ones.
SEASONALITY_PRIOR_DAYS = 200

# Daily revenue is clipped at this quantile when estimating the baseline.
REVENUE_CLIP_QUANTILE = 0.98

# The noise scale is estimated from this quantile of a country's absolute residuals on days with
# revenue. All days above it could be anomalies without masking one another.
NOISE_QUANTILE = 0.8


def fill_calendar(
    daily: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Zero-fill gaps in ``daily_revenue`` from each country's first sale through ``end_date``.

    A day without sales may itself be an anomaly. Dates outside the range are dropped as typos.
    """
    in_range = daily.filter(col("order_date").between(lit(start_date), lit(end_date)))
    dates = sequence(F.min("order_date"), lit(end_date).cast("date"))
    calendar = in_range.groupBy("country").agg(explode(dates).alias("order_date"))
    return (
        in_range.unionByName(calendar.withColumn("revenue", lit(0.0)))
        .groupBy("country", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def with_expected_revenue(daily: DataFrame) -> DataFrame:
    """Add ``expected_revenue`` to gap-filled daily revenue.

    Each day is excluded from its own level, and each country's highest values are clipped, so that
    an anomaly neither masks itself nor inflates the baseline of nearby days.
    """
    country_window = Window.partitionBy("country")
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    revenue_cap = percentile(positive_revenue, REVENUE_CLIP_QUANTILE).over(
        country_window
    )
    clipped = daily.withColumns(
        {
            "usual": greatest(least("revenue", revenue_cap), lit(0.0)),
            "weekday": weekday("order_date"),
            "trust": least(
                count(positive_revenue).over(country_window) / SEASONALITY_PRIOR_DAYS,
                lit(1.0),
            ),
        }
    )

    global_mean = clipped.select(avg("usual")).scalar()
    global_weekday_means = clipped.groupBy("weekday").agg(
        avg("usual").alias("shop_weekday")
    )
    country_weekday_mean = avg("usual").over(Window.partitionBy("country", "weekday"))
    country_factor = try_divide(country_weekday_mean, avg("usual").over(country_window))
    global_factor = try_divide("shop_weekday", global_mean)
    weekday_factor = col("trust") * country_factor + (1 - col("trust")) * global_factor

    season_window = country_window.orderBy("order_date").rowsBetween(
        -SEASON_DAYS, SEASON_DAYS
    )

    def sum_excluding_current(column: str) -> Column:
        return F.sum(column).over(season_window) - col(column)

    level = try_divide(sum_excluding_current("usual"), sum_excluding_current("factor"))
    expected = greatest(level * col("factor"), lit(0.0))
    return (
        clipped.join(global_weekday_means, "weekday")
        .withColumn("factor", weekday_factor)
        .select(*daily.columns, F.round(expected, 2).alias("expected_revenue"))
    )


def find_anomalies(daily: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the days in gap-filled revenue whose absolute z-score exceeds ``threshold``.

    A square-root transform stabilizes the variance of independent orders across country sizes and
    seasons. The standard deviation behind ``score`` is estimated from a quantile of the absolute
    residuals. It is floored at the global weighted average to handle countries with little data.
    """
    signed_sqrt = signum("revenue") * sqrt(F.abs("revenue"))
    abs_residual = when(col("revenue") != 0, F.abs("surprise"))
    residual_quantile = percentile(abs_residual, NOISE_QUANTILE).over(
        Window.partitionBy("country")
    )
    robust_std = residual_quantile / NormalDist().inv_cdf((1 + NOISE_QUANTILE) / 2)
    residuals = checkpoint(
        with_expected_revenue(daily)
        .withColumn("surprise", signed_sqrt - sqrt("expected_revenue"))
        .withColumn("spread", robust_std)
    )
    weight = col("expected_revenue")
    global_std = residuals.select(
        try_divide(F.sum(weight * col("spread")), F.sum(weight))
    ).scalar()
    z_score = col("surprise") / greatest("spread", global_std, lit(1.0))
    return (
        residuals.select(
            *daily.columns, "expected_revenue", F.round(z_score, 2).alias("score")
        )
        .filter(F.abs("score") > threshold)
        .withColumn("direction", when(col("score") > 0, "above").otherwise("below"))
    )


def revenue_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue anomalies by country, considering only days the feed has fully delivered."""
    orders, products, customers = load_star_schema(spark, data_dir)
    arrival_date = day_of(col("file_hour"))
    start_date, end_date = orders.agg(
        F.min(arrival_date), date_sub(F.max(arrival_date), 1)
    ).first()
    daily = checkpoint(daily_revenue(orders, products, customers))
    return find_anomalies(fill_calendar(daily, start_date, end_date))
