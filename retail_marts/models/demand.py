"""Forecast weekly unit sales per product.

Most products have sales too sparse to estimate their own seasonality, so the forecast is top-down:
total volume follows last year's seasonal pattern and is allocated by each product's recent share.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    least,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    when,
)

from retail_marts.functions.dates import day_of
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.operators.joins import lookup_join
from retail_marts.quality.outliers import compute_quantity_limits
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint

WEEKS_PER_YEAR = 52

# Number of trailing weeks averaged to estimate the current level of total sales.
LEVEL_WEEKS = 8

# Half-life of the exponential decay that weights past weeks in a product's share.
HALF_LIFE_WEEKS = 13


def weekly_sales(orders: DataFrame, start: date) -> DataFrame:
    """Aggregate ``units`` sold by product and ``week``, where week 0 begins at ``start``.

    ``plausible_units`` caps outlier quantities at limits computed from the sales before ``start``.
    """
    week = floor(datediff(day_of(col("invoice_date")), lit(start)) / 7).cast("int")
    sales = (
        filter_dated_orders(orders)
        .filter((col("quantity") > 0) & col("stock_code").isNotNull())
        .select("stock_code", "quantity", week.alias("week"))
    )
    return (
        lookup_join(
            sales,
            compute_quantity_limits(sales.filter(col("week") < 0)),
            ["stock_code"],
        )
        .groupBy("stock_code", "week")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(least("quantity", "limit")).alias("plausible_units"),
        )
    )


def forecast_demand(orders: DataFrame, start: date, horizon: int = 4) -> DataFrame:
    """Return weekly forecast and actual units per product for ``horizon`` weeks from ``start``.

    The forecast uses the full history before ``start`` and nothing later, so it covers only
    products already sold by then. A product's share is measured over the weeks since its first
    sale. Only the shop's weekly totals are collected to the driver.
    """
    week = col("week")
    weekly = checkpoint(weekly_sales(orders, start).filter(week < horizon))
    is_past = week < 0
    volumes = dict(
        weekly.filter(is_past).groupBy("week").sum("plausible_units").collect()
    )

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weeks_desc = sorted(volumes, reverse=True)
    cumulative_volumes = accumulate(
        volumes[offset] * decay**-offset for offset in weeks_desc
    )
    volume_since_week = map_from_arrays(
        lit(weeks_desc).cast("array<int>"),
        lit(list(cumulative_volumes)).cast("array<double>"),
    )
    weighted_units = when(
        is_past, col("plausible_units") * F.pow(decay, -week)
    ).otherwise(0)
    actuals = [
        F.sum(when(week == step, col("units")).otherwise(0)) for step in range(horizon)
    ]
    products = (
        weekly.groupBy("stock_code")
        .agg(
            F.min(week).alias("first_week"),
            F.sum(weighted_units).alias("own_volume"),
            array(actuals).alias("actuals"),
        )
        .filter(col("first_week") < 0)
    )

    share = try_divide("own_volume", volume_since_week[col("first_week")])
    total_forecast = lit(
        [_forecast_total_volume(volumes, step) for step in range(horizon)]
    )
    return products.select(
        "*", posexplode("actuals").alias("week", "actual_units")
    ).select(
        "stock_code",
        date_add(lit(start), 7 * week).alias("week_start"),
        (coalesce(share, lit(0.0)) * total_forecast[week]).alias("forecast_units"),
        "actual_units",
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 2)
) -> DataFrame:
    """Return each product's forecast and actual units for the four weeks from ``start``."""
    return forecast_demand(RawTables(spark, data_dir).orders, start)


def _forecast_total_volume(volumes: Mapping[int, float], week: int) -> float:
    """Return the current level, scaled by last year's seasonal index for the week if available."""
    recent_weeks = range(-LEVEL_WEEKS, 0)
    level = sum(volumes.get(offset, 0.0) for offset in recent_weeks) / LEVEL_WEEKS
    last_year_volumes = [
        volumes.get(offset - WEEKS_PER_YEAR, 0.0) for offset in recent_weeks
    ]
    same_week_volume = volumes.get(week - WEEKS_PER_YEAR)
    if not same_week_volume or not all(last_year_volumes):
        return level
    return level * same_week_volume / (sum(last_year_volumes) / LEVEL_WEEKS)
