"""Estimate the price elasticity of demand for each product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, log, try_divide

from retail_marts.functions.dates import day_of
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.operators.history import get_price_changes
from retail_marts.operators.joins import forward_fill
from retail_marts.sources.raw_tables import RawTables


def fit_elasticities(
    orders: DataFrame, prices: DataFrame, min_lines: int = 20
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price on the sale date) per product.

    ``prices`` is the output of ``get_price_changes``. A product needs at least ``min_lines`` order
    lines across two or more positive prices. Lines on the same day share a price, so daily means
    weighted by line count give the same fit.
    """
    daily_sales = (
        filter_dated_orders(orders)
        .filter(col("quantity") > 0)
        .groupBy("stock_code", day_of(col("invoice_date")).alias("day"))
        .agg(count("*").alias("lines"), avg(log("quantity")).alias("y"))
    )
    line_count = col("lines")
    window = Window.partitionBy("stock_code")

    def weighted_mean(value: Column) -> Column:
        return F.sum(line_count * value).over(window) / F.sum(line_count).over(window)

    x, y = log("unit_price"), col("y")
    dx, dy = x - col("mean_x"), y - col("mean_y")
    slope = try_divide(F.sum(line_count * dx * dy), F.sum(line_count * dx * dx))
    return (
        forward_fill(daily_sales, prices, ["stock_code"], "day")
        .filter(col("unit_price") > 0)
        .withColumns({"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)})
        .groupBy("stock_code")
        .agg(
            F.sum(line_count).alias("line_count"),
            count_distinct("unit_price").alias("price_count"),
            F.round(slope, 6).alias("elasticity"),
            F.round(F.max("mean_y") - slope * F.max("mean_x"), 6).alias("intercept"),
        )
        .filter((col("line_count") >= min_lines) & (col("price_count") >= 2))
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elasticity of every product with enough sales at different prices."""
    raw = RawTables(spark, data_dir)
    return fit_elasticities(
        raw.orders, get_price_changes(raw.products, raw.product_updates)
    )
