"""Decompose month-over-month revenue changes into price, volume and assortment effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, trunc, when

from retail_marts.functions.money import to_money, round_cents
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.operators.history import (
    aggregate_daily_product_sales,
    get_price_changes,
)
from retail_marts.sources.raw_tables import RawTables


def build_monthly_revenue_bridge(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """For each month with sales, split the revenue change into four effects that sum to it exactly.

    Revenue is gross, at each day's effective price from ``get_price_changes``; returns and unpriced
    lines are excluded. ``new_products`` and ``lost_products`` cover products sold only in the
    current or only in the previous month. For the others, ``price_effect`` is the current month's
    units times the change in mean price, and ``volume_effect`` is the remainder.
    """
    sales = filter_dated_orders(orders).filter(col("quantity") > 0)
    is_current = col("months_ahead") == 0
    cents = col("units") * col("unit_cents")
    month_over_month = (
        aggregate_daily_product_sales(sales, prices, "invoice_date")
        .filter(col("unit_cents").isNotNull())
        .withColumn("months_ahead", explode(lit([0, 1])))
        .groupBy(
            "stock_code",
            add_months(trunc("day", "month"), "months_ahead").alias("month"),
        )
        .agg(
            F.sum(when(is_current, col("units"))).alias("units"),
            F.sum(when(is_current, cents)).alias("cents"),
            F.sum(when(~is_current, col("units"))).alias("units_before"),
            F.sum(when(~is_current, cents)).alias("cents_before"),
        )
    )

    def sum_cents(amount: Column) -> Column:
        return round_cents(F.sum(amount))

    current = col("cents")
    previous = col("cents_before")
    price_effect = sum_cents(current - col("units") * previous / col("units_before"))
    new_effect = sum_cents(when(previous.isNull(), current))
    lost_effect = sum_cents(when(current.isNull(), -previous))
    return (
        month_over_month.groupBy("month")
        .agg(
            count(current).alias("products_sold"),
            to_money(sum_cents(previous)).alias("previous_revenue"),
            to_money(price_effect).alias("price_effect"),
            to_money(
                sum_cents(current)
                - sum_cents(previous)
                - price_effect
                - new_effect
                - lost_effect
            ).alias("volume_effect"),
            to_money(new_effect).alias("new_products"),
            to_money(lost_effect).alias("lost_products"),
            to_money(sum_cents(current)).alias("revenue"),
        )
        .filter(col("products_sold") > 0)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly gross revenue changes split into price, volume, new and lost products."""
    raw = RawTables(spark, data_dir)
    return build_monthly_revenue_bridge(
        raw.orders, get_price_changes(raw.products, raw.product_updates)
    )
