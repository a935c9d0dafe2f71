"""Cancellations and returns, identified by negative quantity rather than by invoice number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from retail_marts.functions.dates import day_of
from retail_marts.operators.conform import filter_dated_orders, cast_orders
from retail_marts.operators.joins import as_of_join, forward_fill, lookup_join
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def match_cancellations(orders: DataFrame) -> DataFrame:
    """Match each negative-quantity line to the latest sale at or before it, by customer and product.

    Ties within a minute are broken by largest quantity, then lowest invoice number. One sale may
    match multiple cancellations.

    To avoid joining to all earlier sales, each cancellation is as-of joined within its own day and
    falls back to the last sale of an earlier day. Even for a hot customer-product key, the sort is
    bounded by the number of minutes in a day or the number of calendar days.
    """
    join_keys = _CUSTOMER_PRODUCT_KEY
    day = day_of(col("invoice_date"))
    lines = orders.select(ORDER_COLUMNS)
    cancellations = checkpoint(
        cast_orders(lines).filter(col("quantity") < 0).withColumn("day", day)
    )

    candidate_lines = lookup_join(
        lines, cancellations.select(join_keys).distinct(), join_keys, "left_semi"
    )
    tie_breaker = struct(-col("quantity"), col("invoice_no").isNull(), "invoice_no")
    sale = struct(
        col("invoice_no").alias("sale_invoice_no"),
        col("quantity").alias("sale_quantity"),
        col("invoice_date").alias("sale_date"),
    )
    sales_by_minute = checkpoint(
        filter_dated_orders(candidate_lines)
        .filter(col("quantity") > 0)
        .groupBy(*join_keys, day.alias("day"), "invoice_date")
        .agg(min_by(sale, tie_breaker).alias("same_day"))
    )
    last_sale_by_day = sales_by_minute.groupBy(
        *join_keys, date_add("day", 1).alias("day")
    ).agg(max_by("same_day", "invoice_date").alias("earlier_day"))

    same_day_matches = as_of_join(
        cancellations, sales_by_minute, [*join_keys, "day"], "invoice_date"
    )
    fallback_matches = forward_fill(
        cancellations.select(*join_keys, "day").distinct(),
        last_sale_by_day,
        join_keys,
        "day",
    )
    return (
        lookup_join(same_day_matches, fallback_matches, [*join_keys, "day"])
        .withColumn("sale", coalesce("same_day", "earlier_day"))
        .select(*ORDER_COLUMNS, "sale.*")
    )


def return_rates(orders: DataFrame) -> DataFrame:
    """Compute units sold, units returned and return rate per stock code.

    Unknown stock codes are included. The rate is null if no units were sold.
    """
    quantity = col("quantity").cast("long")
    return_customer_id = when(quantity < 0, col("customer_id"))
    units_sold = F.sum(greatest(quantity, lit(0)))
    units_returned = F.sum(greatest(-quantity, lit(0)))
    return (
        cast_orders(orders)
        .filter(col("stock_code").isNotNull() & (quantity != 0))
        .groupBy("stock_code")
        .agg(
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
            try_divide(units_returned, units_sold).alias("return_rate"),
            count_distinct(return_customer_id).alias("returning_customers"),
        )
    )


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cancelled or returned line with the sale it most likely reverses."""
    return match_cancellations(RawTables(spark, data_dir).orders)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate of each product."""
    return return_rates(RawTables(spark, data_dir).orders)
