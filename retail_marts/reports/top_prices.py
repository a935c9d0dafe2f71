"""Highest-priced order lines and products per calendar month.

A bestseller can have millions of equivalent lines in a month, so lines are pre-aggregated to counts
per month and product, and only those counts are joined and sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    struct,
)

from retail_marts.functions.dates import year_and_month
from retail_marts.operators.conform import (
    filter_dated_orders,
    cast_orders,
    type_products,
)
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.ranking import (
    repeat_rows,
    compute_running_totals,
    top_n_per_group,
)
from retail_marts.operators.valuation import build_price_lookup
from retail_marts.sources.raw_tables import RawTables

_LINE_COLUMNS = ["year", "month", "stock_code", "unit_price"]

# Number of top-priced listings used to prefilter lines. Lowering it affects speed, not correctness.
_SHORTLIST = 1_000


def keep_top_priced(lines: DataFrame, limit: int = 3) -> DataFrame:
    """Keep the top ``limit`` lines by price per month. Can also merge partial rankings."""
    return top_n_per_group(
        lines.select(_LINE_COLUMNS), ["year", "month"], _price_desc_order(), limit
    )


def top_priced_lines(
    orders: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the order lines with the highest unit price in each month.

    Ranking is per line, so a product can appear more than once. Cancellations are included,
    unpriced lines rank last, and undated lines are grouped under a null month.
    """
    listings = type_products(products).select("stock_code", "unit_price")
    top_listings = top_n_per_group(
        listings, ["stock_code"], [desc("unit_price")], limit
    ).drop("rank")
    copies = array_repeat(lit(0), least("lines", lit(limit)).cast("int"))
    priced_counts = lookup_join(
        _count_lines_per_month(cast_orders(orders)), top_listings, ["stock_code"]
    )
    top_per_month = top_n_per_group(
        priced_counts, ["year", "month"], _price_desc_order(), limit
    )
    return keep_top_priced(top_per_month.withColumn("copy", explode(copies)), limit)


def filter_candidate_lines(
    orders: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return a typed superset of the lines ``top_priced_lines`` selects, without shuffling lines.

    If a month has at least ``limit`` lines for the top-priced products, its other lines are pruned.
    Other months keep all their lines. Only the product shortlist and the months are broadcast.
    """
    listings = type_products(products).dropna(subset=["stock_code", "unit_price"])
    shortlist = (
        listings.orderBy(_price_desc_order()).limit(_SHORTLIST).select("stock_code")
    )
    period = struct(
        *[c.alias(name) for name, c in year_and_month(col("invoice_date")).items()]
    )
    lines = cast_orders(orders).withColumn("_period", period)
    shortlisted_lines = lines.join(broadcast(shortlist), "stock_code", "left_semi")
    prunable_months = broadcast(
        shortlisted_lines.groupBy("_period").count().filter(col("count") >= limit)
    )
    unpruned_lines = lines.join(prunable_months, "_period", "left_anti")
    return (
        shortlisted_lines.join(prunable_months, "_period", "left_semi")
        .unionByName(unpruned_lines)
        .drop("_period")
    )


def top_priced_products(
    orders: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top distinct products ordered each month, ranked by highest listed price."""
    prices = build_price_lookup(products).select(
        "stock_code", col("top_price").alias("unit_price")
    )
    line_counts = _count_lines_per_month(filter_dated_orders(orders))
    return keep_top_priced(
        lookup_join(line_counts, prices.dropna(), ["stock_code"], "inner"), limit
    )


def rank_all_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank lines like ``top_priced_lines`` with no limit. Avoids sorting a month in one task."""
    listings = type_products(products).groupBy("stock_code", "unit_price").count()
    line_counts = lookup_join(
        _count_lines_per_month(cast_orders(orders)), listings, ["stock_code"]
    ).select(
        *_LINE_COLUMNS,
        struct("year", "month").alias("period"),
        (col("lines") * coalesce("count", lit(1))).alias("lines"),
    )
    line_counts, _ = compute_running_totals(
        line_counts, ["period", *_price_desc_order()], {"ahead": col("lines")}
    )
    month_offsets = line_counts.groupBy("period").agg(
        F.min("ahead").alias("in_earlier_months")
    )
    lines = repeat_rows(
        lookup_join(line_counts, month_offsets, ["period"]), col("lines"), "copy"
    )
    rank = col("ahead") - col("in_earlier_months") + col("copy")
    return lines.select(*_LINE_COLUMNS, rank.alias("rank"))


def monthly_top_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three highest-priced lines per month from the unvalidated tables."""
    raw = RawTables(spark, data_dir)
    return top_priced_lines(raw.orders, raw.products)


def monthly_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's price rank within its month from the unvalidated tables."""
    raw = RawTables(spark, data_dir)
    return rank_all_lines(raw.orders, raw.products)


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three highest-priced valid products ordered in each month."""
    raw = RawTables(spark, data_dir)
    return top_priced_products(raw.orders, PRODUCTS.accepted(raw.products))


def _price_desc_order() -> list[Column]:
    return [desc_nulls_last("unit_price"), asc_nulls_last("stock_code")]


def _count_lines_per_month(lines: DataFrame) -> DataFrame:
    return (
        lines.withColumns(year_and_month(col("invoice_date")))
        .groupBy("year", "month", "stock_code")
        .agg(count("*").alias("lines"))
    )
