"""Product price and customer country history, and the revenue impact of their changes.

Order lines have no price column, so the standard reports value all orders at current prices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, trunc, when, year

from retail_marts.config import Zones
from retail_marts.functions.dates import day_of
from retail_marts.functions.money import to_cents, to_money, round_cents
from retail_marts.operators.conform import filter_dated_orders
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS, load_star_schema
from retail_marts.operators.history import (
    get_country_changes,
    get_price_changes,
    build_validity_periods,
)
from retail_marts.operators.joins import lookup_as_of, union_with_label
from retail_marts.operators.ranking import top_n
from retail_marts.operators.upsert import upsert
from retail_marts.operators.valuation import aggregate_sales_by_country
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish
from retail_marts.sources.storage import scratch_zones

ProductsAndCustomers = tuple[DataFrame, DataFrame]


def build_price_periods(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per product and price period from raw products and updates."""
    return build_validity_periods(get_price_changes(products, updates), PRODUCTS.key)


def greatest_price_drops(
    products: DataFrame, updates: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the products with the largest price drops over the latest batch's calendar month."""
    month_start = updates.select(trunc(F.max("batch_date"), "month")).scalar()
    starts_before_month = col("valid_from").isNull() | (
        col("valid_from") < col("month_start")
    )
    is_current = col("valid_to").isNull()
    valid_at_prior_month_end = starts_before_month & (
        is_current | (col("valid_to") >= col("month_start"))
    )
    price_drop = to_money(to_cents(col("old_price")) - to_cents(col("new_price")))
    price_drops = (
        build_price_periods(products, updates)
        .withColumn("month_start", month_start)
        .groupBy("stock_code")
        .agg(
            F.max(when(valid_at_prior_month_end, col("unit_price"))).alias("old_price"),
            F.max(when(is_current, col("unit_price"))).alias("new_price"),
        )
        .withColumn("price_drop", price_drop)
        .filter(col("price_drop") > 0)
    )
    return top_n(price_drops, [-col("price_drop"), col("stock_code")], limit)


def restate_revenue(
    orders: DataFrame, before: ProductsAndCustomers, after: ProductsAndCustomers
) -> DataFrame:
    """Compare revenue per country for the same orders under two versions of the dimensions."""
    versions = {"before": before, "after": after}
    sales = {
        label: aggregate_sales_by_country(orders, *dimensions)
        for label, dimensions in versions.items()
    }
    cents_before = round_cents(col("before"))
    cents_after = round_cents(col("after"))
    return (
        union_with_label(sales, "side")
        .groupBy("country")
        .pivot("side", list(versions))
        .sum("cents")
        .select(
            "country",
            to_money(cents_before).alias("revenue_before"),
            to_money(cents_after).alias("revenue_after"),
            to_money(cents_after - cents_before).alias("difference"),
        )
    )


def point_in_time_revenue(
    orders: DataFrame, prices: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute monthly revenue per country using prices and countries as of the order date.

    The histories come from ``get_price_changes`` and ``get_country_changes``. Every dated line is
    counted exactly once, and later batches never change earlier months. Lines are streamed through
    both as-of lookups, so a task holds only its partition of the histories and the monthly totals.
    """
    day = day_of(col("invoice_date")).alias("day")
    lines = filter_dated_orders(orders).select(
        "customer_id", "stock_code", "quantity", day
    )
    lines_with_country = lookup_as_of(lines, countries, ["customer_id"], "day")
    prices_in_cents = prices.select(
        "stock_code", "day", to_cents(col("unit_price")).alias("unit_cents")
    )
    return (
        lookup_as_of(lines_with_country, prices_in_cents, ["stock_code"], "day")
        .groupBy(year("day").alias("year"), month("day").alias("month"), "country")
        .agg(
            count("*").alias("line_count"),
            count_if(col("unit_cents").isNull()).alias("unpriced_lines"),
            to_money(F.sum(col("quantity") * col("unit_cents"))).alias("revenue"),
        )
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's price history with validity periods."""
    raw = RawTables(spark, data_dir)
    return build_price_periods(raw.products, raw.product_updates)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's country history with validity periods."""
    raw = RawTables(spark, data_dir)
    return build_validity_periods(
        get_country_changes(raw.customers, raw.customer_updates), CUSTOMERS.key
    )


def top_price_drops(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Publish the three largest price drops of the latest month."""
    zones = zones or scratch_zones(spark)
    raw = RawTables(spark, data_dir)
    price_drops = greatest_price_drops(raw.products, raw.product_updates)
    return publish(price_drops, zones.output_of("top_price_drops"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per country before and after upserting all daily dimension batches."""
    raw = RawTables(spark, data_dir)
    orders, products, customers = load_star_schema(spark, data_dir)
    updated_dimensions = (
        upsert(products, PRODUCTS.accepted(raw.product_updates), PRODUCTS.key),
        upsert(customers, CUSTOMERS.accepted(raw.customer_updates), CUSTOMERS.key),
    )
    return restate_revenue(orders, (products, customers), updated_dimensions)


def revenue_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per country using the prices and countries in effect at order time."""
    raw = RawTables(spark, data_dir)
    return point_in_time_revenue(
        raw.orders,
        get_price_changes(raw.products, raw.product_updates),
        get_country_changes(raw.customers, raw.customer_updates),
    )
