"""Customer, revenue and product reports by customer country.

Guests and unknown customers are grouped under a null country, so countries sum to the grand total.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, desc, try_divide

from retail_marts.functions.money import to_money, round_cents
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.ranking import top_n_per_group
from retail_marts.operators.valuation import (
    build_price_lookup,
    aggregate_sales_by_country,
    aggregate_transactions,
    with_countries,
)
from retail_marts.reports.products import join_price_and_units
from retail_marts.sources.raw_tables import RawTables


def count_customers(customers: DataFrame) -> DataFrame:
    """Return the exact distinct customer count per country, including those without orders."""
    return customers.groupBy("country").agg(
        count_distinct("customer_id").alias("num_customers")
    )


def rank_countries(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by customer count, breaking ties by ascending name."""
    sort_order = [desc("num_customers"), asc_nulls_last("country")]
    return count_customers(customers).orderBy(sort_order).limit(limit)


def revenue_per_country(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute net revenue per country at current prices, or 0 if all its lines are unpriced."""
    sales = aggregate_sales_by_country(orders, products, customers)
    return sales.select("country", to_money(col("cents")).alias("total_revenue"))


def mean_transaction_value(total_cents: Column, count: Column) -> Column:
    """Return the mean transaction value, or null if ``count`` is zero."""
    return try_divide(to_money(total_cents), count).alias("avg_transaction_value")


def average_transaction_per_country(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Average invoice values per country, including cancellations but not fully unpriced invoices."""
    invoices = aggregate_transactions(orders, products, customers)
    return invoices.groupBy("country").agg(
        mean_transaction_value(F.sum("cents"), F.count("cents"))
    )


def price_and_volume_per_country(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the mean price and net units of each known product per country."""
    return join_price_and_units(_units_per_country(orders, customers), products)


def top_products_by_revenue(
    orders: DataFrame, products: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each country's top products by revenue, with their revenue share.

    Only products with positive revenue are ranked or included in the country total.
    """
    product_revenue = (
        lookup_join(
            _units_per_country(orders, customers),
            build_price_lookup(products),
            ["stock_code"],
            "inner",
        )
        .withColumn("cents", round_cents(col("units") * col("unit_cents")))
        .filter(col("cents") > 0)
    )
    country_totals = product_revenue.groupBy(col("country").alias("of")).agg(
        F.sum("cents").alias("total")
    )
    return (
        top_n_per_group(
            product_revenue, ["country"], [desc("cents"), "stock_code"], limit
        )
        .join(country_totals, col("country").eqNullSafe(col("of")))
        .select(
            "country",
            "rank",
            "stock_code",
            to_money(col("cents")).alias("revenue"),
            (col("cents") / col("total")).alias("revenue_share"),
        )
    )


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct customers per country from the unvalidated export."""
    return count_customers(RawTables(spark, data_dir).customers)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten countries by customer count from the unvalidated export."""
    return rank_countries(RawTables(spark, data_dir).customers)


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue per country from the unvalidated tables."""
    raw = RawTables(spark, data_dir)
    return revenue_per_country(raw.orders, raw.products, raw.customers)


def country_avg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean invoice value per country from the unvalidated tables."""
    raw = RawTables(spark, data_dir)
    return average_transaction_per_country(raw.orders, raw.products, raw.customers)


def country_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price and sales volume per country and valid product."""
    return price_and_volume_per_country(*load_star_schema(spark, data_dir))


def country_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten valid products by revenue in each country."""
    return top_products_by_revenue(*load_star_schema(spark, data_dir))


def _units_per_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        with_countries(cast_orders(orders), customers)
        .groupBy("country", "stock_code")
        .agg(F.sum(col("quantity") * col("accounts")).alias("units"))
    )
