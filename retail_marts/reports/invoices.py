"""Order lines rolled up into invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
)

from retail_marts.functions.money import to_money
from retail_marts.operators.dimensions import PRODUCTS, load_star_schema
from retail_marts.operators.valuation import aggregate_transactions, with_line_value
from retail_marts.sources.raw_tables import RawTables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_invoices(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per invoice number, with counts, units and revenue.

    If an invoice's lines conflict, the lowest customer ID and the earliest date are used.
    """
    totals = (
        with_line_value(orders.filter(col("invoice_no").isNotNull()), products)
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("row_count"),
            count_distinct("stock_code").alias("product_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            to_money(F.sum("cents")).alias("revenue"),
        )
    )
    return totals.select(
        "invoice_no",
        "customer_id",
        "invoice_date",
        col("invoice_no").startswith("C").alias("is_cancellation"),
        "row_count",
        "product_count",
        "units",
        "revenue",
    )


def estimate_value_quantiles(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per country.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``. Only
    bounded-size summaries are shuffled, so the home country doesn't cause skew.
    """
    estimates = percentile_approx(
        "cents", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        aggregate_transactions(orders, products, customers)
        .filter(col("cents").isNotNull())
        .groupBy("country")
        .agg(count("*").alias("transaction_count"), estimates.alias("cents"))
        .withColumns(
            {name: to_money(col("cents")[i]) for i, name in enumerate(QUANTILES)}
        )
        .drop("cents")
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per invoice, using the prices of valid products."""
    raw = RawTables(spark, data_dir)
    return aggregate_invoices(raw.orders, PRODUCTS.accepted(raw.products))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate invoice value quantiles per country, since outliers distort the mean."""
    return estimate_value_quantiles(*load_star_schema(spark, data_dir))
