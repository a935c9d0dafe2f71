"""Reconcile the order lines with the revenue report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from retail_marts.functions.dates import year_and_month
from retail_marts.functions.money import to_money
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.valuation import build_price_lookup
from retail_marts.sources.raw_tables import RawTables


def reconcile(
    orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Aggregate order lines and revenue by month and pricing status.

    A line is priced once, multiplied by duplicate join keys, or unpriced for a stated reason. Row
    counts sum to the order table's row count, and revenue sums to the published report's total.
    """
    product_lookup = (
        raw_products.select("stock_code", lit(True).alias("exported"))
        .distinct()
        .join(build_price_lookup(PRODUCTS.accepted(raw_products)), "stock_code", "left")
    )
    duplicate_customers = (
        CUSTOMERS.accepted(raw_customers)
        .groupBy("customer_id")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    lines = cast_orders(orders).withColumns(year_and_month(col("invoice_date")))
    lines = lookup_join(
        lookup_join(lines, product_lookup, ["stock_code"]),
        duplicate_customers,
        ["customer_id"],
    )

    account_count = coalesce("accounts", lit(1))
    status = (
        when(col("quantity").isNull(), "no_quantity")
        .when(col("exported").isNull(), "missing_product")
        .when(col("listings").isNull(), "rejected_product")
        .when(col("unit_cents").isNull(), "no_price")
        .when(col("listings") * account_count > 1, "multiplied")
        .otherwise("priced")
    )
    return lines.groupBy("year", "month", status.alias("status")).agg(
        count("*").alias("row_count"),
        to_money(F.sum(col("quantity") * col("unit_cents") * account_count)).alias(
            "revenue"
        ),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue reconciliation for the raw order lines."""
    raw = RawTables(spark, data_dir)
    return reconcile(raw.orders, raw.products, raw.customers)
