"""Value order lines at current prices, and attribute them to their customers' countries.

The totals match those of a plain join, where a key with k dimension rows counts its lines k times.
Each dimension is pre-aggregated to weights to avoid the join fan-out, so a key that is frequent on
both sides costs the sum of the two counts rather than their product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from retail_marts.functions.money import to_cents
from retail_marts.operators.conform import type_customers, cast_orders, type_products
from retail_marts.operators.joins import with_hash_join_hint, lookup_join


def build_price_lookup(products: DataFrame) -> DataFrame:
    """Build a price lookup table with one row per stock code.

    ``listings`` counts the code's rows, and ``unit_cents`` is the sum of their unit prices.
    ``unit_cents``, ``mean_price`` and ``top_price`` are null if none of the rows has a price.
    """
    return (
        type_products(products)
        .filter(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            count("*").alias("listings"),
            F.sum(to_cents(col("unit_price"))).alias("unit_cents"),
            avg("unit_price").alias("mean_price"),
            F.max("unit_price").alias("top_price"),
        )
    )


def with_line_value(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return typed order lines with their value in ``cents`` and a ``line_count`` weight."""
    order_lines = cast_orders(orders)
    return lookup_join(
        order_lines, with_hash_join_hint(build_price_lookup(products)), ["stock_code"]
    ).select(
        *order_lines.columns,
        coalesce("listings", lit(1)).alias("line_count"),
        (col("quantity") * col("unit_cents")).alias("cents"),
    )


def with_countries(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each row to every distinct ``country`` of its customer.

    ``accounts`` is the row's weight: the customer's record count in that country, or 1 if unmatched.
    """
    account_count = count("*").alias("accounts")
    country_lookup = (
        type_customers(customers).groupBy("customer_id", "country").agg(account_count)
    )
    return lookup_join(df, with_hash_join_hint(country_lookup), ["customer_id"]).fillna(
        {"accounts": 1}
    )


def sum_by_country(
    df: DataFrame,
    customers: DataFrame,
    group_by: Sequence[str],
    amount_columns: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Sum the ``amount_columns`` per country and ``group_by``.

    Rows are pre-aggregated per customer before the join, which reduces skew from large accounts.
    ``extra_aggregates`` must be safe to apply twice, like ``max("c").alias("c")``.
    """
    customer_totals = df.groupBy("customer_id", *group_by).agg(
        *[F.sum(column).alias(column) for column in amount_columns], *extra_aggregates
    )
    weighted_sums = [
        F.sum(col(column) * col("accounts")).alias(column) for column in amount_columns
    ]
    return (
        with_countries(customer_totals, customers)
        .groupBy("country", *group_by)
        .agg(*weighted_sums, *extra_aggregates)
    )


def aggregate_sales_by_country(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``line_count`` and ``cents`` per country and ``group_by``.

    ``cents`` is null if no line in the group has a value.
    """
    return sum_by_country(
        with_line_value(orders, products), customers, group_by, ["line_count", "cents"]
    )


def aggregate_transactions(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each invoice's value in ``cents`` for each country that it is attributed to."""
    invoiced_lines = orders.filter(col("invoice_no").isNotNull())
    return aggregate_sales_by_country(
        invoiced_lines, products, customers, ["invoice_no"]
    )
