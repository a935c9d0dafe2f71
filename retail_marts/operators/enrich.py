"""Join batch or streaming order lines to the dimensions at row level.

Null join keys never match. Duplicate dimension keys fan out the matching order lines: nothing is
deduplicated silently, and ``quality.keys`` reports the effect. Reports that only need totals use
``valuation``, which computes the same sums without duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_marts.operators.conform import type_customers, cast_orders, type_products
from retail_marts.operators.joins import with_hash_join_hint, lookup_join
from retail_marts.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from retail_marts.sources.raw_tables import RawTables


def with_product(
    orders: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Cast order lines and add ``description`` and ``unit_price``.

    An inner join drops lines with no matching product.
    """
    product_dim = type_products(products).select(*PRODUCT_COLUMNS)
    return lookup_join(
        cast_orders(orders), with_hash_join_hint(product_dim), ["stock_code"], how
    )


def with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cast order lines and add ``country``, which is null for guests and unmatched customers."""
    customer_dim = type_customers(customers).select(*CUSTOMER_COLUMNS)
    return lookup_join(
        cast_orders(orders), with_hash_join_hint(customer_dim), ["customer_id"]
    )


def enrich_orders(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Cast order lines and add product details, country and ``revenue``, keeping every line."""
    lines = with_country(with_product(orders, products), customers)
    return lines.withColumn("revenue", col("quantity") * col("unit_price"))


def attach_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the unvalidated product export."""
    raw = RawTables(spark, data_dir)
    return with_product(raw.orders, raw.products)


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the unvalidated customer export to add ``country``."""
    raw = RawTables(spark, data_dir)
    return with_country(raw.orders, raw.customers)


def matched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to the unvalidated product export."""
    raw = RawTables(spark, data_dir)
    return with_product(raw.orders, raw.products, "inner")
