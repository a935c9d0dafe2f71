"""Define the product and customer dimensions and validate their raw rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators.conform import type_customers, type_products
from retail_marts.operators.validation import (
    Rules,
    customer_rules,
    product_rules,
    filter_rejected_rows,
    filter_valid_rows,
)
from retail_marts.schemas import CUSTOMER_HEADERS, PRODUCT_HEADERS
from retail_marts.sources.raw_tables import RawTables


@dataclass(frozen=True)
class Dimension:
    """Configuration for loading or updating a dimension table."""

    name: str
    key: str
    headers: Mapping[str, str]
    rules: Callable[[], Rules]
    conform: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def upserted_name(self) -> str:
        """The name of the table that daily batches are upserted into."""
        return f"current_{self.name}"

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Validate the raw strings and cast the valid rows. Duplicate rows and keys are kept."""
        return self.conform(filter_valid_rows(raw_df, self.rules()))

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows unchanged, with their ``failed_rules``."""
        return filter_rejected_rows(raw_df, self.rules())


PRODUCTS = Dimension(
    "products", "stock_code", PRODUCT_HEADERS, product_rules, type_products
)
CUSTOMERS = Dimension(
    "customers", "customer_id", CUSTOMER_HEADERS, customer_rules, type_customers
)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the valid rows of the initial export."""
    return PRODUCTS.accepted(RawTables(spark, data_dir).products)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the valid rows of the initial export."""
    return CUSTOMERS.accepted(RawTables(spark, data_dir).customers)


def load_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the standard report inputs: all raw orders, valid products and valid customers."""
    orders = RawTables(spark, data_dir).orders
    return (
        orders,
        validate_products(spark, data_dir),
        validate_customers(spark, data_dir),
    )
