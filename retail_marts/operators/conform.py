"""Cast raw columns to their schema types. The casts are idempotent and also work on streams."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit, trim

from retail_marts.functions.parsing import PARSERS
from retail_marts.schemas import (
    COLUMN_TYPES,
    CUSTOMER_HEADERS,
    ORDER_HEADERS,
    PRODUCT_HEADERS,
)
from retail_marts.sources.raw_tables import RawTables


def rename_headers(df: DataFrame) -> DataFrame:
    """Rename source headers like ``StockCode`` in an externally loaded feed to canonical names."""
    headers = ORDER_HEADERS | PRODUCT_HEADERS | CUSTOMER_HEADERS
    return df.withColumnsRenamed({header: column for column, header in headers.items()})


def cast_orders(orders: DataFrame) -> DataFrame:
    """Cast the five order columns, preserving all rows and any other columns."""
    return _cast_columns(orders, ORDER_HEADERS)


def type_products(products: DataFrame) -> DataFrame:
    """Cast the three product columns and trim ``description``."""
    return _cast_columns(products, PRODUCT_HEADERS).withColumn(
        "description", trim("description")
    )


def type_customers(customers: DataFrame) -> DataFrame:
    """Cast both customer columns to strings without trimming them."""
    return _cast_columns(customers, CUSTOMER_HEADERS)


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the typed order lines with a non-null ``invoice_date``.

    Spark pushes a filter below the projection that parses its column, which reparses the date for
    every predicate on it. Passing the date through a generator blocks this predicate pushdown.
    """
    pushdown_barrier = explode(array("invoice_date"))
    lines = cast_orders(orders).withColumn("invoice_date", pushdown_barrier)
    return lines.filter(col("invoice_date").isNotNull())


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return dated lines with a positive quantity and a customer ID (no returns or guests)."""
    return filter_dated_orders(orders).filter(
        (col("quantity") > 0) & col("customer_id").isNotNull()
    )


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw order lines, cast to their schema types."""
    return cast_orders(RawTables(spark, data_dir).orders)


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw products, cast to their schema types."""
    return type_products(RawTables(spark, data_dir).products)


def _cast_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the given columns, skipping any that are missing or already have the target type."""
    casts = {
        name: _parse_or_cast(name, dtype)
        for name, dtype in df.dtypes
        if name in columns and dtype != COLUMN_TYPES.get(name, "string")
    }
    return df.withColumns(casts) if casts else df


def _parse_or_cast(name: str, source_type: str) -> Column:
    """Parse a string column, or cast any other type, such as one from schema inference."""
    value = col(name)
    target_type = COLUMN_TYPES.get(name, "string")
    if source_type == "string":
        return PARSERS[name](value)
    if target_type == "timestamp":
        value = concat(value.cast("timestamp_ntz").cast("string"), lit("Z"))
    return value.try_cast(target_type)
