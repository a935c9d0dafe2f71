"""Schemas for the three raw feeds. All raw values are strings."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# Column names mapped to their CSV headers, in file order.
ORDER_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "customer_id": "CustomerID",
}
PRODUCT_HEADERS = {
    "stock_code": "StockCode",
    "description": "Description",
    "unit_price": "UnitPrice",
}
CUSTOMER_HEADERS = {
    "customer_id": "CustomerID",
    "country": "Country",
}

# Target types for casting. Other columns stay strings because IDs have letters and leading zeros.
COLUMN_TYPES = {"quantity": "int", "invoice_date": "timestamp", "unit_price": "double"}

ORDER_COLUMNS = list(ORDER_HEADERS)
PRODUCT_COLUMNS = list(PRODUCT_HEADERS)
CUSTOMER_COLUMNS = list(CUSTOMER_HEADERS)


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(column, StringType()) for column in columns])
