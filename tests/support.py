"""Helpers for building small test tables and comparing results."""

import csv
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_marts import crosscheck
from retail_marts.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS

ORDER_HEADER = "InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID"

TABLE_COLUMNS = {
    "orders_raw": [*ORDER_COLUMNS, "file_hour"],
    "products_raw": PRODUCT_COLUMNS,
    "customers_raw": CUSTOMER_COLUMNS,
    "product_updates": [*PRODUCT_COLUMNS, "batch_date"],
    "customer_updates": [*CUSTOMER_COLUMNS, "batch_date"],
    "order_files": ["file_name", "file_hour", "csv_text"],
    "product_files": ["file_name", "field_delimiter", "csv_text"],
    "customer_files": ["file_name", "field_delimiter", "csv_text"],
}
_NON_STRING_TYPES = {"file_hour": pa.timestamp("us"), "batch_date": pa.date32()}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the raw tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            [(c, _NON_STRING_TYPES.get(c, pa.string())) for c in columns]
        )
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=TABLE_COLUMNS[name])
    return [tuple(row.values()) for row in table.to_pylist()]


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Untyped columns default to string; timestamps are UTC."""
    ddl = ", ".join(
        field if " " in field else f"{field} string" for field in schema.split(", ")
    )
    return spark.createDataFrame(
        _to_arrow(data, to_arrow_schema(StructType.fromDDL(ddl)))
    )


def orders(spark: SparkSession, *records: tuple) -> DataFrame:
    return make_df(spark, ", ".join(ORDER_COLUMNS), records)


def products(spark: SparkSession, *records: tuple) -> DataFrame:
    return make_df(spark, ", ".join(PRODUCT_COLUMNS), records)


def customers(spark: SparkSession, *records: tuple) -> DataFrame:
    return make_df(spark, ", ".join(CUSTOMER_COLUMNS), records)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(normalize(value) for value in row) for row in df.collect()]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_reference_sql(folder: str, query: str) -> list[tuple]:
    """Run SQL that may use the shared relations of ``crosscheck.sql``."""
    return (
        connect_duckdb(folder)
        .execute(crosscheck.with_shared_relations(query))
        .fetchall()
    )


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within float summation error."""
    actual = sorted(
        rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def parse_csv(text: str, delimiter: str = ",") -> list[list[str | None]]:
    """Parse the non-blank lines of CSV text with Python's ``csv`` module."""
    lines = re.split("\r\n|\r|\n", text.removeprefix("\ufeff"))
    records = csv.reader(
        [line for line in lines if line.strip(" \t")], delimiter=delimiter
    )
    return [[field or None for field in record] for record in records]


def read_order_file_lines(folder: str) -> list[tuple]:
    """Return the file name and first five fields of each data row in the archived order files."""
    return [
        (name, *[*fields, *[None] * 5][:5])
        for name, _, text in read_table(folder, "order_files")
        for fields in parse_csv(text)[1:]
    ]


def read_export_lines(
    folder: str, table: str, headers: Mapping[str, str]
) -> list[tuple]:
    """Return the file name and the ``headers`` fields of each data row in an archived export."""
    lines = []
    for name, delimiter, text in read_table(folder, table):
        header, *body = parse_csv(text, delimiter) or [[]]
        for fields in body:
            record = {
                (column or "").lower(): field for column, field in zip(header, fields)
            }
            lines.append(
                (name, *[record.get(column.lower()) for column in headers.values()])
            )
    return lines


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(data: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, schema)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
