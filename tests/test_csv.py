"""Test the CSV readers, using Python's ``csv`` module as the reference."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from retail_marts.config import CsvSource
from retail_marts.crosscheck import get_reference_sql
from retail_marts.plans.dimension_load import dimension_extra_columns, dimension_load
from retail_marts.plans.fact_load import fact_load
from retail_marts.plans.full_refresh import full_refresh
from retail_marts.quality.files import order_file_audit
from retail_marts.schemas import CUSTOMER_HEADERS, ORDER_HEADERS, PRODUCT_HEADERS
from retail_marts.sources import replay
from retail_marts.sources.csv_files import read_by_header, read_orders
from retail_marts.streaming.ingest import order_file_stream
from tests.support import (
    ORDER_HEADER,
    run_reference_sql,
    assert_rows_equal,
    connect_duckdb,
    read_export_lines,
    read_order_file_lines,
    orders,
    parse_csv,
    read_table,
    rows,
    write_tables,
)

ANY_HOUR = datetime(2024, 1, 1)


def test_audit_detects_invalid_headers_ragged_rows_and_duplicate_files(spark, shop):
    files = read_table(shop, "order_files")
    expected = []
    for name, _, text in files:
        header, *lines = parse_csv(text) or [[]]
        original = min(
            (hour, other) for other, hour, content in files if content == text
        )[1]
        expected.append(
            (
                name,
                [(field or "").lower() for field in header]
                == ORDER_HEADER.lower().split(","),
                len(lines),
                sum(len(line) < 5 for line in lines),
                sum(len(line) > 5 for line in lines),
                original if lines and original != name else None,
            )
        )
    assert_rows_equal(order_file_audit(spark, shop), expected)


def test_file_stream_emits_each_typed_line_exactly_once(spark, shop, tmp_path):
    lines = read_order_file_lines(shop)
    raw_dir = write_tables(
        tmp_path, orders_raw=[(*line[1:], ANY_HOUR) for line in lines]
    )
    typed_rows = run_reference_sql(
        raw_dir, "SELECT * EXCLUDE file_hour FROM order_lines"
    )

    expected = [(line[0], *row) for line, row in zip(lines, typed_rows)]
    assert_rows_equal(order_file_stream(spark, shop), expected)


def test_full_refresh_matches_dimension_and_fact_reference_sql(spark, shop, tmp_path):
    connection = connect_duckdb(
        write_tables(
            tmp_path,
            orders_raw=[(*line[1:], ANY_HOUR) for line in read_order_file_lines(shop)],
            products_raw=[
                row[1:]
                for row in read_export_lines(shop, "product_files", PRODUCT_HEADERS)
            ],
            customers_raw=[
                r[1:]
                for r in read_export_lines(shop, "customer_files", CUSTOMER_HEADERS)
            ],
        )
    )
    expected = connection.execute(
        f"SELECT dataset AS report, country, num_customers FROM ({get_reference_sql(dimension_load)}) "
        f"WHERE dataset = 'top_countries' UNION ALL BY NAME ({get_reference_sql(fact_load)})"
    )
    assert_rows_equal(full_refresh(spark, shop), expected.fetchall())


MESSY_FILES = [
    '\ufeff\r\n \t\r\n"Note, free",CustomerID,Country\r\n"a, ""b""",1,Avalon\r\n\x0c\r\n,2',
    'country,customerid\r"",3,surplus\r\rcountry,customerid\r Brill ,4',
    "CustomerID,Country,Unused\n",
    "",
]


def test_header_names_preserve_embedded_delimiters_and_quotes(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        """CustomerID||'a||"b"'||Country\n1||x||Avalon\n"""
    )
    source = CsvSource(str(tmp_path), {"delimiter": "||", "quote": "'"})
    df = read_by_header(spark, [source], CUSTOMER_HEADERS)
    assert rows(df) == [("1", "Avalon", {'a||"b"': "x"})]


def test_each_header_name_maps_to_one_column(spark, tmp_path):
    product_files = [
        (
            "a",
            ",",
            "StockCode,Description,Shelf,unit_price\n10, KITE ,top,text\nPOST,POSTAGE,low",
        ),
        ("b", ";", "SHELF;Description;StockCode;UnitPrice;\nlow;BOWL;20;4;nameless\n"),
        ("c", ",", "StockCode,Size (cm.)\n"),
    ]
    customer_files = [("d", "|", "CustomerID|Country\nann|Avalon\n")]
    kite = ("products", "10", "KITE", None, None)
    bowl = ("products", "20", "BOWL", 4.0, None)

    assert_rows_equal(
        dimension_extra_columns(
            spark,
            write_tables(
                tmp_path, product_files=product_files, customer_files=customer_files
            ),
        ),
        [
            *[
                (*kite, "shelf", "top"),
                (*kite, "unit_price", "text"),
                (*kite, "size (cm.)", None),
            ],
            *[
                (*bowl, "shelf", "low"),
                (*bowl, "unit_price", None),
                (*bowl, "size (cm.)", None),
            ],
            ("customers", "ann", None, None, "Avalon", None, None),
        ],
    )


def test_file_stream_supports_long_file_names(spark, tmp_path):
    name = "ü/" * 100
    folder = write_tables(
        tmp_path, order_files=[(name, ANY_HOUR, f"{ORDER_HEADER}\n1,10,2")]
    )
    assert rows(order_file_stream(spark, folder)) == [(name, "1", "10", 2, None, None)]


def test_reordered_header_raises_when_enforce_schema_is_disabled(spark, tmp_path):
    strict_source = CsvSource(str(tmp_path), {"enforceSchema": False})
    (tmp_path / "right.csv").write_text(f"\ufeff{ORDER_HEADER}\n1,10\n")
    assert rows(read_orders(spark, strict_source)) == [("1", "10", None, None, None)]

    (tmp_path / "wrong.csv").write_text(
        "StockCode,InvoiceNo,Quantity,InvoiceDate,CustomerID\n10,1"
    )
    with pytest.raises(Exception, match="header does not conform"):
        rows(read_orders(spark, strict_source))


def test_header_applies_to_all_partitions_of_large_file(spark, configure, tmp_path):
    customers = [(str(number), f"Land {number % 7}") for number in range(3000)]
    lines = ["Country,CustomerID", *[f"{country},{key}" for key, country in customers]]
    (tmp_path / "accounts.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 4096})

    df = read_by_header(spark, [CsvSource(str(tmp_path))], CUSTOMER_HEADERS)

    assert df.select(spark_partition_id()).distinct().count() > 4
    assert_rows_equal(df.drop("extra_columns"), customers)


@pytest.mark.parametrize(
    ("options", "content"),
    [
        ({"header": False}, "1,Ébène\n".encode()),
        ({"header": "false", "delimiter": "|"}, "1|Ébène\n".encode()),
        ({"encoding": "ISO-8859-1"}, "Country,CustomerID\nÉbène,1\n".encode("latin-1")),
        ({"delimiter": "||"}, "Country||CustomerID\nÉbène||1\n".encode()),
        ({"delimiter": r"\t"}, "Country\tCustomerID\nÉbène\t1\n".encode()),
        ({"quote": "'"}, "'Country','CustomerID'\n'Ébène','1'\n".encode()),
        ({"comment": "#"}, "# nightly export\nCountry,CustomerID\nÉbène,1\n".encode()),
    ],
)
def test_csv_options_apply_to_header(spark, tmp_path, options, content):
    (tmp_path / "accounts.csv").write_bytes(content)
    df = read_by_header(spark, [CsvSource(str(tmp_path), options)], CUSTOMER_HEADERS)

    assert rows(df) == [("1", "Ébène", {})]


@pytest.mark.parametrize(
    "odd", [[" padded ", 'a "b", c', "\\", "#1", '"'], ["a\nb", "\r", "\r\n"]]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, odd):
    lines = [(text,) * 5 for text in [*odd, None]]
    source = replay.export_csv(orders(spark, *lines), ORDER_HEADERS, str(tmp_path))

    assert_rows_equal(read_orders(spark, source), lines)
