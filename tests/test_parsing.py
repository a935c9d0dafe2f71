import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retail_marts.functions.dates import day_of, truncate_to_hour
from retail_marts.functions.money import to_cents, to_money
from retail_marts.functions.parsing import parse_price, parse_quantity, parse_time
from retail_marts.operators.conform import rename_headers, cast_orders, type_products
from tests.support import make_df, orders, products, rows

QUANTITY_CASES = {
    **{
        "6": 6,
        "+6": 6,
        "-3.75": -3,
        "-0.5": 0,
        "3.": 3,
        " 12\t": 12,
        "\x0b4\n": 4,
        "007": 7,
    },
    **{"2147483647": 2147483647, "-2147483648": -2147483648},
    **dict.fromkeys(
        [None, "", ".5", "1e2", "1,200", "4 pcs", "- 1", "٣", "\xa04", "2147483648"]
    ),
}
PRICE_CASES = {
    **{
        "4": 4.0,
        " 2.15 ": 2.15,
        "1.25E1": 12.5,
        "-1.5": -1.5,
        ".5": 0.5,
        "7.": 7.0,
        "1e-2": 0.01,
    },
    **dict.fromkeys([None, "", ".", "NaN", "Infinity", "-inf", "1e999"]),
    **dict.fromkeys(["4,5", "4d", "4f", "0x1p3"]),
}
TIMESTAMP_CASES = {
    "1/18/2024 9:05": datetime(2024, 1, 18, 9, 5),
    "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    # This time falls in a daylight saving gap in the session time zone.
    "9/29/2024 3:00": datetime(2024, 9, 29, 3, 0),
    "12/31/1969 0:00": datetime(1969, 12, 31),
    **dict.fromkeys([None, "", "1/1/24 9:00"]),
    **dict.fromkeys(["2/29/2023 9:00", "4/31/2024 9:00", "13/1/2024 9:00"]),
    **dict.fromkeys(
        ["1/1/2024 24:00", "1/1/2024 9:60", "1/1/2024 9:5", "1/1/2024 9:00:00"]
    ),
    **dict.fromkeys(
        ["1/1/2024", " 1/1/2024 9:00", "1/1/2024 9:00\n", "001/1/2024 9:00"]
    ),
}


def run_parser(spark, parser, texts) -> dict:
    return dict(
        rows(make_df(spark, "text", zip(texts)).select("text", parser(col("text"))))
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (parse_quantity, QUANTITY_CASES),
        (parse_price, PRICE_CASES),
        (parse_time, TIMESTAMP_CASES),
    ],
)
def test_parses_valid_text_and_returns_null_otherwise(
    spark, configure, ansi, parser, cases
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert run_parser(spark, parser, cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-. e\t", max_size=12), min_size=30, max_size=60))
def test_parse_quantity_matches_python_reference(spark, texts):
    def parse_in_python(text: str) -> int | None:
        int_part, _, fraction = text.strip().partition(".")
        if re.fullmatch(r"[+-]?\d+", int_part) and re.fullmatch(r"\d*", fraction):
            return int(int_part) if -(2**31) <= int(int_part) < 2**31 else None
        return None

    assert run_parser(spark, parse_quantity, texts) == {
        text: parse_in_python(text) for text in texts
    }


def test_cast_orders_preserves_other_columns_and_is_idempotent(spark):
    raw_df = orders(spark, ("C01", " 7a", "-2.5", "3/4/2024 5:06", "007")).withColumn(
        "till", lit(3)
    )
    typed_df = cast_orders(raw_df)

    assert typed_df.dtypes[2:4] == [("quantity", "int"), ("invoice_date", "timestamp")]
    assert rows(typed_df) == [("C01", " 7a", -2, datetime(2024, 3, 4, 5, 6), "007", 3)]
    assert rows(cast_orders(typed_df)) == rows(typed_df)


def test_cast_orders_converts_inferred_types(spark):
    schema = "stock_code int, quantity double, invoice_date date"
    inferred_df = make_df(
        spark, schema, [(10, -3.75, date(2024, 3, 4)), (None, 1e12, None)]
    )

    assert rows(cast_orders(inferred_df)) == [
        ("10", -3, datetime(2024, 3, 4)),
        (None, None, None),
    ]


def test_type_products_trims_only_leading_and_trailing_spaces(spark):
    typed_df = type_products(
        products(spark, ("1", "  OAK  KITE\t ", "4"), ("2", "  ", "tbc"))
    )

    assert rows(typed_df) == [("1", "OAK  KITE\t", 4.0), ("2", "", None)]
    assert rows(type_products(typed_df)) == rows(typed_df)


def test_rename_headers_maps_known_csv_headers(spark):
    raw_df = make_df(spark, "CustomerID, Country, Newsletter", [])
    assert rename_headers(raw_df).columns == ["customer_id", "country", "Newsletter"]


def test_half_cents_round_away_from_zero(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 0.004: 0.0, 1e20: 1e20, None: 0.0}
    amounts_df = make_df(spark, "amount double", [(amount,) for amount in cases])

    assert (
        dict(rows(amounts_df.select("amount", to_money(to_cents(col("amount"))))))
        == cases
    )


def test_total_is_independent_of_partitioning(spark):
    for partitions in (1, 7):
        total_df = spark.range(300_000, numPartitions=partitions).select(
            F.sum(to_cents(lit(0.1)))
        )
        assert total_df.first()[0] == 3_000_000


def test_day_and_hour_truncation_use_utc(spark):
    df = make_df(spark, "moment timestamp", [(datetime(1969, 12, 31, 23, 59),)])
    ((day, hour),) = rows(
        df.select(day_of(col("moment")), truncate_to_hour(col("moment")))
    )

    assert (str(day), str(hour)) == ("1969-12-31", "1969-12-31 23:00:00")
