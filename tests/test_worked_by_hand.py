"""Check queries on eight order lines against results calculated by hand rather than with SQL.

KITE is priced at 2, rising to 3 in February, when customer ann's country also changes to Brill.
BOWL has a duplicate stock code, with prices 5 and 7. Product POST and customer cy fail validation.
Invoice 3 arrives two days late, and invoice 6 is delivered twice.
"""

from datetime import date, datetime

import pytest

from retail_marts.catalog import QUERIES
from tests.support import assert_rows_equal, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_datetime(month: int, day: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2024, month, day, hour, minute)


def make_date(month: int, day: int) -> date:
    return date(2024, month, day)


ORDERS = [
    ("1", "10", "4", "1/5/2024 9:30", "ann", make_datetime(1, 5)),
    ("1", "20", "1", "1/5/2024 9:30", "ann", make_datetime(1, 5)),
    ("2", "POST", "1", "1/8/2024 9:00", "cy", make_datetime(1, 8)),
    ("3", "10", "2", "1/31/2024 12:00", "bo", make_datetime(2, 2)),
    ("4", "10", "5", "2/3/2024 9:00", "ann", make_datetime(2, 3)),
    ("C5", "10", "-1", "2/4/2024 9:00", "ann", make_datetime(2, 4)),
    ("6", "99", "x", None, "BO", make_datetime(2, 4)),
    ("6", "99", "x", None, "BO", make_datetime(2, 5)),
]
DIMENSIONS = {
    "products_raw": [
        ("10", " KITE ", "2"),
        ("20", "BOWL", "5"),
        ("20", "BOWL", "7"),
        ("POST", "POSTAGE", "9"),
    ],
    "customers_raw": [
        ("ann", "Avalon"),
        ("bo", "Brill"),
        ("cy", None),
        ("di", "Avalon"),
        ("ed", "avalon "),
    ],
    "product_updates": [("10", "KITE", "3", FEBRUARY)],
    "customer_updates": [("ann", "Brill", FEBRUARY)],
}

PRICED_LINES = [
    *[(invoice_no, "KITE", 2.0) for invoice_no in ("1", "3", "4", "C5")],
    *[("1", "BOWL", 5.0), ("1", "BOWL", 7.0), ("2", "POSTAGE", 9.0)],
]

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "attach_price": (
        "invoice_no description unit_price",
        [*PRICED_LINES, *[("6", None, None)] * 2],
    ),
    "matched_lines": ("invoice_no description unit_price", PRICED_LINES),
    "attach_country": (
        "customer_id country",
        [*[("ann", "Avalon")] * 4, ("cy", None), ("bo", "Brill"), *[("BO", None)] * 2],
    ),
    "enriched_order_lines": (
        "invoice_no country revenue",
        [
            *[
                ("1", "Avalon", 8.0),
                ("1", "Avalon", 5.0),
                ("1", "Avalon", 7.0),
                ("2", None, None),
            ],
            *[("3", "Brill", 4.0), ("4", "Avalon", 10.0), ("C5", "Avalon", -2.0)],
            *[("6", None, None)] * 2,
        ],
    ),
    "reject_count": (
        "*",
        [
            ("orders_raw", "stock_code", 1),
            ("orders_raw", "quantity,invoice_date", 2),
            ("products_raw", "stock_code", 1),
            ("customers_raw", "country", 1),
        ],
    ),
    "monthly_price_rank": (
        "month unit_price rank",
        [
            *[(1, 9.0, 1), (1, 7.0, 2), (1, 5.0, 3), (1, 2.0, 4), (1, 2.0, 5)],
            *[(2, 2.0, 1), (2, 2.0, 2), (None, None, 1), (None, None, 2)],
        ],
    ),
    "country_price_volume": (
        "*",
        [("Avalon", "10", 2.0, 8), ("Avalon", "20", 6.0, 2), ("Brill", "10", 2.0, 2)],
    ),
    "country_top_products": (
        "*",
        [
            ("Avalon", 1, "10", 16.0, 16 / 28),
            ("Avalon", 2, "20", 12.0, 12 / 28),
            ("Brill", 1, "10", 4.0, 1.0),
        ],
    ),
    "invoice_totals": (
        "*",
        [
            ("1", "ann", make_datetime(1, 5, 9, 30), False, 2, 2, 5, 20.0),
            ("2", "cy", make_datetime(1, 8, 9), False, 1, 1, 1, 0.0),
            ("3", "bo", make_datetime(1, 31, 12), False, 1, 1, 2, 4.0),
            ("4", "ann", make_datetime(2, 3, 9), False, 1, 1, 5, 10.0),
            ("C5", "ann", make_datetime(2, 4, 9), True, 1, 1, -1, -2.0),
            ("6", "BO", None, False, 2, 1, 0, 0.0),
        ],
    ),
    "revenue_cube": (
        "*",
        [
            ("country_month", "Avalon", 2024, 1, 20.0, 1, 1),
            ("country_month", "Avalon", 2024, 2, 8.0, 2, 1),
            ("country_month", "Brill", 2024, 1, 4.0, 1, 1),
            ("country_month", None, 2024, 1, 0.0, 1, 1),
            ("country_month", None, None, None, 0.0, 1, 1),
            ("country_year", "Avalon", 2024, None, 28.0, 3, 1),
            ("country_year", "Brill", 2024, None, 4.0, 1, 1),
            ("country_year", None, 2024, None, 0.0, 1, 1),
            ("country_year", None, None, None, 0.0, 1, 1),
            ("country", "Avalon", None, None, 28.0, 3, 1),
            ("country", "Brill", None, None, 4.0, 1, 1),
            ("country", None, None, None, 0.0, 2, 2),
            ("month", None, 2024, 1, 24.0, 3, 3),
            ("month", None, 2024, 2, 8.0, 2, 1),
            ("month", None, None, None, 0.0, 1, 1),
            ("year", None, 2024, None, 32.0, 5, 3),
            ("year", None, None, None, 0.0, 1, 1),
            ("total", None, None, None, 32.0, 6, 4),
        ],
    ),
    "daily_revenue_trend": (
        "*",
        [
            ("Avalon", make_date(1, 5), 20.0, 20.0, 20.0, None),
            ("Avalon", make_date(2, 3), 10.0, 10.0, 30.0, None),
            ("Avalon", make_date(2, 4), -2.0, 8.0, 28.0, None),
            ("Brill", make_date(1, 31), 4.0, 4.0, 4.0, None),
            (None, make_date(1, 8), 0.0, 0.0, 0.0, None),
        ],
    ),
    "cohort_retention": ("*", [(JANUARY, 0, 3, 3, 1.0), (JANUARY, 1, 1, 3, 1 / 3)]),
    "product_return_rates": (
        "*",
        [("10", 11, 1, 1 / 11, 1), ("20", 1, 0, 0.0, 0), ("POST", 1, 0, 0.0, 0)],
    ),
    "revenue_restatement": (
        "*",
        [
            ("Avalon", 28.0, 0.0, -28.0),
            ("Brill", 4.0, 42.0, 38.0),
            (None, 0.0, 0.0, 0.0),
        ],
    ),
    "revenue_bridge": (
        "month previous_revenue price_effect volume_effect new_products lost_products revenue",
        [
            (JANUARY, 0.0, 0.0, 0.0, 19.0, 0.0, 19.0),
            (FEBRUARY, 19.0, 5.0, -2.0, 0.0, -7.0, 15.0),
        ],
    ),
    "customer_country_history": (
        "*",
        [
            ("ann", None, FEBRUARY, "Avalon"),
            ("ann", FEBRUARY, None, "Brill"),
            ("bo", None, None, "Brill"),
            ("di", None, None, "Avalon"),
            ("ed", None, None, "avalon "),
        ],
    ),
    "raw_column_profile": (
        "*",
        [
            ("orders_raw", "invoice_no", 8, 0, 6, 0, 0, 2),
            ("orders_raw", "stock_code", 8, 0, 4, 0, 0, 4),
            ("orders_raw", "quantity", 8, 0, 6, 0, 2, 2),
            ("orders_raw", "invoice_date", 8, 2, 5, 0, 0, 15),
            ("orders_raw", "customer_id", 8, 0, 4, 0, 0, 3),
            ("products_raw", "stock_code", 4, 0, 3, 0, 0, 4),
            ("products_raw", "description", 4, 0, 3, 1, 0, 7),
            ("products_raw", "unit_price", 4, 0, 4, 0, 0, 1),
            ("customers_raw", "customer_id", 5, 0, 5, 0, 0, 3),
            ("customers_raw", "country", 5, 1, 3, 1, 0, 7),
        ],
    ),
    "approx_hot_keys": (
        "key_value estimated_lines",
        [
            ("10", 4),
            ("20", 1),
            ("POST", 1),
            ("99", 2),
            ("ann", 4),
            ("bo", 1),
            ("cy", 1),
            ("BO", 2),
        ],
    ),
    "orphan_keys": (
        "*",
        [
            (
                "products",
                "POST",
                "rejected",
                1,
                make_datetime(1, 8, 9),
                make_datetime(1, 8, 9),
            ),
            ("products", "99", "missing", 2, None, None),
            (
                "customers",
                "cy",
                "rejected",
                1,
                make_datetime(1, 8, 9),
                make_datetime(1, 8, 9),
            ),
            ("customers", "BO", "missing", 2, None, None),
        ],
    ),
    "duplicate_dimension_keys": ("*", [("products", "20", 2, 2, 1, 1)]),
    "key_repairs": ("*", [("customers", "BO", "bo", 2)]),
    "country_spellings": ("*", [("avalon ", "Avalon", 1)]),
    "feed_completeness": (
        "month within_hours arrived_share",
        [
            *[(1, hours, 0.75) for hours in (1, 6, 24)],
            *[(1, hours, 1.0) for hours in (48, 168, 720)],
            *[(2, hours, 1.0) for hours in (1, 6, 24, 48, 168, 720)],
        ],
    ),
    "stream_price_volume": ("*", [("10", 2.0, 10), ("20", 6.0, 2)]),
    "stream_priced_on_arrival": (
        "*",
        [
            *[
                (make_date(1, 5), 2, 0, 15.0),
                (make_date(1, 8), 1, 1, 0.0),
                (make_date(2, 2), 1, 0, 6.0),
            ],
            *[
                (make_date(2, 3), 1, 0, 15.0),
                (make_date(2, 4), 2, 1, -3.0),
                (make_date(2, 5), 1, 1, 0.0),
            ],
        ],
    ),
    "stream_order_dedup": ("*", ORDERS[:7]),
    "stream_customer_totals": (
        "*",
        [
            ("ann", make_datetime(1, 5, 9, 30), make_datetime(2, 4, 9), 3, 28.0),
            ("bo", make_datetime(1, 31, 12), make_datetime(1, 31, 12), 1, 4.0),
            ("cy", make_datetime(1, 8, 9), make_datetime(1, 8, 9), 1, 0.0),
            ("BO", None, None, 1, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tiny"), orders_raw=ORDERS, **DIMENSIONS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, tiny_shop, name):
    columns, expected = EXPECTED[name]
    assert_rows_equal(QUERIES[name](spark, tiny_shop).select(columns.split()), expected)


def test_price_elasticity_fits_inverse_square_demand(spark, tmp_path):
    """9 units at price 2 and 4 at price 3 fit 36 / price ** 2, so the intercept is ln(36) = 3.583519."""
    sales = [("9", "1/5/2024 9:00"), ("4", "2/5/2024 9:00")] * 10
    lines = [
        ("1", "10", units, invoice_date, "ann", make_datetime(3, 1))
        for units, invoice_date in sales
    ]
    folder = write_tables(tmp_path, orders_raw=lines, **DIMENSIONS)
    result_df = QUERIES["price_elasticity"](spark, folder)
    assert_rows_equal(result_df, [("10", 20, 2, -2.0, 3.583519)])
