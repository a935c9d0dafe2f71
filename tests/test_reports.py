"""Tests for reports using small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit, sequence

from retail_marts.operators.history import get_country_changes, get_price_changes
from retail_marts.quality.feed import check_feed
from retail_marts.quality.outliers import find_outliers
from retail_marts.quality.reconciliation import reconcile
from retail_marts.reports.countries import (
    average_transaction_per_country,
    rank_countries,
    revenue_per_country,
)
from retail_marts.reports.price_history import (
    greatest_price_drops,
    build_price_periods,
    point_in_time_revenue,
)
from retail_marts.reports.products import (
    classify_by_revenue,
    correlate_price_and_volume,
    price_and_volume,
)
from retail_marts.reports.returns import match_cancellations
from retail_marts.reports.top_prices import top_priced_lines, top_priced_products
from tests.support import assert_rows_equal, customers, make_df, orders, products, rows

PRODUCT_UPDATES_SCHEMA = "stock_code, description, unit_price, batch_date date"
CUSTOMER_UPDATES_SCHEMA = "customer_id, country, batch_date date"


@pytest.fixture
def lines(spark):
    return orders(
        spark,
        ("1", "10", "500", "1/8/2024 10:00", "ann"),
        ("C2", "10", "-500", "1/8/2024 10:20", "ann"),
        ("3", "99", "6", "3/7/2024 9:00", "bo"),
        ("4", "99", "7", "12/6/2023 19:00", "cy"),
        ("4", "20", "3", "12/6/2023 19:00", "cy"),
        ("5", "30", "2", "pending", None),
    )


@pytest.fixture
def catalogue(spark):
    return products(
        spark,
        ("10", "KITE", "2.5"),
        ("20", "BOWL ", "3.94"),
        ("30", "PEN", "1"),
        ("30", None, "4"),
    )


@pytest.fixture
def accounts(spark):
    return customers(
        spark, ("ann", "Avalon"), ("bo", "Brill"), ("cy", "Corvo"), ("di", "Dunn")
    )


def test_revenue_nets_cancellations_and_counts_duplicate_products_twice(
    lines, catalogue, accounts
):
    expected = [("Avalon", 0.0), ("Brill", 0.0), ("Corvo", 11.82), (None, 10.0)]
    assert_rows_equal(revenue_per_country(lines, catalogue, accounts), expected)


def test_average_transaction_is_null_for_unpriced_invoice(lines, catalogue, accounts):
    expected = [("Avalon", 0.0), ("Brill", None), ("Corvo", 11.82), (None, 10.0)]
    assert_rows_equal(
        average_transaction_per_country(lines, catalogue, accounts), expected
    )


def test_price_and_volume_drops_unknown_products_but_not_zero_totals(lines, catalogue):
    expected = [("10", 2.5, 0), ("20", 3.94, 3), ("30", 2.5, 4)]
    assert_rows_equal(price_and_volume(lines, catalogue), expected)


def test_top_priced_lines_keeps_duplicates_and_ranks_null_prices_last(lines, catalogue):
    expected = [
        *[(2023, 12, "20", 3.94, 1), (2023, 12, "99", None, 2)],
        *[(2024, 1, "10", 2.5, 1), (2024, 1, "10", 2.5, 2), (2024, 3, "99", None, 1)],
        *[(None, None, "30", 4.0, 1), (None, None, "30", 1.0, 2)],
    ]
    assert_rows_equal(top_priced_lines(lines, catalogue), expected)


def test_top_priced_products_deduplicates_products(lines, catalogue):
    expected = [(2023, 12, "20", 3.94, 1), (2024, 1, "10", 2.5, 1)]
    assert_rows_equal(top_priced_products(lines, catalogue), expected)


def test_reconciliation_accounts_for_every_order_line(lines, catalogue, accounts):
    expected = [
        *[(2023, 12, "priced", 1, 11.82), (2023, 12, "missing_product", 1, 0.0)],
        *[(2024, 1, "priced", 2, 0.0), (2024, 3, "missing_product", 1, 0.0)],
        (None, None, "priced", 1, 2.0),
    ]
    assert_rows_equal(reconcile(lines, catalogue, accounts), expected)


def test_rank_countries_breaks_ties_by_country_ascending(spark):
    customers_df = customers(
        spark, ("1", None), ("2", "b"), ("3", "B"), ("4", "z"), *[("5", "z")] * 3
    )
    assert rows(rank_countries(customers_df, limit=3)) == [("z", 2), ("B", 1), ("b", 1)]


def test_duplicate_join_keys_do_not_cause_row_explosion(spark):
    def duplicate_rows(df):
        return df.withColumn("copy", explode(sequence(lit(1), lit(20_000)))).drop(
            "copy"
        )

    orders_df = duplicate_rows(orders(spark, ("1", "10", "1", "1/8/2024 10:00", "ann")))
    products_df = duplicate_rows(products(spark, ("10", "KITE", "0.01")))
    customers_df = duplicate_rows(customers(spark, ("ann", "Avalon")))

    assert rows(revenue_per_country(orders_df, products_df, customers_df)) == [
        ("Avalon", 20_000**3 / 100)
    ]
    assert top_priced_lines(orders_df, products_df).count() == 3


def test_abc_class_ends_exactly_at_revenue_share_threshold(spark):
    quantities = {"1": "80", "2": "15", "3": "5", "4": "-1"}
    orders_df = orders(
        spark, *[("1", code, qty, None, None) for code, qty in quantities.items()]
    )
    products_df = products(spark, *[(code, "KITE", "0.1") for code in quantities])

    assert_rows_equal(
        classify_by_revenue(orders_df, products_df),
        [("1", 8.0, 1, 0.8, "A"), ("2", 1.5, 2, 0.95, "B"), ("3", 0.5, 3, 1.0, "C")],
    )
    assert rows(correlate_price_and_volume(orders_df, products_df)) == [(4, None, None)]


def test_cancellation_matches_latest_sale_at_or_before_its_timestamp(spark):
    orders_df = orders(
        spark,
        ("old", "10", "9", "1/1/2024 23:59", "ann"),
        ("small", "10", "1", "1/5/2024 10:00", "ann"),
        (None, "10", "5", "1/5/2024 10:00", "ann"),
        ("z", "10", "5", "1/5/2024 10:00", "ann"),
        ("too early", "10", "-1", "1/1/2024 23:58", "ann"),
        ("next day", "10", "-1", "1/2/2024 0:00", "ann"),
        ("just before", "10", "-1", "1/5/2024 9:59", "ann"),
        ("same minute", "10", "-1", "1/5/2024 10:00", "ann"),
        ("undated", "10", "-1", None, "ann"),
        ("guest", "10", "-1", "1/5/2024 10:00", None),
    )
    assert dict(
        rows(match_cancellations(orders_df).select("invoice_no", "sale_invoice_no"))
    ) == {
        **{"next day": "old", "just before": "old", "same minute": "z"},
        **dict.fromkeys(["too early", "undated", "guest"]),
    }


def test_outliers_must_exceed_threshold_and_have_enough_product_sales(spark):
    quantities = {"10": [2] * 18 + [22, 23], "20": [2] * 18 + [900]}
    orders_df = orders(
        spark,
        *[("1", c, str(q), None, None) for c in quantities for q in quantities[c]],
    )

    assert rows(find_outliers(orders_df)) == [("1", "10", 23, None, 2.0, 0.0)]


def test_check_feed_counts_gaps_and_delays(spark):
    records = [
        ("1/1/2024 9:00", datetime(2024, 1, 1, 10)),
        ("1/1/2024 8:59", datetime(2024, 1, 1, 10)),
        ("1/1/2024 10:31", datetime(2024, 1, 1, 10, 30)),
        ("pending", datetime(2024, 1, 1, 14)),
    ]
    health_df = check_feed(make_df(spark, "invoice_date, file_hour timestamp", records))

    assert rows(health_df.orderBy("file_hour").drop("file_hour")) == [
        (2, 1, 0, 0, 61, None),
        (1, 0, 1, 0, -1, 0),
        (1, 0, 0, 1, None, 2),
    ]


def test_price_history_includes_only_effective_updates(spark):
    initial_df = products(spark, ("10", "KITE", "5"), ("10", "KITE", "4"))
    update_rows = [
        ("10", "NEW NAME", "5.0", date(2024, 1, 5)),
        ("10", "KITE", "8", date(2024, 1, 31)),
        ("10", "KITE", "1", date(2024, 2, 1)),
        ("10", "KITE", "5", date(2024, 2, 9)),
        *[("10", "KITE", "2", date(2024, 2, 20))] * 2,
    ]
    updates_df = make_df(spark, PRODUCT_UPDATES_SCHEMA, update_rows)

    assert_rows_equal(
        build_price_periods(initial_df, updates_df).drop("stock_code"),
        [
            (None, date(2024, 1, 31), 5.0),
            (date(2024, 1, 31), date(2024, 2, 1), 8.0),
            (date(2024, 2, 1), date(2024, 2, 9), 1.0),
            (date(2024, 2, 9), None, 5.0),
        ],
    )
    assert rows(greatest_price_drops(initial_df, updates_df)) == [
        (1, "10", 8.0, 5.0, 3.0)
    ]


def test_updates_are_effective_from_start_of_batch_date(spark):
    orders_df = orders(
        spark,
        ("1", "10", "1", "1/31/2024 23:59", "ann"),
        ("2", "10", "1", "2/1/2024 0:00", "ann"),
    )
    product_updates_df = make_df(
        spark, PRODUCT_UPDATES_SCHEMA, [("10", "KITE", "3", date(2024, 2, 1))]
    )
    customer_updates_df = make_df(
        spark, CUSTOMER_UPDATES_SCHEMA, [("ann", "Brill", date(2024, 2, 1))]
    )
    prices_df = get_price_changes(products(spark), product_updates_df)
    countries_df = get_country_changes(
        customers(spark, ("ann", "Avalon")), customer_updates_df
    )

    assert_rows_equal(
        point_in_time_revenue(orders_df, prices_df, countries_df),
        [(2024, 1, "Avalon", 1, 1, 0.0), (2024, 2, "Brill", 1, 0, 3.0)],
    )
