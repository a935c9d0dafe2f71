from pyspark.sql.functions import col

from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.validation import (
    check_rules,
    filter_rejected_rows,
    filter_valid_rows,
)
from retail_marts.quality.rejects import validate_orders
from retail_marts.sources.sinks import read_rejects, write_rejects
from tests.support import assert_rows_equal, make_df, products, read_table, rows


def test_row_is_rejected_when_rule_evaluates_to_null(spark):
    numbers_df = make_df(spark, "number int", [(2,), (1,), (-1,), (None,)])
    rules = {"positive": col("number") > 0, "even": col("number") % 2 == 0}

    assert rows(filter_valid_rows(numbers_df, rules)) == [(2,)]
    assert rows(filter_rejected_rows(numbers_df, rules)) == [
        (1, "even"),
        (-1, "positive,even"),
        (None, "positive,even"),
    ]


def test_all_rows_are_valid_without_rules(spark):
    assert rows(check_rules(make_df(spark, "text", [(None,)]), {})) == [
        (None, True, None)
    ]


def test_products_are_validated_before_trimming(spark):
    raw_df = products(
        spark,
        ("1", "  ", "tbc"),
        (" 2", "KITE", "1"),
        ("７", "KITE", "1"),
        ("4", None, "1"),
    )

    assert rows(PRODUCTS.accepted(raw_df)) == [("1", "", None)]
    assert [row[0] for row in rows(PRODUCTS.rejected(raw_df))] == [" 2", "７", "4"]


def test_run_without_rejects_clears_previous_rejects(spark, tmp_path, caplog):
    rejected_df = products(spark, (" 2", ' 9" DISH,\nRED ', None))

    assert write_rejects(rejected_df, str(tmp_path)) == 1
    assert "1 rejected rows" in caplog.text
    assert rows(read_rejects(spark, str(tmp_path))) == rows(rejected_df)

    assert write_rejects(products(spark), str(tmp_path)) == 0
    assert rows(read_rejects(spark, str(tmp_path))) == []


def test_orders_failing_custom_rules_are_quarantined(spark, small_shop, zones):
    validate_orders(spark, small_shop, zones, {"guest": col("customer_id").isNotNull()})

    guest_lines = [
        (*line[:5], "guest")
        for line in read_table(small_shop, "orders_raw")
        if not line[4]
    ]
    assert_rows_equal(
        read_rejects(spark, zones.errors_of("orders")).drop("file_hour"), guest_lines
    )
