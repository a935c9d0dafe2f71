"""Compare approximate aggregations with exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from retail_marts.reports.active_customers import (
    approx_active_customers,
    estimate_buyers,
    build_buyer_sketches,
    store_sketches,
)
from retail_marts.reports.invoices import QUANTILES, approx_invoice_quantiles
from tests.support import run_reference_sql, customers, rows

EXACT_BUYERS_SQL = """
    SELECT
        ['country_month', 'country', 'month', 'total'][grouping(country, year) + 1],
        country, year, month, count(DISTINCT customer_id)
    FROM (SELECT *, year(invoice_date) AS year, month(invoice_date) AS month FROM lines)
    WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY GROUPING SETS ((country, year, month), (country), (year, month), ())
"""
SORTED_INVOICE_VALUES_SQL = """
    SELECT country, list(total ORDER BY total)
    FROM (
        SELECT country, round(sum(amount), 2)::DOUBLE AS total
        FROM lines
        WHERE invoice_no IS NOT NULL AND amount IS NOT NULL
        GROUP BY country, invoice_no
    )
    GROUP BY country
"""


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_buyer_estimates_are_within_five_percent(spark, shop):
    exact = {row[:-1]: row[-1] for row in run_reference_sql(shop, EXACT_BUYERS_SQL)}
    estimated = {
        row[:-1]: row[-1] for row in rows(approx_active_customers(spark, shop))
    }

    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_incremental_loads_merge_into_bounded_size_sketches(spark, tmp_path):
    for start_id in (0, 60_000, 60_000):
        orders_df = spark.range(start_id, start_id + 100_000).selectExpr(
            "string(id) AS customer_id",
            "'1' AS quantity",
            "'1/8/2024 10:00' AS invoice_date",
        )
        sketches_df = store_sketches(
            build_buyer_sketches(orders_df, customers(spark)), str(tmp_path)
        )

    estimates = [row[-1] for row in rows(estimate_buyers(sketches_df))]
    assert estimates == pytest.approx([160_000] * 4, rel=0.05)
    assert sketches_df.agg(F.sum(length("buyers"))).first()[0] < 17_000


def test_quantile_rank_error_is_within_half_a_percent(spark, shop):
    exact = dict(run_reference_sql(shop, SORTED_INVOICE_VALUES_SQL))
    estimated = rows(approx_invoice_quantiles(spark, shop))

    assert {row[0]: row[1] for row in estimated} == {
        c: len(values) for c, values in exact.items()
    }
    for country, count, *estimates in estimated:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                exact[country][min_rank - 1] <= estimate <= exact[country][max_rank - 1]
            )
