"""Tests that models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from retail_marts.models.anomalies import (
    fill_calendar,
    find_anomalies,
    revenue_anomaly_alerts,
)
from retail_marts.models.cancellation import cancellation_risk
from retail_marts.models.categories import product_categories
from retail_marts.models.demand import demand_forecast, forecast_demand
from retail_marts.models.recommendations import product_recommendations
from retail_marts.models.registry import load_model
from retail_marts.models.repeat_purchase import repeat_purchase_model
from retail_marts.models.segments import customer_segments
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.reports.trends import daily_revenue
from tests.support import (
    run_reference_sql,
    assert_rows_equal,
    make_df,
    orders,
    rows,
    write_tables,
)

PURCHASES_SQL = (
    "order_lines WHERE quantity > 0 AND customer_id NOT NULL AND invoice_date NOT NULL"
)
LABELLED_SALES_SQL = f"""
    SELECT DISTINCT customer_id, stock_code, invoice_date, EXISTS (
        FROM order_lines AS undo
        WHERE undo.quantity < 0
            AND undo.customer_id = order_lines.customer_id
            AND undo.stock_code = order_lines.stock_code
            AND undo.invoice_date >= order_lines.invoice_date
            AND undo.invoice_date <= order_lines.invoice_date + INTERVAL 720 HOUR
    ) AS returned
    FROM {PURCHASES_SQL} AND stock_code IS NOT NULL
"""


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def auc(scores, labels) -> float:
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_reproducible_from_saved_model(spark, shop, zones):
    result_df = customer_segments(spark, shop, zones)
    features_sql = f"""
        SELECT customer_id, DATE '2025-01-01' - max(invoice_date)::DATE,
            count(DISTINCT invoice_no), sum(quantity)
        FROM {PURCHASES_SQL} AND invoice_date < '2025-01-01' GROUP BY customer_id
    """
    assert_rows_equal(result_df.drop("segment"), run_reference_sql(shop, features_sql))

    rows_by_frequency = sorted(rows(result_df), key=lambda row: (row[2], row[0]))
    features = np.log1p([row[1:4] for row in rows_by_frequency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows_by_frequency])
    quintiles = np.arange(len(features)) * 5 // len(features)

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    nearest = (
        ((features[:, None] - compute_centroids(segments)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert set(segments) == set(range(5))
    assert (nearest == segments).mean() >= 0.95
    assert compute_inertia(segments) < compute_inertia(quintiles)

    rescored_df = load_model(zones, "customer_segments").transform(
        result_df.drop("segment")
    )
    assert_rows_equal(rescored_df.select(result_df.columns), rows_by_frequency)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, shop, medium_shop
):
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    purchases_sql = f"""
        SELECT customer_id, stock_code, invoice_date FROM {PURCHASES_SQL} AND stock_code IS NOT NULL
    """
    for customer, code, invoice_date in run_reference_sql(shop, purchases_sql):
        if invoice_date < datetime(2024, 10, 1):
            past_purchases[customer].add(code)
        else:
            holdout_purchases.add((customer, code))
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    eligible_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))[
        20:
    ]
    recommended = defaultdict(dict)
    for customer, rank, code in rows(product_recommendations(spark, shop)):
        recommended[customer][code] = rank

    assert set(recommended) <= set(past_purchases)
    hits = baseline_hits = 0
    for customer, codes in past_purchases.items():
        candidates = [code for code in eligible_codes if code not in codes]
        assert set(recommended[customer]) <= set(candidates)
        assert sorted(recommended[customer].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        hits += sum(
            (customer, code) in holdout_purchases for code in recommended[customer]
        )
        baseline_hits += sum(
            (customer, code) in holdout_purchases for code in candidates[:10]
        )
    if shop == medium_shop:
        assert hits > baseline_hits


def test_repeat_purchase_model_beats_recency_baseline(spark, shop, medium_shop, zones):
    labels_sql = f"""
        SELECT customer_id,
            bool_or(invoice_date >= '2024-10-01' AND invoice_date < '2025-01-01'),
            epoch(max(invoice_date) FILTER (invoice_date < '2024-10-01')) AS latest
        FROM {PURCHASES_SQL} GROUP BY customer_id HAVING latest IS NOT NULL
    """
    expected_ids, expected_labels, last_purchases = zip(
        *sorted(run_reference_sql(shop, labels_sql))
    )
    ids, probabilities, labels = zip(
        *sorted(rows(repeat_purchase_model(spark, shop, zones)))
    )
    brier_score = np.mean((np.array(probabilities) - labels) ** 2)

    assert (ids, labels) == (expected_ids, expected_labels)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert rows(spark.read.parquet(zones.output_of("repeat_purchase_quality"))) == [
        pytest.approx((len(ids), sum(labels), auc(probabilities, labels), brier_score))
    ]
    if shop == medium_shop:
        assert auc(probabilities, labels) > auc(last_purchases, labels)
        assert brier_score < np.var(labels)


def test_cancellation_risk_beats_product_return_rate_baseline(
    spark, shop, medium_shop, zones
):
    sales = run_reference_sql(shop, LABELLED_SALES_SQL)
    predictions = rows(cancellation_risk(spark, shop, zones))
    _, codes, _, risks, labels = zip(*predictions)

    assert_rows_equal(
        [(*row[:3], row[4]) for row in predictions],
        [
            sale
            for sale in sales
            if datetime(2024, 9, 1) <= sale[2] < datetime(2024, 12, 1)
        ],
    )
    assert 0 <= min(risks) and max(risks) <= 1
    metrics = spark.read.parquet(zones.output_of("cancellation_risk_quality")).first()
    assert metrics.auc == pytest.approx(auc(risks, labels))
    if shop == medium_shop:
        train_pdf = pd.DataFrame(
            [sale for sale in sales if sale[2] < datetime(2024, 8, 1)]
        )
        return_rates = train_pdf.groupby(1)[3].mean()
        assert metrics.auc > auc([return_rates.get(code, 0) for code in codes], labels)


def test_forecast_beats_four_week_average_baseline(spark, shop, medium_shop):
    start, weekly_units = date(2024, 12, 2), Counter()
    sales_sql = "SELECT stock_code, invoice_date::DATE, quantity FROM order_lines WHERE quantity > 0"
    for code, day, quantity in run_reference_sql(shop, sales_sql):
        if code is not None and day:
            weekly_units[code, (day - start).days // 7] += quantity
    known_codes = {code for code, week in weekly_units if week < 0}
    result = rows(demand_forecast(spark, shop))
    codes, _, forecasts, actuals = map(np.array, zip(*result))

    assert_rows_equal(
        [(code, week, actual) for code, week, _, actual in result],
        [
            (c, start + timedelta(weeks=week), weekly_units[c, week])
            for c in known_codes
            for week in range(4)
        ],
    )
    assert np.isfinite(forecasts).all() and forecasts.min() >= 0
    if shop == medium_shop:
        baseline = np.array(
            [
                sum(weekly_units[code, week] for week in range(-4, 0)) / 4
                for code in codes
            ]
        )
        assert abs(forecasts - actuals).sum() < abs(baseline - actuals).sum()
        assert 0.5 < forecasts.sum() / actuals.sum() < 2


@pytest.mark.parametrize(
    ("query", "allowed", "outcome"),
    [
        (product_recommendations, "invoice_date < '2024-10-01'", []),
        (repeat_purchase_model, "invoice_date < '2024-10-01'", ["bought_again"]),
        (demand_forecast, "invoice_date < '2024-12-02'", ["actual_units"]),
        (
            cancellation_risk,
            "invoice_date < '2024-09-01' OR quantity > 0",
            ["returned"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_shop, tmp_path, query, allowed, outcome
):
    allowed_rows = run_reference_sql(
        small_shop, f"SELECT raw.* FROM parsed_orders WHERE {allowed}"
    )
    expected_df = query(spark, write_tables(tmp_path, orders_raw=allowed_rows)).drop(
        *outcome
    )

    assert_rows_equal(query(spark, small_shop).drop(*outcome), rows(expected_df))


def test_alerts_account_for_weekday_and_seasonality(spark):
    """Use synthetic revenue with Sunday dips, a November peak, one spike and one missing day."""
    rng = random.Random(2)
    start_date = date(2024, 1, 1)
    end_date = date(2024, 12, 31)
    spike_date = date(2024, 3, 10)
    missing_date = date(2024, 6, 5)
    records = [("Avalon", date(1970, 1, 1), 5.0)]
    for day in (start_date + timedelta(offset) for offset in range(366)):
        seasonal_factor = 1 + max(0, 1 - abs((day - date(2024, 11, 15)).days) / 45)
        weekday_factor = 0.2 if day.weekday() == 6 and day != spike_date else 1
        if day != missing_date:
            records.append(
                (
                    "Avalon",
                    day,
                    10_000 * seasonal_factor * weekday_factor * rng.uniform(0.9, 1.1),
                )
            )
        records.append(
            (
                None,
                day,
                4_000 * seasonal_factor * rng.uniform(0.9, 1.1) * (day.weekday() < 6),
            )
        )
    revenue_df = make_df(spark, "country, order_date date, revenue double", records)
    filled_df = fill_calendar(revenue_df, start_date, end_date)

    assert_rows_equal(
        find_anomalies(filled_df).select("country", "order_date", "direction"),
        [("Avalon", spike_date, "above"), ("Avalon", missing_date, "below")],
    )


@pytest.mark.parametrize(("factor", "at_least"), [(0, 7), (3, 5)])
def test_repeated_anomalies_do_not_mask_each_other(spark, large_shop, factor, at_least):
    """Inject anomalies by zeroing or tripling eight days of the top country's revenue."""
    daily_df = daily_revenue(*load_star_schema(spark, large_shop)).checkpoint()
    top_country = (
        daily_df.groupBy("country")
        .sum("revenue")
        .orderBy(desc("sum(revenue)"))
        .first()[0]
    )
    injected_dates = [date(2023, 2, 1) + timedelta(days=89 * i) for i in range(8)]
    is_injected = (col("country") == top_country) & col("order_date").isin(
        injected_dates
    )
    daily_df = daily_df.withColumn(
        "revenue", col("revenue") * when(is_injected, factor).otherwise(1)
    )

    alerts_df = find_anomalies(
        fill_calendar(daily_df, date(2023, 1, 1), date(2024, 12, 31))
    )
    flagged_dates = {
        row.order_date for row in alerts_df.collect() if row.country == top_country
    }
    assert len(flagged_dates.intersection(injected_dates)) >= at_least
    assert len(flagged_dates.difference(injected_dates)) <= 730 * 0.02


def test_forecast_uses_old_sales_and_handles_prior_year_gap(spark):
    start = date(2024, 12, 2)

    def make_sale(code: str, weeks_ago: int) -> tuple:
        return (
            "1",
            code,
            "10",
            f"{start - timedelta(weeks=weeks_ago):%m/%d/%Y} 9:00",
            "ann",
        )

    sales = [
        make_sale("20", 150),
        *[make_sale("10", lag) for lag in range(1, 70) if lag != 51],
    ]
    forecasts = defaultdict(list)
    for code, _, units, _ in rows(forecast_demand(orders(spark, *sales), start)):
        forecasts[code].append(units)
    assert forecasts["10"] == pytest.approx([10] * 4)
    assert all(0 < units < 0.01 for units in forecasts["20"])


def test_alerts_are_rare_and_report_actual_daily_revenue(spark, shop):
    daily_revenue_sql = """
        SELECT (country, invoice_date::DATE), round(sum(amount), 2)::DOUBLE FROM lines GROUP BY 1
    """
    revenues = dict(run_reference_sql(shop, daily_revenue_sql))
    alerts = rows(revenue_anomaly_alerts(spark, shop))

    assert 0 < len(alerts) < len({country for country, _ in revenues}) * 730 / 100
    assert [alert[2] for alert in alerts] == [
        revenues.get(alert[:2]) or 0 for alert in alerts
    ]


def test_every_valid_product_gets_one_category(spark, odd_shop):
    expected_codes = run_reference_sql(
        odd_shop, "SELECT DISTINCT stock_code FROM products"
    )
    categorized_df = product_categories(spark, odd_shop).dropna(subset="category")
    assert_rows_equal(categorized_df.select("stock_code"), expected_codes)


def test_categories_match_true_product_types(spark, tmp_path, zones):
    rng = random.Random(4)
    type_names = (
        "WIND CHIME, SOAP DISH, BREAD BOARD, EGG TIMER, TEA CADDY, COAT HOOK, BIRD FEEDER,"
        " CAKE STAND, HAND MIRROR, PEN POT, WALL CLOCK, SALT CELLAR, OVEN GLOVE, VASE, APRON,"
        " LADLE, CUSHION, LANTERN, COASTER, RATTLE, STOOL, JUG"
    )
    prices = {name: rng.choice([2, 3, 8, 15]) for name in type_names.split(", ")}
    colours = "RED TEAL SAND MOSS PLUM".split()
    materials = "OAK TIN CORK WOOL CLAY".split()
    type_by_code = {str(code): rng.choice(list(prices)) for code in range(900)}
    product_rows = [
        (
            code,
            f"{rng.choice(colours)} {rng.choice(materials)} {name}{suffix}",
            str(prices[name]),
        )
        for code, name in type_by_code.items()
        for suffix in rng.choices(
            ["", ", GIFT WRAPPED", " - EASY TO CLEAN AND STORE"], [30, 1, 1]
        )
    ]
    data_dir = write_tables(tmp_path / "tables", products_raw=product_rows)

    predictions = rows(product_categories(spark, data_dir, zones))
    num_correct = sum(
        type_by_code[code].lower() == category for code, category, _ in predictions
    )
    assert num_correct >= 0.95 * len(product_rows)
    assert load_model(zones, "product_categories").stages


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_segment_per_customer_profile_when_fewer_profiles_than_clusters(
    spark, tmp_path, kinds
):
    file_hour = datetime(2024, 1, 8, 11)
    order_rows = [
        ("1", "10", str(1 + n % kinds), "1/8/2024 10:00", str(n), file_hour)
        for n in range(9)
    ]
    result_df = customer_segments(spark, write_tables(tmp_path, orders_raw=order_rows))

    assert_rows_equal(
        result_df.select("units", "segment").distinct().drop("units"), zip(range(kinds))
    )
