"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from retail_marts.sources.publications import read_publication
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.streaming import (
    accounts,
    cancellations,
    fact_reports,
    late_products,
    price_volume,
    revenue,
    sessions,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    customers,
    make_df,
    products,
    rows,
    stop,
)

FEED_SCHEMA = (
    "invoice_no, stock_code, quantity, invoice_date, customer_id, file_hour timestamp"
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to the source folder and returns a stream reading it."""

    def append_rows(*values: tuple, schema: str = FEED_SCHEMA):
        batch_df = make_df(spark, schema, values)
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "inbox"))

    return append_rows


@pytest.fixture
def dimensions(spark):
    return products(spark, ("10", "KITE", "2")), customers(spark, ("ann", "Avalon"))


def make_order_line(
    invoice_no: str, quantity: int, invoice_date: str, file_hour: datetime
) -> tuple:
    return invoice_no, "10", str(quantity), invoice_date, "ann", file_hour


def january(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def test_empty_source_produces_empty_reports(
    spark, deliver, dimensions, zones, tmp_path
):
    (tmp_path / "inbox").mkdir()
    empty_df = spark.readStream.schema(make_df(spark, FEED_SCHEMA, []).schema).parquet(
        f"{tmp_path}/inbox"
    )
    reports = fact_reports.update_fact_reports(empty_df, *dimensions, zones).reports
    assert [rows(report) for report in reports.values()] == [[], [], []]
    assert rows(sessions.update_sessions(empty_df, zones)) == []

    stream = deliver(make_order_line("1", 3, "1/1/2024 9:00", january(1, 10)))
    reports = fact_reports.update_fact_reports(stream, *dimensions, zones).reports
    assert rows(reports["country_avg_transaction"]) == [("Avalon", 6.0)]


def test_late_line_updates_only_its_month_partition(spark, deliver, dimensions, zones):
    revenue_table = SnapshotTable(spark, zones.output_of("monthly_revenue"))
    stream = deliver(
        make_order_line("1", 1, "12/5/2023 9:00", january(1, 10)),
        make_order_line("2", 1, "1/1/2024 9:00", january(1, 10)),
    )
    revenue.update_monthly_revenue(stream, *dimensions, zones)
    before = revenue_table.latest().folders

    stream = deliver(make_order_line("3", 4, "12/6/2023 9:00", january(9, 0)))
    result_df = revenue.update_monthly_revenue(stream, *dimensions, zones)

    assert revenue_table.latest().folders["202401"] == before["202401"]
    assert_rows_equal(
        result_df,
        [
            (2023, 12, "Avalon", 2, 10.0, january(9, 0)),
            (2024, 1, "Avalon", 1, 2.0, january(1, 10)),
        ],
    )


def test_late_future_and_undated_lines_are_quarantined_unchanged(
    spark, deliver, dimensions, zones
):
    dates = {"late": "1/1/2024 9:59", "future": "1/1/2034 0:00", "undated": "soon"}
    rejects = [
        make_order_line(name, 1, raw_date, january(3, 10))
        for name, raw_date in dates.items()
    ]
    revenue.update_hourly_sales(deliver(*rejects), *dimensions, zones)
    on_time_stream = deliver(make_order_line("1", 1, "1/1/2024 11:00", january(3, 11)))
    result_df = revenue.update_hourly_sales(on_time_stream, *dimensions, zones)

    assert rows(result_df) == [(january(1, 11), "Avalon", 1, 2.0)]
    assert_rows_equal(
        spark.read.parquet(zones.errors_of("hourly_sales")).drop("batch"), rejects
    )


def test_late_line_merges_open_sessions_before_they_close(spark, deliver, zones):
    stream = deliver(
        make_order_line("1", 1, "1/1/2024 9:00", january(1, 10)),
        make_order_line("1", 2, "1/1/2024 11:00", january(1, 12)),
    )
    assert sessions.update_sessions(stream, zones).count() == 2

    merged_session = ("1", january(1, 9), january(1, 11), 3, 7)
    stream = deliver(make_order_line("1", 4, "1/1/2024 10:00", january(3, 10)))
    assert rows(sessions.update_sessions(stream, zones)) == [merged_session]

    new_session = ("1", january(9, 9), january(9, 9), 1, 5)
    stream = deliver(make_order_line("1", 5, "1/9/2024 9:00", january(9, 10)))
    assert_rows_equal(
        sessions.update_sessions(stream, zones), [merged_session, new_session]
    )
    assert rows(spark.read.parquet(zones.output_of(sessions.NAME))) == [merged_session]
    assert rows(SnapshotTable(spark, zones.output_of(sessions.OPEN)).read()) == [
        new_session
    ]


def test_cancellation_matches_sale_arriving_two_days_later(deliver, zones):
    first_stream = deliver(
        make_order_line("C1", -2, "1/1/2024 10:00", january(1, 11)),
        make_order_line("C2", -2, "1/1/2024 10:01", january(1, 11)),
        make_order_line("8", 1, "1/3/2024 8:00", january(3, 8)),
        make_order_line("C9", -5, "1/3/2024 8:00", january(3, 8)),
    )
    assert rows(cancellations.record_quick_cancellations(first_stream, zones)) == []

    second_stream = deliver(make_order_line("7", 2, "1/1/2024 9:00", january(3, 9)))
    assert rows(cancellations.record_quick_cancellations(second_stream, zones)) == [
        ("ann", "10", 2, "7", january(1, 9), "C1", january(1, 10))
    ]


def test_duplicate_sales_all_match_and_share_one_state_row(spark, deliver, zones):
    sale, reversal = (
        make_order_line("1", units, "1/1/2024 9:00", january(1, 10))
        for units in (2, -2)
    )
    pairs_df = cancellations.record_quick_cancellations(
        deliver(*[sale] * 5000, reversal, reversal), zones
    )
    state_reader = spark.read.format("statestore").option("joinSide", "left")

    assert pairs_df.count() == 10_000
    assert state_reader.load(zones.state_of(cancellations.NAME)).count() == 1


@pytest.mark.parametrize(
    ("job", "name", "results"),
    [
        (sessions.update_sessions, sessions.NAME, 2),
        (cancellations.record_quick_cancellations, cancellations.NAME, 2),
    ],
)
def test_out_of_order_file_is_quarantined(spark, deliver, zones, job, name, results):
    newer_lines = [
        make_order_line(str(units), units, "1/5/2024 9:00", january(5, 10))
        for units in (1, -1)
    ]
    late_line = make_order_line("0", 1, "1/1/2024 9:00", january(1, 10))
    job(deliver(*newer_lines), zones)

    assert job(deliver(late_line, newer_lines[1]), zones).count() == results
    assert rows(spark.read.parquet(zones.errors_of(name))) == [late_line]


def test_run_fails_when_watermark_drops_rows(spark, deliver, zones, tmp_path):
    for day in (9, 9, 1):
        schema = deliver(
            make_order_line("1", 1, f"1/{day}/2024 9:00", january(day, 10))
        ).schema
    stream_reader = spark.readStream.option("maxFilesPerTrigger", 1).schema(schema)
    with pytest.raises(RuntimeError, match="out of order"):
        sessions.update_sessions(stream_reader.parquet(f"{tmp_path}/inbox"), zones)


def test_publishes_only_completed_runs_with_new_data(
    spark, deliver, dimensions, zones, monkeypatch
):
    def get_publication_summary() -> tuple:
        latest = read_publication(spark, zones.output_of(fact_reports.NAME))
        return (
            latest.version,
            latest.as_of,
            [len(rows(report)) for report in latest.reports.values()],
        )

    stream = deliver(make_order_line("1", 3, "1/1/2024 9:00", january(1, 10)))
    first_publication = fact_reports.update_fact_reports(stream, *dimensions, zones)
    fact_reports.update_fact_reports(stream, *dimensions, zones)

    commit = SnapshotTable._commit
    stream = deliver(make_order_line("1", 1, "1/1/2024 9:00", january(2, 0)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            SnapshotTable,
            "_commit",
            lambda table, *args: (stop if zones.output in table.path else commit)(
                table, *args
            ),
        )
        fact_reports.update_fact_reports(stream, *dimensions, zones)
    assert get_publication_summary() == (
        1,
        january(1, 10).replace(tzinfo=UTC),
        [1, 1, 1],
    )

    second_publication = fact_reports.update_fact_reports(stream, *dimensions, zones)
    assert get_publication_summary() == (
        2,
        january(2, 0).replace(tzinfo=UTC),
        [1, 1, 2],
    )
    assert rows(second_publication.reports["country_avg_transaction"]) == [
        ("Avalon", 8.0)
    ]
    assert rows(first_publication.reports["country_avg_transaction"]) == [
        ("Avalon", 6.0)
    ]


def test_unpriced_line_is_buffered_and_released_exactly_once(
    spark, deliver, zones, monkeypatch
):
    def run_with_prices(*price_changes: tuple) -> list[tuple]:
        prices_df = make_df(
            spark, "stock_code, day date, unit_price double", price_changes
        )
        return [
            row[-3:]
            for row in rows(late_products.book_when_priced(stream, prices_df, zones))
        ]

    stream = deliver(make_order_line("1", 3, "1/2/2024 9:00", january(2, 10)))
    withdrawn = [("10", None, 9.0), ("10", date(2024, 1, 2), None)]
    zero_price = ("10", date(2024, 1, 5), 0.0)
    higher_price = ("10", date(2024, 1, 6), 4.0)
    assert run_with_prices(*withdrawn) == [("waiting", None, None)]
    assert (
        SnapshotTable(spark, zones.output_of(late_products.WAITING)).read().count() == 1
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "replace", stop)
        run_with_prices(*withdrawn, zero_price)
    assert run_with_prices(*withdrawn, zero_price, higher_price) == [
        ("released", date(2024, 1, 5), 0.0)
    ]


def test_daily_batch_can_span_multiple_runs(spark, deliver, zones):
    initial_df = customers(spark, ("ann", "Avalon"))

    def update_and_rank(country: str, day: int) -> list[tuple]:
        country_change = ("ann", country, date(2024, 1, day))
        update_stream = deliver(
            country_change, schema="customer_id, country, batch_date date"
        )
        return rows(accounts.update_top_countries(update_stream, initial_df, zones))

    assert update_and_rank("Brill", 1) == [("Brill", 1)]
    assert update_and_rank("Corvo", 1) == [("Avalon", 1)]
    assert update_and_rank("Dunn", 2) == [("Dunn", 1)]
