"""Tests that incremental jobs process every file and do work proportional to the batch size."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from retail_marts.config import CsvSource
from retail_marts.plans.compaction import (
    OrderTable,
    summarize_months,
    order_table_compaction,
)
from retail_marts.sources.csv_files import stream_orders
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.streaming.accounts import update_customer_totals
from retail_marts.streaming.fact_reports import update_fact_reports
from retail_marts.streaming.ingest import ingest_lines
from retail_marts.streaming.ledgers import register_new_keys, open_seen_invoices_table
from retail_marts.streaming.price_volume import update_price_volume
from tests.support import (
    ORDER_HEADER,
    SimulatedCrash,
    run_reference_sql,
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
def land(spark, tmp_path):
    """Return a helper that writes a CSV file to the input directory and returns the order stream.

    Each record is an (invoice_no, stock_code, quantity, customer_id) tuple.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_file(*records: tuple, days_old: int = 0, **options):
        path = input_dir / f"{len(list(input_dir.iterdir()))}.csv"
        csv_lines = ["{},{},{},1/8/2024 10:00,{}".format(*record) for record in records]
        path.write_text("\n".join([ORDER_HEADER, *csv_lines]))
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        return stream_orders(spark, CsvSource(str(input_dir), options))

    return add_file


@pytest.fixture
def dimensions(spark):
    return products(spark, ("10", "KITE", "2")), customers(spark, ("ann", "Avalon"))


def test_late_arriving_file_is_ingested_exactly_once(land, dimensions, zones):
    for sale, age in [
        ((1, 10, 3, "ann"), 0),
        ((2, 10, 4, "ann"), 30),
        ((3, 10, 5, "ann"), 0),
    ]:
        stream_df = land(sale, days_old=age)
        ingested_df = ingest_lines(stream_df, zones)
        result = update_fact_reports(stream_df, *dimensions, zones)

    assert_rows_equal(ingested_df.select("invoice_no"), [("1",), ("2",), ("3",)])
    assert rows(result.reports["country_revenue"]) == [("Avalon", 24.0)]


def test_multi_batch_backlog_has_correct_totals_and_few_state_folders(
    spark, land, dimensions, zones
):
    for invoice_no in range(11):
        stream_df = land(
            (invoice_no, 10, 1, "ann"), (0, 10, 1, "ann"), maxBytesPerTrigger=1
        )
    result = update_fact_reports(stream_df, *dimensions, zones)

    snapshot = SnapshotTable(
        spark, f"{zones.state_of('fact_reports')}/invoices"
    ).latest()
    assert (result.version, snapshot.progress, len(snapshot.folders)) == (1, 10, 4)
    assert rows(result.reports["country_avg_transaction"]) == [("Avalon", 4.0)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (update_customer_totals, "customer_totals"),
        (update_price_volume, "running_price_volume"),
    ],
)
def test_single_key_batch_rewrites_one_bucket(spark, land, zones, job, name):
    products_df = products(spark, *[(str(code), "KITE", "2") for code in range(200)])
    table = SnapshotTable(spark, zones.output_of(name))
    job(land(*[(key, key, 1, key) for key in range(200)]), products_df, zones)
    folders_before = table.latest().folders

    assert job(land((7, 7, 1, 7)), products_df, zones).count() == 200
    assert len(folders_before) == zones.key_buckets
    assert len(folders_before.items() - table.latest().folders.items()) == 1


def test_invoice_deduplication_reads_only_relevant_partitions(spark, tmp_path):
    def make_invoices(*numbers: int):
        return make_df(spark, "invoice_no", [(str(number),) for number in numbers])

    seen_invoices = open_seen_invoices_table(spark, str(tmp_path), 16)
    register_new_keys(make_invoices(*range(100_000, 900_000, 5_000)), seen_invoices, 0)
    batch_df = make_invoices(505_000, 505_001)
    snapshot = seen_invoices.latest()
    pruned_folders = snapshot.without(seen_invoices.labels_touched(snapshot, batch_df))
    for folder in pruned_folders.values():
        for part_file in (tmp_path / folder).glob("part-*"):
            part_file.write_text("made unreadable for the test")

    assert len(pruned_folders) == len(snapshot.folders) - 1 > 10
    assert rows(register_new_keys(batch_df, seen_invoices, 1)) == [("505001",)]


def test_compaction_limits_file_size_and_rewrites_only_months_with_new_rows(
    spark, tmp_path, monkeypatch
):
    def make_rows(invoice_date: str | None, count: int) -> list[tuple]:
        file_hours = [datetime(2024, 3, 1 + i % 9) for i in range(count)]
        return [
            ("1", "10", "1", invoice_date, "ann", file_hour) for file_hour in file_hours
        ]

    def get_month_stats() -> dict:
        summary_rows = summarize_months(table.read()).collect()
        return {row.month: (row.row_count, row.file_count) for row in summary_rows}

    table = OrderTable(spark, str(tmp_path))
    snapshots = SnapshotTable(spark, str(tmp_path))
    table.load(
        make_df(
            spark, FEED_SCHEMA, make_rows("1/5/2024 9:00", 35) + make_rows(None, 9)
        ),
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "_commit", stop)
        table.compact(max_file_rows=10)
    assert get_month_stats() == {1: (35, 9), None: (9, 9)}

    table.compact(max_file_rows=10, remove_replaced=True)
    row_counts = [pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*")]
    assert sum(row_counts) == 44 and 0 < min(row_counts) and max(row_counts) <= 10
    assert 4 <= get_month_stats()[1][1] <= 8 and get_month_stats()[None] == (9, 1)

    compacted = snapshots.latest()
    table.compact(max_file_rows=10)
    assert snapshots.latest() == compacted

    reopened_table = OrderTable(spark, str(tmp_path))
    for _ in range(2):
        reopened_table.load(make_df(spark, FEED_SCHEMA, make_rows("unreadable", 1)), 1)
        reopened_table.compact(max_file_rows=10, remove_replaced=True)
    assert snapshots.latest().folders["202401"] == compacted.folders["202401"]
    assert get_month_stats()[None] == (10, 1)
    assert snapshots.unused_folders() == [f"{tmp_path}/{compacted.folders['undated']}"]
    assert Path(snapshots.unused_folders()[0]).is_dir()


def test_compaction_preserves_all_rows(spark, shop):
    monthly_summary_sql = """
        SELECT year(invoice_date), month(invoice_date), count(*), coalesce(sum(quantity), 0),
            count(DISTINCT invoice_no), max(file_hour), 1
        FROM order_lines GROUP BY 1, 2
    """
    assert_rows_equal(
        order_table_compaction(spark, shop),
        run_reference_sql(shop, monthly_summary_sql),
    )
