"""Tests comparing the single-pass merge with applying batches sequentially."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod

from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS
from retail_marts.operators.upsert import merge, upsert
from retail_marts.plans.change_capture import capture_changes, product_change_capture
from retail_marts.plans.daily_upsert import (
    product_daily_upsert,
    update_dimension,
    upsert_table,
)
from retail_marts.quality.upserts import OUTCOMES, upsert_audit
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import read_rejects
from retail_marts.sources.snapshots import SnapshotTable
from tests.support import (
    SimulatedCrash,
    run_reference_sql,
    assert_rows_equal,
    customers,
    read_export_lines,
    make_df,
    products,
    rows,
    stop,
    write_tables,
)


def reference_upsert(folder: str) -> tuple[list[tuple], list[tuple]]:
    """Apply the upsert rules in plain Python and return the final product rows and per-batch audit."""
    table = defaultdict(list)
    batches = defaultdict(lambda: defaultdict(list))
    audit = []
    for code, description, price, batch_date, is_valid in run_reference_sql(
        folder, "FROM product_rows"
    ):
        if batch_date:
            batches[batch_date][code if is_valid else None].append((description, price))
        elif is_valid:
            table[code].append((description, price))

    for batch_date, batch in sorted(batches.items()):
        counts = Counter(invalid=len(batch.pop(None, [])))
        for code, records in batch.items():
            if code not in table:
                outcome, table[code] = "inserted", records
            elif len(records) > 1:
                outcome = "refused"
            else:
                outcome = "unchanged" if set(table[code]) == set(records) else "updated"
                table[code] = records * len(table[code])
            counts[outcome] += len(records)
        outcome_counts = [counts[name] for name in OUTCOMES]
        audit.append(
            (batch_date, counts.total(), *outcome_counts, sum(map(len, table.values())))
        )
    return [(code, *record) for code in table for record in table[code]], audit


def test_merge_labels_each_row_with_action(spark):
    target_df = customers(
        spark, ("1", "A"), ("1", "B"), ("2", "A"), ("3", "A"), (None, "A")
    )
    batch_df = customers(
        spark, ("1", None), *[("2", "X")] * 2, ("4", "X"), ("4", "Y"), (None, "X")
    )

    assert_rows_equal(
        merge(target_df, batch_df, "customer_id"),
        [
            *[("1", None, "updated")] * 2,
            *[("2", "A", "kept"), ("3", "A", "kept"), (None, "A", "kept")],
            *[("2", "X", "refused")] * 2,
            *[("4", "X", "inserted"), ("4", "Y", "inserted"), (None, "X", "inserted")],
        ],
    )


def test_upsert_raises_on_missing_column(spark):
    target_df = customers(spark, ("1", "A"))
    with pytest.raises(ValueError, match="country"):
        upsert(target_df, target_df.drop("country"), "customer_id")


def test_upsert_supports_map_columns(spark):
    target_df = customers(spark, ("1", "A")).withColumn(
        "extra", create_map("country", "country")
    )
    batch_df = customers(spark, ("1", "B")).withColumn(
        "extra", create_map("country", "country")
    )

    assert rows(upsert(target_df, batch_df, "customer_id")) == [("1", "B", {"B": "B"})]


def test_upsert_table_creates_table_and_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "stock")
    errors_path = str(tmp_path / "errors")
    upsert_table(
        table_path,
        "bin",
        make_df(spark, "bin int, units int", [(1, 5), (2, 6)]),
        errors_path,
    )
    batch_df = make_df(spark, "bin int, units int", [(1, 0), (1, 9), (2, 7), (3, 8)])

    for _ in range(2):
        upsert_table(table_path, "bin", batch_df, errors_path)
        assert_rows_equal(
            SnapshotTable(spark, table_path).read(), [(1, 5), (2, 7), (3, 8)]
        )
        assert_rows_equal(
            read_rejects(spark, errors_path),
            [("1", "0", "refused"), ("1", "9", "refused")],
        )


def test_result_is_independent_of_batch_grouping(spark, odd_shop, zones):
    raw = RawTables(spark, odd_shop)
    for cutoff in (
        date(2000, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 9, 1),
        date.max,
    ):
        updates_df = raw.product_updates.filter(col("batch_date") <= cutoff)
        result_df = update_dimension(PRODUCTS, raw.products, updates_df, zones)

    assert_rows_equal(result_df, reference_upsert(odd_shop)[0])


def test_upsert_audit_matches_reference(spark, shop):
    assert_rows_equal(upsert_audit(spark, shop), reference_upsert(shop)[1])


def test_failed_run_leaves_table_unchanged_and_retry_applies_once(
    spark, zones, monkeypatch
):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    initial_df = customers(spark, ("1", "A"), ("9", None))
    update_rows = [("1", "B", monday), *[("1", "C", tuesday), ("2", "C", tuesday)] * 2]
    updates_df = make_df(spark, "customer_id, country, batch_date date", update_rows)
    update_dimension(
        CUSTOMERS, initial_df, updates_df.filter(col("batch_date") == monday), zones
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "_commit", stop)
        update_dimension(CUSTOMERS, initial_df, updates_df, zones)
    assert rows(SnapshotTable(spark, zones.output_of("current_customers")).read()) == [
        ("1", "B")
    ]

    result_df = update_dimension(CUSTOMERS, initial_df, updates_df, zones)
    assert_rows_equal(result_df, [("1", "B"), ("2", "C"), ("2", "C")])
    assert_rows_equal(
        read_rejects(spark, zones.errors_of("current_customers")),
        [
            ("9", None, None, "country", 0),
            *[("1", "C", "2024-01-02", "ambiguous", 1)] * 2,
        ],
    )


def test_late_full_and_partial_batches_are_applied_once(spark, zones):
    initial_df = customers(spark, ("1", "A"), ("2", "A"))
    update_rows = []

    def apply_changes(*changes: tuple):
        update_rows.extend(
            (key, country, date(2024, 1, day)) for key, country, day in changes
        )
        updates_df = make_df(
            spark, "customer_id, country, batch_date date", update_rows
        )
        return update_dimension(CUSTOMERS, initial_df, updates_df, zones)

    assert_rows_equal(
        apply_changes(("1", "B", 3), ("2", "B", 3)), [("1", "B"), ("2", "B")]
    )
    late_changes = [
        ("1", "older", 2),
        ("2", "B", 3),
        ("3", "C", 2),
        ("4", "D", 3),
        ("5", None, 3),
    ]
    for result_df in (apply_changes(*late_changes), apply_changes()):
        assert_rows_equal(result_df, [("1", "B"), ("2", "A"), ("3", "C"), ("4", "D")])

    assert (
        SnapshotTable(spark, zones.output_of("current_customers")).latest().version == 1
    )
    assert_rows_equal(
        read_rejects(spark, zones.errors_of("current_customers")).drop(
            "batch_date", "version"
        ),
        [("5", None, "country"), *[("2", "B", "ambiguous")] * 2],
    )


def test_result_is_independent_of_row_arrival_order(spark, odd_shop, zones):
    raw = RawTables(spark, odd_shop)
    arrival_run = pmod(F.hash("description", "unit_price", "batch_date"), lit(3))
    for current_run in range(3):
        updates_df = raw.product_updates.filter(arrival_run <= current_run)
        result_df = update_dimension(PRODUCTS, raw.products, updates_df, zones)

    assert_rows_equal(result_df, reference_upsert(odd_shop)[0])


def test_single_key_batch_rewrites_one_bucket(spark, zones):
    initial_df = customers(spark, *[(str(key), "A") for key in range(200)])
    updates_df = make_df(
        spark, "customer_id, country, batch_date date", [("7", "B", date(2024, 1, 1))]
    )
    table = SnapshotTable(spark, zones.output_of("current_customers"))
    update_dimension(CUSTOMERS, initial_df, updates_df.limit(0), zones)
    before = table.latest().folders

    assert update_dimension(CUSTOMERS, initial_df, updates_df, zones).count() == 200
    assert len(before) == zones.key_buckets
    assert len(before.items() - table.latest().folders.items()) == 1


def test_daily_upsert_applies_cdc_batch(spark, tmp_path, zones):
    old_rows = [("1", "KITE", "4"), ("2", "BOWL", "1"), ("3", "PEN", "2")]
    export = (
        "StockCode,Description,UnitPrice\n1,KITE,1e-7\n2,BOWL,2\n2,BOWL,3\n4,CUP,\n"
    )
    folder = write_tables(
        tmp_path / "raw", products_raw=old_rows, product_files=[("all", ",", export)]
    )
    (tmp_path / "raw/product_updates.parquet").unlink()
    output_paths = {"product_change_batch": f"{folder}/product_updates.parquet"}
    zones = replace(zones, output_paths=output_paths)
    product_change_capture(spark, folder, zones)

    assert_rows_equal(
        product_daily_upsert(spark, folder, zones),
        [
            ("1", "KITE", 1e-7),
            ("2", "BOWL", 1.0),
            ("3", "PEN", 2.0),
            ("4", "CUP", None),
        ],
    )
    assert_rows_equal(
        read_rejects(spark, zones.errors_of("product_change_batch")),
        [("2", "several_new_rows"), ("3", "removed")],
    )


def test_cdc_matches_set_comparison_of_exports(spark, shop, tmp_path, zones):
    batch_date = date(2025, 1, 1)
    latest_rows = [
        line[1:] for line in read_export_lines(shop, "product_files", PRODUCTS.headers)
    ]
    old, new = defaultdict(set), defaultdict(set)
    for export, folder in (
        (old, shop),
        (new, write_tables(tmp_path / "new", products_raw=latest_rows)),
    ):
        for code, *record in run_reference_sql(folder, "FROM products"):
            export[code].add(tuple(record))

    def get_max_price(records: set) -> float | None:
        return max((price for _, price in records if price is not None), default=None)

    def get_change_type(code: str) -> str:
        return "added" if not old[code] else "changed" if new[code] else "removed"

    changed = [code for code in {*old, *new} if old[code] != new[code]]
    assert_rows_equal(
        product_change_capture(spark, shop, zones, batch_date),
        [
            (
                code,
                get_change_type(code),
                get_max_price(old[code]),
                get_max_price(new[code]),
            )
            for code in changed
        ],
    )
    assert_rows_equal(
        PRODUCTS.accepted(spark.read.parquet(zones.output_of("product_change_batch"))),
        [(code, *record, batch_date) for code in changed for record in new[code]],
    )


def test_upserting_cdc_batch_reproduces_new_export(spark):
    old_df = products(spark, ("1", "KITE", "4"), ("2", "BOWL", "1"))
    new_df = products(
        spark, ("1", " KITE ", "4.0"), *[("2", "BOWL", "2")] * 2, ("3", "PEN", None)
    )
    changes_df, batch_df, _ = capture_changes(old_df, new_df)

    assert_rows_equal(
        changes_df, [("2", "changed", 1.0, 2.0), ("3", "added", None, None)]
    )
    assert_rows_equal(
        upsert(PRODUCTS.accepted(old_df), batch_df, "stock_code"),
        rows(PRODUCTS.accepted(new_df).distinct()),
    )
