"""Scalability tests covering shuffles, sorts and streaming state size."""

import random
import re
from collections import Counter
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from retail_marts.baskets import itemsets
from retail_marts.baskets.pairs import build_baskets
from retail_marts.catalog import QUERIES
from retail_marts.models import recommendations
from retail_marts.operators import joins
from retail_marts.operators.graph import pagerank
from retail_marts.operators.overlap import OverlapThreshold, find_overlaps
from retail_marts.reports import top_prices
from retail_marts.schemas import ORDER_HEADERS
from retail_marts.sources import replay
from retail_marts.sources.csv_files import read_orders
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import reading_small_files
from retail_marts.streaming import cancellations, dedup, runner
from tests.support import (
    ORDER_HEADER,
    assert_rows_equal,
    make_df,
    orders,
    physical_plan,
    products,
    rows,
    stop,
    write_tables,
)


def make_order_line(
    invoice, code: str, quantity: int, day: int = 1, customer: str = "ann"
) -> tuple:
    file_hour = datetime(2024, 1, day, 10)
    return str(invoice), code, str(quantity), f"1/{day}/2024 9:00", customer, file_hour


def test_join_state_stores_only_matchable_lines(spark, tmp_path, zones):
    lines = [make_order_line(number, str(number), 2) for number in range(50)]
    lines += [
        make_order_line("C1", "7", -2),
        make_order_line("C2", "8", -3),
        make_order_line(50, "1", 1, 9),
        make_order_line("C3", "2", -1, 9),
    ]
    raw = RawTables(spark, write_tables(tmp_path / "raw", orders_raw=lines))
    for stream in replay.replay_as_stream([raw.orders]):
        pairs_df = cancellations.record_quick_cancellations(stream, zones)
    state_reader = spark.read.format("statestore").options(joinSide="left", batchId=0)
    sales_df = state_reader.load(zones.state_of(cancellations.NAME)).select(
        "value.sale_invoice_no"
    )

    assert_rows_equal(
        pairs_df.select("sale_invoice_no", "cancel_invoice_no"), [("7", "C1")]
    )
    assert_rows_equal(sales_df, [("7",), ("50",)])


def test_recommendation_votes_are_partitioned_by_customer_and_salt(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_OWNED_PER_TASK", 1)
    baskets = [*[("ann", "123")] * 3, *[("bob", "24")] * 4, ("cy", "12")]
    lines = [
        make_order_line(n, code, 1, 1, customer)[:5]
        for n, (customer, codes) in enumerate(baskets)
        for code in codes
    ]
    result_df = recommendations.recommend(
        orders(spark, *lines), date(2024, 2, 1), bestsellers=0
    )

    assert re.search(
        r"Exchange hashpartitioning\(customer_id#\d+, salt#", physical_plan(result_df)
    )
    assert_rows_equal(
        result_df.filter("customer_id = 'cy'"), [("cy", 1, "3"), ("cy", 2, "4")]
    )


@pytest.fixture
def kite_shop(tmp_path, configure) -> str:
    """Write six two-product invoices and disable auto-broadcast to simulate large dimensions."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return write_tables(
        tmp_path / "raw",
        orders_raw=[
            make_order_line(invoice, code, 2) for invoice in range(6) for code in "12"
        ],
        products_raw=[("1", "KITE", "1.5"), ("2", "STRING", "1")],
        customers_raw=[("ann", "Avalon")],
    )


def test_revenue_at_order_time_uses_shuffled_hash_joins(spark, kite_shop):
    revenue_df = QUERIES["revenue_at_order_time"](spark, kite_shop)
    assert physical_plan(revenue_df).count("ShuffledHashJoin") == 2
    assert_rows_equal(revenue_df, [(2024, 1, "Avalon", 12, 0, 30.0)])


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written with ``DataFrameWriter.parquet``."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def assert_pairs_shuffled_as_stripes(plans: list[str]) -> None:
    (pair_count_plan,) = [plan for plan in plans if "SortMergeJoin [sort_key" in plan]
    assert re.fullmatch(
        r"id#\w+, \d+", re.search(r"hashpartitioning\((.*?)\)", pair_count_plan)[1]
    )


def test_similar_product_pairs_are_shuffled_as_stripes(spark, kite_shop, written):
    QUERIES["similar_products"](spark, kite_shop)
    assert_pairs_shuffled_as_stripes(written)


def test_itemset_mining_skips_overlap_search_for_small_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "find_overlaps", stop)
    lines = [
        make_order_line(n, f"{n % 20}{suffix}", 1)[:5]
        for n in range(40)
        for suffix in "ABCD"
    ]
    assert (
        itemsets.mine_itemsets(orders(spark, *lines), min_baskets=2).count() == 20 * 15
    )


def test_itemsets_are_exact_when_only_some_baskets_are_wide(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 5)
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample("ABCDEFGHIJKLMN", size)) for size in [7, *[2, 4, 5] * 20]
    ]
    counts = Counter(
        items
        for b in baskets
        for size in range(1, 5)
        for items in combinations(b, size)
    )
    lines = [
        make_order_line(n, code, 1)[:5]
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    assert_rows_equal(
        itemsets.mine_itemsets(orders(spark, *lines), min_baskets=2),
        [
            (list(items), len(items), count)
            for items, count in counts.items()
            if count >= 2
        ],
    )


def test_small_files_are_restored_as_plain_text_and_packed_into_partitions(
    spark, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    archive = [
        (f"{n // 2}.csv", f"\ufeffa,b\r\n{n},é") for n in range(70 * parallelism)
    ]
    folder = tmp_path / "raw zone"
    replay.restore_files(make_df(spark, "file_name, csv_text", archive), str(folder))

    restored = [path.read_bytes().decode(errors="replace") for path in folder.iterdir()]
    assert sorted(restored) == sorted(f"{text}\n" for _, text in archive)
    with reading_small_files(spark):
        assert spark.read.text(str(folder)).rdd.getNumPartitions() <= parallelism + 1


def test_file_replay_does_not_create_a_directory_per_file(spark, tmp_path):
    text = f"{ORDER_HEADER}\n1,10,2,1/1/2024 9:00,ann"
    files = [(f"{n}.csv", datetime(2024, 1, 1), text) for n in range(3)]
    raw = RawTables(spark, write_tables(tmp_path / "raw", order_files=files))
    for _ in replay.replay_file_arrivals(raw.order_files):
        replayed_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "work-*/digest=*"
        )
        is_file_flags = [path.is_file() for path in replayed_paths]
    assert is_file_flags == [True] * 3


def test_sessions_are_merged_before_shuffle(spark, kite_shop, monkeypatch):
    plans, original_stop = [], StreamingQuery.stop

    def capture_plan_and_stop(query):
        plans.append(query._jsq.explainInternal(False))
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", capture_plan_and_stop)
    assert QUERIES["stream_invoice_sessions"](spark, kite_shop).count() == 6
    assert "MergingSessions" in plans[-1].split("Exchange")[-1]


def test_pagerank_shuffles_numeric_ids_and_returns_names(spark, written):
    scores_df = pagerank(
        make_df(spark, "a, b, weight int", [("kite", "string", 1)]), steps=2
    )
    assert re.search(r"Exchange hashpartitioning\(target#\d+L", written[-1])
    assert_rows_equal(scores_df, [("kite", 1, 0.5), ("string", 1, 0.5)])


def get_pricing_join_columns(plans: list[str]) -> str:
    """Return the columns projected from the joins that price the order lines."""
    matches = re.findall(
        r"Project \[(.* AS cents.*)\n.*Join(?:\(.*\))? \[stock_code", "".join(plans)
    )
    assert matches
    return " ".join(matches)


def test_publication_prunes_file_hour_from_pricing_join(spark, kite_shop, written):
    published_df = QUERIES["report_publication"](spark, kite_shop)
    assert "file_hour" not in get_pricing_join_columns(written)
    assert rows(published_df.select("as_of").distinct()) == [
        (datetime(2024, 1, 1, 10),)
    ]


def test_customer_rfm_prunes_invoice_no_from_pricing_join(
    spark, kite_shop, monkeypatch
):
    monkeypatch.setattr(
        "retail_marts.reports.customers.with_band_scores", lambda df, *_, **kwargs: df
    )
    rfm_df = QUERIES["customer_rfm"](spark, kite_shop)
    assert "invoice_no" not in get_pricing_join_columns([physical_plan(rfm_df)])
    assert_rows_equal(rfm_df, [("ann", 366, 6, 30.0)])


def test_basket_pairs_are_shuffled_as_stripes(spark, kite_shop, written):
    assert_rows_equal(
        QUERIES["basket_pairs"](spark, kite_shop), [("1", "2", 6, 1.0, 1.0, 1.0)]
    )
    assert_pairs_shuffled_as_stripes(written)


def test_pending_lines_are_found_without_except_all(spark, kite_shop, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "exceptAll", stop)
    result_df = QUERIES["stream_late_products"](spark, kite_shop)
    assert_rows_equal(
        result_df.select("status", "unit_price"), [("direct", 1.5), ("direct", 1.0)] * 6
    )


def test_join_does_not_shuffle_extra_hash_column(spark, kite_shop):
    quantiles_df = QUERIES["approx_invoice_quantiles"](spark, kite_shop)
    assert not re.search(r"Project \[.*hash\(", physical_plan(quantiles_df))
    assert_rows_equal(quantiles_df, [("Avalon", 6, 5.0, 5.0, 5.0)])


@pytest.mark.parametrize(
    ("limit", "join"), [("100b", "ShuffledHash"), ("10MB", "BroadcastHash")]
)
def test_line_pricing_uses_hash_joins(spark, kite_shop, configure, limit, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    averages_df = QUERIES["country_avg_transaction"](spark, kite_shop)
    assert physical_plan(averages_df).count(f"{join}Join") == 2
    assert_rows_equal(averages_df, [("Avalon", 5.0)])


@pytest.mark.parametrize("name", ["attach_price", "attach_country"])
def test_line_enrichment_avoids_sort(spark, kite_shop, name):
    enriched_df = QUERIES[name](spark, kite_shop)
    assert "Sort" not in physical_plan(enriched_df)
    assert enriched_df.count() == 12


def test_dedup_state_partitions_scale_with_expected_lines(
    spark, kite_shop, zones, monkeypatch
):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for stream in replay.replay_as_stream([RawTables(spark, kite_shop).orders]):
        deduplicated_df = dedup.store_distinct_lines(stream, zones, expected_lines=12)
    state_metadata_df = spark.read.format("state-metadata").load(
        zones.state_of(dedup.NAME)
    )

    assert deduplicated_df.count() == 12
    assert rows(state_metadata_df.select("numPartitions")) == [(12,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_customer_totals_prune_invoice_columns_from_pricing_join(
    spark, kite_shop, written
):
    totals_df = QUERIES["stream_customer_totals"](spark, kite_shop)
    assert "invoice_" not in get_pricing_join_columns(written)
    assert_rows_equal(
        totals_df.select("customer_id", "invoice_count", "revenue"), [("ann", 6, 30.0)]
    )


def test_product_family_edges_are_shuffled_as_stripes(spark, kite_shop, written):
    assert_rows_equal(
        QUERIES["product_families"](spark, kite_shop), [("1", "1", 2), ("2", "1", 2)]
    )
    assert_pairs_shuffled_as_stripes(written)


def test_revenue_cube_prunes_invoice_no_from_pricing_join(spark, kite_shop, written):
    cube_df = QUERIES["revenue_cube"](spark, kite_shop)
    assert "invoice_no" not in get_pricing_join_columns(
        [*written, physical_plan(cube_df)]
    )
    assert_rows_equal(
        cube_df.select("revenue", "invoice_count", "customer_count"), [(30.0, 6, 1)] * 6
    )


def test_hourly_load_prices_lines_with_shuffled_hash_join(spark, kite_shop, written):
    reports_df = QUERIES["stream_fact_load"](spark, kite_shop)
    assert re.search(r"AS cents.*\n.*ShuffledHashJoin \[stock_code", "".join(written))
    assert_rows_equal(reports_df.select("total_revenue").dropna(), [(30.0,)])


@pytest.mark.parametrize(
    "threshold", [OverlapThreshold(6), OverlapThreshold(2, Fraction(1, 10))]
)
def test_few_large_groups_are_counted_with_small_groups_using_int_ids(
    spark, written, threshold
):
    rng = random.Random(7)
    groups = [rng.sample(range(30), size) for size in [17, 9, *[2, 3, 4] * 60]]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count
        >= max(
            threshold.shared,
            threshold.jaccard * (item_counts[a] + item_counts[b] - count),
        )
    ]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    overlaps = find_overlaps(
        make_df(spark, "group int, item int", members), threshold, tile_size=4
    )

    assert expected
    assert_rows_equal(overlaps.pairs, expected)
    assert "held#" not in "".join([*written, physical_plan(overlaps.pairs)])
    assert re.search(r"Exchange hashpartitioning\(id#\d+, ", written[-1])


def test_only_oversized_baskets_are_split_across_files(spark, written, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    purchases = [(str(n), str(n + k)) for n in range(40) for k in range(5)]
    purchases += [("giant", str(code)) for code in range(200)]
    lines = [make_order_line(invoice, code, 1)[:5] for invoice, code in purchases * 2]
    baskets_df = build_baskets(orders(spark, *lines), "invoice_no")
    file_counts_df = (
        baskets_df.select("group", "_metadata.file_name")
        .distinct()
        .groupBy("group")
        .count()
    )

    assert_rows_equal(baskets_df, purchases)
    assert_rows_equal(file_counts_df.filter("count > 1").select("group"), [("giant",)])
    assert written[-1].count("Exchange") == 1


def test_hourly_load_aggregates_before_pricing_and_counts_only_priced_invoices(
    spark, tmp_path, written, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    int_max = 2**31 - 1
    lines = [
        make_order_line(1, "1", int_max),
        make_order_line(1, "1", int_max),
        make_order_line(1, "2", 1),
    ]
    lines += [
        make_order_line(2, "2", 1),
        make_order_line(2, "3", 1),
        make_order_line(3, "1", "x"),
        make_order_line(3, None, 1),
    ]
    lines += [
        make_order_line(4, "1", 2),
        make_order_line(4, "1", -2),
        (None, *make_order_line(5, "1", 4)[1:]),
    ]
    raw_dir = write_tables(
        tmp_path / "raw",
        orders_raw=lines,
        products_raw=[("1", "KITE", "1.5"), ("2", "STRING", None)],
        customers_raw=[("ann", "Avalon")] * 2,
    )
    reports_df = QUERIES["stream_fact_load"](spark, raw_dir)

    assert "invoice_no" not in get_pricing_join_columns(written)
    assert_rows_equal(
        reports_df.select("total_revenue").dropna(), [(6.0 * int_max + 12,)]
    )
    assert_rows_equal(
        reports_df.select("avg_transaction_value").dropna(), [(3.0 * int_max,)]
    )


@pytest.mark.parametrize("words", [1, 2**18])
def test_bitmap_anti_join_is_exact_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    keys = [(str(number),) for number in range(300)]
    excluded_df = make_df(spark, "key", [*keys[:40] * 2, (None,)])
    result_df = joins.bitmap_anti_join(
        make_df(spark, "key", [*keys * 2, (None,)]), excluded_df, ["key"]
    )
    assert_rows_equal(result_df, [*keys[40:] * 2, (None,)])


def test_low_priced_lines_are_candidates_only_in_months_with_too_few_high_priced(
    spark, monkeypatch
):
    monkeypatch.setattr(top_prices, "_SHORTLIST", 1)
    products_df = products(
        spark, ("2", "KITE", "9"), ("1", "SAIL", "9"), ("3", "STRING", "1")
    )
    codes_by_ts = {"1/1/2024 9:00": "11123", "2/1/2024 9:00": "1134", None: "1112"}
    orders_df = orders(
        spark,
        *[("1", c, "1", ts, "ann") for ts in codes_by_ts for c in codes_by_ts[ts]],
    )
    candidates_df = top_prices.filter_candidate_lines(orders_df, products_df)

    assert_rows_equal(
        candidates_df.select("stock_code"), [(code,) for code in "111" + "1134" + "111"]
    )
    assert_rows_equal(
        top_prices.top_priced_lines(candidates_df, products_df),
        rows(top_prices.top_priced_lines(orders_df, products_df)),
    )


def test_csv_export_writes_small_compressed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "_LINES_PER_CSV_FILE", 2)
    lines = [make_order_line(number, "1", 1)[:5] for number in range(5)]
    source = replay.export_csv(
        orders(spark, *lines).coalesce(1), ORDER_HEADERS, str(tmp_path)
    )

    assert [path.suffix for path in tmp_path.glob("part-*")] == [".gz"] * 3
    assert_rows_equal(read_orders(spark, source), lines)
