"""Tests for physical plan properties that matter only at scale."""

import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from retail_marts.baskets.itemsets import mine_itemsets
from retail_marts.catalog import QUERIES
from retail_marts.config import CsvSource
from retail_marts.operators import graph, overlap
from retail_marts.operators.conform import filter_purchases
from retail_marts.operators.upsert import upsert
from retail_marts.operators.valuation import with_line_value
from retail_marts.schemas import CUSTOMER_HEADERS
from retail_marts.sources import csv_files
from retail_marts.sources.raw_tables import RawTables
from tests.support import TABLE_COLUMNS, orders, physical_plan, products

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_skewed_partition_is_split_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 50,
        }
    )
    orders_df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 10, id % 997)) AS stock_code", "hash(id) AS quantity"
    )
    products_df = products(spark, *[(str(code), "KITE", "1") for code in range(997)])
    totals_df = (
        with_line_value(orders_df, products_df)
        .groupBy("stock_code")
        .agg(F.sum("cents"))
    )

    assert len(totals_df.collect()) == 997
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize(
    "name",
    ["country_revenue", "price_volume", "monthly_top_prices", "revenue_at_order_time"],
)
def test_dimension_joins_do_not_force_broadcast(spark, small_shop, configure, name):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in physical_plan(QUERIES[name](spark, small_shop))


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_countries", "TakeOrderedAndProject"),
        ("monthly_top_prices", r"WindowGroupLimit \[year.*Partial"),
        ("country_top_products", r"WindowGroupLimit \[country.*Partial"),
        ("price_volume", "ReadSchema: struct<stock_code:string,quantity:string>"),
        ("validate_products", r"PushedFilters: \[IsNotNull"),
    ],
)
def test_limits_projections_and_filters_are_pushed_down(spark, small_shop, name, step):
    assert re.search(step, physical_plan(QUERIES[name](spark, small_shop)))


@pytest.mark.parametrize("name", ["typed_orders"])
def test_multi_file_table_scans_do_not_shuffle(spark, small_shop, tmp_path, name):
    for table in TABLE_COLUMNS:
        (tmp_path / f"{table}.parquet").mkdir()
        for part in range(spark.sparkContext.defaultParallelism):
            shutil.copyfile(
                f"{small_shop}/{table}.parquet", tmp_path / f"{table}.parquet/{part}"
            )

    assert "Exchange" not in physical_plan(QUERIES[name](spark, str(tmp_path)))


def test_small_batch_upsert_does_not_shuffle_target_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    target_df = spark.range(100_000).withColumn("units", lit(1))
    merged_df = upsert(target_df, spark.range(5).withColumn("units", lit(2)), "id")

    assert "Exchange hashpartitioning" not in physical_plan(merged_df)
    assert merged_df.agg(F.sum("units")).first()[0] == 100_005


def test_price_and_volume_shuffles_each_side_once(spark, small_shop, configure):
    configure(NO_BROADCAST_CONF)
    assert (
        physical_plan(QUERIES["price_volume"](spark, small_shop)).count("Exchange") == 2
    )


@pytest.mark.parametrize("name", ["invoice_totals", "revenue_at_order_time"])
def test_orders_are_scanned_once(spark, small_shop, name):
    assert (
        physical_plan(QUERIES[name](spark, small_shop)).count("orders_raw.parquet") == 1
    )


@pytest.fixture
def plans_stored_by(monkeypatch, configure):
    """Return a helper that captures the physical plan of each scratch table a module writes."""
    configure(NO_BROADCAST_CONF)

    def capture_plans(module) -> list[str]:
        plans = []
        original_scratch_table = module.scratch_table

        def record_and_write(df, *args):
            plans.append(physical_plan(df))
            return original_scratch_table(df, *args)

        monkeypatch.setattr(module, "scratch_table", record_and_write)
        return plans

    return capture_plans


def test_pagerank_shuffles_only_scores_between_iterations(spark, plans_stored_by):
    plans = plans_stored_by(graph)
    edges_df = spark.range(1, 50).selectExpr("id AS a", "id DIV 3 AS b", "1 AS weight")
    graph.pagerank(edges_df, steps=4)

    final_plan = plans[-1]
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(node#\w+, salt.*ENSURE", final_plan)
        )
        == 4
    )
    assert len(re.findall(r"Exchange hashpartitioning\(target", final_plan)) == 4


def test_itemset_mining_expands_groups_once_per_level(spark, plans_stored_by):
    plans = plans_stored_by(overlap)
    order_rows = [
        (str(invoice), code, "1", None, None) for invoice in range(2) for code in "123"
    ]

    assert (
        mine_itemsets(orders(spark, *order_rows), min_baskets=2, max_size=3).count()
        == 7
    )
    assert sum(plan.count("SortMergeJoin [sort_key") for plan in plans) == 2


@pytest.mark.parametrize("options", [{}, {"quote": "'"}])
def test_header_detection_avoids_sort_aggregate(
    spark, tmp_path, plans_stored_by, options
):
    plans = plans_stored_by(csv_files)
    (tmp_path / "accounts.csv").write_text("CustomerID,Country\n1,Avalon\n")
    df = csv_files.read_by_header(
        spark, [CsvSource(str(tmp_path), options)], CUSTOMER_HEADERS
    )

    assert not any("SortAggregate" in plan for plan in plans)
    assert not re.search("FileScan (csv|text)", physical_plan(df))


def test_date_filters_do_not_reparse_timestamp(spark, small_shop):
    recent_df = filter_purchases(RawTables(spark, small_shop).orders).filter(
        year("invoice_date") > 2023
    )
    assert physical_plan(recent_df).count("gettimestamp") == 1
