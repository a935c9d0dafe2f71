"""Incrementally update customer lifetime totals and the country ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from retail_marts.config import Zones
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS
from retail_marts.operators.upsert import upsert
from retail_marts.operators.valuation import with_line_value
from retail_marts.reports.countries import rank_countries
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.ledgers import (
    merge_by_sum,
    update_revenue_ledger,
    register_new_keys,
    open_seen_invoices_table,
    upsert_by,
)
from retail_marts.streaming.runner import cached, for_each_batch


def update_customer_totals(
    lines: DataFrame, products: DataFrame, zones: Zones
) -> DataFrame:
    """Merge new order lines into each customer's lifetime totals, and return the table.

    Previously counted invoices are stored as separate rows rather than as a set per customer,
    because the set for a marketplace account would be too large for a single task.
    """
    spark = lines.sparkSession
    name = "customer_totals"
    buckets = zones.key_buckets
    totals = SnapshotTable.bucketed(
        spark, zones.output_of(name), col("customer_id"), buckets
    )
    seen_invoices = open_seen_invoices_table(
        spark, f"{zones.state_of(name)}/invoices", buckets
    )
    merge_fn = merge_by_sum(
        ["customer_id"],
        ["invoice_count", "cents"],
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_preaggregate_invoices(batch)) as invoices:
            invoice_keys = invoices.select("customer_id", "invoice_no").dropna()
            new_invoices = register_new_keys(invoice_keys, seen_invoices, batch_id)
            revenue = with_line_value(batch, products).select("customer_id", "cents")
            with cached(_customer_totals(invoices, new_invoices, revenue)) as changes:
                update_revenue_ledger(
                    totals, changes, upsert_by("customer_id", merge_fn), batch_id
                )

    customer_lines = lines.select(ORDER_COLUMNS).filter(col("customer_id").isNotNull())
    for_each_batch(customer_lines, process_batch, f"{zones.state_of(name)}/progress")
    return totals.read().drop("cents")


def update_top_countries(
    updates: DataFrame, first_load: DataFrame, zones: Zones
) -> DataFrame:
    """Apply a stream of raw customer updates, then overwrite and return the country ranking.

    More rows may still arrive for the latest ``batch_date`` and make a country change ambiguous.
    That day's rows are therefore stored as pending alongside the accounts. They count towards the
    ranking, but are finalized only when their bucket receives a later ``batch_date``.
    """
    name = "current_top_countries"
    path = f"{zones.state_of(name)}/accounts"
    key = col(CUSTOMERS.key)
    accounts = SnapshotTable.bucketed(
        updates.sparkSession, path, key, zones.key_buckets
    )
    if accounts.latest() is None:
        accounts.replace(_mark_finalized(CUSTOMERS.accepted(first_load)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            accounts.update(batch, _finalize_previous_days, batch_id)

    valid_updates = CUSTOMERS.accepted(updates).select(*CUSTOMERS.columns, "batch_date")
    for_each_batch(valid_updates, process_batch, f"{zones.state_of(name)}/progress")
    ranking = rank_countries(
        upsert(*_split_finalized_and_pending(accounts.read()), CUSTOMERS.key)
    )
    return publish(ranking, zones.output_of(name), single_file=True)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``update_customer_totals``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(raw.orders):
        totals = update_customer_totals(lines, PRODUCTS.accepted(raw.products), zones)
    return totals


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily customer batches through ``update_top_countries``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    for updates in replay.replay_arrivals(raw.customer_updates, "batch_date"):
        ranking = update_top_countries(updates, raw.customers, zones)
    return ranking


def _preaggregate_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate by customer and invoice before any join, while invoice lines are co-located."""
    return (
        cast_orders(lines)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("first_order_at"),
            F.max("invoice_date").alias("last_order_at"),
        )
    )


def _customer_totals(
    invoices: DataFrame, new_invoices: DataFrame, revenue: DataFrame
) -> DataFrame:
    return (
        invoices.unionByName(
            new_invoices.withColumn("is_new", lit(1)), allowMissingColumns=True
        )
        .unionByName(revenue, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            count("is_new").alias("invoice_count"),
            F.sum("cents").alias("cents"),
        )
    )


def _mark_finalized(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *CUSTOMERS.columns, lit(None).cast("date").alias("batch_date")
    )


def _split_finalized_and_pending(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into finalized accounts and pending updates."""
    is_pending = col("batch_date").isNotNull()
    return stored.filter(~is_pending).drop("batch_date"), stored.filter(is_pending)


def _finalize_previous_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    accounts, pending = _split_finalized_and_pending(stored.unionByName(batch))
    latest_date = lit(pending.agg(F.max("batch_date")).first()[0])
    to_finalize = pending.filter(col("batch_date") < latest_date)
    still_pending = pending.filter(col("batch_date") == latest_date)
    return _mark_finalized(upsert(accounts, to_finalize, CUSTOMERS.key)).unionByName(
        still_pending
    )
