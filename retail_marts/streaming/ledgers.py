"""Helpers for merging a micro-batch into a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, struct

from retail_marts.functions.money import to_money
from retail_marts.sources.snapshots import MergeFn, SnapshotTable


def merge_by_sum(
    keys: Sequence[str], sum_columns: Sequence[str], *extra_aggs: Column
) -> MergeFn:
    """Return a merge function that sums ``sum_columns`` by key and applies ``extra_aggs``."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in sum_columns]
        merged = stored.unionByName(batch).groupBy(*keys).agg(*sums, *extra_aggs)
        return merged.select(stored.columns)

    return merge


def update_revenue_ledger(
    ledger: SnapshotTable, totals: DataFrame, merge_fn: MergeFn, batch_id: int
) -> None:
    """Merge a batch's totals into a ledger, and derive ``revenue`` from the exact ``cents``."""
    revenue = to_money(col("cents"))

    def merge_cents(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return merge_fn(stored.drop("revenue"), batch.drop("revenue")).withColumn(
            "revenue", revenue
        )

    ledger.update(totals.withColumn("revenue", revenue), merge_cents, batch_id)


def upsert_by(key: str, merge_fn: MergeFn | None = None) -> MergeFn:
    """Return a merge function that upserts a batch by ``key``, which must be unique on both sides.

    Matching stored rows are replaced by the batch's rows, or merged with them by ``merge_fn``.
    """

    def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
        updates = (
            merge_fn(stored.join(batch, key, "left_semi"), batch) if merge_fn else batch
        )
        return stored.join(batch, key, "left_anti").unionByName(updates)

    return upsert


def open_seen_invoices_table(
    spark: SparkSession, path: str, num_buckets: int
) -> SnapshotTable:
    """Open a bucketed table for ``register_new_keys``, for keys that include ``invoice_no``.

    Invoice numbers that differ only in their last four characters share a bucket. The numbers are
    sequential, so an hourly batch touches few buckets regardless of the size of the history.
    """
    invoice_prefix = left("invoice_no", length("invoice_no") - 4)
    return SnapshotTable.bucketed(spark, path, invoice_prefix, num_buckets)


def register_new_keys(
    keys: DataFrame, seen_table: SnapshotTable, batch_id: int
) -> DataFrame:
    """Append the previously unseen ``keys`` to ``seen_table``, and return them.

    ``keys`` must be distinct. This enables exact distinct counts, which streaming aggregations
    don't support. A retried batch gets the same result, and key comparison is null-safe. Only the
    partitions that the keys touch are read, and they are filtered to the batch's keys before any
    shuffle.
    """
    seen_table.compact()
    snapshot = seen_table.latest()
    if snapshot is None:
        return seen_table.append(keys, batch_id)
    key = struct(*keys.columns).alias("key")
    batch_keys = keys.select(key)
    stored_keys = seen_table.read(snapshot, seen_table.labels_touched(snapshot, keys))
    matched_keys = stored_keys.select(key).join(batch_keys, "key", "left_semi")
    return seen_table.append(
        batch_keys.join(matched_keys, "key", "left_anti").select("key.*"), batch_id
    )
