"""Upsert batches of full records into a keyed table.

Within each batch:

* all rows with a new key are inserted, as are rows with a null key;
* a single row for an existing key overwrites every existing row of that key, nulls included;
* multiple rows for an existing key are ambiguous, so they are refused and change nothing.

Nothing is deleted. A key's final state therefore depends only on the first batch that contains it
and the last batch that contains it exactly once, so any number of batches can be merged in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    first,
    last,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from retail_marts.operators.joins import lookup_join
from retail_marts.sources.storage import checkpoint, scratch_table

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
REFUSED = "refused"

# Existing rows are treated as a batch that is older than any other.
_STORED_BATCH_ID = -(2**31)


def merge(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the merged table's rows and the refused rows, distinguished by ``action``.

    ``updates`` is one batch, or one per ``batch_date`` if it has that column. It must have the
    target's columns; any others are passed through on inserted and refused rows.

    Only target rows whose key appears in the updates are grouped and sorted. If the update keys
    are small enough to broadcast, the rest of the target is not shuffled.
    """
    update_keys = scratch_table(updates.select(key).distinct())
    unchanged = lookup_join(target, update_keys, [key], "left_anti").withColumn(
        "action", lit(KEPT)
    )
    merged = _merge_rows(
        lookup_join(target, update_keys, [key], "left_semi"), updates, key
    )
    return checkpoint(merged).unionByName(unchanged, allowMissingColumns=True)


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply ``merge`` and return the updated table, without refused rows or extra columns."""
    return (
        merge(target, updates, key)
        .filter(col("action") != REFUSED)
        .select(*target.columns)
    )


def build_key_history(
    target: DataFrame, updates: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the merge history, with one row per key and ``batch_date``.

    A key's existing rows come first, as a ``kept`` entry with a null date. ``row_count`` counts the
    entry's rows, and ``lowest`` and ``highest`` are their min and max structs of ``value_columns``.
    """
    batch_date = when(col("_batch") != _STORED_BATCH_ID, date_from_unix_date("_batch"))
    record = struct(*value_columns)
    min_max_aggregates = F.min(record).alias("lowest"), F.max(record).alias("highest")
    history = _summarize_key_batches(
        _union_batches(target, updates), key, *min_max_aggregates
    )
    return history.withColumn("batch_date", batch_date).drop("_batch")


def compact_batches(updates: DataFrame, key: str) -> DataFrame:
    """Compact dated batches into one, keeping each key's latest batch and all null-key rows."""
    latest_dates = updates.groupBy(key).agg(F.max("batch_date").alias("_last"))
    is_current = col(key).isNull() | (col("batch_date") == col("_last"))
    return (
        lookup_join(updates, latest_dates, [key])
        .filter(is_current)
        .drop("batch_date", "_last")
    )


def _merge_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    value_columns = [column for column in target.columns if column != key]
    key_window = (
        Window.partitionBy(key)
        .orderBy("_batch")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    latest_update = last(
        when(col("action") == UPDATED, col("record")), ignorenulls=True
    )
    all_rows = _union_batches(target, updates)
    batch_actions = (
        _summarize_key_batches(
            all_rows, key, first(struct(*value_columns)).alias("record")
        )
        .select(key, "_batch", "action", latest_update.over(key_window).alias("_new"))
        .filter(col("action") != UPDATED)
    )

    is_existing = col("_batch") == _STORED_BATCH_ID
    has_update = col("_new").isNotNull()
    action = (
        when(is_existing, when(has_update, UPDATED).otherwise(KEPT))
        .when(col(key).isNull(), INSERTED)
        .otherwise(col("action"))
    )
    should_update = has_update & (col("action") != REFUSED)
    return (
        lookup_join(all_rows, batch_actions, [key, "_batch"])
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .withColumns(
            {
                c: when(should_update, col("_new")[c]).otherwise(col(c))
                for c in value_columns
            }
        )
        .drop("_batch", "_new")
    )


def _union_batches(target: DataFrame, updates: DataFrame) -> DataFrame:
    missing_columns = [
        column for column in target.columns if column not in updates.columns
    ]
    if missing_columns:
        raise ValueError(f"The updates lack the columns {missing_columns}")
    batch_id = unix_date("batch_date") if "batch_date" in updates.columns else lit(0)
    return target.withColumn("_batch", lit(_STORED_BATCH_ID)).unionByName(
        updates.withColumn("_batch", batch_id), allowMissingColumns=True
    )


def _summarize_key_batches(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key and batch, and assign its ``action``.

    Aggregating first limits each key's window partition to one row per batch.
    """
    is_first_batch = row_number().over(Window.partitionBy(key).orderBy("_batch")) == 1
    action = (
        when(col("_batch") == _STORED_BATCH_ID, KEPT)
        .when(is_first_batch, INSERTED)
        .when(col("row_count") == 1, UPDATED)
        .otherwise(REFUSED)
    )
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key, "_batch")
        .agg(count("*").alias("row_count"), *aggregates)
        .withColumn("action", action)
    )
