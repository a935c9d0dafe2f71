"""Upsert batches of new and changed records into stored tables.

See ``operators.upsert`` for the merge rules. Tables are versioned, so each run commits atomically.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from retail_marts.config import KEY_BUCKETS, Zones
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS, Dimension
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.upsert import (
    INSERTED,
    KEPT,
    REFUSED,
    compact_batches,
    merge,
)
from retail_marts.session import run_concurrently
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish, write_rejects
from retail_marts.sources.snapshots import Snapshot, SnapshotTable, next_version
from retail_marts.sources.storage import Folder, scratch_table, scratch_zones

log = logging.getLogger(__name__)


def upsert_table(
    path: str,
    key: str,
    batch: DataFrame,
    error_path: str,
    num_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert a batch into the table at ``path``, creating the table from the batch if needed.

    Only buckets containing the batch's keys are rewritten. Rejected rows are written to
    ``error_path``. Returns the stored and rejected rows with an ``action`` column.
    """
    table = SnapshotTable.bucketed(batch.sparkSession, path, col(key), num_buckets)
    snapshot = table.latest()
    if snapshot is None:
        table.replace(batch)
        return table.read().withColumn("action", lit(INSERTED))

    affected_buckets = table.labels_touched(snapshot, batch)
    target = table.read(snapshot, affected_buckets)
    merged = merge(target, batch, key)
    is_rejected = col("action") == REFUSED
    write_rejects(merged.filter(is_rejected), error_path)
    table.rewrite(
        snapshot, affected_buckets, merged.filter(~is_rejected).select(target.columns)
    )
    unaffected = table.read(snapshot, snapshot.without(affected_buckets)).withColumn(
        "action", lit(KEPT)
    )
    return merged.unionByName(unaffected, allowMissingColumns=True)


def update_dimension(
    dimension: Dimension, initial_load: DataFrame, updates: DataFrame, zones: Zones
) -> DataFrame:
    """Apply the unprocessed rows of the raw ``updates`` and return the updated dimension.

    If the table does not exist, it is created from the raw ``initial_load``. Each run journals the
    rows it processes so that late-arriving batches, whole or partial, can be detected. Their keys
    are replayed from the initial load, giving the same result as if they had arrived on time.

    Invalid and ambiguous rows are quarantined in raw form. The journal and quarantine are
    partitioned by the version being created, so a retry overwrites an interrupted run's output.
    """
    spark = updates.sparkSession
    name = dimension.upserted_name
    key = dimension.key
    table = SnapshotTable.bucketed(
        spark, zones.output_of(name), col(key), zones.key_buckets
    )
    snapshot = table.latest()
    journal_path = f"{zones.state_of(name)}/taken"
    initial_load = initial_load.select(dimension.columns)
    pending = updates.select(*dimension.columns, "batch_date")

    if snapshot is None:
        affected_buckets = []
        to_validate = pending.unionByName(initial_load, allowMissingColumns=True)
        merged, ambiguous = _apply_batches(
            dimension, dimension.accepted(initial_load), pending
        )
    else:
        processed = _read_journal(journal_path, snapshot, pending)
        is_after_watermark = coalesce(
            unix_date("batch_date") > snapshot.progress, lit(False)
        )
        late_rows = _find_unprocessed_rows(
            pending.filter(~is_after_watermark), processed
        )
        to_validate = pending = pending.filter(is_after_watermark).unionByName(
            late_rows
        )
        if pending.isEmpty():
            return table.read()
        affected_buckets = table.labels_touched(snapshot, pending)
        target = table.read(snapshot, affected_buckets)
        if late_count := late_rows.count():
            log.warning(
                "%d rows for %s came late; their keys are replayed", late_count, name
            )
            initial_rows = lookup_join(
                dimension.accepted(initial_load), late_rows, [key], "left_semi"
            )
            replay_target = lookup_join(
                target, late_rows, [key], "left_anti"
            ).unionByName(initial_rows)
            history = lookup_join(processed, late_rows, [key], "left_semi")
            merged, ambiguous = _replay_batches(
                dimension, replay_target, history, pending
            )
        else:
            merged, ambiguous = _apply_batches(dimension, target, pending)

    version_partition = f"version={next_version(snapshot)}"
    rejects = dimension.rejected(to_validate).unionByName(ambiguous)
    previous_watermark = lit(snapshot.progress if snapshot else None).cast("int")
    watermark, *_ = run_concurrently(
        spark,
        lambda: pending.agg(
            greatest(unix_date(F.max("batch_date")), previous_watermark)
        ).first()[0],
        lambda: write_rejects(rejects, f"{zones.errors_of(name)}/{version_partition}"),
        lambda: publish(pending, f"{journal_path}/{version_partition}"),
    )
    table.rewrite(snapshot, affected_buckets, merged, progress=watermark)
    return table.read()


def product_daily_upsert(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Upsert all pending daily batches and return the product dimension."""
    raw = RawTables(spark, data_dir)
    zones = zones or scratch_zones(spark)
    return update_dimension(PRODUCTS, raw.products, raw.product_updates, zones)


def customer_daily_upsert(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Upsert all pending daily batches and return the customer dimension."""
    raw = RawTables(spark, data_dir)
    zones = zones or scratch_zones(spark)
    return update_dimension(CUSTOMERS, raw.customers, raw.customer_updates, zones)


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the unvalidated accounts in a single merge and return each row with its action.

    The initial export creates a new table, and the batch holds the latest change per account.
    """
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    path = zones.output_of("accounts")
    error_path = zones.errors_of("accounts")
    key = CUSTOMERS.key
    upsert_table(path, key, raw.customers, error_path)
    return upsert_table(
        path, key, compact_batches(raw.customer_updates, key), error_path
    )


def _apply_batches(
    dimension: Dimension, target: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge raw batches into ``target``. Return the result and the ambiguous rows in raw form."""
    valid_updates = dimension.accepted(
        updates.withColumn("as_sent", struct(*updates.columns))
    )
    merged = merge(target, valid_updates, dimension.key)
    is_rejected = col("action") == REFUSED
    ambiguous = merged.filter(is_rejected).select(
        "as_sent.*", lit("ambiguous").alias("failed_rules")
    )
    return merged.filter(~is_rejected).select(dimension.columns), ambiguous


def _replay_batches(
    dimension: Dimension, target: DataFrame, history: DataFrame, pending: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run ``_apply_batches`` on past and pending rows without re-reporting quarantined rows."""
    merged, ambiguous = _apply_batches(dimension, target, history.unionByName(pending))
    _, quarantined = _apply_batches(dimension, target, history)
    return merged, ambiguous.exceptAll(quarantined)


def _read_journal(path: str, snapshot: Snapshot, template: DataFrame) -> DataFrame:
    """Read the rows processed as of ``snapshot``, ignoring uncommitted runs."""
    Folder(template.sparkSession, path).create()
    journal = template.sparkSession.read.schema(
        f"{template.schema.toDDL()}, version INT"
    ).parquet(path)
    return journal.filter(col("version") <= snapshot.version).drop("version")


def _find_unprocessed_rows(updates: DataFrame, processed: DataFrame) -> DataFrame:
    """Return unprocessed updates, comparing rows only for days whose checksums differ."""

    def compute_checksums(df: DataFrame) -> DataFrame:
        checksum = F.sum(xxhash64(to_json(struct(*df.columns))).cast("decimal(38)"))
        return df.groupBy(col("batch_date").alias("day")).agg(count("*"), checksum)

    changed_days = scratch_table(
        compute_checksums(updates).subtract(compute_checksums(processed)).select("day")
    )
    join_condition = col("batch_date").eqNullSafe(col("day"))
    updates, processed = (
        df.join(changed_days, join_condition, "left_semi")
        for df in (updates, processed)
    )
    return scratch_table(updates.exceptAll(processed))
