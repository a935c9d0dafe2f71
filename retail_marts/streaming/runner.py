"""Run streaming queries that process all available input and then stop."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from retail_marts.session import ROWS_PER_TASK, default_settings, is_local
from retail_marts.sources.storage import Folder

# State that grows with order volume doesn't fit on the heap, so use RocksDB unless the session
# configures another state store.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, progress: str
) -> None:
    """Resume from the checkpoint at ``progress``, process all available input, and stop.

    Raises ``RuntimeError`` if a watermark dropped any rows.
    """
    defaults = STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": _default_state_partitions(spark)
    }
    with default_settings(spark, defaults):
        query = (
            writer.option("checkpointLocation", progress)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_operators = [
        operator for batch in query.recentProgress for operator in batch.stateOperators
    ]
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    ):
        raise RuntimeError(
            f"{dropped_count} rows came out of order within one run of {progress}"
        )


@contextmanager
def state_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Give streams started in this block enough state partitions for the expected ``rows``.

    Spark fixes the number of state partitions on a stream's first run. The input is also read in
    small splits, since order lines take about twenty times their Parquet size in memory.
    """
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = math.ceil(rows / ROWS_PER_TASK)
    defaults = {
        "spark.sql.files.maxPartitionBytes": "8m",
        conf_key: _default_state_partitions(spark),
    }
    with default_settings(spark, defaults):
        original_partitions = spark.conf.get(conf_key)
        spark.conf.set(conf_key, max(int(original_partitions), min_partitions))
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_partitions)


def append_to_table(stream: DataFrame, path: str, progress: str) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the table."""
    spark = stream.sparkSession
    run_available_now(
        spark, stream.writeStream.format("parquet").option("path", path), progress
    )
    return spark.read.schema(stream.schema.toDDL()).parquet(path)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], progress: str
) -> None:
    """Call ``handler`` with each micro-batch and its ID; aggregations emit only updated rows.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent. Until the
    first input arrives it receives an empty batch with ID -1, so that its tables always exist.
    """
    spark = stream.sparkSession
    run_available_now(
        spark, stream.writeStream.outputMode("update").foreachBatch(handler), progress
    )
    if not has_committed_batch(spark, progress):
        handler(spark.createDataFrame([], stream.schema), -1)


def has_committed_batch(spark: SparkSession, progress: str) -> bool:
    """Return whether the checkpoint at ``progress`` contains a committed batch."""
    return bool(Folder(spark, f"{progress}/commits").names())


def read_checkpoint_watermark(spark: SparkSession, progress: str) -> int | None:
    """Return the next batch's watermark in epoch milliseconds, or None if there is none yet."""
    commits = Folder(spark, f"{progress}/commits")
    batch_ids = [name for name in commits.names() if name.isdigit()]
    if not batch_ids:
        return None
    commit_json = commits.read_text(max(batch_ids, key=int)).splitlines()[-1]
    return json.loads(commit_json)["nextBatchWatermarkMs"] or None


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within this block. Lost partitions are recomputed from the source files.

    The cache is materialized eagerly so that Spark knows the batch's actual size and, if it is
    small, broadcasts it instead of shuffling the stored table that it is joined to.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def _default_state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions.

    They are never coalesced, and Spark's default of 200 would overload a single machine.
    """
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
