"""Compact the order table into a few large files per month without blocking readers."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from retail_marts.functions.dates import DAY, period_number, year_and_month
from retail_marts.operators.conform import cast_orders
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable, month_partition
from retail_marts.sources.storage import scratch_zones

NAME = "order_table"
MAX_FILE_ROWS = 1_000_000


class OrderTable:
    """Typed order lines, partitioned by arrival day on load and by order month after compaction.

    The table is versioned, so readers see each row exactly once, even during a load or compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        arrival_day = period_number(col("file_hour"), DAY).cast("string")
        self._loaded = SnapshotTable(
            spark, path, concat_ws("", lit("day"), arrival_day)
        )
        self._compacted = SnapshotTable(spark, path, _month_partition_label())

    def read(self) -> DataFrame:
        return self._compacted.read()

    def load(self, orders: DataFrame, step: int) -> None:
        """Append order lines with a ``file_hour``. Retrying the latest ``step`` is a no-op."""
        self._loaded.append(cast_orders(orders), step)

    def compact(
        self, max_file_rows: int = MAX_FILE_ROWS, remove_replaced: bool = False
    ) -> None:
        """Rewrite each month that has new rows into at most twice the minimum number of files.

        ``remove_replaced`` deletes only superseded files written by this instance. Files from
        earlier runs must be cleaned up separately; see ``SnapshotTable.unused_folders``.
        """
        table = self._compacted
        snapshot = table.latest()
        if day_partitions := [
            p for p in (snapshot.folders if snapshot else []) if p.startswith("day")
        ]:
            partitions = day_partitions + table.labels_touched(
                snapshot, table.read(snapshot, day_partitions)
            )
            df = _repartition_for_write(table.read(snapshot, partitions), max_file_rows)
            table.rewrite(snapshot, partitions, df, snapshot.progress, max_file_rows)
        if remove_replaced:
            self._loaded.remove_own_unused()
            table.remove_own_unused()


def summarize_months(orders: DataFrame) -> DataFrame:
    """Return order statistics and the file count for each order month of a stored table."""
    by_month = orders.withColumns(year_and_month(col("invoice_date")))
    by_month = by_month.withColumn("file", input_file_name())
    return by_month.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        coalesce(F.sum("quantity"), lit(0)).alias("units"),
        count_distinct("invoice_no").alias("invoice_count"),
        F.max("file_hour").alias("last_file_hour"),
        count_distinct("file").alias("file_count"),
    )


def order_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw orders into daily partitions, compact them, and return a monthly summary."""
    table = OrderTable(spark, scratch_zones(spark).output_of(NAME))
    table.load(RawTables(spark, data_dir).orders, step=0)
    table.compact(remove_replaced=True)
    return summarize_months(table.read())


def _month_partition_label() -> Column:
    return month_partition(**year_and_month(col("invoice_date")))


def _repartition_for_write(df: DataFrame, max_file_rows: int) -> DataFrame:
    """Repartition by month, salting each month's rows evenly across its target file count."""
    row_counts = df.groupBy(_month_partition_label()).count().collect()
    files_per_month = create_map(
        *[
            lit(value)
            for month, count in row_counts
            for value in (month, ceil(count / max_file_rows))
        ]
    )
    salted = df.withColumn(
        "slot",
        monotonically_increasing_id() % files_per_month[_month_partition_label()],
    )
    return salted.repartition(_month_partition_label(), "slot").drop("slot")
