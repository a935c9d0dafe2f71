"""Deduplicate order lines that were entered twice or redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from retail_marts.config import Zones
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.runner import for_each_batch, state_sized_for

NAME = "distinct_order_lines"


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Emit each distinct raw line once with its ``first_file_hour``, as an update-mode stream.

    ``dropDuplicates`` would keep an arbitrary duplicate from a batch, and would send all duplicates
    of a line to one task. This aggregation keeps the earliest and combines duplicates before the
    shuffle. A line is new if its first and latest batch timestamps are equal. There is no
    watermark, because a duplicate may arrive at any time.
    """
    return (
        lines.withColumn("batch_time", current_timestamp())
        .groupBy(ORDER_COLUMNS)
        .agg(
            F.min("file_hour").alias("first_file_hour"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def store_distinct_lines(
    lines: DataFrame, zones: Zones, expected_lines: int = 0
) -> DataFrame:
    """Append previously unseen lines, and return the table.

    The first run sets enough state partitions for a history of ``expected_lines`` rows.
    """
    table = SnapshotTable(lines.sparkSession, zones.output_of(NAME))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.compact()
        table.append(batch, batch_id)

    with state_sized_for(lines.sparkSession, expected_lines):
        for_each_batch(deduplicate_lines(lines), append_batch, zones.state_of(NAME))
    return table.read()


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``store_distinct_lines``."""
    orders = RawTables(spark, data_dir).orders
    zones = scratch_zones(spark)
    expected_lines = orders.count()
    for lines in replay.replay_arrivals(orders):
        table = store_distinct_lines(lines, zones, expected_lines)
    return table
