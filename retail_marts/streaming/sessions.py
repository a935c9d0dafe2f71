"""Sessionize order lines that arrive across multiple files into complete transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, session_window

from retail_marts.config import Zones
from retail_marts.session import default_settings
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.lateness import (
    append_in_order,
    filter_on_time_lines,
    with_watermark,
)
from retail_marts.streaming.runner import has_committed_batch

NAME = "invoice_sessions"
OPEN = "open_invoice_sessions"

# Spark names the state store columns after the aggregate functions in ``sessionize``.
_STATE_COLUMNS = ["invoice_no", "min", "max", "count", "sum"]

# Merge sessions within each partition first, so that partial sessions rather than individual lines
# are shuffled and looked up in the state store. Input splits are small enough to sort in memory.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def sessionize(lines: DataFrame, gap: str = "60 minutes") -> DataFrame:
    """Group each invoice's on-time lines into sessions, split by inactivity longer than ``gap``."""
    return (
        with_watermark(
            filter_on_time_lines(lines.filter(col("invoice_no").isNotNull()))
        )
        .groupBy("invoice_no", session_window("invoice_date", gap))
        .agg(
            F.min("invoice_date").alias("first_line_at"),
            F.max("invoice_date").alias("last_line_at"),
            count("*").alias("line_count"),
            F.sum(coalesce("quantity", lit(0))).alias("units"),
        )
        .drop("session_window")
    )


def update_sessions(lines: DataFrame, zones: Zones) -> DataFrame:
    """Process new lines, and return all sessions, both closed and open.

    A session is appended to the table once no on-time line can extend it or merge it with another.
    Until then it stays in the state store, from which each run publishes the open sessions as a
    versioned table.
    """
    with default_settings(lines.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        closed_sessions = append_in_order(lines, sessionize, zones, NAME)
    open_sessions = SnapshotTable(lines.sparkSession, zones.output_of(OPEN))
    open_sessions.replace(_read_open_sessions(closed_sessions, zones.state_of(NAME)))
    return closed_sessions.union(open_sessions.read())


def stream_invoice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``update_sessions``."""
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(RawTables(spark, data_dir).orders, whole=True):
        sessions = update_sessions(lines, zones)
    return sessions


def _read_open_sessions(closed_sessions: DataFrame, checkpoint_path: str) -> DataFrame:
    if not has_committed_batch(closed_sessions.sparkSession, checkpoint_path):
        return closed_sessions.limit(0)
    state = (
        closed_sessions.sparkSession.read.format("statestore")
        .load(checkpoint_path)
        .select("value.*")
    )
    expected_dtypes = {
        name: dtype
        for name, (_, dtype) in zip(_STATE_COLUMNS, closed_sessions.dtypes, strict=True)
    }
    if not expected_dtypes.items() <= dict(state.dtypes).items():
        raise RuntimeError(
            f"Expected {expected_dtypes} in the stream's state, but it has {state.dtypes}"
        )
    return state.select(_STATE_COLUMNS).toDF(*closed_sessions.columns)
