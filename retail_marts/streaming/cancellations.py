"""Detect sales that are fully cancelled shortly after they were entered."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    try_subtract,
    unix_seconds,
    when,
    xxhash64,
)

from retail_marts.config import Zones
from retail_marts.functions.dates import HOUR, MINUTE, period_number
from retail_marts.operators.ranking import repeat_rows
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_table, scratch_zones, working_folder
from retail_marts.streaming.lateness import (
    WATERMARK_HOURS,
    append_in_order,
    filter_on_time_lines,
    with_watermark,
)
from retail_marts.streaming.runner import for_each_batch, read_checkpoint_watermark

NAME = "quick_cancellations"
SALTS = 4
MINUTES = 60

_JOIN_KEY = ["customer_id", "stock_code", "quantity", "slot", "salt"]


@dataclass(frozen=True)
class CandidateFilter:
    """A pre-join filter that keeps the lines that could be part of a sale/cancellation pair.

    The ``wanted`` column of ``keys`` holds the hash of each join key that has both a sale and a
    cancellation; a hash collision only causes a harmless false positive. Lines dated at or after
    ``open_from`` (epoch seconds) are always kept, because their match may still arrive.
    """

    keys: DataFrame
    open_from: int

    def narrow(self, lines: DataFrame) -> DataFrame:
        is_open = unix_seconds("invoice_date") >= self.open_from
        joined = lines.join(self.keys, xxhash64(*_JOIN_KEY) == col("wanted"), "left")
        return joined.filter(col("wanted").isNotNull() | is_open).drop("wanted")


def pair_quick_cancellations(
    lines: DataFrame,
    minutes: int = MINUTES,
    salts: int = SALTS,
    shortlist: CandidateFilter | None = None,
) -> DataFrame:
    """Join each on-time sale to the cancellations that exactly reverse it within ``minutes``.

    Either line may arrive first. Event time is bucketed into slots of that length, and the slot is
    part of the join key, which spreads a hot customer/product key across tasks. A cancellation is
    matched against sales in its own slot and the previous one.

    To handle skew within a slot, sales are salted across ``salts`` keys and the much rarer
    cancellations are replicated to each. Do not change ``salts`` for an existing checkpoint.

    If ``shortlist`` is given, only the lines that pass it enter the join and its state.
    """

    def build_side(prefix: str, keyed_lines: DataFrame) -> DataFrame:
        candidates = shortlist.narrow(keyed_lines) if shortlist else keyed_lines
        return with_watermark(_collapse_duplicates(candidates)).select(
            *_JOIN_KEY[:-1],
            col("invoice_no").alias(f"{prefix}_invoice_no"),
            col("invoice_date").alias(f"{prefix}_date"),
            col("copies").alias(f"{prefix}_copies"),
            "salt",
        )

    sales, cancellations = map(
        build_side, ("sale", "cancel"), _prepare_join_sides(lines, minutes, salts)
    )
    deadline = col("sale_date") + expr(f"INTERVAL {minutes} MINUTES")
    is_within_window = col("cancel_date").between(col("sale_date"), deadline)
    pairs = sales.join(cancellations, _JOIN_KEY).filter(is_within_window)
    repeated = repeat_rows(pairs, col("sale_copies") * col("cancel_copies"), "copy")
    return repeated.drop("slot", "salt", "sale_copies", "cancel_copies", "copy")


def build_candidate_filter(
    lines: DataFrame, zones: Zones, salts: int, scratch_path: str
) -> CandidateFilter:
    """Record the join key hashes of new lines, and build a filter from those seen on both sides.

    Few sales are ever cancelled, and comparing hashes is far cheaper than keeping rows in state.
    """
    spark = lines.sparkSession
    checkpoint_path = zones.state_of(NAME)
    seen_keys = SnapshotTable(spark, f"{checkpoint_path}_keys/seen")
    is_sale = col("is_sale")
    event_time = col("second")

    def record_keys(batch: DataFrame, batch_id: int) -> None:
        columns = [
            xxhash64(*_JOIN_KEY).alias("wanted"),
            unix_seconds("invoice_date").alias("second"),
        ]
        sales, cancellations = _prepare_join_sides(batch, MINUTES, salts)
        keys = sales.select(*columns, lit(True).alias("is_sale"))
        seen_keys.compact()
        seen_keys.append(
            keys.union(cancellations.select(*columns, lit(False))), batch_id
        )

    for_each_batch(
        lines.select(*ORDER_COLUMNS, "file_hour"),
        record_keys,
        f"{checkpoint_path}_keys/progress",
    )
    recent = seen_keys.read()
    if watermark_ms := read_checkpoint_watermark(spark, checkpoint_path):
        recent = recent.filter(event_time >= watermark_ms // 1000 - MINUTES * MINUTE)
    sale_keys, cancel_keys = (
        recent.filter(side).select("wanted").distinct() for side in (is_sale, ~is_sale)
    )

    # Future lines will be newer than the next watermark, which tracks the slower side of the join.
    max_event_times = list(
        recent.agg(
            *[F.max(when(side, event_time)) for side in (is_sale, ~is_sale)]
        ).first()
    )
    lookback_seconds = WATERMARK_HOURS * HOUR + MINUTES * MINUTE
    open_from = (
        -(1 << 62)
        if None in max_event_times
        else min(max_event_times) - lookback_seconds
    )
    return CandidateFilter(
        scratch_table(sale_keys.join(cancel_keys, "wanted"), scratch_path), open_from
    )


def record_quick_cancellations(
    lines: DataFrame, zones: Zones, salts: int = SALTS
) -> DataFrame:
    """Append each newly matched sale/cancellation pair exactly once, and return the table."""

    def build_pairs(in_order_lines: DataFrame) -> DataFrame:
        candidate_filter = build_candidate_filter(
            lines, zones, salts, f"{work_dir}/keys"
        )
        return pair_quick_cancellations(
            in_order_lines, salts=salts, shortlist=candidate_filter
        )

    with working_folder(lines.sparkSession) as work_dir:
        return append_in_order(lines, build_pairs, zones, NAME)


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``record_quick_cancellations``."""
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(RawTables(spark, data_dir).orders, whole=True):
        pairs = record_quick_cancellations(lines, zones)
    return pairs


def _prepare_join_sides(
    lines: DataFrame, minutes: int, salts: int
) -> tuple[DataFrame, DataFrame]:
    """Return on-time sales with their join key, and cancellations exploded by slot and salt."""
    valid_lines = filter_on_time_lines(
        lines.dropna(subset=["customer_id", "stock_code"])
    ).select(ORDER_COLUMNS)
    quantity = col("quantity")
    slot = period_number(col("invoice_date"), minutes * MINUTE)
    salt = pmod(F.hash("invoice_no", "invoice_date"), lit(salts))
    cancellations = (
        valid_lines.filter(quantity < 0)
        .withColumn("quantity", try_subtract(lit(0), quantity))
        .withColumn("slot", explode(array(slot, slot - 1)))
        .withColumn("salt", explode(lit(list(range(salts)))))
    )
    return (
        valid_lines.filter(quantity > 0).withColumns({"slot": slot, "salt": salt}),
        cancellations,
    )


def _collapse_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each Arrow batch, keeping the occurrence count in ``copies``.

    Identical rows can't be spread by any key, and a stream-stream join has no map-side combine, so
    a line that a till sent a million times would end up in one task's state. A streaming
    aggregation before the join would delay every line until the watermark had passed it.
    """
    columns = lines.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            )
            yield from counts.select([*columns, "copies"]).to_batches()

    return lines.mapInArrow(count_duplicates, f"{lines.schema.toDDL()}, copies BIGINT")
