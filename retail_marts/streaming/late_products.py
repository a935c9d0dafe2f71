"""Buffer order lines until their product has a price, so that their revenue isn't lost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    greatest,
    last,
    lit,
    struct,
    when,
)

from retail_marts.config import Zones
from retail_marts.functions.dates import day_of
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.history import get_price_changes
from retail_marts.operators.joins import lookup_as_of
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable, next_version
from retail_marts.sources.storage import scratch_table, scratch_zones, working_folder
from retail_marts.streaming.runner import cached, for_each_batch

BOOKED = "booked_order_lines"
WAITING = "waiting_order_lines"


def get_next_available_prices(prices: DataFrame) -> DataFrame:
    """Return the first non-null price on or after each change from ``get_price_changes``.

    Each product also gets a row with a null ``day`` for the start of its history. ``unit_price`` is
    the price and ``priced_from`` its effective date. Both are null if there is no such price yet.
    """
    initial_rows = prices.select("stock_code", lit(None).cast("date").alias("day"))
    backfill_window = Window.partitionBy("stock_code").orderBy(desc_nulls_last("day"))
    dated_price = when(
        col("unit_price").isNotNull(),
        struct(col("day").alias("priced_from"), "unit_price"),
    )
    return (
        prices.unionByName(initial_rows, allowMissingColumns=True)
        .groupBy("stock_code", "day")
        .agg(F.max("unit_price").alias("unit_price"))
        .select(
            "stock_code",
            "day",
            last(dated_price, ignorenulls=True).over(backfill_window).alias("offer"),
        )
        .select("stock_code", "day", "offer.*")
    )


def with_booking_price(lines: DataFrame, available_prices: DataFrame) -> DataFrame:
    """Add the first price available on or after each typed line's arrival date.

    ``available_prices`` comes from ``get_next_available_prices``. A line with a null ``unit_price``
    can't be booked yet.
    """
    arrival_date = col("day")
    booked_date = greatest(arrival_date, "priced_from")
    dated_lines = lines.withColumn("day", day_of(col("file_hour")))
    return lookup_as_of(dated_lines, available_prices, ["stock_code"], "day").select(
        *lines.columns,
        when(booked_date == arrival_date, "direct")
        .otherwise("released")
        .alias("status"),
        booked_date.alias("booked_date"),
        when(arrival_date.isNotNull(), col("unit_price")).alias("unit_price"),
    )


def book_when_priced(lines: DataFrame, prices: DataFrame, zones: Zones) -> DataFrame:
    """Book the new and waiting lines that now have a price, and return all lines.

    ``prices`` comes from ``get_price_changes`` and must be complete through the latest line's
    arrival date. A run with no new lines still releases waiting ones. Booked and waiting lines are
    both stored in versioned tables.
    """
    spark = lines.sparkSession
    booked = SnapshotTable(spark, zones.output_of(BOOKED))
    waiting = SnapshotTable(spark, zones.output_of(WAITING))

    def book_or_buffer(candidates: DataFrame, batch_id: int) -> None:
        booked.compact()
        version = next_version(waiting.latest())
        snapshot = booked.latest()
        has_price = col("unit_price").isNotNull()
        with cached(with_booking_price(candidates, available_prices)) as enriched:
            committed = booked.append(enriched.filter(has_price), version)
            remaining = enriched.filter(~has_price).select(candidates.columns)
            # After a failure between the two writes, the first attempt's bookings stay committed.
            # Derive the waiting lines from them, so each line is in exactly one table even if the
            # inputs have changed since.
            if snapshot is not None and booked.has_reached(snapshot, version):
                remaining = candidates.exceptAll(committed.select(candidates.columns))
            waiting.replace(remaining, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = waiting.latest()
        if snapshot is None or not waiting.has_reached(snapshot, batch_id):
            book_or_buffer(
                batch.unionByName(waiting.read(snapshot)) if snapshot else batch,
                batch_id,
            )

    with working_folder(spark) as work_dir:
        available_prices = scratch_table(
            get_next_available_prices(prices), f"{work_dir}/offers"
        )
        initial_snapshot = waiting.latest()
        typed_lines = cast_orders(lines).select(*ORDER_COLUMNS, "file_hour")
        for_each_batch(typed_lines, process_batch, zones.state_of(BOOKED))
        if waiting.latest() == initial_snapshot:
            book_or_buffer(waiting.read(), initial_snapshot.progress)

    still_waiting = waiting.read().withColumn("status", lit("waiting"))
    return booked.read().unionByName(still_waiting, allowMissingColumns=True)


def stream_late_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders and the daily product batches through ``book_when_priced``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)

    def get_prices_through(cutoff_date: date | None) -> DataFrame:
        return get_price_changes(
            raw.products, raw.product_updates.filter(col("batch_date") <= cutoff_date)
        )

    batches = replay.split_by_arrival(raw.orders, "file_hour")
    cutoff_dates = [
        batch.agg(day_of(F.max("file_hour"))).first()[0] for batch in batches
    ]
    runs = replay.replay_as_stream([*batches, raw.orders.limit(0)])
    for lines, cutoff_date in zip(runs, [*cutoff_dates, date.max], strict=True):
        table = book_when_priced(lines, get_prices_through(cutoff_date), zones)
    return table
