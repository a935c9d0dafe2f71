"""Incrementally update each product's mean price and net units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_marts.config import Zones
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.reports.products import net_units, join_price_and_units
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.ledgers import upsert_by
from retail_marts.streaming.runner import cached, for_each_batch

NAME = "running_price_volume"


def update_price_volume(
    lines: DataFrame, products: DataFrame, zones: Zones
) -> DataFrame:
    """Update the stored report with new lines, and return it.

    The streaming state holds one running total per product. Only the products that a batch changes
    are priced, only their buckets are rewritten, and the upsert is idempotent.
    """
    path = zones.output_of(NAME)
    key = col("stock_code")
    report = SnapshotTable.bucketed(lines.sparkSession, path, key, zones.key_buckets)

    def upsert_batch(updates: DataFrame, _: int) -> None:
        with cached(updates), cached(join_price_and_units(updates, products)) as priced:
            report.update(priced, upsert_by("stock_code"))

    for_each_batch(net_units(lines), upsert_batch, zones.state_of(NAME))
    return report.read()


def stream_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``update_price_volume``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(raw.orders):
        report = update_price_volume(lines, PRODUCTS.accepted(raw.products), zones)
    return report
