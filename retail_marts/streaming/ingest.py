"""Append incoming order lines to tables, exactly once. These streams are stateless."""

from pyspark.sql import DataFrame, SparkSession

from retail_marts.config import Zones
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.operators.enrich import enrich_orders
from retail_marts.plans import compaction
from retail_marts.schemas import ORDER_COLUMNS
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import scratch_zones
from retail_marts.streaming.runner import append_to_table, for_each_batch


def ingest_lines(lines: DataFrame, zones: Zones) -> DataFrame:
    """Cast and append lines from new files, each with its ``file_name``, and return the table."""
    typed_lines = cast_orders(lines).select("file_name", *ORDER_COLUMNS)
    return append_to_table(
        typed_lines, zones.output_of("order_lines"), zones.state_of("order_lines")
    )


def ingest_for_compaction(lines: DataFrame, zones: Zones) -> DataFrame:
    """Load new lines into the order table that supports compaction, and return it."""
    table = compaction.OrderTable(lines.sparkSession, zones.output_of(compaction.NAME))
    projected = lines.select(*ORDER_COLUMNS, "file_hour")
    for_each_batch(projected, table.load, zones.state_of(compaction.NAME))
    return table.read()


def ingest_enriched(
    lines: DataFrame, products: DataFrame, customers: DataFrame, zones: Zones
) -> DataFrame:
    """Append new lines enriched with current price, country and revenue, and return the table."""
    table_name = "priced_order_lines"
    enriched = enrich_orders(lines, products, customers).drop("description")
    return append_to_table(
        enriched, zones.output_of(table_name), zones.state_of(table_name)
    )


def order_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived order files through a watched directory and ``ingest_lines``."""
    zones = scratch_zones(spark)
    for lines in replay.replay_file_arrivals(RawTables(spark, data_dir).order_files):
        table = ingest_lines(lines, zones)
    return table


def stream_static_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders through ``ingest_enriched``."""
    orders, products, customers = load_star_schema(spark, data_dir)
    zones = scratch_zones(spark)
    for lines in replay.replay_arrivals(orders):
        table = ingest_enriched(lines, products, customers, zones)
    return table
