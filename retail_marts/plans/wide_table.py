"""Publish a denormalized table of order lines that dashboards can query without joins."""

from pyspark.sql import DataFrame, SparkSession

from retail_marts.config import Zones
from retail_marts.operators.dimensions import load_star_schema
from retail_marts.operators.enrich import enrich_orders
from retail_marts.sources.sinks import publish
from retail_marts.sources.storage import scratch_zones


def enriched_order_lines(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Overwrite the table of typed lines enriched with description, price, country and revenue."""
    zones = zones or scratch_zones(spark)
    enriched = enrich_orders(*load_star_schema(spark, data_dir)).drop("file_hour")
    return publish(enriched, zones.output_of("enriched_order_lines"))
