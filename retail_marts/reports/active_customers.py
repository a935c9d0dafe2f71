"""Approximate distinct counts of active customers from persisted HyperLogLog sketches.

Exact distinct counts can't be rolled up. Sketches are mergeable, so any combination of countries
and months can be queried without rescanning the orders, and reloading orders is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from retail_marts.config import Zones
from retail_marts.functions.dates import year_and_month
from retail_marts.operators.conform import filter_purchases
from retail_marts.operators.dimensions import CUSTOMERS
from retail_marts.operators.subtotals import aggregate_grouping_sets
from retail_marts.operators.valuation import with_countries
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable, month_partition
from retail_marts.sources.storage import scratch_zones

GRAINS = {
    "country_month": ["country", "year", "month"],
    "country": ["country"],
    "month": ["year", "month"],
    "total": [],
}

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``buyers`` per country and month."""
    customer_months = (
        filter_purchases(orders)
        .withColumns(year_and_month(col("invoice_date")))
        .select("customer_id", "year", "month")
        .distinct()
    )
    # Hash the IDs first because HLL sketches ignore empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION).alias(
        "buyers"
    )
    return (
        with_countries(customer_months, customers)
        .groupBy(GRAINS["country_month"])
        .agg(buyer_sketch)
    )


def store_sketches(sketches: DataFrame, path: str) -> DataFrame:
    """Merge sketches into the table at ``path`` and return it. Rewrites only affected months."""

    def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = existing.unionByName(incoming).groupBy(GRAINS["country_month"])
        return grouped.agg(hll_union_agg("buyers").alias("buyers"))

    partitioning = month_partition(col("year"), col("month"))
    table = SnapshotTable(sketches.sparkSession, path, partitioning)
    table.update(sketches, merge_sketches)
    return table.read()


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct buyers at every grain in ``GRAINS``."""
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return aggregate_grouping_sets(sketches, GRAINS, estimate.alias("active_customers"))


def approx_active_customers(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Update the sketch table from the raw orders and estimate active customers from it."""
    zones = zones or scratch_zones(spark)
    raw = RawTables(spark, data_dir)
    sketches = build_buyer_sketches(raw.orders, CUSTOMERS.accepted(raw.customers))
    return estimate_buyers(store_sketches(sketches, zones.state_of("buyer_sketches")))
