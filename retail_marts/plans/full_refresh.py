"""Rebuild the whole mart from the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from retail_marts.config import DEFAULT_CONFIG_PATH, CsvSource, Settings, load_settings
from retail_marts.operators.joins import union_with_label
from retail_marts.plans.dimension_load import TOP_COUNTRIES, load_dimensions
from retail_marts.plans.fact_load import load_facts
from retail_marts.session import run_concurrently
from retail_marts.sources import replay
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import (
    reading_small_files,
    scratch_zones,
    working_folder,
)


def run_full_refresh(
    spark: SparkSession, config: Settings | str = DEFAULT_CONFIG_PATH
) -> dict[str, DataFrame]:
    """Run the dimension load and then the fact load, and return the four reports by name.

    ``config`` is a configuration file path or a ``Settings`` object. The fact load reads only the
    published dimensions, which exclude rejected products and customers. Every output is fully
    overwritten, so the refresh is safe to rerun after a failure at any point.
    """
    settings = config if isinstance(config, Settings) else load_settings(config)
    zones = settings.zones
    with reading_small_files(spark):
        load_configured_dimensions(spark, settings)
        top_countries = spark.read.parquet(zones.output_of(TOP_COUNTRIES))
        return {
            TOP_COUNTRIES: top_countries,
            **load_facts(spark, settings.orders, zones),
        }


def load_configured_dimensions(
    spark: SparkSession, settings: Settings
) -> dict[str, int]:
    """Run ``load_dimensions`` with the sources and options from ``settings``."""
    return load_dimensions(
        spark,
        settings.products,
        settings.customers,
        settings.zones,
        settings.single_file_dimensions,
        settings.extra_dimension_columns,
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the archived CSV files and return the reports, labelled by ``report``."""
    raw = RawTables(spark, data_dir)
    with working_folder(spark) as raw_zone:
        order_source = CsvSource(f"{raw_zone}/orders")
        product_sources, customer_sources, _ = run_concurrently(
            spark,
            lambda: replay.restore_export(raw.product_files, f"{raw_zone}/products"),
            lambda: replay.restore_export(raw.customer_files, f"{raw_zone}/customers"),
            lambda: replay.restore_files(raw.order_files, order_source.path),
        )
        settings = Settings(
            scratch_zones(spark), product_sources, customer_sources, order_source
        )
        return union_with_label(run_full_refresh(spark, settings), "report")
