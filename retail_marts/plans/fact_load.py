"""Join the order files to the published dimensions and overwrite the three sales reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retail_marts.config import CsvSource, Zones
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS
from retail_marts.operators.joins import union_with_label
from retail_marts.plans.dimension_load import read_published
from retail_marts.reports.countries import revenue_per_country
from retail_marts.reports.products import price_and_volume
from retail_marts.reports.top_prices import top_priced_lines
from retail_marts.schemas import ORDER_HEADERS
from retail_marts.session import run_concurrently
from retail_marts.sources import replay
from retail_marts.sources.csv_files import read_orders
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish_all
from retail_marts.sources.storage import scratch_table, scratch_zones, working_folder


def load_facts(
    spark: SparkSession,
    source: CsvSource,
    zones: Zones,
    upserted_dimensions: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the revenue, price-volume and monthly top-price reports and return them by name.

    The CSV files are parsed once into a narrow staging table. All three reports read from it, so
    they stay consistent if a file arrives mid-run, and none is overwritten until all are computed.
    Orders are not validated: a line with an invalid value still counts where that value is unused.
    """
    products = read_published(spark, zones, PRODUCTS, upserted_dimensions)
    customers = read_published(spark, zones, CUSTOMERS, upserted_dimensions)
    with working_folder(spark) as work_dir:
        typed_orders = cast_orders(read_orders(spark, source)).drop("invoice_no")
        orders = scratch_table(typed_orders, f"{work_dir}/orders")
        reports = {
            "country_revenue": revenue_per_country(orders, products, customers),
            "price_volume": price_and_volume(orders, products),
            "monthly_top_prices": top_priced_lines(orders, products),
        }
        staging_tasks = [
            partial(scratch_table, df, f"{work_dir}/{name}")
            for name, df in reports.items()
        ]
        return publish_all(
            dict(zip(reports, run_concurrently(spark, *staging_tasks))), zones
        )


def publish_archived_dimensions(raw: RawTables, zones: Zones) -> None:
    """Publish the initial exports, treating empty strings as null to match the dimension load."""
    dimensions = {
        PRODUCTS.name: PRODUCTS.accepted(raw.products.replace("", None)),
        CUSTOMERS.name: CUSTOMERS.accepted(raw.customers.replace("", None)),
    }
    publish_all(dimensions, zones)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load on the raw orders and return the three reports, labelled by ``report``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    publish_archived_dimensions(raw, zones)
    with working_folder(spark) as raw_zone:
        source = replay.export_csv(raw.orders, ORDER_HEADERS, raw_zone)
        return union_with_label(load_facts(spark, source, zones), "report")
