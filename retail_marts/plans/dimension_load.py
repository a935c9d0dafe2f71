"""Load the product and customer exports: validate, quarantine, publish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_marts.config import CsvSource, Zones
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS, Dimension
from retail_marts.operators.joins import union_with_label
from retail_marts.reports.countries import rank_countries
from retail_marts.session import run_concurrently
from retail_marts.sources import replay
from retail_marts.sources.csv_archive import unpack_by_header
from retail_marts.sources.csv_files import read_by_header
from retail_marts.sources.extra_columns import list_extra_columns
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish, read_rejects, write_rejects
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_table, scratch_zones, working_folder

TOP_COUNTRIES = "top_countries"


def load_dimensions(
    spark: SparkSession,
    product_sources: Sequence[CsvSource],
    customer_sources: Sequence[CsvSource],
    zones: Zones,
    single_file: bool = False,
    extra_columns: bool = False,
) -> dict[str, int]:
    """Overwrite both dimensions, their error folders and the top countries report.

    Returns the number of rejected rows per dimension. The load is idempotent. ``single_file``
    writes each dimension as one Parquet file, which is only suitable for small dimensions.
    ``extra_columns`` publishes additional source columns as top-level columns instead of a map.
    """

    def load_dimension(dimension: Dimension, sources: Sequence[CsvSource]) -> int:
        with working_folder(spark) as work_dir:
            raw_df = read_by_header(
                spark, sources, dimension.headers, extra_columns, work_dir
            )
            rejected_count, published = publish_dimension(
                dimension, raw_df, zones, single_file
            )
        if dimension is CUSTOMERS:
            publish(
                rank_countries(published),
                zones.output_of(TOP_COUNTRIES),
                single_file=True,
            )
        return rejected_count

    rejected_counts = run_concurrently(
        spark,
        lambda: load_dimension(PRODUCTS, product_sources),
        lambda: load_dimension(CUSTOMERS, customer_sources),
    )
    return dict(zip([PRODUCTS.name, CUSTOMERS.name], rejected_counts))


def publish_dimension(
    dimension: Dimension, raw_df: DataFrame, zones: Zones, single_file: bool = False
) -> tuple[int, DataFrame]:
    """Overwrite a dimension and its error folder. Return the reject count and the dimension."""
    path = zones.output_of(dimension.name)
    rejected_count, published = run_concurrently(
        raw_df.sparkSession,
        lambda: write_rejects(
            dimension.rejected(raw_df), zones.errors_of(dimension.name)
        ),
        lambda: publish(dimension.accepted(raw_df), path, single_file=single_file),
    )
    return rejected_count, published


def read_published(
    spark: SparkSession, zones: Zones, dimension: Dimension, upserted: bool = False
) -> DataFrame:
    """Read a dimension from the last full load, or from the daily upsert table if ``upserted``."""
    if upserted:
        return SnapshotTable(spark, zones.output_of(dimension.upserted_name)).read()
    return spark.read.parquet(zones.output_of(dimension.name))


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load on the initial exports and return all output rows, labelled by ``dataset``."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    with working_folder(spark) as raw_zone:
        product_source = replay.export_csv(
            raw.products, PRODUCTS.headers, f"{raw_zone}/products"
        )
        customer_source = replay.export_csv(
            raw.customers, CUSTOMERS.headers, f"{raw_zone}/customers"
        )
        load_dimensions(spark, [product_source], [customer_source], zones)

    outputs = {
        "products": read_published(spark, zones, PRODUCTS),
        "rejected_products": read_rejects(spark, zones.errors_of(PRODUCTS.name)).select(
            "stock_code", "description", col("unit_price").alias("raw_price")
        ),
        "customers": read_published(spark, zones, CUSTOMERS),
        "rejected_customers": read_rejects(
            spark, zones.errors_of(CUSTOMERS.name)
        ).select(CUSTOMERS.columns),
        TOP_COUNTRIES: spark.read.parquet(zones.output_of(TOP_COUNTRIES)),
    }
    return union_with_label(outputs, "dataset").drop("extra_columns")


def dimension_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest exports with all extra columns and return those as name-value pairs."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)

    def load_dimension(dimension: Dimension, files: DataFrame) -> DataFrame:
        with working_folder(spark) as work_dir:
            raw_df = unpack_by_header(files, dimension.headers, extra_columns=True)
            publish_dimension(
                dimension, scratch_table(raw_df, f"{work_dir}/rows"), zones
            )
        unpivoted = list_extra_columns(read_published(spark, zones, dimension))
        return unpivoted.withColumnRenamed(dimension.key, "key_value")

    products, customers = run_concurrently(
        spark,
        lambda: load_dimension(PRODUCTS, raw.product_files),
        lambda: load_dimension(CUSTOMERS, raw.customer_files),
    )
    combined = union_with_label(
        {PRODUCTS.name: products, CUSTOMERS.name: customers}, "dimension"
    )
    name_value_columns = ["extra_name", "extra_value"]
    return combined.select(
        *combined.drop(*name_value_columns).columns, *name_value_columns
    )
