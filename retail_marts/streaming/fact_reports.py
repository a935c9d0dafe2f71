"""Incrementally update revenue, mean transaction value and monthly top prices from hourly files.

The joins run inside each micro-batch rather than before a streaming aggregation, where Spark
disables adaptive query execution and a bestseller's lines would all go to one task.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from retail_marts.config import CsvSource, Zones
from retail_marts.functions.money import to_money
from retail_marts.operators.conform import cast_orders
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS
from retail_marts.operators.joins import union_with_label, bitmap_anti_join
from retail_marts.operators.valuation import (
    sum_by_country,
    with_countries,
    with_line_value,
)
from retail_marts.plans.dimension_load import read_published
from retail_marts.plans.fact_load import publish_archived_dimensions
from retail_marts.reports.countries import mean_transaction_value
from retail_marts.reports.top_prices import (
    filter_candidate_lines,
    top_priced_lines,
    keep_top_priced,
)
from retail_marts.schemas import ORDER_COLUMNS, ORDER_HEADERS
from retail_marts.session import run_concurrently
from retail_marts.sources import replay
from retail_marts.sources.csv_files import stream_orders
from retail_marts.sources.publications import Publication, publish_atomically
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import scratch_table, scratch_zones, working_folder
from retail_marts.streaming.ledgers import (
    merge_by_sum,
    register_new_keys,
    open_seen_invoices_table,
)
from retail_marts.streaming.runner import cached, for_each_batch

NAME = "fact_reports"

_COUNTRY_AMOUNTS = ["cents", "invoiced_cents", "invoiced_lines", "transactions"]


def update_fact_reports(
    lines: DataFrame, products: DataFrame, customers: DataFrame, zones: Zones
) -> Publication:
    """Process new lines, publish the three reports atomically, and return them.

    The reports match their batch equivalents over all lines so far, even with late data or invoices
    split across files. A run with no new files publishes no new version, and a failed run leaves
    the previous version in place.
    """
    spark = lines.sparkSession
    state_dir = zones.state_of(NAME)
    countries = SnapshotTable(spark, f"{state_dir}/countries")
    seen_invoices = open_seen_invoices_table(
        spark, f"{state_dir}/invoices", zones.key_buckets
    )
    top_prices = SnapshotTable(spark, f"{state_dir}/dearest")
    max_file_hour = F.max("file_hour").alias("file_hour")

    def update_country_totals(batch: DataFrame, batch_id: int) -> None:
        with working_folder(spark) as work_dir:
            sales = scratch_table(
                _aggregate_product_sales(batch, products, customers),
                f"{work_dir}/sales",
            )
            with cached(
                _get_priced_invoices(batch, sales, customers)
            ) as priced_invoices:
                totals = _country_totals(
                    sales, register_new_keys(priced_invoices, seen_invoices, batch_id)
                )
            totals = totals.withColumn(
                "file_hour", batch.select(max_file_hour).scalar()
            )
            countries.update(
                totals,
                merge_by_sum(["country"], _COUNTRY_AMOUNTS, max_file_hour),
                batch_id,
            )

    def update_top_prices(batch: DataFrame, batch_id: int) -> None:
        top_lines = top_priced_lines(filter_candidate_lines(batch, products), products)
        top_prices.update(top_lines, _merge_rankings, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                spark,
                lambda: update_country_totals(batch, batch_id),
                lambda: update_top_prices(batch, batch_id),
            )

    typed_lines = cast_orders(lines.select(*ORDER_COLUMNS, "file_hour"))
    for_each_batch(typed_lines, process_batch, f"{state_dir}/progress")

    totals = countries.read()
    invoiced_totals = totals.filter(col("invoiced_lines") > 0)
    revenue = to_money(col("cents")).alias("total_revenue")
    avg_transaction = mean_transaction_value(col("invoiced_cents"), col("transactions"))
    reports = {
        "country_revenue": totals.select("country", revenue),
        "country_avg_transaction": invoiced_totals.select("country", avg_transaction),
        "monthly_top_prices": top_prices.read(),
    }
    epoch_seconds = totals.agg(F.max("file_hour").cast("double")).first()[0]
    as_of = (
        None if epoch_seconds is None else datetime.fromtimestamp(epoch_seconds, UTC)
    )
    return publish_atomically(
        reports, zones.output_of(NAME), as_of, countries.latest().progress
    )


def load_new_facts(spark: SparkSession, source: CsvSource, zones: Zones) -> Publication:
    """Run the hourly job: ``update_fact_reports`` on the raw zone and the published dimensions."""
    return update_fact_reports(
        stream_orders(spark, source),
        read_published(spark, zones, PRODUCTS),
        read_published(spark, zones, CUSTOMERS),
        zones,
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders as CSV files through the hourly job, and return its reports."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    publish_archived_dimensions(raw, zones)
    with working_folder(spark) as landing_dir:
        for orders in replay.split_by_arrival(raw.orders, "file_hour"):
            publication = load_new_facts(
                spark, replay.export_csv(orders, ORDER_HEADERS, landing_dir), zones
            )
    return union_with_label(publication.reports, "report")


def report_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw orders one quarter at a time, and return every published report version."""
    raw = RawTables(spark, data_dir)
    zones = scratch_zones(spark)
    publish_archived_dimensions(raw, zones)
    dimensions = [
        read_published(spark, zones, dimension) for dimension in (PRODUCTS, CUSTOMERS)
    ]
    versions = []
    for lines in replay.replay_as_stream(
        replay.split_by_quarter(raw.orders.replace("", None))
    ):
        publication = update_fact_reports(lines, *dimensions, zones)
        version = lit(publication.version)
        as_of = lit(publication.as_of).cast("timestamp")
        reports = union_with_label(publication.reports, "report")
        versions.append(
            reports.select(version.alias("version"), as_of.alias("as_of"), "*")
        )
    return reduce(DataFrame.union, versions)


def _aggregate_product_sales(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate ``line_count`` and ``cents`` by country, product and the ``invoiced`` flag.

    The stock code is kept, as ``unpriced``, only for unpriced products. Joining prices to
    individual lines would scatter each invoice across partitions and require a second full shuffle
    to regroup it.
    """
    is_invoiced = col("invoice_no").isNotNull().alias("invoiced")
    units = col("quantity").cast("double") * col("accounts")
    product_totals = (
        with_countries(
            lines.select("customer_id", "stock_code", "quantity", is_invoiced),
            customers,
        )
        .groupBy("country", "invoiced", "stock_code")
        .agg(F.sum(units).alias("units"), F.sum("accounts").alias("lines"))
    )
    return with_line_value(
        product_totals.withColumn("quantity", lit(1)), products
    ).select(
        "country",
        "invoiced",
        when(col("cents").isNull(), col("stock_code")).alias("unpriced"),
        (col("lines") * col("line_count")).alias("line_count"),
        (col("units") * col("cents")).alias("cents"),
    )


def _get_priced_invoices(
    lines: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each ``invoice_no`` and ``country`` with a non-null quantity of a priced product."""
    unpriced_products = (
        sales.select(col("unpriced").alias("stock_code")).dropna().distinct()
    )
    complete_lines = lines.dropna(subset=["invoice_no", "stock_code", "quantity"])
    priced_lines = bitmap_anti_join(
        complete_lines, unpriced_products, ["stock_code"]
    ).withColumn("lines", lit(1))
    invoices = sum_by_country(priced_lines, customers, ["invoice_no"], ["lines"])
    return invoices.select("invoice_no", "country")


def _country_totals(sales: DataFrame, new_transactions: DataFrame) -> DataFrame:
    is_invoiced = col("invoiced")
    return (
        sales.unionByName(
            new_transactions.withColumn("is_new", lit(1)), allowMissingColumns=True
        )
        .groupBy("country")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum(when(is_invoiced, col("cents"))).alias("invoiced_cents"),
            F.sum(when(is_invoiced, col("line_count"))).alias("invoiced_lines"),
            count("is_new").alias("transactions"),
        )
    )


def _merge_rankings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return keep_top_priced(stored.unionByName(batch))
