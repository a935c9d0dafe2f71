"""Run the data mart's batch loads, streaming jobs and analyses. Defaults to a full refresh."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_marts import catalog
from retail_marts.config import DEFAULT_CONFIG_PATH, Settings, load_settings
from retail_marts.operators.dimensions import CUSTOMERS, PRODUCTS, Dimension
from retail_marts.operators.history import get_price_changes
from retail_marts.plans import compaction
from retail_marts.plans.dimension_load import read_published
from retail_marts.plans.fact_load import load_facts
from retail_marts.plans.full_refresh import load_configured_dimensions, run_full_refresh
from retail_marts.sources.csv_files import stream_orders
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import discarding_scratch
from retail_marts.streaming import (
    accounts,
    cancellations,
    dedup,
    fact_reports,
    ingest,
    late_products,
    price_volume,
    revenue,
    sessions,
)


class StreamInputs:
    """Configured inputs for streaming jobs, loaded on demand."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings

    def lines(self) -> DataFrame:
        return stream_orders(self._spark, self._settings.orders)

    def products(self) -> DataFrame:
        return self._dimension(PRODUCTS)

    def customers(self) -> DataFrame:
        return self._dimension(CUSTOMERS)

    def prices(self) -> DataFrame:
        return get_price_changes(
            self._archive().products, self._archive().product_updates
        )

    def customer_batches(self) -> DataFrame:
        return self._archive().stream_customer_updates()

    def first_customers(self) -> DataFrame:
        return self._archive().customers

    def _dimension(self, dimension: Dimension) -> DataFrame:
        settings = self._settings
        return read_published(
            self._spark, settings.zones, dimension, settings.upserted_dimensions
        )

    def _archive(self) -> RawTables:
        return RawTables(self._spark, _get_raw_tables_dir(self._settings))


# Maps each output dataset name to its streaming job, followed by the job's input readers.
STREAMS: dict[str, tuple[Callable, ...]] = {
    "fact_reports": (
        fact_reports.update_fact_reports,
        StreamInputs.lines,
        StreamInputs.products,
        StreamInputs.customers,
    ),
    "order_lines": (ingest.ingest_lines, StreamInputs.lines),
    "order_table": (ingest.ingest_for_compaction, StreamInputs.lines),
    "priced_order_lines": (
        ingest.ingest_enriched,
        StreamInputs.lines,
        StreamInputs.products,
        StreamInputs.customers,
    ),
    "distinct_order_lines": (dedup.store_distinct_lines, StreamInputs.lines),
    "running_price_volume": (
        price_volume.update_price_volume,
        StreamInputs.lines,
        StreamInputs.products,
    ),
    "monthly_revenue": (
        revenue.update_monthly_revenue,
        StreamInputs.lines,
        StreamInputs.products,
        StreamInputs.customers,
    ),
    "hourly_sales": (
        revenue.update_hourly_sales,
        StreamInputs.lines,
        StreamInputs.products,
        StreamInputs.customers,
    ),
    "revenue_on_arrival": (
        revenue.book_on_arrival,
        StreamInputs.lines,
        StreamInputs.prices,
    ),
    "booked_order_lines": (
        late_products.book_when_priced,
        StreamInputs.lines,
        StreamInputs.prices,
    ),
    "invoice_sessions": (sessions.update_sessions, StreamInputs.lines),
    "quick_cancellations": (
        cancellations.record_quick_cancellations,
        StreamInputs.lines,
    ),
    "customer_totals": (
        accounts.update_customer_totals,
        StreamInputs.lines,
        StreamInputs.products,
    ),
    "current_top_countries": (
        accounts.update_top_countries,
        StreamInputs.customer_batches,
        StreamInputs.first_customers,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog.QUERIES.items():
            print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")
        return

    try:
        settings = load_settings(args.config)
        if args.command == "run":
            _validate_date_args(args.name, dict(args.date))
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retail_marts").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("retail-marts")
        .config(map=settings.spark)
        .getOrCreate()
    )
    with discarding_scratch(spark):
        _dispatch(spark, settings, args)


def _dispatch(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    match args.command:
        case "load-dimensions":
            load_configured_dimensions(spark, settings)
        case "load-facts":
            load_facts(
                spark, settings.orders, settings.zones, settings.upserted_dimensions
            )
        case "stream":
            job, *readers = STREAMS[args.name]
            inputs = StreamInputs(spark, settings)
            job(*[reader(inputs) for reader in readers], settings.zones)
        case "compact":
            table = compaction.OrderTable(
                spark, settings.zones.output_of(compaction.NAME)
            )
            table.compact(args.max_file_rows)
        case "unused":
            for folder in SnapshotTable(spark, args.table).unused_folders():
                print(folder)
        case "run":
            _run_query(spark, settings, args.name, dict(args.date))
        case _:
            run_full_refresh(spark, settings)


def _run_query(
    spark: SparkSession, settings: Settings, name: str, date_args: dict[str, date]
) -> None:
    query = catalog.QUERIES[name]
    zone_args = (
        {"zones": settings.zones}
        if "zones" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, _get_raw_tables_dir(settings), **zone_args, **date_args)
    if name not in catalog.JOBS:
        publish(result, settings.zones.output_of(f"analyses/{name}"))


def _validate_date_args(name: str, date_args: dict[str, date]) -> None:
    parameters = inspect.signature(catalog.QUERIES[name]).parameters.values()
    date_params = [
        param.name for param in parameters if param.annotation in (date, date | None)
    ]
    if not set(date_args) <= set(date_params):
        raise ValueError(
            f"The dates that {name} takes are: {', '.join(date_params) or 'none'}"
        )


def _get_raw_tables_dir(settings: Settings) -> str:
    if settings.raw_tables is None:
        raise ValueError("This command needs the setting raw_tables")
    return settings.raw_tables


def _parse_named_date(text: str) -> tuple[str, date]:
    name, _, date_str = text.partition("=")
    return name, date.fromisoformat(date_str)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retail-marts", description=__doc__)
    parser.add_argument(
        "--config", default=DEFAULT_CONFIG_PATH, help="default: %(default)s"
    )
    commands = parser.add_subparsers(dest="command")
    commands.add_parser("refresh", help="load the dimensions and then the facts")
    commands.add_parser(
        "load-dimensions", help="validate and publish products and customers"
    )
    commands.add_parser(
        "load-facts", help="replace the sales reports from all order files"
    )
    commands.add_parser("list", help="show what 'run' can run")

    stream_parser = commands.add_parser(
        "stream", help="take in the files that are waiting, then stop"
    )
    stream_parser.add_argument("name", choices=STREAMS)

    compact_parser = commands.add_parser(
        "compact", help="merge the order table's small files by month"
    )
    compact_parser.add_argument(
        "--max-file-rows", type=int, default=compaction.MAX_FILE_ROWS
    )

    unused_parser = commands.add_parser(
        "unused", help="list the folders that a versioned table can spare"
    )
    unused_parser.add_argument("table", help="the table's path")

    run_parser = commands.add_parser(
        "run", help="run a report, check, model or job on the raw tables"
    )
    run_parser.add_argument("name", choices=catalog.QUERIES, metavar="name")
    run_parser.add_argument(
        "--date",
        type=_parse_named_date,
        action="append",
        default=[],
        metavar="NAME=YYYY-MM-DD",
        help="set one of its date parameters, such as as_of or cutoff",
    )
    return parser
