"""The raw archive: all untyped data from the shop's systems, as Parquet tables in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType, TimestampType

from retail_marts.schemas import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    string_schema,
)
from retail_marts.sources.storage import FILE_STREAM_OPTIONS

_EXPORT_FILE_COLUMNS = ["file_name", "field_delimiter", "csv_text"]


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables at ``<folder>/<name>.parquet``.

    Explicit schemas avoid a schema inference job per table and read ``file_hour``, which is stored
    without a time zone, as UTC.
    """

    spark: SparkSession
    folder: str

    @property
    def orders(self) -> DataFrame:
        """Order lines, with their arrival time in ``file_hour``."""
        schema = string_schema(ORDER_COLUMNS).add("file_hour", TimestampType())
        return self._read("orders_raw", schema)

    @property
    def products(self) -> DataFrame:
        """The initial full product export. May contain duplicate stock codes."""
        return self._read("products_raw", string_schema(PRODUCT_COLUMNS))

    @property
    def customers(self) -> DataFrame:
        """The initial full customer export. May contain duplicate customer IDs."""
        return self._read("customers_raw", string_schema(CUSTOMER_COLUMNS))

    @property
    def product_updates(self) -> DataFrame:
        """New and changed products, effective from the start of their ``batch_date``."""
        schema = string_schema(PRODUCT_COLUMNS).add("batch_date", DateType())
        return self._read("product_updates", schema)

    @property
    def customer_updates(self) -> DataFrame:
        """New and relocated customers, effective from the start of their ``batch_date``."""
        schema = string_schema(CUSTOMER_COLUMNS).add("batch_date", DateType())
        return self._read("customer_updates", schema)

    @property
    def order_files(self) -> DataFrame:
        """Order files from the branch shops, one row per file."""
        schema = string_schema(["file_name", "csv_text"]).add(
            "file_hour", TimestampType()
        )
        return self._read_files("order_files", schema)

    @property
    def product_files(self) -> DataFrame:
        """The latest full product export, one row per CSV file."""
        return self._read_files("product_files", string_schema(_EXPORT_FILE_COLUMNS))

    @property
    def customer_files(self) -> DataFrame:
        """The latest full customer export, one row per CSV file."""
        return self._read_files("customer_files", string_schema(_EXPORT_FILE_COLUMNS))

    def stream_customer_updates(self) -> DataFrame:
        """Stream ``customer_updates``. The table must be a folder that new files are added to."""
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        reader.schema(self.customer_updates.schema)
        return reader.parquet(f"{self.folder}/customer_updates.parquet")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _read_files(self, name: str, schema: StructType) -> DataFrame:
        """Read archived files, repartitioning if the table has fewer part files than cores.

        Each row is a whole file to parse, so the work is spread across all cores.
        """
        files = self._read(name, schema)
        cores = self.spark.sparkContext.defaultParallelism
        return (
            files.repartition(cores, "file_name")
            if len(files.inputFiles()) < cores
            else files
        )
