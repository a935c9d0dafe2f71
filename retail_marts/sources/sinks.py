"""Write published datasets and rejected rows, overwriting previous output."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json

from retail_marts.config import Zones
from retail_marts.session import run_concurrently
from retail_marts.sources.storage import Folder

log = logging.getLogger(__name__)

# CSV options that round-trip text, preserving surrounding whitespace and line breaks.
VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish(frame: DataFrame, path: str, *, single_file: bool = False) -> DataFrame:
    """Overwrite a Parquet folder, and return a DataFrame that reads the written data.

    With ``single_file``, only the write runs in one task; upstream stages stay parallel.
    """
    _safe_overwrite_writer(
        frame.repartition(1) if single_file else frame, path
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def publish_all(
    datasets: Mapping[str, DataFrame], zones: Zones
) -> dict[str, DataFrame]:
    """Publish several datasets concurrently, each to the output folder matching its name."""
    spark = next(iter(datasets.values())).sparkSession
    writes = [
        partial(publish, df, zones.output_of(name)) for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, *writes)))


def write_rejects(rejected: DataFrame, path: str) -> int:
    """Overwrite a CSV error folder, then log and return the row count observed during the write.

    The folder is overwritten even without rejects, so stale errors are never mistaken for new ones.
    """
    metrics = Observation()
    observed = rejected.observe(metrics, F.count("*").alias("rows"))
    map_columns = [name for name, dtype in rejected.dtypes if dtype.startswith("map")]
    serialized = observed.withColumns({name: to_json(name) for name in map_columns})
    _safe_overwrite_writer(serialized, path).options(**VERBATIM_CSV_OPTIONS).csv(path)
    count = metrics.get["rows"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d rejected rows in %s",
        count,
        path,
    )
    return count


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read rejected rows from an error folder, with all columns as strings."""
    return spark.read.options(**VERBATIM_CSV_OPTIONS).csv(path)


def _safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite writer, refusing paths with non-Spark content to guard against typos."""
    if Folder(frame.sparkSession, path).holds_other_files():
        raise FileExistsError(f"{path} holds something other than an earlier result")
    return frame.write.mode("overwrite")
