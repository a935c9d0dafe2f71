"""Runtime helpers for shipping code to executors and materializing intermediate tables."""

import io
import uuid
import zipfile
from contextlib import AbstractContextManager
from math import ceil
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from retail_marts.session import default_settings
from retail_marts.sources.storage import (
    Folder,
    checkpoint,
    scratch_path,
    get_shared_folder,
)

# A row may hold megabytes of packed numbers, so use small row groups to limit reader memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}

# Partitions below this fraction of the target size aren't worth the task overhead.
_MIN_PARTITION_FRACTION = 1 / 16

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is not installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = get_shared_folder(spark)
        zip_name = f"{package.name}-{uuid.uuid4().hex}.zip"
        Folder(spark, folder).add_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files as soon as each action ends."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {config_key: "true"})


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new table in shared storage, under ``folder`` if given."""
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else scratch_path(df.sparkSession, "table")
    )
    return materialize_at(df, path)


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table at ``path`` and read it back.

    The table survives executor loss, so the upstream shuffle files are released.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique integer row key, and return the DataFrame and the key's column name.

    The key is ``doc_id`` if it is unique and non-null. Otherwise a surrogate key is generated and
    checkpointed so that task retries can't assign different values.
    """
    key_col = unique_column_name(docs, "row_key")
    doc_id = col("doc_id")
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.filter(doc_id.isNull() | (col("count") > 1)).isEmpty():
        return docs.withColumn(key_col, doc_id.cast("long")), key_col
    return checkpoint(docs.withColumn(key_col, monotonically_increasing_id())), key_col


def choose_num_partitions(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Choose enough partitions to stay within ``target_size`` each and to use idle cores."""
    full_partitions = (total_size or 1) / target_size
    max_partitions = ceil(full_partitions / _MIN_PARTITION_FRACTION)
    return max(
        ceil(full_partitions),
        min(max_partitions, spark.sparkContext.defaultParallelism),
    )
