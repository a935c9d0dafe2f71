"""Shared storage for intermediate results that survive executor loss, and file system helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from retail_marts.config import Zones
from retail_marts.session import default_settings, is_local

# Options for all file streams. By default, Spark ignores files a week older than the newest, and
# processes a backlog of any size as one micro-batch, losing all progress if it is interrupted.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 16 << 30}

# Stack of allocated scratch paths, with one list per active ``discarding_scratch`` block.
_scratch_scopes: list[list[str]] = []


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.location = self._new_path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.location).toString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the folder doesn't use the ``file`` scheme."""
        uri = self.file_system.makeQualified(self.location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the file and subfolder names, or an empty list if the folder doesn't exist."""
        if not self.file_system.exists(self.location):
            return []
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.location)
        ]

    def holds_other_files(self) -> bool:
        """Return whether the path is non-empty and doesn't look like Spark output."""
        fs, location = self.file_system, self.location
        if not fs.exists(location):
            return False
        spark_output_glob = self._new_path(location, "{_SUCCESS,_temporary,part-*}")
        return not fs.globStatus(spark_output_glob) and len(fs.listStatus(location)) > 0

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._new_path(self.location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically."""
        target = self._new_path(self.location, name)
        temp_path = self._new_path(self.location, f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.file_system.exists(target) or not self.file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(target.toString())


def input_size_exceeds(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether a DataFrame's input files total more than ``max_bytes``."""
    for path in frame.inputFiles():
        file = Folder(frame.sparkSession, unquote(path))
        max_bytes -= file.file_system.getFileStatus(file.location).getLen()
        if max_bytes < 0:
            return True
    return False


def parallel_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit parallel file listing to one task per core instead of one per folder."""
    parallelism = spark.sparkContext.defaultParallelism
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(spark, {config_key: parallelism})


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task read up to 512 small files instead of Spark's default of 32."""
    settings = {"spark.sql.files.openCostInBytes": "256k"}
    with parallel_file_listing(spark), default_settings(spark, settings):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data, which the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder until the process ends. A cluster does not,
    because its executors couldn't see it.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="retail-marts-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique scratch path in shared storage."""
    path = _unique_path(spark, prefix)
    if _scratch_scopes:
        _scratch_scopes[-1].append(path)
    return path


def scratch_table(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, truncating its lineage like ``checkpoint``.

    Downstream reads benefit from column pruning, and Spark plans joins using the table's actual
    size instead of an estimate derived from its inputs.
    """
    path = path or scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def scratch_zones(spark: SparkSession) -> Zones:
    """Return empty zones in shared storage, for a run that must not modify published data."""
    return Zones.under(scratch_path(spark, "zones"))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in shared storage, and delete it when the block exits."""
    path = _unique_path(spark, "work")
    Folder(spark, path).create()
    try:
        yield path
    finally:
        _delete_scratch_path(spark, path)


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and zones created inside the block.

    DataFrames read from them lazily, so results must be written or collected inside the block.
    """
    _scratch_scopes.append([])
    try:
        yield
    finally:
        for path in _scratch_scopes.pop():
            _delete_scratch_path(spark, path)


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path, which must come from ``_unique_path`` in this process."""
    folder = Folder(spark, path)
    folder.file_system.delete(folder.location, True)
