"""Replay the raw archive in its original format and arrival order.

Used to test a file load or stream against historical data, or to rebuild its output. All rows are
replayed unchanged.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    regexp_extract,
    row_number,
    sha1,
    sha2,
    trunc,
)

from retail_marts.config import CsvSource
from retail_marts.functions.dates import day_of
from retail_marts.sources.csv_files import stream_orders
from retail_marts.sources.sinks import VERBATIM_CSV_OPTIONS
from retail_marts.sources.storage import (
    FILE_STREAM_OPTIONS,
    Folder,
    reading_small_files,
    working_folder,
)

# Parquet row groups aren't splittable, and Spark would put about 20 million rows in each.
_ROWS_PER_FILE = 1_000_000

# Gzipped CSV files aren't splittable either, and Spark assigns up to 32 files to a task.
_LINES_PER_CSV_FILE = 200_000


def export_csv(rows: DataFrame, headers: Mapping[str, str], folder: str) -> CsvSource:
    """Append archived rows to a folder as CSV with the feed's header, and return its ``CsvSource``.

    The files are compressed because plain text would be several times the size of the archive.
    """
    metrics = Observation()
    text = concat_ws("", *headers)
    breaks = count_if(text.contains("\n") | text.contains("\r")).alias("line_breaks")
    df = rows.observe(metrics, breaks).select(
        [col(c).alias(name) for c, name in headers.items()]
    )
    writer = df.write.mode("append").option("maxRecordsPerFile", _LINES_PER_CSV_FILE)
    writer.options(**VERBATIM_CSV_OPTIONS).csv(folder, compression="gzip")
    return CsvSource(
        folder, VERBATIM_CSV_OPTIONS | {"multiLine": metrics.get["line_breaks"] > 0}
    )


def restore_files(
    files: DataFrame, folder: str, by: str | None = None, own_folders: bool = True
) -> None:
    """Write each archived ``csv_text`` as a new file in a folder, partitioned by column ``by``.

    Partition values must be alphanumeric. If ``own_folders`` is false, a ``by=value.`` file name
    prefix may be used instead of a subfolder, which avoids listing one folder per file.
    """
    part_cols = [by] if by else []
    target = Folder(files.sparkSession, folder)
    if mount_path := target.mounted_path():
        target.create()
        prefix = (
            [lit(f"{by}="), col(by), lit("/" if own_folders else ".")] if by else []
        )
        seq = row_number().over(
            Window.partitionBy("file_name").orderBy("csv_text", *part_cols)
        )
        name = concat_ws("-", lit(uuid.uuid4().hex[:8]), sha1("file_name"), seq)
        _write_to_shared_mount(
            files.withColumn("path", concat(*prefix, name, lit(".csv"))), mount_path
        )
    else:
        writer = files.select("csv_text", *part_cols).write.mode("append")
        writer.option("maxRecordsPerFile", 1).partitionBy(*part_cols).text(folder)


def restore_export(files: DataFrame, folder: str) -> list[CsvSource]:
    """Restore the files of a dimension export, and return one source per delimiter."""
    encoded = files.withColumn("delimiter", F.hex("field_delimiter"))
    restore_files(encoded, folder, by="delimiter")
    delimiters = encoded.select("delimiter", "field_delimiter").distinct().collect()
    sources = [
        CsvSource(f"{folder}/delimiter={delimiter_hex}", {"delimiter": delimiter})
        for delimiter_hex, delimiter in delimiters
    ]
    return sources or [CsvSource(folder)]


def split_by_arrival(
    rows: DataFrame, arrival_col: str, count: int = 2
) -> list[DataFrame]:
    """Split a table into ``count`` consecutive date or time ranges of ``arrival_col``."""
    start, end = rows.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if start == end:
        return [rows]
    batches = []
    for step in range(1, count):
        in_batch = col(arrival_col) <= start + (end - start) * step / count
        batches.append(rows.filter(in_batch))
        rows = rows.filter(~in_batch)
    return [*batches, rows]


def split_by_quarter(rows: DataFrame) -> list[DataFrame]:
    """Split a table by calendar quarter of ``file_hour``, oldest first, skipping empty quarters."""
    quarter = trunc(day_of(col("file_hour")), "quarter")
    quarter_starts = sorted(
        row[0] for row in rows.select(quarter).dropna().distinct().collect()
    )
    return [rows.filter(quarter == start) for start in quarter_starts] or [rows]


def replay_as_stream(
    batches: Sequence[DataFrame], whole: bool = False
) -> Iterator[DataFrame]:
    """Append each batch to a landing folder, yielding a stream over that folder after each write.

    Files within a batch are unordered, so jobs that need ordered input should set ``whole`` to
    read each batch as a single micro-batch.
    """
    spark = batches[0].sparkSession
    options = FILE_STREAM_OPTIONS | ({"maxBytesPerTrigger": 1 << 62} if whole else {})
    with working_folder(spark) as landing_dir:
        for df in batches:
            df.write.mode("append").option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                landing_dir
            )
            yield spark.readStream.options(**options).schema(df.schema).parquet(
                landing_dir
            )


def replay_arrivals(
    rows: DataFrame, arrival_col: str = "file_hour", count: int = 2, whole: bool = False
) -> Iterator[DataFrame]:
    """Split a table by arrival time and replay the batches in order as a stream."""
    return replay_as_stream(split_by_arrival(rows, arrival_col, count), whole)


def replay_file_arrivals(files: DataFrame, count: int = 2) -> Iterator[DataFrame]:
    """Restore archived order files as CSV and stream their lines, like ``replay_arrivals``.

    Each file's path contains a digest of its original name, which is short and safe on every file
    system. The original name is recovered by joining on the digest.
    """
    spark = files.sparkSession
    files = files.withColumn("digest", sha2("file_name", 256))
    digest = regexp_extract("_metadata.file_path", r"/digest=(\w+)[/.][^/]+$", 1)
    with working_folder(spark) as landing_dir, reading_small_files(spark):
        source = CsvSource(landing_dir, {"recursiveFileLookup": True})
        for batch in split_by_arrival(files, "file_hour", count):
            restore_files(batch, landing_dir, by="digest", own_folders=False)
            lines = stream_orders(spark, source, digest).withColumnRenamed(
                "file_name", "digest"
            )
            yield lines.join(files.select("digest", "file_name"), "digest").drop(
                "digest"
            )


def _write_to_shared_mount(files: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` to its ``path`` on a shared mount, directly from the executors.

    On a mounted file system, Spark's writer spawns several processes per file to set permissions,
    then moves the files sequentially in one thread. These direct writes are atomic per file and
    idempotent across task retries.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*batch.columns):
                target = os.path.join(folder, path.as_py())
                os.makedirs(os.path.dirname(target), exist_ok=True)
                temp_path = os.path.join(
                    os.path.dirname(target), f".{uuid.uuid4().hex}.draft"
                )
                with open(temp_path, "xb") as file:
                    file.write((text.as_py() or b"") + b"\n")
                os.replace(temp_path, target)
            yield pa.record_batch({"files": [batch.num_rows]})

    contents = files.select("path", col("csv_text").cast("binary"))
    contents.mapInArrow(write_files, "files BIGINT").write.format("noop").mode(
        "append"
    ).save()
