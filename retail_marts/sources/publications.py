"""Publish sets of reports atomically, so readers never see missing, partial or mixed versions."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_marts.operators.joins import union_with_label
from retail_marts.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class Publication:
    """The ``reports`` from one run, covering all input received up to ``as_of``.

    Versions start at 1. Version 0 holds the empty reports published before any input arrives.
    """

    version: int
    as_of: datetime | None
    reports: dict[str, DataFrame]


def publish_atomically(
    reports: Mapping[str, DataFrame], path: str, as_of: datetime | None, progress: int
) -> Publication:
    """Publish the reports as a new version, unless this ``progress`` is already committed.

    If the write fails, the previous version stays current.
    """
    spark = next(iter(reports.values())).sparkSession
    previous = SnapshotTable(spark, path).latest()
    metadata = {
        "version": (previous.notes["version"] if previous else 0) + (progress >= 0),
        "as_of": as_of and as_of.isoformat(),
        "columns": {name: report.columns for name, report in reports.items()},
    }
    table = SnapshotTable(spark, path, col("report"), metadata)
    if previous is None or not table.has_reached(previous, progress):
        table.replace(union_with_label(reports, "report"), progress)
    return read_publication(spark, path)


def read_publication(spark: SparkSession, path: str) -> Publication:
    """Read the current version. Its DataFrames stay readable and unchanged after later writes."""
    table = SnapshotTable(spark, path)
    snapshot = table.latest()
    if snapshot is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    metadata = snapshot.notes
    reports = {
        name: table.read(snapshot, snapshot.labels_in([name])).select(columns)
        for name, columns in metadata["columns"].items()
    }
    as_of = metadata["as_of"] and datetime.fromisoformat(metadata["as_of"])
    return Publication(metadata["version"], as_of, reports)
