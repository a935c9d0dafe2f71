"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Each write goes to a new folder and is committed by adding a small numbered manifest that lists the
table's current folders. Readers see either the old version or the new one, and a failed job leaves
the old one intact. The manifest also records the job's progress, so data and progress stay
consistent. A table supports one writer at a time. Data from earlier runs is never deleted here.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from retail_marts.sources.storage import Folder, checkpoint, parallel_file_listing

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_UNPARTITIONED_LABEL = "all"

# Number of appended folders in a size tier that triggers compaction into the next tier.
FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its schema, its folders, and the writer's progress and metadata.

    Folders are labelled by partition. Appended folders use ``partition.size_tier.batch_id``.
    """

    version: int
    progress: int | None
    schema: dict
    folders: dict[str, str]
    notes: dict = field(default_factory=dict)

    def labels_in(self, partitions: Collection[str]) -> list[str]:
        return [label for label in self.folders if label.split(".")[0] in partitions]

    def without(self, labels: Collection[str]) -> dict[str, str]:
        return {
            label: folder
            for label, folder in self.folders.items()
            if label not in labels
        }


def month_partition(year: Column, month: Column) -> Column:
    """Return a ``yyyyMM`` partition label, or ``undated`` if the year or month is null."""
    return coalesce((year * 100 + month).cast("string"), lit("undated"))


class SnapshotTable:
    """A versioned table at ``path``.

    ``partition`` gives each row an alphanumeric partition label, such as its month, so updates
    rewrite only the affected partitions. Readers can omit it. ``notes`` is metadata stored with
    each new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        notes: Mapping | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition = partition
        self._notes = dict(notes or {})
        self._versions = Folder(spark, f"{path}/_versions")
        self._own_folders: set[str] = set()

    @classmethod
    def bucketed(
        cls, spark: SparkSession, path: str, key: Column, buckets: int
    ) -> "SnapshotTable":
        """Open a table hash-partitioned by ``key``. An existing table keeps its bucket count."""
        if snapshot := cls(spark, path).latest():
            buckets = snapshot.notes.get("buckets", 1)
        label = (
            pmod(xxhash64(key), lit(buckets)).cast("string") if buckets > 1 else None
        )
        return cls(spark, path, label, {"buckets": buckets})

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table doesn't exist yet."""
        names = [name for name in self._versions.names() if name.endswith(".json")]
        return (
            Snapshot(**json.loads(self._versions.read_text(max(names))))
            if names
            else None
        )

    def read(
        self, snapshot: Snapshot | None = None, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally limited to the folders in ``labels``.

        Later writes don't affect the result.
        """
        snapshot = snapshot or self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"No table at {self.path}")
        labels = snapshot.folders if labels is None else labels
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        with parallel_file_listing(self.spark):
            return reader.parquet(
                *[f"{self.path}/{snapshot.folders[label]}" for label in labels]
            )

    def labels_touched(self, snapshot: Snapshot, rows: DataFrame) -> list[str]:
        """Return the folder labels of the partitions that ``rows`` belong to."""
        if self._partition is None:
            return list(snapshot.folders)
        partitions = rows.select(self._partition).distinct().collect()
        return snapshot.labels_in({row[0] for row in partitions})

    def replace(self, rows: DataFrame, progress: int | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        base = self.latest()
        self._commit(base, rows.schema, self._write(base, rows), progress)

    def rewrite(
        self,
        base: Snapshot | None,
        labels: Collection[str],
        rows: DataFrame,
        progress: int | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Replace the ``labels`` folders of the ``base`` snapshot with ``rows``.

        Setting ``rows_per_file`` skips rebalancing and caps the number of rows in each file.
        """
        retained = base.without(labels) if base else {}
        self._commit(
            base,
            rows.schema,
            retained | self._write(base, rows, rows_per_file),
            progress,
        )

    def append(self, rows: DataFrame, progress: int) -> DataFrame:
        """Append one batch idempotently, and return its committed rows.

        Retrying the latest batch keeps the rows from the first attempt. The new rows are still
        computed, because a stateful stream saves its state only when the batch is consumed.
        """
        base, suffix = self.latest(), f".0.{progress}"
        added = {
            label + suffix: folder for label, folder in self._write(base, rows).items()
        }
        if base is None or not self.has_reached(base, progress):
            base = self._commit(
                base, rows.schema, (base.folders if base else {}) | added, progress
            )
        return self.read(
            base, [label for label in base.folders if label.endswith(suffix)]
        )

    def update(
        self, changes: DataFrame, merge_fn: MergeFn, progress: int | None = None
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``merge_fn(stored, changes)``.

        The first update creates the table from ``changes``. ``progress`` must increase with each
        update, like a micro-batch ID; retrying the latest update with the same value is a no-op.
        """
        base = self.latest()
        if base is None:
            self.rewrite(None, [], changes, progress)
        elif progress is None or not self.has_reached(base, progress):
            if self._partition is not None and not changes.is_cached:
                changes = checkpoint(changes)
            affected = self.labels_touched(base, changes)
            self.rewrite(
                base, affected, merge_fn(self.read(base, affected), changes), progress
            )

    def compact(self) -> None:
        """Compact appended folders by size tier, so the folder count grows only logarithmically.

        Folders from the latest batch are skipped in case that batch is retried.
        """
        base, tiers = self.latest(), defaultdict(dict)
        for label in base.folders if base else []:
            match label.split("."):
                case [partition, size_tier, batch_id] if int(batch_id) != base.progress:
                    tiers[partition, int(size_tier)][int(batch_id)] = label

        full = {
            key: batches
            for key, batches in tiers.items()
            if len(batches) >= FOLDERS_PER_MERGE
        }
        if full:
            labels = [label for batches in full.values() for label in batches.values()]
            targets = {
                partition: f"{partition}.{size_tier + 1}.{max(batches)}"
                for (partition, size_tier), batches in sorted(full.items())
            }
            rows = self.read(base, labels)
            merged = {
                targets[label]: folder
                for label, folder in self._write(base, rows).items()
            }
            self._commit(
                base, rows.schema, base.without(labels) | merged, base.progress
            )

    def unused_folders(self) -> list[str]:
        """List folders from older or failed writes that the latest snapshot doesn't reference.

        Storage maintenance can expire them once no reader can still be using them.
        """
        snapshot = self.latest()
        if snapshot is None:
            return []
        referenced = set(snapshot.folders.values())
        parents = {folder.split("/")[0] for folder in referenced if "/" in folder}
        written = [
            name for name in Folder(self.spark, self.path).names() if name[0].isdigit()
        ]
        candidates = {
            name for name in written if int(name.split("-")[0]) <= snapshot.version
        }
        for name in parents:
            candidates |= set(self._partitions_in(name).values())
        return [
            f"{self.path}/{name}" for name in sorted(candidates - referenced - parents)
        ]

    def remove_own_unused(self) -> None:
        """Delete unreferenced folders written by this instance. They must no longer be in use."""
        for path in self.unused_folders():
            if path.removeprefix(f"{self.path}/").split("/")[0] in self._own_folders:
                folder = Folder(self.spark, path)
                folder.file_system.delete(folder.location, True)

    def has_reached(self, snapshot: Snapshot, progress: int) -> bool:
        """Return whether the snapshot was committed at ``progress``. Raise if it is ahead."""
        if snapshot.progress is not None and snapshot.progress > progress:
            raise ValueError(
                f"{self.path} already holds step {snapshot.progress} but was given step "
                f"{progress}. Was the job's saved progress lost?"
            )
        return snapshot.progress == progress

    def _write(
        self, base: Snapshot | None, rows: DataFrame, rows_per_file: int = 0
    ) -> dict[str, str]:
        """Write rows to a new folder, and return the subfolder of each partition."""
        folder = f"{next_version(base):010d}-{uuid.uuid4().hex[:8]}"
        self._own_folders.add(folder)
        if self._partition is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {_UNPARTITIONED_LABEL: folder}
        labelled = rows.withColumn("part", self._partition)
        if rows_per_file:
            writer = labelled.write.option("maxRecordsPerFile", rows_per_file)
        else:
            writer = labelled.hint("rebalance", "part").write
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> dict[str, str]:
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if name.startswith("part=")
        }

    def _commit(
        self,
        base: Snapshot | None,
        schema: StructType,
        folders: dict[str, str],
        progress: int | None,
    ) -> Snapshot:
        snapshot = Snapshot(
            next_version(base), progress, schema.jsonValue(), folders, self._notes
        )
        self._versions.add_text(
            f"{snapshot.version:010d}.json", json.dumps(asdict(snapshot))
        )
        return snapshot


def next_version(snapshot: Snapshot | None) -> int:
    """Return the version number for the next commit."""
    return snapshot.version + 1 if snapshot else 0
