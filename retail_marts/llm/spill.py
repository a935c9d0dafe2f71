"""Disk-backed queues, stacks and external sorting for tasks whose data may not fit in memory.

Like Spark's own spill files, these are private to one task attempt and are deleted when it ends.
This is safe because a retry recomputes them from the task's input.
"""

import os
import random
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np

_MERGE_FAN_IN = 64


class SpillFile:
    """A file of records that supports appending at the end and popping from either end."""

    def __init__(self, path: str, dtype: np.dtype):
        self.path, self.dtype = path, np.dtype(dtype)
        self._first = self._end = 0

    def __len__(self) -> int:
        return self._end - self._first

    def append(self, records: np.ndarray) -> None:
        with open(self.path, "ab") as file:
            file.write(np.ascontiguousarray(records, self.dtype).view(np.uint8))
        self._end += len(records)

    def take_first(self, limit: int) -> np.ndarray:
        records = self._read(self._first, min(limit, len(self)))
        self._first += len(records)
        if len(records) and not len(self):
            self.clear()
        return records

    def take_last(self, limit: int) -> np.ndarray:
        """Remove and return up to ``limit`` records from the end, newest first."""
        limit = min(limit, len(self))
        records = self._read(self._end - limit, limit)
        self._end -= limit
        if limit:
            os.truncate(self.path, self._end * self.dtype.itemsize)
        return records.take(np.arange(limit)[::-1])

    def into_array(self) -> np.ndarray:
        """Move the records to a memory-mapped array that frees its disk space when released."""
        if not len(self):
            return np.zeros(0, self.dtype)
        records = np.asarray(np.memmap(self.path, self.dtype, "r+"))[self._first :]
        self.clear()
        return records

    def clear(self) -> None:
        os.remove(self.path)
        self._first = self._end = 0

    def _read(self, start: int, length: int) -> np.ndarray:
        records = np.empty(length, self.dtype)
        if length:
            with open(self.path, "rb") as file:
                file.seek(start * self.dtype.itemsize)
                file.readinto(records.view(np.uint8))
        return records


class SpillStore:
    """Creates spill files and arrays in one folder. Callers buffer ``block`` records at a time."""

    def __init__(self, folder: str, block: int):
        self.block = block
        self._paths = (os.path.join(folder, str(file_id)) for file_id in count())

    def spool(self, dtype: np.dtype) -> SpillFile:
        return SpillFile(next(self._paths), dtype)

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Return a zero-filled memory-mapped array that frees its disk space when released."""
        path = next(self._paths)
        array = np.asarray(np.memmap(path, dtype, "w+", shape=max(length, 1)))
        os.remove(path)
        return array[:length]


@contextmanager
def task_folder() -> Iterator[str]:
    """Create a temporary spill folder in one of this executor's Spark local directories."""
    parent = random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")) or None
    with tempfile.TemporaryDirectory(prefix="spill-", dir=parent) as folder:
        yield folder


class BandQueue:
    """A monotone bucket priority queue, with one FIFO spill file per band of a field's values."""

    def __init__(
        self, store: SpillStore, dtype: np.dtype, field: str, edges: np.ndarray
    ):
        self._field = field
        self._edges = edges
        self._block = store.block
        self._bands = [store.spool(dtype) for _ in edges[1:]]

    def push(self, records: np.ndarray) -> None:
        """Enqueue records, which must already be sorted by the priority field."""
        bounds = np.searchsorted(records[self._field], self._edges)
        for band in np.flatnonzero(np.diff(bounds)):
            self._bands[band].append(records[bounds[band] : bounds[band + 1]])

    def pop(self, band: int) -> np.ndarray:
        """Dequeue up to one block of records from a band, oldest first."""
        return self._bands[band].take_first(self._block)


def external_sort(
    blocks: Iterable[np.ndarray], store: SpillStore
) -> Iterator[np.ndarray]:
    """Merge-sort records on disk by their ``key`` field and return them in non-empty blocks."""

    def write_run(sorted_blocks: Iterable[np.ndarray], dtype: np.dtype) -> SpillFile:
        run = store.spool(dtype)
        for block in sorted_blocks:
            run.append(block)
        return run

    runs = [
        write_run([block.take(np.argsort(block["key"]))], block.dtype)
        for block in blocks
    ]
    while len(runs) > _MERGE_FAN_IN:
        merged = write_run(_merge(runs[:_MERGE_FAN_IN], store.block), runs[0].dtype)
        runs = [*runs[_MERGE_FAN_IN:], merged]
    return _merge(runs, store.block)


def _merge(runs: list[SpillFile], block: int) -> Iterator[np.ndarray]:
    buffer_size = block // max(len(runs), 1) + 1
    buffers = [run.take_first(buffer_size) for run in runs]
    while any(map(len, buffers)):
        cutoff_key = min(buffer["key"][-1] for buffer in buffers if len(buffer))
        splits = [
            np.searchsorted(buffer["key"], cutoff_key, "right") for buffer in buffers
        ]
        records = np.concatenate(
            [buffer[:split] for buffer, split in zip(buffers, splits)]
        )
        yield records.take(np.argsort(records["key"], kind="stable"))
        buffers = [
            np.concatenate([buffer[split:], run.take_first(split)])
            for buffer, split, run in zip(buffers, splits, runs)
        ]
