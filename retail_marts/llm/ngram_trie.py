"""Store an n-gram model shard as a trie of Elias-Fano sequences in a memory-mapped file.

The layout follows Pibiri and Venturini (SIGIR 2017). Each level lists the last words of its n-grams,
grouped by context. Word ids are offset by the end of the previous context's value range, which makes
the whole level one increasing sequence. Monotone pointers map each context to its words.
Probabilities and back-off weights are quantised to one byte each.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from retail_marts.llm import elias_fano
from retail_marts.llm.arrays import sizes_to_offsets, run_start_mask
from retail_marts.llm.elias_fano import EliasFano
from retail_marts.llm.spill import task_folder

# Byte codes represent log-spaced values from 1 down to 10^-12.7. The last code is reserved for 0.
_LOG10_STEP = 0.05
CODE_OF_ONE, CODE_OF_ZERO = 0, 255
VALUE_OF_CODE = np.append(10 ** (-_LOG10_STEP * np.arange(CODE_OF_ZERO)), 0.0)


def quantise(values: np.ndarray) -> np.ndarray:
    return (
        np.rint(-np.log10(values) / _LOG10_STEP)
        .clip(0, CODE_OF_ZERO - 1)
        .astype(np.uint8)
    )


def find_prefix_starts(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each level's node start rows, given sorted n-grams as one array per word position."""
    is_start = np.zeros(len(ngrams[0]), bool)
    starts = []
    for words in ngrams:
        is_start |= run_start_mask(words)
        starts.append(np.flatnonzero(is_start))
    return starts


def build_child_pointers(
    parent_starts: np.ndarray, child_starts: np.ndarray
) -> np.ndarray:
    """Return the offset of each node's first child in the next level, plus a final end offset."""
    return np.append(np.searchsorted(child_starts, parent_starts), len(child_starts))


def encode_levels(
    ngrams: Sequence[np.ndarray], starts: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Encode each level's words and pointers from sorted n-grams and ``find_prefix_starts`` output."""
    arrays = {"words0": elias_fano.encode(ngrams[0][starts[0]])}
    for level in range(1, len(ngrams)):
        words = ngrams[level][starts[level]]
        pointers = build_child_pointers(starts[level - 1], starts[level])
        bases = sizes_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        arrays[f"pointers{level}"] = elias_fano.encode(pointers)
        arrays[f"words{level}"] = elias_fano.encode(
            words + np.repeat(bases, np.diff(pointers))
        )
    return arrays


class Trie:
    """A read-only trie backed by the named arrays of one shard."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays

    def find(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, per level, the node index of each sorted n-gram's prefix, or -1 if it is missing.

        Each distinct prefix is looked up only once.
        """
        nodes = []
        for level, starts in enumerate(find_prefix_starts(ngrams)):
            words = ngrams[level][starts]
            if level:
                level_nodes = self._children(level, nodes[-1][starts], words)
            else:
                index, is_match = self._sequence("words0").successor(words)
                level_nodes = np.where(is_match, index, -1)
            nodes.append(np.repeat(level_nodes, np.diff(starts, append=len(ngrams[0]))))
        return nodes

    def codes(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        return np.where(nodes >= 0, self._arrays[name][nodes], np.uint8(default))

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        pointers = self._sequence(f"pointers{level}")
        child_words = self._sequence(f"words{level}")
        valid_idx = np.flatnonzero(parents >= 0)
        is_start = run_start_mask(parents[valid_idx])
        contexts = parents[valid_idx][is_start]
        context_idx = np.cumsum(is_start) - 1
        start = pointers[contexts]
        end = pointers[contexts + 1]
        bases = (child_words[np.maximum(start - 1, 0)] + 1) * (start > 0)

        index, is_match = child_words.successor(bases[context_idx] + words[valid_idx])
        children = np.full(len(parents), -1)
        children[valid_idx] = np.where(is_match & (index < end[context_idx]), index, -1)
        return children

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano(self._arrays[name].view("<u8"))


def write_trie(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write a uniquely named Arrow file and return its name. A task retry writes a new file."""
    filename = f"{uuid.uuid4().hex}.trie"
    filesystem, path = _resolve_file_system(f"{folder}/{filename}")
    batch = pa.record_batch({key: [values.tobytes()] for key, values in arrays.items()})
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return filename


@contextmanager
def open_trie(location: str) -> Iterator[Trie]:
    """Memory-map a shard, first downloading it to the task's local disk if it is stored remotely."""
    filesystem, path = _resolve_file_system(location)
    with task_folder() as local_dir:
        if not isinstance(filesystem, fs.LocalFileSystem):
            fs.copy_files(
                path, path := f"{local_dir}/shard", source_filesystem=filesystem
            )
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
            buffers = [column[0].as_buffer() for column in batch.columns]
            yield Trie(
                {
                    k: np.frombuffer(b, np.uint8)
                    for k, b in zip(batch.schema.names, buffers)
                }
            )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    uri = urlsplit(location)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.path
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
