"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

The features (terms) are hashed words, word shapes, and word and phrase repetition rates. The latent
space comes from a truncated SVD of the labelled documents' IDF-weighted term matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from retail_marts.llm.arrays import run_length_encode, slice_batches
from retail_marts.llm.expressions import assign_fold, text_bytes
from retail_marts.llm.runtime import ship_library
from retail_marts.llm.tables import read_documents, read_labels
from retail_marts.llm.words import Words, hash_shingles, split_words

# Word shape encodes the first and last byte classes and the length. Unlisted bytes count as symbols.
_BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
]
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (byte in members)
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
_KINDS = len(_BYTE_CLASSES) + 1
_LENGTH_STEPS = 4
_REPEAT_STEPS = 8
_WORD_BUCKETS = 512
NUM_TERMS = _WORD_BUCKETS + _KINDS * _KINDS * _LENGTH_STEPS + 2 * _REPEAT_STEPS

_ROWS_PER_BLOCK = 512
NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class NeighbourModel:
    """The projection from terms to the latent space, and the labelled examples as unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, features: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of the k nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(features), NEUTRAL_SCORE)
        similarities = _normalize_rows(features @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-9
        )
        row_idx, example_idx = np.nonzero(similarities >= min_similarity)
        weights = similarities[row_idx, example_idx]
        total_weight = np.bincount(row_idx, weights, len(features))
        pos_weight = np.bincount(
            row_idx, weights * self.labels[example_idx], len(features)
        )
        return np.divide(
            pos_weight,
            total_weight,
            out=np.full(len(features), NEUTRAL_SCORE),
            where=total_weight > 0,
        )


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> NeighbourModel:
    """Fit the model on ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data that is
    collected and broadcast. Null ids and labels other than 0 and 1 are ignored. Rows are
    deduplicated by id, using the mean label and the lexicographically greatest text.
    """
    ship_library(docs.sparkSession)
    sample = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rows = (
        docs.select("doc_id", text_bytes())
        .join(broadcast(sample), "doc_id")
        .groupBy(col("doc_id").cast("long").alias("doc_id"), "label")
        .agg(F.max("data").alias("data"))
        .mapInArrow(_featurize_examples, "doc_id long, label double, terms binary")
        .collect()
    )
    rows.sort(key=lambda row: row.doc_id)
    features = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        -1, NUM_TERMS
    )

    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    tfidf = _normalize_rows(features * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    examples = _normalize_rows(features @ projection)
    return NeighbourModel(projection, examples, np.array([row.label for row in rows]))


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on ``text``.

    A text with no similar training example, such as a null or empty one, gets ``NEUTRAL_SCORE``.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        partial(_score_batches, model=broadcast_model, neighbours=neighbours),
        "doc_id long, score double",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.7
) -> DataFrame:
    """Fit the classifier with a 25% holdout for evaluation, then score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 4) == 2
    labels = read_labels(spark, data_dir).select(
        "doc_id", col("quality").alias("label")
    )
    return score_quality(docs, fit_neighbours(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= cutoff).cast("int").alias("predicted"),
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the square root of each term's relative frequency in its group."""
    words = split_words(texts)
    doc_idx = np.repeat(np.arange(len(texts)), words.counts)
    buckets = (words.hashes % _WORD_BUCKETS).astype(np.int64)
    feature_groups = [
        _term_frequencies(len(texts), doc_idx, buckets, _WORD_BUCKETS),
        _term_frequencies(
            len(texts),
            doc_idx,
            _encode_word_shapes(words),
            _KINDS * _KINDS * _LENGTH_STEPS,
        ),
        _repetition_histogram(words.counts, words.hashes),
        _repetition_histogram(*hash_shingles(words, 3)),
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float32)


def _encode_word_shapes(words: Words) -> np.ndarray:
    first_class = _BYTE_TO_CLASS[words.data[words.starts]]
    last_class = _BYTE_TO_CLASS[words.data[words.starts + words.lengths - 1]]
    return (first_class * _KINDS + last_class) * _LENGTH_STEPS + _log2_bucket(
        words.lengths, _LENGTH_STEPS
    )


def _repetition_histogram(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items in each log2 occurrence bucket (1, 2-3, 4-7, ...)."""
    doc_bits = len(counts).bit_length()
    doc_idx = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys, occurrences = run_length_encode(
        np.sort(doc_idx << 64 - doc_bits | hashes >> doc_bits)
    )
    doc_idx = (keys >> 64 - doc_bits).astype(np.int64)
    return _term_frequencies(
        len(counts),
        doc_idx,
        _log2_bucket(occurrences, _REPEAT_STEPS),
        _REPEAT_STEPS,
        occurrences,
    )


def _log2_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], n_buckets) - 1


def _term_frequencies(
    n_docs: int,
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    n_terms: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    counts = np.bincount(
        doc_idx * n_terms + term_idx, weights, n_docs * n_terms
    ).reshape(n_docs, n_terms)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch.slice(start, _ROWS_PER_BLOCK)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        features = pa.array(
            [row.tobytes() for row in compute_term_weights(block["data"])]
        )
        yield block.drop_columns("data").append_column("terms", features)


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, neighbours: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        scores = model.value.vote(compute_term_weights(block["data"]), neighbours)
        yield pa.record_batch({"doc_id": block["doc_id"], "score": scores.round(9)})
