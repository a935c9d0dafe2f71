"""Pack token pieces into training sequences using multi-dimensional best-fit bin packing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from retail_marts.llm.runtime import ship_library, materialize, unique_column_name
from retail_marts.llm.tables import read_documents, resolve_tokenizer_path
from retail_marts.llm.token_pieces import tokenize_into_pieces

# Maximum rows with the same ``doc_id`` and ``piece`` that can hash to one group without skewing it.
_MAX_TIES = 64


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights that penalize unused capacity in each dimension.

    A piece consumes its tokens, one document, and its length squared in attention. The default
    attention budget equals one full-length piece; lower it, and use shorter pieces, to balance the
    cost of training steps.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_pieces: int = 8192,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into groups of about ``group_pieces``, which are packed independently.
    Each group is a representative sample of the lengths and wastes about one sequence, and the
    result doesn't depend on the cluster. Ties are broken by lowest ``doc_id``. Duplicate rows are
    each packed, other columns are preserved, and a piece that exceeds the capacity raises an error.

    If very many rows have the same or a null ``doc_id``, pieces are hashed by input position instead.
    The groups then stay just as small and representative, but depend on the input's partitioning.
    """
    ship_library(pieces.sparkSession)
    group_col = unique_column_name(pieces, "group")
    bucketed, n_groups = _assign_hash_groups(
        pieces.drop("sequence_id", "offset"), group_col, group_pieces
    )

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.drop_columns(group_col).sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(table["length"].to_numpy(), capacity)
        table = table.append_column(
            "sequence_id", pa.array(sequence_ids * n_groups + key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets))

    input_fields = list(bucketed.drop(group_col).schema)
    schema = StructType(input_fields).add("sequence_id", "long").add("offset", "long")
    return bucketed.groupBy(group_col).applyInArrow(pack_group, schema)


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and offset.

    Among the sequences it fits in every dimension, a piece is assigned to the one that minimizes
    the weighted norm of the relative remaining capacity.
    """
    limits = np.array(
        [[capacity.tokens], [capacity.documents], [capacity.attention]], float
    )
    demands = np.array(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], float
    )
    if not np.all((demands >= 0) & (demands <= limits)):
        raise ValueError(
            f"A piece has no length, or doesn't fit an empty sequence of {capacity}"
        )
    scale = np.array(capacity.weights) / limits.ravel() ** 2
    min_demand = demands.min(axis=1, initial=np.inf)

    # The first ``n_open`` columns are the open bins: sequences that could still fit a piece.
    remaining = np.empty_like(demands)
    bin_ids = np.empty(len(lengths), np.int64)
    n_open = next_id = 0
    sequence_ids = np.empty_like(bin_ids)
    offsets = np.empty_like(bin_ids)
    for piece_idx, demand in enumerate(demands.T):
        residual = remaining[:, :n_open] - demand[:, None]
        candidates = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(candidates):
            best = candidates[np.argmin(scale @ residual[:, candidates] ** 2)]
        else:
            best, remaining[:, n_open], bin_ids[n_open] = (
                n_open,
                limits.ravel(),
                next_id,
            )
            n_open, next_id = n_open + 1, next_id + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            bin_ids[best],
            capacity.tokens - remaining[0, best],
        )
        remaining[:, best] -= demand
        if np.any(remaining[:, best] < min_demand):
            n_open -= 1
            remaining[:, best], bin_ids[best] = remaining[:, n_open], bin_ids[n_open]
    return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and their ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of token ids."""
    capacity = SequenceCapacity()
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity.tokens)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into 2048-token sequences."""
    return plan_sequences(read_documents(spark, data_dir), tokenizer_dir)


def _assign_hash_groups(
    pieces: DataFrame, group_col: str, group_pieces: int
) -> tuple[DataFrame, int]:
    """Return the pieces with a hash group id in ``group_col``, and the number of groups."""
    row_id_col = unique_column_name(pieces, "place")
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    key_counts = pieces.groupBy("doc_id", "piece").count()
    n_pieces, max_key_count = (
        key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_groups = max(-(-n_pieces // group_pieces), 1)
    hash_cols = (
        [row_id_col] if max_key_count > _MAX_TIES else ["doc_id", "piece", "length"]
    )
    bucketed = pieces.withColumn(group_col, pmod(xxhash64(*hash_cols), lit(n_groups)))
    return bucketed.drop(row_id_col), n_groups
