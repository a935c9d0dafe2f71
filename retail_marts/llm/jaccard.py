"""Exact Jaccard similarity join on word shingles, using a blocked sparse matrix product.

Intersection sizes are the product of the document-by-shingle matrix with its transpose. Rows are
partitioned into blocks, and each task multiplies one pair of blocks (a *tile*). Size and prefix
filters decide which rows a tile needs. A set that must share a fraction t of its shingles has to
share one among the rarest 1 - t of them (its *prefix*), so a row is only compared with blocks that
contain one of its prefix shingles.

The blocking key is a row's *hub*, a nearby row with a low id. This puts most matching pairs in the
diagonal tiles and leaves nearly all other tiles empty.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from retail_marts.llm.expressions import text_bytes
from retail_marts.llm.incidence import IncidenceMatrix, build_incidence_matrix
from retail_marts.llm.runtime import ship_library, materialize, with_row_key
from retail_marts.llm.sparse_product import label_components, find_similar_rows
from retail_marts.llm.tables import read_documents
from retail_marts.operators.graph import connected_components
from retail_marts.operators.joins import lookup_join
from retail_marts.sources.storage import working_folder

# Rows are grouped by hub and by whether they are already known to be connected to it ("settled").
_GROUP_KEYS = ["hub", "settled"]
_LINK_SCHEMA = "a long, b long, overlap long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words``, and the Jaccard ``threshold`` at which two documents match.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size is a single shingle. A null text, or one without words, has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class BlockingConfig:
    """Target rows per block and matrix entries per task. These settings don't affect the result.

    The diagonal pass uses smaller blocks: each is only compared with itself and its hub, so its
    rows are not replicated.
    """

    rows: int = 1024
    entries: int = 1 << 20
    diagonal_rows: int = 64


class JaccardLinks(NamedTuple):
    """The result of a Jaccard similarity join.

    ``members`` maps each ``doc_id`` to its ``representative``, the lowest id with the same shingles.
    ``pairs`` holds all matches between representatives: ``a``, ``b``, ``overlap`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> JaccardLinks:
    """Return all matching pairs of distinct shingle sets, and each document's representative.

    Pairs are ordered so that ``a`` <= ``b``. Each row is treated as a separate document, even if its
    ``doc_id`` is null or duplicated.
    """
    docs, key_col = with_row_key(docs.select("doc_id", "text"))
    threshold = similarity.fraction
    with working_folder(docs.sparkSession) as work_dir:
        matrix = _build_matrix(docs, key_col, similarity, blocking, work_dir)
        prefixes = _build_prefix_index(matrix.rows, threshold, work_dir)
        blocks = _assign_blocks(_assign_hubs(prefixes, work_dir), blocking, work_dir)
        tiles = _group_rows_by_tile(
            _candidate_block_pairs(prefixes, blocks, work_dir), matrix.rows
        )
        links = tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, threshold), _LINK_SCHEMA
        )

        members = matrix.members.join(
            docs.select("doc_id", col(key_col).alias("key")), "key"
        )
        representatives = members.groupBy("row").agg(
            F.min("doc_id").alias("representative")
        )
        for endpoint in "ab":
            links = lookup_join(
                links, representatives.toDF(endpoint, f"{endpoint}_id"), [endpoint]
            )
        sorted_ids = sort_array(array("a_id", "b_id"))
        n_shingles = col("size").alias("n_shingles")
        return JaccardLinks(
            materialize(
                lookup_join(members, representatives, ["row"]).select(
                    "doc_id", n_shingles, "representative"
                )
            ),
            materialize(
                links.select(
                    sorted_ids[0].alias("a"),
                    sorted_ids[1].alias("b"),
                    "overlap",
                    "jaccard",
                )
            ),
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster near duplicates, adding or replacing ``n_shingles``, ``component_id`` and ``is_first``.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and ``is_first`` is true for
    exactly one row with that id. Each row is treated as a separate document, even if its ``doc_id``
    is null or duplicated.

    Diagonal tiles are multiplied first. Rows that this pass connects to their hub are not compared
    with each other again, so the cost of a very large near-duplicate cluster is linear in its size.
    """
    docs, key_col = with_row_key(docs)
    threshold = similarity.fraction
    with working_folder(docs.sparkSession) as work_dir:
        matrix = _build_matrix(docs, key_col, similarity, blocking, work_dir)

        def find_spanning_links(block_pairs: DataFrame) -> DataFrame:
            tiles = _group_rows_by_tile(block_pairs, matrix.rows)
            return tiles.applyInArrow(
                lambda tile: _build_tile_spanning_forest(tile, threshold),
                "a long, b long",
            )

        prefixes = _build_prefix_index(matrix.rows, threshold, work_dir)
        hubs = _assign_hubs(prefixes, work_dir)
        diag_config = replace(blocking, rows=min(blocking.rows, blocking.diagonal_rows))
        diag_links = materialize(
            find_spanning_links(
                _diagonal_block_pairs(_assign_blocks(hubs, diag_config, work_dir))
            ),
            work_dir,
        )
        blocks = _assign_blocks(
            _mark_connected_to_hub(hubs, diag_links), blocking, work_dir
        )
        remaining_links = find_spanning_links(
            _candidate_block_pairs(prefixes, blocks, work_dir)
        )
        roots = connected_components(diag_links.unionByName(remaining_links)).toDF(
            "row", "root"
        )

        members = matrix.members.join(
            docs.select("doc_id", col(key_col).alias("key")), "key"
        )
        members = lookup_join(members, roots, ["row"]).withColumn(
            "root", coalesce("root", "row")
        )
        sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
        representatives = members.groupBy("root").agg(F.min(sort_key).alias("first"))
        results = materialize(
            lookup_join(members, representatives, ["root"]).select(
                col("key").alias(key_col),
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                (col("first.key") == col("key")).alias("is_first"),
            )
        )
    return docs.drop(*results.columns[1:]).join(results, key_col).drop(key_col)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest ``doc_id`` in its near-duplicate cluster."""
    components = group_near_duplicates(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def _build_matrix(
    docs: DataFrame,
    key_col: str,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
    work_dir: str,
) -> IncidenceMatrix:
    ship_library(docs.sparkSession)
    texts = docs.select(col(key_col).alias("key"), text_bytes())
    return build_incidence_matrix(
        texts, similarity.words, similarity.fraction, blocking.entries, work_dir
    )


def _build_prefix_index(
    matrix_rows: DataFrame, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Return the prefix entries that could yield a match, with each column's lowest row as ``hub``.

    The smaller set of a matching pair must share a larger fraction of its shingles, so it must also
    share a column of its shorter ``inner`` prefix. A row's overlap cannot exceed its ``width``,
    which bounds the size of the sets it can match (``largest_partner``).
    """

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = ceil(
            col("size") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        return size("columns") - min_overlap.cast("int") + 1

    numerator, denominator = threshold.as_integer_ratio()
    max_partner_size = floor(
        col("width") * (numerator + denominator) / numerator
    ) - col("size")
    entries = (
        matrix_rows.select(
            "row",
            "size",
            size("columns").cast("long").alias("width"),
            prefix_length(2 * threshold / (1 + threshold)).alias("inner"),
            posexplode(F.slice("columns", 1, prefix_length(threshold))).alias(
                "place", "column"
            ),
        )
        .withColumns(
            {"inner": col("place") < col("inner"), "largest_partner": max_partner_size}
        )
        .drop("place")
    )
    candidate_columns = (
        entries.groupBy("column")
        .agg(
            F.min("row").alias("hub"),
            ((count("*") > 1) & bool_or("inner")).alias("useful"),
        )
        .filter("useful")
    )
    return materialize(
        lookup_join(entries, candidate_columns.drop("useful"), ["column"], "inner"),
        work_dir,
    )


def _assign_hubs(prefixes: DataFrame, work_dir: str) -> DataFrame:
    """Assign each row a hub by taking two hops, each to the lowest row sharing a prefix column."""
    first_hop = prefixes.groupBy("row", "width").agg(F.min("hub").alias("near"))
    second_hop = first_hop.select(col("row").alias("near"), col("near").alias("hub"))
    hubs = lookup_join(first_hop, second_hop, ["near"])
    return materialize(
        hubs.select("row", "width", "hub", lit(False).alias("settled")), work_dir
    )


def _mark_connected_to_hub(hubs: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``settled`` on hubs and on the rows linked to their hub.

    A hub is the lowest row in its group, so it is the root of every row a tile connects to it.
    """
    hub_links = links.toDF("row", "hub").withColumn("reached", lit(True))
    is_connected = col("reached").isNotNull() | (col("row") == col("hub"))
    joined = hubs.join(hub_links.distinct(), ["row", "hub"], "left")
    return joined.withColumn("settled", is_connected).select(*hubs.columns)


def _assign_blocks(
    hubs: DataFrame, blocking: BlockingConfig, work_dir: str
) -> DataFrame:
    """Hash-partition each group into ``parts`` blocks of bounded size, giving each row a ``part``."""
    min_parts = greatest(
        count("*") / blocking.rows, 2 * F.sum("width") / blocking.entries
    )
    part_counts = hubs.groupBy(*_GROUP_KEYS).agg(ceil(min_parts).alias("parts"))
    part = pmod(xxhash64("row"), "parts").alias("part")
    return materialize(
        lookup_join(hubs, part_counts, _GROUP_KEYS).select(
            "row", *_GROUP_KEYS, "parts", part
        ),
        work_dir,
    )


def _diagonal_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself, adding its hub row to the block."""
    block = struct(*_GROUP_KEYS, "part")
    row = explode(array("row", "hub")).alias("row")
    return blocks.select(row, block.alias("own"), block.alias("other")).distinct()


def _candidate_block_pairs(
    prefixes: DataFrame, blocks: DataFrame, work_dir: str
) -> DataFrame:
    """Return each row with its ``own`` block and every ``other`` block left to compare it with."""
    entries = materialize(prefixes.drop("hub", "width").join(blocks, "row"), work_dir)
    group_stats = entries.groupBy(
        "column", struct(*_GROUP_KEYS, "parts").alias("group")
    ).agg(
        bool_or("inner").alias("inner_there"),
        F.min("size").alias("smallest_there"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    group = col("group")
    already_connected = (col("hub") == group["hub"]) & col("settled") & group["settled"]
    return (
        lookup_join(entries, group_stats, ["column"], "inner")
        .filter("smallest_there <= largest_partner AND size <= largest_wanted")
        .filter((col("inner") | col("inner_there")) & ~already_connected)
        .select("row", struct(*_GROUP_KEYS, "part").alias("own"), "group")
        .distinct()
        .select("row", "own", "group.*")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select("row", "own", struct(*_GROUP_KEYS, "part").alias("other"))
    )


def _group_rows_by_tile(block_pairs: DataFrame, matrix_rows: DataFrame) -> GroupedData:
    """Join the block pairs to their matrix rows and group by tile."""
    own, other = col("own"), col("other")
    tile_key = concat_ws(
        "x", *[fn(own, other).cast("string") for fn in (least, greatest)]
    )
    assignments = block_pairs.select(
        "row",
        tile_key.alias("tile"),
        (own <= other).alias("is_left"),
        (own >= other).alias("is_right"),
    )
    return assignments.join(matrix_rows, "row").groupBy("tile")


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    left = tile.filter(tile["is_left"])
    right = tile.filter(tile["is_right"])
    i, j, overlap = find_similar_rows(left, right, threshold)
    union_size = left["size"].to_numpy()[i] + right["size"].to_numpy()[j] - overlap
    a, b = left["row"].take(i), right["row"].take(j)
    links = pa.table(
        {"a": a, "b": b, "overlap": overlap, "jaccard": overlap / union_size}
    )
    return (
        links.filter(pc.less(a, b)) if len(left) == len(right) == len(tile) else links
    )


def _build_tile_spanning_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Reduce a tile's links to a spanning forest linking each row to its component's lowest row."""
    links = _find_tile_links(tile, threshold)
    row_ids = np.unique(tile["row"])
    a, b = (np.searchsorted(row_ids, links[endpoint].to_numpy()) for endpoint in "ab")
    roots = row_ids[label_components(len(row_ids), a, b)]
    return pa.table({"a": row_ids[row_ids != roots], "b": roots[row_ids != roots]})
