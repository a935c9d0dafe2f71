"""Fingerprint texts as Merkle trees: equal roots mean equal texts, differing subtrees show edits.

The root hashes its sections, each section its paragraphs, and each paragraph its sentences. A
paragraph is one line. Sections use content-defined chunking: they end at a blank line or at a
paragraph whose hash is below a threshold (about one in eight), so an edit leaves the other sections
unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    transform,
    zip_with,
)

from retail_marts.llm.expressions import let, text_or_empty
from retail_marts.operators.joins import lookup_join, union_with_label
from retail_marts.sources.storage import scratch_table

_SENTENCE_SPLIT_PATTERN = r" (?<=[.!?] )"
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column) -> Column:
    """Return a struct of the root ``hash`` and ``sections``. Null text is treated as empty.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, a zero-based ``line``
    number, and the hashes of its ``sentences``. All hashes are hex-encoded SHA-256.
    """
    lines = split(coalesce(text, lit("")), "\n")
    sections = let(transform(lines, _build_paragraph_node), _build_section_nodes)
    return let(
        sections,
        lambda children: struct(
            _hash_node("root", children["hash"]), children.alias("sections")
        ),
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add or replace the ``tree`` and ``fingerprint`` (root hash) columns."""
    trees_df = docs_df.withColumn("tree", build_merkle_tree(text_or_empty()))
    return trees_df.withColumn("fingerprint", col("tree.hash"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes, which is 1 only for equal texts."""

    def compute_dice(nodes: Column) -> Column:
        num_shared = size(array_intersect(nodes["one"], nodes["other"]))
        return 2 * num_shared / (size(nodes["one"]) + size(nodes["other"]))

    return let(
        struct(
            _distinct_node_hashes(left).alias("one"),
            _distinct_node_hashes(right).alias("other"),
        ),
        compute_dice,
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of each document by paragraph. Both inputs need ``doc_id`` and ``tree``.

    Each output row has ``doc_id``, ``change`` (``added`` or ``removed``), and the ``section`` and
    ``line`` in the version containing the paragraph. Only subtrees whose hashes differ are
    traversed. Moved paragraphs are not reported, and a null ``doc_id`` never matches across
    versions.
    """

    def explode_sections(roots_df: DataFrame) -> DataFrame:
        exploded_df = roots_df.select(
            "doc_id", posexplode("sections").alias("section", "node")
        )
        return exploded_df.select("doc_id", "section", "node.*")

    def explode_paragraphs(sections_df: DataFrame) -> DataFrame:
        return sections_df.select("doc_id", "section", inline("paragraphs")).drop(
            "sentences"
        )

    old_df, new_df = _find_unmatched_nodes(
        old_df.select("doc_id", "tree.*"), new_df.select("doc_id", "tree.*")
    )
    for explode_children in (explode_sections, explode_paragraphs):
        old_df, new_df = _find_unmatched_nodes(
            explode_children(old_df), explode_children(new_df)
        )
    edits_df = union_with_label({"removed": old_df, "added": new_df}, "change")
    return edits_df.select("doc_id", "change", "section", "line")


def _find_unmatched_nodes(
    old_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each version's nodes whose hash is missing from the other version of the document."""

    def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        join_keys = ["doc_id", "hash"]
        return scratch_table(
            lookup_join(left_df, right_df.select(join_keys), join_keys, "left_anti")
        )

    return anti_join(old_df, new_df), anti_join(new_df, old_df)


def _hash(node_type: str, content: Column) -> Column:
    """Hash content with a node type prefix, so raw text cannot collide with an internal node."""
    return sha2(concat(lit(f"{node_type}:"), content), 256)


def _hash_node(node_type: str, child_hashes: Column) -> Column:
    return _hash(node_type, array_join(child_hashes, "")).alias("hash")


def _build_paragraph_node(line: Column, number: Column) -> Column:
    sentence_hashes = transform(
        split(line, _SENTENCE_SPLIT_PATTERN), lambda text: _hash("sentence", text)
    )
    return let(
        sentence_hashes,
        lambda child_hashes: struct(
            _hash_node("paragraph", child_hashes),
            number.alias("line"),
            (btrim(line, lit(" \t\r")) == "").alias("blank"),
            child_hashes.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last_line = paragraph["line"] == size(paragraphs) - 1
        return (
            paragraph["blank"]
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | is_last_line
        )

    def build_section(prev_end_line: Column, end_line: Column) -> Column:
        return let(
            F.slice(paragraphs, prev_end_line + 2, end_line - prev_end_line),
            lambda children: struct(
                _hash_node("section", children["hash"]), children.alias("paragraphs")
            ),
        )

    def split_into_sections(end_lines: Column) -> Column:
        return zip_with(
            F.slice(array_prepend(end_lines, -1), 1, size(end_lines)),
            end_lines,
            build_section,
        )

    return let(F.filter(paragraphs, is_section_end)["line"], split_into_sections)


def _distinct_node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = flatten(sections["paragraphs"])
    sentence_hashes = flatten(paragraphs["sentences"])
    return array_distinct(
        concat(
            array(tree["hash"]), sections["hash"], paragraphs["hash"], sentence_hashes
        )
    )
