import hashlib
import re

from pyspark.sql.functions import col, lit

from retail_marts.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, physical_plan


def plain_root(text: str | None) -> str:
    def hash_node(node_type: str, parts) -> str:
        return hashlib.sha256(f"{node_type}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sentence_hashes = [
            hash_node("sentence", sentence)
            for sentence in re.split("(?<=[.!?]) ", line)
        ]
        sections[-1].append(hash_node("paragraph", sentence_hashes))
        if not line.strip(" \t\r") or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "root", [hash_node("section", section) for section in sections if section]
    )


def test_merkle_roots_are_equal_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "a. b",
        "a.b",
        "a.  b",
        "a.\nb",
        "a. b\n",
        "one",
        prose(1, 50_000),
    ]
    result = fingerprint_documents(with_conflicting_columns(documents(spark, texts)))
    roots = [row.fingerprint for row in collect_sorted_by_id(result.drop("tree"))]
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))


def test_merkle_root_matches_reference_with_many_sections(spark):
    text = "\n\n".join(map(str, range(30_000)))
    result = fingerprint_documents(documents(spark, [text])).select("fingerprint")
    assert_rows_equal(result, [(plain_root(text),)])


def test_similarity_decreases_with_edit_size(spark):
    text = prose(1, 600)
    candidates = [
        text,
        replace_random_words(text, 0, 1),
        replace_random_words(text, 0, 30),
        prose(2, 600),
    ]
    similarity = tree_similarity(
        build_merkle_tree(lit(text)), build_merkle_tree(col("text"))
    )
    result = collect_sorted_by_id(
        documents(spark, candidates).withColumn("near", similarity)
    )
    identical, small_edit, large_edit, unrelated = (row.near for row in result)
    assert 1 == identical > small_edit > 0.9 > large_edit > 0.2 > unrelated


def test_locate_edits_reports_added_and_removed_paragraphs(spark):
    lines = [f"Paragraph {number}. It has two sentences." for number in range(80)]
    edited_lines = [*lines[:10], "A new one.", *lines[10:50], "Reworded.", *lines[51:]]
    versions = [
        [(1, "\n".join(lines)), (2, "same"), (3, None), (None, "x")],
        [(1, "\n".join(edited_lines)), (2, "same"), (2, "same"), (3, ""), (4, "new")],
    ]
    old_df, new_df = (
        fingerprint_documents(make_df(spark, "doc_id long, text", rows))
        for rows in versions
    )
    assert_rows_equal(
        locate_edits(old_df, new_df).drop("section"),
        [
            *[(1, "added", 10), (1, "removed", 50), (1, "added", 51)],
            *[(4, "added", 0), (None, "removed", 0)],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
