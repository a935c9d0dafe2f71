"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\u00a0two\u2003three\x1c\x00 four\u0085five",
    "Ünïcödé 漢字 🙂🙂 İstanbul ß",
    "line\r\nline\r\n\r\nline\n",
    "it's  two   spaces <|endoftext|> 12345 ",
]

# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key row_key data size blob kept secrets repeats group _route row score length".split(),
    *"n_words is_first removed_spans component_id tree aside_0".split(),
    "with.dot",
    "with space",
]

_SYLLABLES = "ba che di fo gu ha ji ko lu mé ni ño pa qui ro su ta vü wo xi".split()
_STOP_WORDS = "the of and to in".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences and lines of synthetic words, different for each seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ". ", ".\n"], [36, 3, 1], k=words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(spark, "doc_id long, text", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
