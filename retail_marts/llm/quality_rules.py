"""Filter low-quality documents with threshold rules, compiled into one native Spark projection."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    concat_ws,
    exists,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from retail_marts.llm.expressions import let, text_or_empty
from retail_marts.llm.tables import read_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_SUFFIXES = ["...", "…"]

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par plus pas au sur avec ne il
    de la que el en y a los se del las un por con no una su para es al lo como
    """.split())

# Ratio metrics available to rules, mapped to their (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNT_COLUMNS = list(
    dict.fromkeys(count for ratio in RATIOS.values() for count in ratio)
)


class Rule(NamedTuple):
    """Inclusive bounds on a count or ratio metric. A bound of None is not checked."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (Rule("n_words", at_least=50), Rule("repeated_word_share", at_most=0.5))
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.03),
    Rule("duplicate_line_share", at_most=0.4),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules, adding or replacing ``COUNT_COLUMNS``, ``failed_rules`` and ``kept``.

    ``failed_rules`` lists the measure of each failed rule. Blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once.

    Rows are evaluated independently. Null text is treated as empty, and a ratio with a zero
    denominator is 0. For a corpus in other languages, pass custom lowercase ``stop_words``.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNT_COLUMNS, *RATIOS}:
        raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")

    def evaluate(counts: Column) -> Column:
        failures = [when(~_passes_rule(rule, counts), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS],
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    # Use ``inline`` so predicate pushdown doesn't copy the expression into each downstream filter.
    results = inline(
        array(let(_compute_text_counts(text_or_empty(), stop_words), evaluate))
    )
    return docs.drop(*COUNT_COLUMNS, "failed_rules", "kept").select("*", results)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, flagging short or repetitive documents."""
    base_measures = lit([rule.measure for rule in BASE_RULES])
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_measures).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _passes_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    meets_minimum = lit(True) if rule.at_least is None else value >= rule.at_least
    return (
        meets_minimum
        if rule.at_most is None
        else meets_minimum & (value <= rule.at_most)
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        return exists(
            lit(ELLIPSIS_SUFFIXES), lambda suffix: rtrim(line).endswith(suffix)
        )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(*[value.alias(name) for name, value in counts.items()])

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""
    num_ngrams = size(words) - width + 1

    def build_ngram(position: Column) -> Column:
        text = concat_ws(" ", *[words[position + offset] for offset in range(width)])
        return struct(text.alias("text"), position.alias("place"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = [sorted_ngrams[index - 1]["place"], sorted_ngrams[index]["place"]]
            return array(
                *[start + offset for start in starts for offset in range(width)]
            )

        duplicates = F.filter(
            sequence(lit(1), num_ngrams - 1),
            lambda index: sorted_ngrams[index]["text"]
            == sorted_ngrams[index - 1]["text"],
        )
        return size(array_distinct(flatten(transform(duplicates, get_word_positions))))

    ngrams = transform(sequence(lit(0), num_ngrams - 1), build_ngram)
    return when(num_ngrams > 1, let(sort_array(ngrams), count_covered_words)).otherwise(
        0
    )
