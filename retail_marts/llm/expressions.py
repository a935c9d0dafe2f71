"""Column expressions for text and spans (zero-based ``start``, exclusive ``end``)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, aliased to ``data``."""
    return text_or_empty().cast("binary").alias("data")


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id string, so any system can reproduce the split."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of ``[0, length)`` outside ``spans``, which may overlap or be unsorted.

    There is always a gap, possibly empty, before the first span and after the last, so each maximal
    covered run lies between two gaps.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(sort_array(spans["start"]), array(length))
    return F.filter(
        zip_with(starts, ends, span),
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == size(spans)),
    )


def runs_between(gaps: Column) -> Column:
    """Return the maximal covered runs (merged spans), given the output of ``gaps_between``."""
    num_runs = size(gaps) - 1
    return zip_with(
        F.slice(gaps["end"], 1, num_runs), F.slice(gaps["start"], 2, num_runs), span
    )
