"""Compute ranks and running totals without sending a whole table or group to one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from retail_marts.sources.storage import checkpoint

SortOrder = Sequence[Column | str]

_COPIES_PER_BLOCK = 4096


def top_n(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``sort_keys``, with a 1-based ``rank``.

    Each task keeps only its local top rows, and only those are merged and ranked.
    """
    entry = struct(struct(*sort_keys).alias("key"), struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*sort_keys).limit(limit).agg(collect_list(entry).alias("entries"))
    )
    numbered = top_entries.select(posexplode(sort_array("entries")["row"]))
    return numbered.select((col("pos") + 1).alias("rank"), "col.*")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Filtering directly on the row number lets Spark reduce each task's rows to ``limit`` per group
    before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def compute_running_totals(
    df: DataFrame, order_by: SortOrder, weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add each named weight's sum over all preceding rows, and also return the grand totals.

    ``order_by`` must order the rows without ties. The rows are range-partitioned and each partition
    is summed independently. Only one subtotal per partition is collected, to compute the offsets.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = [F.sum(weight).alias(name) for name, weight in weights.items()]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    columns, totals = {}, {}
    for name, weight in weights.items():
        ordered_subtotals = (
            subtotals[pid][name] if pid in subtotals else 0 for pid in partition_ids
        )
        *offsets, totals[name] = accumulate(ordered_subtotals, initial=0)
        local_running_total = coalesce(F.sum(weight).over(preceding_window), lit(0))
        columns[name] = lit(offsets)[col("_range")] + local_running_total
    repartitioned = partitioned.repartitionById(_get_shuffle_partitions(df), "_range")
    return repartitioned.withColumns(columns).drop("_range"), totals


def repeat_rows(df: DataFrame, num_copies: Column, index_column: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``index_column``.

    Copies are generated in blocks spread over the cluster, so ``num_copies`` may be billions.
    """
    start = col("_start")
    block_size = lit(_COPIES_PER_BLOCK)
    block_starts = explode(sequence(lit(1), num_copies, block_size))
    blocks = df.filter(num_copies > 0).withColumn("_start", block_starts)
    copy_index = explode(sequence(start, least(start + block_size - 1, num_copies)))
    return (
        blocks.repartition(_get_shuffle_partitions(df))
        .withColumn(index_column, copy_index)
        .drop("_start")
    )


def compute_value_ranks(
    df: DataFrame, measures: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Rank the distinct values of non-null numeric measures, and also return the input row count.

    The result has one row per ``measure`` index and ``value``: ``ties`` counts the rows with that
    value and ``below`` those with a lower one. All measures are ranked in a single pass.
    """
    values = posexplode(array(*[measure.cast("double") for measure in measures]))
    value_counts = (
        df.select(values.alias("measure", "value"))
        .groupBy("measure", "value")
        .agg(count("*").alias("ties"))
    )
    cumulative_counts, totals = compute_running_totals(
        value_counts, ["measure", "value"], {"earlier": col("ties")}
    )
    row_count = totals["earlier"] // len(measures)
    rows_below = col("earlier") - col("measure").cast("long") * row_count
    return (
        cumulative_counts.select("measure", "value", "ties", rows_below.alias("below")),
        row_count,
    )


def with_band_scores(
    df: DataFrame, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile score from 1 to ``bands`` for each measure. Ties share a score.

    Scores are based on the fraction of rows with a lower value. Only each band's lower bound is
    collected, which avoids a join.
    """
    df = checkpoint(df)
    value_ranks, row_count = compute_value_ranks(df, list(measures.values()))
    band = floor(col("below") * bands / max(row_count, 1)) + 1
    lower_bounds = value_ranks.groupBy("measure", band).agg(F.min("value")).collect()

    def build_score(index: int, measure: Column) -> Column:
        score = lit(1)
        for _, band_number, lower_bound in sorted(
            row for row in lower_bounds if row[0] == index
        ):
            score = when(measure >= lower_bound, band_number).otherwise(score)
        return score

    return df.withColumns(
        {
            name: build_score(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
