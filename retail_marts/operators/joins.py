"""Joins that tolerate skewed join keys.

None of them forces an input to be broadcast, because the dimensions grow with the business. Spark
broadcasts one that is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    getbit,
    last,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from retail_marts.session import get_conf_bytes
from retail_marts.sources.storage import input_size_exceeds

# Maximum number of 64-bit words in the ``bitmap_anti_join`` bitmap, regardless of table size.
_BITMAP_WORDS = 2**18


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a skewed key of ``rows``.

    Spark only splits a skewed join whose sides are both shuffled for that join alone. It leaves
    the skew in place if ``table`` is already partitioned on the keys, as any aggregate is, or if a
    later step reuses the join's partitioning. Joining on a hash of the keys as well rules out both,
    and matches the same rows, provided that the keys have the same types.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )
    prefix = "_key"
    while any(
        column.lower().startswith(prefix) for column in (*left_types, *right_types)
    ):
        prefix += "_"
    key_aliases = {key: f"{prefix}{index}" for index, key in enumerate(keys)}
    key_conditions = [col(key) == col(name) for key, name in key_aliases.items()]
    # Use the hash as a join condition rather than a column, so it isn't shuffled with every row.
    hash_condition = F.hash(*keys) == F.hash(*key_aliases.values())
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, hash_condition], how
    )
    return joined.drop(*key_aliases.values())


def with_hash_join_hint(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if the table's files are too large to broadcast.

    Intended for a ``lookup_join`` table with few rows per key. Each task hashes its partition of
    the table and streams the large side, which Spark would otherwise sort and possibly spill.
    """
    broadcast_threshold = get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return (
        table.hint("shuffle_hash")
        if input_size_exceeds(table, broadcast_threshold)
        else table
    )


def bitmap_anti_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join with a bitmap prefilter, which reduces shuffling when few rows match ``table``.

    The table's keys are hashed into a bitmap. A row whose bit is unset has no match, so only the
    rest are shuffled for the join. Hash collisions cost time but don't affect the result.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    with_bitmap = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = getbit("_bits", bit_index).eqNullSafe(1)
    unmatched = lookup_join(
        with_bitmap.filter(may_match),
        with_hash_join_hint(table.select(*keys)),
        keys,
        "left_anti",
    )
    return with_bitmap.filter(~may_match).unionByName(unmatched).drop("_word", "_bits")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark won't parse it as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def forward_fill(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Add to each row the values of its key's latest change at or before its ``time_column``.

    ``changes`` must have at most one row per key and time; a null time applies from the beginning.
    The rows of a key are sorted in one task, so they must be few: aggregate them by day first, or
    use ``as_of_join``.
    """
    value_columns = [
        column for column in changes.columns if column not in (*keys, time_column)
    ]
    change_struct = struct(*value_columns).alias("_change")
    packed_changes = changes.dropna(subset=list(keys)).select(
        *keys, time_column, change_struct
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(time_column, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("_is_row", lit(True))
        .unionByName(
            packed_changes.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn("_change", last("_change", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .select(*rows.columns, "_change.*")
    )


def as_of_join(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Apply ``forward_fill`` to any number of rows per key by sorting only the distinct times."""
    distinct_times = rows.select(*keys, time_column).dropna().distinct()
    return lookup_join(
        rows,
        forward_fill(distinct_times, changes, keys, time_column),
        [*keys, time_column],
    )


def lookup_as_of(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Perform an as-of join by searching an array of each key's changes.

    An alternative to ``as_of_join`` for keys with few changes. Reads ``rows`` only once.
    """
    value_columns = [
        column for column in changes.columns if column not in (*keys, time_column)
    ]
    newest_first = sort_array(
        collect_list(struct(time_column, *value_columns)), asc=False
    )
    histories = changes.groupBy(*keys).agg(newest_first.alias("_history"))
    applicable_changes = F.filter(
        "_history",
        lambda x: x[time_column].isNull() | (x[time_column] <= col(time_column)),
    )
    joined = lookup_join(rows, with_hash_join_hint(histories), keys).withColumn(
        "_change", get(applicable_changes, 0)
    )
    return joined.select(
        *rows.columns, *[col("_change")[name].alias(name) for name in value_columns]
    )


def union_with_label(
    dataframes: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, recording each one's name in ``label_column``. Missing columns are null."""
    labeled = [
        df.select(lit(name).alias(label_column), "*") for name, df in dataframes.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labeled
    )
