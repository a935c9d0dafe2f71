"""Frequent itemset mining to find candidate product bundles."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from retail_marts.baskets.pairs import build_baskets
from retail_marts.operators.joins import with_hash_join_hint, lookup_join
from retail_marts.operators.overlap import (
    OverlapThreshold,
    find_overlaps,
    compute_item_sizes,
)
from retail_marts.session import estimate_shuffle_partitions
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import scratch_table

# Baskets with more than this many frequent products are never collected into a single row.
WIDE_BASKET = 1024


def mine_itemsets(
    orders: DataFrame, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of up to ``max_size`` products on at least ``min_baskets`` invoices.

    Itemsets are extended level by level from their least frequent product, the root. Most roots
    occur in a few small baskets, which are shuffled by root. Roots that occur in a wide basket or
    exceed one task's share of the work use the more expensive overlap search. Spark's FP-growth has
    no itemset size limit and needs each basket in one row, so it does not scale to large, similar
    invoices.
    """
    spark = orders.sparkSession
    baskets = build_baskets(orders, "invoice_no")
    frequent_items = compute_item_sizes(baskets).filter(col("size") >= min_baskets)
    singletons = _assign_set_ids(
        frequent_items.withColumn("stock_codes", array("item"))
    )
    memberships = lookup_join(
        baskets, with_hash_join_hint(singletons), ["item"], "inner"
    ).select("group", "set_id")
    memberships = scratch_table(memberships)

    wide_baskets = (
        memberships.groupBy("group").count().filter(col("count") > WIDE_BASKET)
    )
    wide_baskets = scratch_table(wide_baskets.select("group"))
    transactions = scratch_table(
        lookup_join(memberships, wide_baskets, ["group"], "left_anti")
        .repartition(estimate_shuffle_partitions(spark, memberships.count()), "group")
        .groupBy("group")
        .agg(sort_array(collect_list("set_id")).alias("rest"))
        .drop("group")
    )
    wide_roots = lookup_join(memberships, wide_baskets, ["group"], "left_semi").select(
        "set_id"
    )
    skewed_roots = scratch_table(
        _find_skewed_roots(transactions).union(wide_roots).distinct()
    )

    levels = [
        singletons,
        *_mine_with_pfp(transactions, skewed_roots, singletons, min_baskets, max_size),
    ]
    if not skewed_roots.isEmpty():
        levels += _mine_with_eclat(
            memberships, skewed_roots, singletons, min_baskets, max_size
        )

    columns = [
        "stock_codes",
        size("stock_codes").alias("set_size"),
        col("size").alias("basket_count"),
    ]
    return reduce(DataFrame.union, [level.select(columns) for level in levels])


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of one to four products that appear on at least 20 invoices."""
    return mine_itemsets(RawTables(spark, data_dir).orders)


def _count_pairs(transactions: DataFrame) -> int:
    length = size("rest").cast("long")
    return (transactions.agg(F.sum(length * (length - 1))).first()[0] or 0) // 2


def _find_skewed_roots(transactions: DataFrame) -> DataFrame:
    """Return the ``set_id`` of each root that accounts for more than one task's share of pairs."""
    num_pairs = _count_pairs(transactions)
    return (
        transactions.select(
            size("rest").alias("length"), posexplode("rest").alias("at", "set_id")
        )
        .groupBy("set_id")
        .agg(F.sum(col("length") - col("at") - 1).alias("pairs"))
        .filter(
            col("pairs")
            > num_pairs
            / estimate_shuffle_partitions(transactions.sparkSession, num_pairs)
        )
        .select("set_id")
    )


def _mine_with_pfp(
    transactions: DataFrame,
    skewed_roots: DataFrame,
    singletons: DataFrame,
    min_baskets: int,
    max_size: int,
) -> Iterator[DataFrame]:
    """Yield itemsets of each size from two up for non-skewed roots, using PFP (Li et al., 2008).

    Each row of ``transactions`` holds a prefix itemset and the suffix (``rest``) of a basket that
    contains it: the more frequent products that extend it to a frequent itemset. Each level
    shuffles these rows once, by prefix, then counts the extensions and prunes the infrequent ones.
    """
    suffix, prefix = col("rest"), []
    while len(prefix) + 1 < max_size and (num_pairs := _count_pairs(transactions)):
        prefix.append(f"product_{len(prefix)}")
        projected = (
            transactions.select("*", posexplode(suffix).alias("at", prefix[-1]))
            .filter(col("at") + 1 < size(suffix))
            .select(*prefix, F.slice(suffix, col("at") + 2, size(suffix)).alias("rest"))
        )
        if len(prefix) == 1:
            projected = lookup_join(
                projected, skewed_roots.toDF(*prefix), prefix, "left_anti"
            )
        # Put a hash first so that nearly all sort comparisons resolve on the first key.
        extension_window = Window.partitionBy(
            xxhash64(*prefix, "last"), *prefix, "last"
        )
        transactions = scratch_table(
            projected.repartition(
                estimate_shuffle_partitions(transactions.sparkSession, num_pairs),
                *prefix,
            )
            .withColumn("basket", monotonically_increasing_id())
            .select(*prefix, "basket", explode(suffix).alias("last"))
            .withColumn("size", count("*").over(extension_window))
            .filter(col("size") >= min_baskets)
            .groupBy("basket", *prefix)
            .agg(sort_array(collect_list("last")).alias("rest"))
            .drop("basket")
        )
        occurrences = transactions.select(*prefix, explode(suffix).alias("last"))
        yield _resolve_stock_codes(
            occurrences.groupBy(occurrences.columns).agg(count("*").alias("size")),
            singletons,
        )


def _resolve_stock_codes(itemsets: DataFrame, singletons: DataFrame) -> DataFrame:
    """Convert each itemset's per-product ``set_id`` columns to a sorted ``stock_codes`` array."""
    item_cols = itemsets.drop("size").columns
    for item_col in item_cols:
        codes = singletons.select(
            col("set_id").alias(item_col), col("item").alias("code")
        )
        itemsets = lookup_join(
            itemsets, with_hash_join_hint(codes), [item_col]
        ).withColumn(item_col, col("code"))
        itemsets = itemsets.drop("code")
    return itemsets.select(sort_array(array(item_cols)).alias("stock_codes"), "size")


def _mine_with_eclat(
    memberships: DataFrame,
    skewed_roots: DataFrame,
    singletons: DataFrame,
    min_baskets: int,
    max_size: int,
) -> Iterator[DataFrame]:
    """Yield itemsets of each size from two up for skewed roots, using Eclat (Zaki, TKDE 2000).

    Two frequent itemsets with the same parent merge into a larger one, whose baskets are the
    intersection of theirs. Each level is therefore a pairwise overlap search, with itemsets as the
    items and (basket, parent) as the group key.
    """
    root_baskets = (
        lookup_join(memberships, skewed_roots, ["set_id"], "left_semi")
        .select("group")
        .distinct()
    )
    root_basket_items = lookup_join(
        memberships, scratch_table(root_baskets), ["group"], "left_semi"
    )
    memberships = _build_memberships(root_basket_items, col("group"), lit(0))
    itemsets = singletons
    for set_size in range(2, max_size + 1):
        overlaps = find_overlaps(
            scratch_table(memberships), OverlapThreshold(min_baskets)
        )
        pairs = overlaps.pairs
        if set_size == 2:
            pairs = lookup_join(
                pairs, skewed_roots.toDF("item_a"), ["item_a"], "left_semi"
            )
        itemsets = _assign_set_ids(_merge_itemset_pairs(pairs, itemsets))
        if itemsets.isEmpty():
            return
        yield itemsets
        memberships = _build_memberships(
            overlaps.meetings(itemsets), col("group.basket"), col("item_a")
        )


def _assign_set_ids(itemsets: DataFrame) -> DataFrame:
    """Assign ``set_id`` in ascending order of support, so frequent items have few extensions."""
    sorted_itemsets = itemsets.orderBy("size", "stock_codes")
    return scratch_table(
        sorted_itemsets.withColumn("set_id", monotonically_increasing_id())
    )


def _merge_itemset_pairs(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    for side in "ab":
        codes = itemsets.select(
            col("set_id").alias(f"item_{side}"), col("stock_codes").alias(side)
        )
        pairs = lookup_join(pairs, codes, [f"item_{side}"])
    codes = sort_array(array_union("a", "b")).alias("stock_codes")
    return pairs.select("item_a", "item_b", codes, col("shared").alias("size"))


def _build_memberships(
    occurrences: DataFrame, basket: Column, parent: Column
) -> DataFrame:
    group_key = struct(basket.alias("basket"), parent.alias("parent"))
    return occurrences.select(group_key.alias("group"), col("set_id").alias("item"))
