"""Exact set-similarity join: find item pairs that share many groups without expanding huge groups.

For example, items are products and groups are baskets or buyers. Enumerating every group's pairs
is quadratic in the largest group, and one marketplace account may buy the whole catalogue.

This module uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If a pair needs k
shared groups, each item's k - 1 largest groups (its suffix, flagged ``held``) can be excluded from
candidate generation: a qualifying pair is still found in its smallest shared group. A huge group
therefore generates no candidates. It is only used to verify candidates from smaller groups that
could still reach the threshold. Verification has its own cost, so prefix filtering is applied only
if the large groups have more pairs than all other groups combined.

Candidates are never shuffled individually for counting. An item's partners in a group are sent as
one array of ids, a stripe (Lin and Dyer, 2010), to the task that counts all pairs in which that
item is the less frequent one.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from retail_marts.operators.joins import with_hash_join_hint, lookup_join
from retail_marts.operators.ranking import compute_running_totals, top_n_per_group
from retail_marts.session import estimate_shuffle_partitions
from retail_marts.sources.storage import scratch_table

# A group with more items than this is large. Large groups are excluded by prefix filtering where
# possible, and otherwise split into tiles of this size.
TILE_SIZE = 64

# Maximum number of groups in an item's suffix. A lower limit is slower but never misses a pair.
MAX_SUFFIX_GROUPS = 256

# Per-item statistics used in candidate generation. ``id`` orders items by ascending frequency.
_ITEM_STATS_COLUMNS = ["id", "size", "large", "held"]
_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]
_SHORT_MAX = 2**15 - 1


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum number of shared groups and minimum Jaccard similarity for a pair to qualify."""

    shared: int = 1
    jaccard: Fraction = Fraction(0)

    def for_item(self, size: Column) -> Column:
        """Return the minimum overlap that an item in ``size`` groups needs with any partner."""
        return self._at_least(self.jaccard, size)

    def for_pair(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of groups that two items of these sizes must share."""
        return self._at_least(self.jaccard / (1 + self.jaccard), size_a + size_b)

    def _at_least(self, ratio: Fraction, count: Column) -> Column:
        if not ratio:
            return lit(self.shared)
        return greatest(
            lit(self.shared), ceil(count * ratio.numerator / ratio.denominator)
        )


@dataclass(frozen=True)
class OverlapResult:
    """The result of ``find_overlaps``.

    ``pairs`` has ``item_a`` < ``item_b``, ``size_a``, ``size_b`` and the ``shared`` group count.
    ``in_small`` and ``in_large`` hold the members of the small and large groups, respectively.
    """

    pairs: DataFrame
    in_small: DataFrame
    in_large: DataFrame

    def meetings(self, pairs: DataFrame) -> DataFrame:
        """Return one row per given pair and shared ``group``. Fastest if ``item_a`` is rarer."""
        items = col("items")
        stripes = (
            self.in_small.repartition(
                estimate_shuffle_partitions(pairs.sparkSession, self.in_small.count()),
                "group",
            )
            .groupBy("group")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select(
                "*",
                posexplode(F.slice(items, 1, F.size(items) - 1)).alias("at", "item_a"),
            )
            .select(
                "group",
                "item_a",
                F.slice(items, col("at") + 2, F.size(items)).alias("rest"),
            )
        )
        small_group_matches = lookup_join(
            stripes, with_hash_join_hint(pairs), ["item_a"], "inner"
        )
        small_group_matches = small_group_matches.filter(
            array_contains("rest", col("item_b"))
        ).drop("rest")

        members_a, members_b = (
            self.in_large.withColumnRenamed("item", f"item_{side}") for side in "ab"
        )
        candidates = lookup_join(members_a, pairs, ["item_a"], "inner")
        return small_group_matches.unionByName(
            lookup_join(candidates, members_b, ["group", "item_b"], "left_semi")
        )


def compute_item_sizes(members: DataFrame) -> DataFrame:
    """Count the groups that each ``item`` belongs to, as ``size``."""
    return members.groupBy("item").agg(F.count("*").alias("size"))


def with_item_sizes(members: DataFrame, at_least: int) -> DataFrame:
    """Add ``size`` to distinct ``group`` and ``item`` rows, dropping items below ``at_least``."""
    item_sizes = compute_item_sizes(members).filter(col("size") >= at_least)
    return lookup_join(members, item_sizes, ["item"], "inner")


def find_overlaps(
    members: DataFrame,
    threshold: OverlapThreshold,
    tile_size: int = TILE_SIZE,
    min_size: int = 1,
) -> OverlapResult:
    """Find all pairs that meet the threshold, among items in at least ``min_size`` groups.

    ``members`` must have distinct ``group`` and ``item`` rows. It is read several times, so
    materialize it first.
    """
    spark = members.sparkSession
    members = members.select("group", "item")
    groups = scratch_table(
        members.groupBy("group").agg(F.count("*").alias("group_size"))
    )
    is_large = col("group_size") > tile_size
    size_squared = F.pow("group_size", 2)
    large_groups = scratch_table(groups.filter(is_large))
    small_group_members = lookup_join(members, large_groups, ["group"], "left_anti")
    large_group_members = lookup_join(
        members, with_hash_join_hint(large_groups), ["group"], "inner"
    )
    items = _assign_item_ids(
        compute_item_sizes(members).filter(
            col("size") >= max(min_size, threshold.shared)
        )
    )

    use_prefix_filter = groups.agg(
        F.sum(when(is_large, size_squared).otherwise(-size_squared)) > 0
    ).first()[0]
    if use_prefix_filter:
        large_group_members = _flag_suffix_groups(
            scratch_table(large_group_members), items, threshold
        )
        items = _with_item_stats(items, large_group_members)
        remaining_sizes = large_group_members.groupBy("group").agg(
            count_if(~col("held")).alias("group_size")
        )
        remaining_sizes = scratch_table(remaining_sizes)
    else:
        remaining_sizes = large_groups

    groups_to_expand = remaining_sizes.union(groups.filter(~is_large))
    row_count, sum_of_squares = (
        groups_to_expand.agg(F.sum("group_size"), F.sum(size_squared)).fillna(0).first()
    )
    groups_to_tile = remaining_sizes.filter(is_large).withColumnRenamed(
        "group_size", "remaining"
    )
    prefix_members = _get_prefix_members(members, items, groups_to_tile, threshold)
    stripes = _build_candidate_stripes(
        prefix_members,
        threshold,
        tile_size,
        estimate_shuffle_partitions(spark, row_count),
    )
    stripes = stripes.repartition(
        estimate_shuffle_partitions(spark, sum_of_squares / 2), "id"
    )
    if use_prefix_filter:
        candidates = stripes.select("id", inline(arrays_zip("partner", "at_least")))
    else:
        candidates = stripes.withColumn("partner", explode("partner"))
    pair_counts = scratch_table(
        candidates.groupBy("id", "partner", "at_least")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= col("at_least"))
        .drop("at_least")
    )

    pairs = _resolve_item_ids(pair_counts, items)
    if use_prefix_filter:
        pairs = _add_suffix_overlap(pairs, large_group_members.drop("group_size"))
    min_overlap = threshold.for_pair(col("size_a"), col("size_b"))
    pairs = pairs.select(*_PAIR_COLUMNS, "shared").filter(col("shared") >= min_overlap)
    return OverlapResult(
        pairs, small_group_members, large_group_members.select("group", "item")
    )


def _assign_item_ids(item_sizes: DataFrame) -> DataFrame:
    """Assign each item an ``id`` from 0, rarest first. Dense ids nearly always fit in 4 bytes."""
    numbered, totals = compute_running_totals(
        scratch_table(item_sizes), ["size", "item"], {"id": lit(1)}
    )
    id_type = "int" if totals["id"] < 2**31 else "long"
    return scratch_table(numbered.withColumn("id", col("id").cast(id_type)))


def _group_sort_key() -> Column:
    """Return the global sort key for selecting suffix groups, largest group first."""
    return struct((-col("group_size")).alias("smallness"), "group")


def _flag_suffix_groups(
    large_group_members: DataFrame, item_sizes: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Flag each item's largest groups as ``held``, up to one fewer than its minimum overlap."""
    largest_groups = top_n_per_group(
        large_group_members, ["item"], [desc("group_size"), "group"], MAX_SUFFIX_GROUPS
    )
    is_suffix = col("rank") < threshold.for_item(col("size"))
    last_suffix_key = F.max(when(is_suffix, _group_sort_key())).alias("last_held")
    suffix_bounds = (
        largest_groups.join(item_sizes, "item").groupBy("item").agg(last_suffix_key)
    )
    suffix_flag = coalesce(_group_sort_key() <= col("last_held"), lit(False)).alias(
        "held"
    )
    with_bounds = lookup_join(
        large_group_members, with_hash_join_hint(suffix_bounds), ["item"], "inner"
    )
    return scratch_table(with_bounds.select("group", "group_size", "item", suffix_flag))


def _with_item_stats(
    item_sizes: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Add each item's ``large`` and ``held`` group counts, and its suffix as ``held_groups``.

    ``last_held`` is the sort key of the smallest suffix group.
    """
    item_stats = large_group_members.groupBy("item").agg(
        F.count("*").alias("large"),
        count_if("held").alias("held"),
        collect_list(when(col("held"), col("group"))).alias("held_groups"),
        F.max(when(col("held"), _group_sort_key())).alias("last_held"),
    )
    return scratch_table(
        item_sizes.join(item_stats, "item", "left").fillna({"large": 0, "held": 0})
    )


def _get_prefix_members(
    members: DataFrame,
    items: DataFrame,
    groups_to_tile: DataFrame,
    threshold: OverlapThreshold,
) -> DataFrame:
    """Return the prefix memberships, with the ``remaining`` item count of groups that need tiling.

    Only the item statistics that can prune a pair are included.
    """
    with_counts = lookup_join(members, with_hash_join_hint(groups_to_tile), ["group"])
    with_stats = lookup_join(with_counts, with_hash_join_hint(items), ["item"], "inner")
    if "held" not in items.columns:
        stats_columns = ["id", "size"] if threshold.jaccard else ["id"]
        return with_stats.select("group", "remaining", *stats_columns)
    is_suffix = coalesce(array_contains("held_groups", col("group")), lit(False))
    return with_stats.filter(~is_suffix).select(
        "group", "remaining", *_ITEM_STATS_COLUMNS
    )


def _suffix_overlap_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the number of shared groups that are in either item's suffix."""
    return least(greatest(a["held"], b["held"]), a["large"], b["large"])


def _build_candidate_stripes(
    members: DataFrame, threshold: OverlapThreshold, tile_size: int, num_partitions: int
) -> DataFrame:
    """List, per group and ``id``, each more frequent ``partner`` that passes the size filter.

    ``at_least`` is the minimum prefix overlap with which a pair can still qualify. It is a parallel
    array if prefix filtering is applied, and otherwise a single value for all partners.
    """
    stats_columns = [name for name in _ITEM_STATS_COLUMNS if name in members.columns]
    a = col("own")
    others = col("others")
    needs_tiling = col("remaining").isNotNull()
    untiled_stripes = (
        members.filter(~needs_tiling)
        .repartition(num_partitions, "group")
        .groupBy("group")
        .agg(sort_array(collect_list(struct(*stats_columns))).alias("others"))
        .select(others, posexplode(others).alias("at", "own"))
        .select(a, F.slice(others, col("at") + 2, F.size(others)).alias("others"))
    )
    members_to_tile = members.filter(needs_tiling).select(
        "group", "remaining", struct(*stats_columns).alias("own")
    )

    def min_overlap(b: Column) -> Column:
        return threshold.for_pair(a["size"], b["size"])

    def min_prefix_overlap(b: Column) -> Column:
        return least(
            min_overlap(b) - _suffix_overlap_bound(a, b), lit(_SHORT_MAX)
        ).cast("short")

    partners = (
        F.filter(others, lambda b: a["size"] >= min_overlap(b))
        if threshold.jaccard
        else others
    )
    bounds = (
        transform("partners", min_prefix_overlap)
        if "held" in stats_columns
        else min_overlap(a)
    )
    # Pass the partners through a generator so that Spark doesn't re-evaluate the filter per use.
    return (
        untiled_stripes.union(
            _self_join_by_tile(members_to_tile, tile_size, num_partitions)
        )
        .select(a, explode(array(partners)).alias("partners"))
        .filter(F.size("partners") > 0)
        .select("own.id", col("partners.id").alias("partner"), bounds.alias("at_least"))
    )


def _self_join_by_tile(
    members: DataFrame, tile_size: int, num_partitions: int
) -> DataFrame:
    """Pair each member's ``own`` stats with the more frequent ``others`` in each tile of its group.

    Each joined row covers at most two tiles, so a large group's work is spread over many tasks.
    """
    num_tiles = ceil(col("remaining") / tile_size)
    tile = col("tile")
    other_tile = col("other")
    own_stats = col("own")
    tiled = members.withColumn("tile", pmod(F.hash("own.id"), num_tiles))
    partner_tiles = tiled.groupBy("group", tile.alias("other")).agg(
        collect_list(own_stats).alias("others")
    )
    replicated_tiles = (
        tiled.groupBy("group", tile)
        .agg(
            collect_list(own_stats).alias("visitors"),
            F.max("remaining").alias("remaining"),
        )
        .select(
            "group", "visitors", explode(sequence(lit(0), num_tiles - 1)).alias("other")
        )
    )
    join_keys = ["sort_key", "group", "other"]
    partner_tiles, replicated_tiles = (
        side.withColumn("sort_key", F.hash("group", other_tile)).repartition(
            num_partitions, *join_keys
        )
        for side in (partner_tiles, replicated_tiles)
    )
    return (
        replicated_tiles.join(partner_tiles.hint("merge"), join_keys)
        .select(explode("visitors").alias("own"), "others")
        .select(
            own_stats,
            F.filter("others", lambda other_stats: own_stats < other_stats).alias(
                "others"
            ),
        )
    )


def _resolve_item_ids(counted: DataFrame, items: DataFrame) -> DataFrame:
    """Map id pairs back to items, lower item first, with their stats as structs ``a`` and ``b``."""
    stats_struct = struct("item", *items.drop("item", "id", "held_groups").columns)
    for key in ("id", "partner"):
        item_stats = items.select(col("id").alias(key), stats_struct.alias(f"of_{key}"))
        counted = lookup_join(counted, with_hash_join_hint(item_stats), [key], "inner")
    a = least("of_id", "of_partner")
    b = greatest("of_id", "of_partner")
    return counted.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
        "shared",
        a.alias("a"),
        b.alias("b"),
    )


def _add_suffix_overlap(pairs: DataFrame, large_group_members: DataFrame) -> DataFrame:
    """Add the shared groups in either item's suffix to each pair's ``shared`` count.

    All suffixes follow the same group order, so the one that extends further contains all of them.
    """
    a, b = col("a"), col("b")
    a_extends_further = greatest(a["last_held"], b["last_held"]).eqNullSafe(
        a["last_held"]
    )
    use_suffix_a = when(_suffix_overlap_bound(a, b) > 0, a_extends_further).alias(
        "a_holds"
    )
    candidates = scratch_table(pairs.select(*_PAIR_COLUMNS, "shared", use_suffix_a))
    needs_verification = col("a_holds").isNotNull()

    probe_keys = {
        "holder": when(col("a_holds"), col("item_a")).otherwise(col("item_b")),
        "item": when(col("a_holds"), col("item_b")).otherwise(col("item_a")),
    }
    suffix_members = large_group_members.filter("held").select(
        col("item").alias("holder"), "group"
    )
    probes = lookup_join(
        candidates.filter(needs_verification).withColumns(probe_keys),
        suffix_members,
        ["holder"],
        "inner",
    )
    suffix_matches = lookup_join(
        probes, large_group_members, ["group", "item"], "inner"
    )
    return (
        candidates.filter(needs_verification)
        .drop("a_holds")
        .union(suffix_matches.select(*_PAIR_COLUMNS, lit(1)))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .union(candidates.filter(~needs_verification).drop("a_holds"))
    )
