"""Connected components and centrality of the product co-purchase graph."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from retail_marts.baskets.pairs import find_co_purchased_pairs, build_baskets
from retail_marts.operators.graph import connected_components, pagerank
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.overlap import OverlapThreshold
from retail_marts.sources.raw_tables import RawTables

CENTRALITY_EDGE_THRESHOLD = OverlapThreshold(shared=5)

# Without the Jaccard threshold, bestsellers would connect all products into a single component.
FAMILY_EDGE_THRESHOLD = OverlapThreshold(shared=5, jaccard=Fraction(1, 10))


def group_into_families(
    orders: DataFrame, threshold: OverlapThreshold = FAMILY_EDGE_THRESHOLD
) -> DataFrame:
    """Assign each sold product to its connected component, identified by its lowest stock code."""
    baskets = build_baskets(orders, "invoice_no")
    components = connected_components(
        _build_edges(baskets, threshold)
    ).withColumnRenamed("node", "item")
    members = (
        baskets.select("item")
        .distinct()
        .join(components, "item", "left")
        .select(
            col("item").alias("stock_code"),
            coalesce("root", "item").alias("family_code"),
        )
    )
    sizes = components.groupBy(col("root").alias("family_code")).agg(
        count("*").alias("family_size")
    )
    return lookup_join(members, sizes, ["family_code"]).fillna({"family_size": 1})


def rank_by_centrality(
    orders: DataFrame, threshold: OverlapThreshold = CENTRALITY_EDGE_THRESHOLD
) -> DataFrame:
    """Compute PageRank for each connected product, weighting edges by shared invoice count."""
    scores = pagerank(_build_edges(build_baskets(orders, "invoice_no"), threshold))
    return scores.withColumnsRenamed({"node": "stock_code", "degree": "link_count"})


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by co-purchases, directly or transitively."""
    return group_into_families(RawTables(spark, data_dir).orders)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each product in the co-purchase graph."""
    return rank_by_centrality(RawTables(spark, data_dir).orders)


def _build_edges(baskets: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    pairs = find_co_purchased_pairs(baskets, threshold)
    return pairs.withColumnsRenamed({"item_a": "a", "item_b": "b", "shared": "weight"})
