"""Graph algorithms built on joins and aggregations. No task collects a full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from retail_marts.operators.joins import with_hash_join_hint, lookup_join
from retail_marts.sources.storage import scratch_table

_STEPS_PER_CHECKPOINT = 5

# Nodes above this degree have their edges salted across several tasks to limit skew.
_HUB_DEGREE_THRESHOLD = 100_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``root``.

    Takes undirected edges ``a``, ``b`` and alternates the large-star and small-star steps of
    Kiveris et al. (SoCC 2014) until every component is a star. Long paths halve on each iteration,
    and the edge count never grows.
    """
    edges = scratch_table(
        input_edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("high"),
            least("a", "b").alias("low"),
            lit(True).alias("moved"),
        )
    )
    while not edges.filter("moved").isEmpty():
        edges = scratch_table(_small_star(_large_star(edges.drop("moved"))))
    node = explode(array("high", "low")).alias("node")
    return edges.select(node, col("low").alias("root")).distinct()


def pagerank(
    edges: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    hub_degree: int = _HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Compute each ``node``'s ``degree`` and PageRank ``score``.

    Takes undirected edges ``a``, ``b``, ``weight``. They are partitioned once and cached, so each
    iteration shuffles only scores. Lost partitions are recomputed from shared storage. Nodes use
    numeric IDs while iterating, so long node names don't add to the cost.
    """
    both_directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    directed_edges = scratch_table(edges.select(inline(both_directions), "weight"))
    nodes = scratch_table(
        directed_edges.groupBy("node")
        .agg(count("*").alias("degree"), F.sum("weight").alias("total"))
        .withColumn("number", monotonically_increasing_id())
    )
    targets = nodes.select(
        col("node").alias("neighbour"), col("number").alias("target")
    )
    indexed_edges = lookup_join(
        directed_edges, with_hash_join_hint(targets), ["neighbour"]
    )
    num_salts = ceil(col("degree") / hub_degree).cast("int")
    transitions = lookup_join(
        indexed_edges, with_hash_join_hint(nodes), ["node"]
    ).select(
        col("number").alias("node"),
        pmod(F.hash("target"), num_salts).alias("salt"),
        "target",
        (col("weight") / col("total")).alias("share"),
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions = transitions.repartition(
        num_partitions, "node", "salt"
    ).sortWithinPartitions("node", "salt")
    transitions.persist()

    # Edges are bidirectional, so every node has an incoming edge and none is dropped by the join.
    uniform_score = 1 / max(nodes.count(), 1)
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.select(
        col("number").alias("node"), "degree", lit(uniform_score).alias("score")
    )
    try:
        transitions.count()
        for step in range(1, steps + 1):
            salted_scores = scores.withColumn(
                "salt", explode(sequence(lit(0), num_salts - 1))
            )
            scores = (
                transitions.join(salted_scores, ["node", "salt"])
                .groupBy(col("target").alias("node"))
                .agg(count("*").alias("degree"), updated_score.alias("score"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = scratch_table(scores)
    finally:
        transitions.unpersist()
    node_names = nodes.select("number", "node")
    result = lookup_join(
        scores.withColumnRenamed("node", "number"), node_names, ["number"], "inner"
    )
    return result.select("node", "degree", "score")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    should_reconnect = col("low") != col("lowest")
    high = when(should_reconnect, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .groupBy(high.alias("high"), col("lowest").alias("low"))
        .agg(bool_or(col("moved") | should_reconnect).alias("moved"))
    )
