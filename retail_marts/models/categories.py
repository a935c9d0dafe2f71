"""Derive product categories by clustering, since the catalogue has no category to report by."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    try_element_at,
)

from retail_marts.config import Zones
from retail_marts.models.clustering import fit_and_assign_clusters
from retail_marts.operators.conform import cast_orders, type_products
from retail_marts.operators.dimensions import PRODUCTS
from retail_marts.operators.joins import lookup_join
from retail_marts.operators.ranking import top_n_per_group
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.sinks import publish
from retail_marts.sources.storage import checkpoint, scratch_zones

MODEL_NAME = "product_categories"

# Weight of one standard deviation of each numeric feature, relative to the unit-norm description
# vector. Text identifies the product type; these features separate similar products and assign
# those with uninformative descriptions.
FEATURE_WEIGHTS = {"log_price": 0.15, "buyer_bulk": 0.08, "buyer_range": 0.08}

# Weight of the head noun, in addition to its contribution to the description vector.
HEAD_NOUN_WEIGHT = 2

# Sized for about twenty product types. Allow about two clusters per type, and enough hash
# buckets to keep collisions between the catalogue's common words rare.
NUM_CLUSTERS = 48
WORD_BUCKETS = 8192

# A cluster is named after its top-scoring word, plus any runners-up that score nearly as high.
WORDS_PER_NAME = 3
NEAR_BEST_RATIO = 0.8


def build_product_features(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the description ``words``, ``head`` noun and numeric features of each stock code.

    ``buyer_bulk`` and ``buyer_range`` measure the typical order quantity and product variety of a
    product's buyers. Features missing for lack of a price or buyers are imputed with the mean.
    """
    longest = F.max(struct(F.length("description"), "description"))["description"]
    words = regexp_extract_all(lower(coalesce(longest, lit(""))), lit(r"\p{L}{2,}"), 0)
    catalogue = (
        type_products(products)
        .groupBy("stock_code")
        .agg(
            array_distinct(words).alias("words"),
            log(F.max("unit_price")).alias("log_price"),
        )
    )
    features_df = checkpoint(
        _with_head_noun(catalogue).join(
            _compute_buyer_features(orders), "stock_code", "left"
        )
    )
    means = [
        coalesce(avg(feature), lit(0.0)).alias(feature) for feature in FEATURE_WEIGHTS
    ]
    return features_df.fillna(features_df.agg(*means).first().asDict())


def cluster_products(
    features_df: DataFrame,
    zones: Zones,
    clusters: int = NUM_CLUSTERS,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Add a k-means ``cluster`` column to the output of ``build_product_features``.

    Uses the words and the weighted numeric features. IDF weighting is omitted because it would
    favour rare design names over the common nouns that define a category.
    """
    weights = list(FEATURE_WEIGHTS.values())
    stages = [
        HashingTF(
            inputCol="words", outputCol="bag", numFeatures=word_buckets, binary=True
        ),
        Normalizer(inputCol="bag", outputCol="text"),
        HashingTF(inputCol="head", outputCol="kind", numFeatures=word_buckets),
        VectorAssembler(inputCols=list(FEATURE_WEIGHTS), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="standardized", withMean=True),
        ElementwiseProduct(
            inputCol="standardized", outputCol="weighted", scalingVec=weights
        ),
        VectorAssembler(inputCols=["text", "kind", "weighted"], outputCol="features"),
    ]
    kmeans = KMeans(k=clusters, predictionCol="cluster", tol=0.01, seed=1)
    return fit_and_assign_clusters(features_df, stages, kmeans, zones, MODEL_NAME)


def name_clusters(clustered: DataFrame) -> DataFrame:
    """Build each ``cluster``'s ``category`` name from its top-scoring words, in description order.

    A word scores high if most of the cluster's products contain it and it also dominates the other
    clusters it occurs in, like "kite" but not "red". A small k merges distinct product types, so k
    is set high and clusters with the same name form one category.
    """
    cluster_sizes = clustered.groupBy("cluster").agg(count("*").alias("products"))
    word_count = col("inside")
    share = col("share")
    word_window = Window.partitionBy("word")
    dominance = F.sum(word_count * share).over(word_window) / F.sum(word_count).over(
        word_window
    )
    word_scores = (
        lookup_join(clustered, cluster_sizes, ["cluster"])
        .select("cluster", "products", posexplode("words").alias("position", "word"))
        .groupBy("cluster", "products", "word")
        .agg(count("*").alias("inside"), avg("position").alias("position"))
        .withColumn("share", word_count / col("products"))
        .withColumn("typical", share * dominance)
    )
    ordered_words = sort_array(collect_list(struct("position", "word")))["word"]
    return (
        top_n_per_group(
            word_scores, ["cluster"], [desc("typical"), "word"], WORDS_PER_NAME
        )
        .withColumn("best", F.max("typical").over(Window.partitionBy("cluster")))
        .filter(col("typical") >= NEAR_BEST_RATIO * col("best"))
        .groupBy("cluster")
        .agg(array_join(ordered_words, " ").alias("category"))
    )


def product_categories(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    clusters: int = NUM_CLUSTERS,
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Assign each valid product to a named category and to a cluster within it.

    The model and cluster names are saved so that new products can be categorized later.
    """
    zones = zones or scratch_zones(spark)
    raw = RawTables(spark, data_dir)
    features_df = build_product_features(PRODUCTS.accepted(raw.products), raw.orders)
    clustered = checkpoint(cluster_products(features_df, zones, clusters, word_buckets))
    names = publish(name_clusters(clustered), zones.output_of("category_names"))
    categorized = lookup_join(clustered, names, ["cluster"]).fillna(
        {"category": "undescribed"}
    )
    return categorized.select("stock_code", "category", "cluster")


def _with_head_noun(catalogue: DataFrame) -> DataFrame:
    """Truncate ``words`` after the head noun, and repeat that noun in ``head`` to weight it.

    A product name ends in its head noun, but a remark may follow. The noun is therefore taken to be
    the word in the description that most often ends a description across the catalogue.
    """
    catalogue = checkpoint(catalogue)
    last_word_counts = catalogue.groupBy(
        try_element_at("words", lit(-1)).alias("word")
    ).count()
    word_positions = catalogue.select(
        "stock_code", posexplode("words").alias("position", "word")
    )
    lengths = (
        lookup_join(word_positions, last_word_counts, ["word"], "inner")
        .groupBy("stock_code")
        .agg((F.max(struct("count", "position"))["position"] + 1).alias("length"))
    )
    length = coalesce("length", lit(1))
    head = flatten(array_repeat(F.slice("words", length, 1), HEAD_NOUN_WEIGHT))
    joined = catalogue.join(lengths, "stock_code", "left")
    return joined.withColumns(
        {"words": F.slice("words", 1, length), "head": head}
    ).drop("length")


def _compute_buyer_features(orders: DataFrame) -> DataFrame:
    customer_products = (
        cast_orders(orders)
        .filter((col("quantity") > 0) & col("customer_id").isNotNull())
        .groupBy("customer_id", "stock_code")
        .agg(avg(log("quantity")).alias("log_quantity"))
    )
    customer_stats = customer_products.groupBy("customer_id").agg(
        avg("log_quantity").alias("bulk"), log(count("*")).alias("range")
    )
    return (
        lookup_join(customer_products, customer_stats, ["customer_id"], "inner")
        .groupBy("stock_code")
        .agg(avg("bulk").alias("buyer_bulk"), avg("range").alias("buyer_range"))
    )
