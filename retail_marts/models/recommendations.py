"""Recommend products that a customer hasn't bought yet, excluding bestsellers.

Uses item-based collaborative filtering: each purchased product adds to the scores of the products
it co-occurs with in baskets. This avoids scoring customers against the whole catalogue.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from retail_marts.baskets.pairs import find_co_purchased_pairs, build_baskets
from retail_marts.functions.dates import start_of_day
from retail_marts.operators.conform import filter_purchases
from retail_marts.operators.joins import with_hash_join_hint, lookup_join
from retail_marts.operators.overlap import OverlapThreshold
from retail_marts.operators.ranking import (
    repeat_rows,
    compute_running_totals,
    top_n_per_group,
)
from retail_marts.session import estimate_shuffle_partitions
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import scratch_table

# Minimum basket overlap for two products to count as related, to exclude chance co-occurrence.
RELATED_PRODUCT_THRESHOLD = OverlapThreshold(shared=3, jaccard=Fraction(1, 50))

# Scores are scaled to integers so that ties don't depend on floating-point summation order.
_POINTS_PER_VOTE = 1_000_000

# Customers who bought more products than this have their candidates salted across several tasks.
_OWNED_PER_TASK = 20_000

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def recommend(
    orders: DataFrame, cutoff: date, count: int = 10, bestsellers: int = 20
) -> DataFrame:
    """Return up to ``count`` ranked products for each customer who bought before ``cutoff``.

    Only purchases before ``cutoff`` are used. The top ``bestsellers`` products by buyer count are
    neither recommended nor used for scoring, since they carry no preference signal. Lists with too
    few scored candidates are padded with the most popular eligible products.
    """
    history = scratch_table(
        filter_purchases(orders)
        .filter(
            (col("invoice_date") < start_of_day(cutoff)) & col("stock_code").isNotNull()
        )
        .select("invoice_no", *_CUSTOMER_PRODUCT_KEYS, "quantity")
    )
    purchased = scratch_table(
        history.groupBy(_CUSTOMER_PRODUCT_KEYS).agg(F.count("*").alias("purchases"))
    )
    eligible = _rank_by_popularity(purchased, bestsellers)
    customers = scratch_table(purchased.groupBy("customer_id").count())
    excluded = (
        purchased.select("stock_code")
        .distinct()
        .join(eligible, "stock_code", "left_anti")
    )
    eligible_lines = lookup_join(
        history, scratch_table(excluded), ["stock_code"], "left_anti"
    )
    related = _find_related_products(eligible_lines, eligible)

    num_scores = (
        related.agg(F.sum(col("buyers") * (size("products") + 1))).first()[0] or 0
    )
    scores = _score_candidates(purchased, related).unionByName(
        _get_popular_fallbacks(customers, eligible, count), allowMissingColumns=True
    )
    candidates = (
        _salt_skewed_customers(scores, customers)
        .repartition(
            estimate_shuffle_partitions(orders.sparkSession, num_scores),
            "customer_id",
            "salt",
        )
        .select(
            "customer_id", "salt", "place", inline(arrays_zip("products", "points"))
        )
        .groupBy("customer_id", "salt", col("products").alias("product"))
        .agg(
            F.sum("points").alias("points"),
            F.min("place").alias("place"),
            bool_or(col("points").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
    )
    order_by = [desc("points"), asc_nulls_last("place"), "product"]
    top_n = top_n_per_group(candidates, ["customer_id"], order_by, count)
    recommendations = lookup_join(
        top_n,
        with_hash_join_hint(eligible.select("product", "stock_code")),
        ["product"],
        "inner",
    )
    return recommendations.select("customer_id", "rank", "stock_code")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend up to ten new products per customer, based on purchases before ``cutoff``."""
    return recommend(RawTables(spark, data_dir).orders, cutoff)


def _rank_by_popularity(purchased: DataFrame, bestsellers: int) -> DataFrame:
    """Drop the bestsellers and rank the other products by ``buyers``, as a 1-based ``place``.

    ``product`` is an integer surrogate key that sorts like the stock code but is much cheaper to
    shuffle.
    """
    buyer_counts = scratch_table(
        purchased.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    )
    ranked, _ = compute_running_totals(
        buyer_counts, [desc("buyers"), "stock_code"], {"ahead": lit(1)}
    )
    eligible = ranked.withColumn("place", col("ahead") - bestsellers + 1).drop("ahead")
    eligible = scratch_table(eligible.filter(col("place") > 0))
    indexed, _ = compute_running_totals(eligible, ["stock_code"], {"product": lit(1)})
    return scratch_table(indexed.withColumn("product", col("product").cast("int")))


def _find_related_products(lines: DataFrame, eligible: DataFrame) -> DataFrame:
    """Return each stock code's related ``products`` and their confidence values, as ``shares``.

    Confidence is the fraction of the stock code's baskets that also contain the related product.
    Each product also lists itself, with a null confidence.
    """
    directed_pairs = [
        struct(
            col(f"item_{source}").alias("voter"),
            col(f"item_{target}").alias("stock_code"),
            (col("shared") / col(f"size_{source}")).alias("share"),
        )
        for source, target in ("ab", "ba")
    ]
    pairs = find_co_purchased_pairs(
        build_baskets(lines, "invoice_no"), RELATED_PRODUCT_THRESHOLD
    )
    related = lookup_join(
        pairs.select(inline(array(directed_pairs))),
        with_hash_join_hint(eligible),
        ["stock_code"],
    )
    return scratch_table(
        related.select(col("voter").alias("stock_code"), "product", "share")
        .unionByName(eligible.drop("place"), allowMissingColumns=True)
        .groupBy("stock_code")
        .agg(
            F.max("buyers").alias("buyers"),
            collect_list(struct("product", "share")).alias("listed"),
        )
        .withColumns({"products": col("listed.product"), "shares": col("listed.share")})
        .drop("listed")
    )


def _score_candidates(purchased: DataFrame, related: DataFrame) -> DataFrame:
    """Score related products by confidence, giving more weight to repeat purchases.

    Returns one row of candidate arrays per customer and purchased product. A null in ``points``
    marks the purchased product itself.
    """
    weight = col("weight")
    points = transform(
        "shares", lambda x: ceil(x * weight * _POINTS_PER_VOTE).cast("int")
    )
    weighted = purchased.withColumn("weight", log1p("purchases"))
    joined = lookup_join(
        weighted, with_hash_join_hint(related), ["stock_code"], "inner"
    )
    return joined.select("customer_id", "products", points.alias("points"))


def _get_popular_fallbacks(
    customers: DataFrame, eligible: DataFrame, count: int
) -> DataFrame:
    """Return enough popular products per customer to leave ``count`` after excluding purchases."""
    slots = repeat_rows(customers, col("count") + count, "place")
    return lookup_join(slots, with_hash_join_hint(eligible), ["place"], "inner").select(
        "customer_id",
        array("product").alias("products"),
        lit([0]).alias("points"),
        "place",
    )


def _salt_skewed_customers(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Explode skewed customers' candidates and ``salt`` them by product hash. Other rows get 0."""
    num_salts = ceil(col("count") / _OWNED_PER_TASK).alias("salts")
    skewed = scratch_table(
        customers.select("customer_id", num_salts).filter(col("salts") > 1)
    )
    unsalted = array(struct("products", "points", lit(0).cast("long").alias("salt")))
    salted = zip_with(
        "products",
        "points",
        lambda product, points: struct(
            array(product).alias("products"),
            array(points).alias("points"),
            pmod(xxhash64(product), col("salts")).alias("salt"),
        ),
    )
    exploded = inline(when(col("salts").isNull(), unsalted).otherwise(salted))
    return lookup_join(scores, skewed, ["customer_id"]).select(
        "customer_id", "place", exploded
    )
