"""Product pairs purchased on the same invoice or by the same customers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, when

from retail_marts.operators.conform import cast_orders
from retail_marts.operators.overlap import OverlapThreshold, find_overlaps
from retail_marts.session import estimate_shuffle_partitions
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import scratch_table


def build_baskets(orders: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct stock codes (``item``) sold for each value of ``group_col`` (``group``).

    Rows are partitioned by group, so they compress well and can be counted before any later
    shuffle. Only hot keys with more than one partition's share of the lines are salted; there are
    always fewer of these than partitions.
    """
    lines = cast_orders(orders).select(
        col(group_col).alias("group"), col("stock_code").alias("item"), "quantity"
    )
    num_lines = lines.count()
    num_partitions = estimate_shuffle_partitions(orders.sparkSession, num_lines)
    hot_keys = (
        lines.groupBy("group")
        .count()
        .filter(col("count") > num_lines / num_partitions)
        .dropna()
        .collect()
    )
    memberships = lines.filter(col("quantity") > 0).drop("quantity").dropna()
    partition_cols = ["group"]
    if hot_keys:
        is_hot_key = col("group").isin([row["group"] for row in hot_keys])
        memberships = memberships.withColumn(
            "salt", when(is_hot_key, pmod(F.hash("item"), lit(num_partitions)))
        )
        partition_cols.append("salt")
    return scratch_table(
        memberships.repartition(num_partitions, *partition_cols).distinct().drop("salt")
    )


def find_co_purchased_pairs(
    baskets: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Find pairs in ``build_baskets`` output that meet the threshold; see ``operators.overlap``."""
    return find_overlaps(baskets, threshold).pairs


def compute_product_associations(orders: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs on at least ``min_baskets`` invoices."""
    baskets = build_baskets(orders, "invoice_no")
    num_baskets = baskets.select(count_distinct("group")).scalar()
    confidence_a_to_b = col("shared") / col("size_a")
    return find_co_purchased_pairs(baskets, OverlapThreshold(min_baskets)).select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        col("shared").alias("basket_count"),
        confidence_a_to_b.alias("confidence_a_to_b"),
        (col("shared") / col("size_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * num_baskets / col("size_b")).alias("lift"),
    )


def find_similar_products(
    orders: DataFrame, min_similarity: Fraction = Fraction(3, 10), min_buyers: int = 10
) -> DataFrame:
    """Return all product pairs whose buyer sets have at least the given Jaccard similarity."""
    customer_baskets = build_baskets(orders, "customer_id")
    overlaps = find_overlaps(
        customer_baskets, OverlapThreshold(jaccard=min_similarity), min_size=min_buyers
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return overlaps.pairs.select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        (col("shared") / union_size).alias("similarity"),
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together on at least five invoices."""
    return compute_product_associations(RawTables(spark, data_dir).orders)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with similar buyer sets, for recommendations and substitutes."""
    return find_similar_products(RawTables(spark, data_dir).orders)
