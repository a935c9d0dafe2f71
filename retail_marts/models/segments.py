"""Segment customers by purchase recency, frequency and volume."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit

from retail_marts.config import Zones
from retail_marts.functions.dates import day_of, start_of_day
from retail_marts.models.clustering import fit_and_assign_clusters
from retail_marts.operators.conform import filter_purchases
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint, scratch_zones

MODEL_NAME = "customer_segments"
FEATURES = ["recency_days", "frequency", "units"]


def compute_purchase_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, invoice count and units from purchases before ``as_of``."""
    return (
        filter_purchases(orders)
        .filter(col("invoice_date") < start_of_day(as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), day_of(F.max("invoice_date"))).alias("recency_days"),
            count_distinct("invoice_no").alias("frequency"),
            F.sum("quantity").alias("units"),
        )
    )


def segment_customers(
    features_df: DataFrame, zones: Zones, num_segments: int = 5
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_purchase_features``.

    Features are log-transformed and standardized; otherwise a few wholesalers would account for
    most of the segments. The saved model includes this scaling, so it can be applied directly to
    the features of new customers.
    """
    log_exprs = ", ".join(f"log1p({feature}) AS log_{feature}" for feature in FEATURES)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{feature}" for feature in FEATURES], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
    ]
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.005, seed=1
    )
    return fit_and_assign_clusters(
        checkpoint(features_df), stages, kmeans, zones, MODEL_NAME
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    as_of: date = date(2025, 1, 1),
) -> DataFrame:
    """Fit and save a five-segment model, and return each customer's features and segment."""
    features_df = compute_purchase_features(RawTables(spark, data_dir).orders, as_of)
    return segment_customers(features_df, zones or scratch_zones(spark))
