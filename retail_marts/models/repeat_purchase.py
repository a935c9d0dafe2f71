"""Predict repeat purchases in the next quarter to identify customers at risk of churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from retail_marts.config import Zones
from retail_marts.functions.dates import day_of
from retail_marts.models.classifier import (
    evaluate_classifier,
    fit_classifier,
    report_metrics,
    with_probability,
)
from retail_marts.models.registry import save_model
from retail_marts.operators.conform import filter_purchases
from retail_marts.sources.raw_tables import RawTables
from retail_marts.sources.storage import checkpoint, scratch_zones

MODEL_NAME = "repeat_purchase"
FEATURES = [
    "silence",
    "tenure",
    "visits",
    "recent_visits",
    "missed_visits",
    "same_season",
]

_QUARTERS_PER_YEAR = 4


def build_quarterly_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time customer snapshots at ``cutoff`` and one to four quarters before it.

    Features come from purchases before the snapshot date, and the ``bought_again`` label from the
    three months starting on it. ``same_season`` flags snapshots in the same season as ``cutoff``,
    so the model can learn seasonality such as the higher repeat rate before Christmas.
    """
    day = col("day")
    snapshot_date = col("seen_from")
    days_ago = when(day < snapshot_date, datediff(snapshot_date, day))
    in_next_quarter = (day >= snapshot_date) & (day < add_months(snapshot_date, 3))
    snapshots = (
        filter_purchases(orders)
        .select("customer_id", day_of(col("invoice_date")).alias("day"))
        .distinct()
        .withColumn("quarters_back", explode(sequence(lit(0), lit(_QUARTERS_PER_YEAR))))
        .withColumn("seen_from", add_months(lit(cutoff), -3 * col("quarters_back")))
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.min(days_ago).alias("since_last"),
            F.max(days_ago).alias("since_first"),
            count(days_ago).alias("days"),
            count_if(days_ago <= 91).alias("recent_days"),
            bool_or(in_next_quarter).alias("bought_again"),
        )
    )
    return snapshots.filter(col("days") > 0).withColumns(_feature_expressions())


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict each existing customer's probability of buying in the quarter from ``cutoff``.

    The result includes the actual outcome. To avoid leakage, the model is trained on the four
    quarters before ``cutoff``. It is saved, and its metrics on the held-out quarter are published.
    """
    zones = zones or scratch_zones(spark)
    snapshots = checkpoint(
        build_quarterly_snapshots(RawTables(spark, data_dir).orders, cutoff)
    )
    is_training = col("quarters_back") > 0
    model = fit_classifier(snapshots.filter(is_training), FEATURES, "bought_again")
    model = save_model(model, zones, MODEL_NAME)

    scored = with_probability(model, snapshots.filter(~is_training), "probability")
    report_metrics(
        evaluate_classifier(scored, "probability", "bought_again"), zones, MODEL_NAME
    )
    return scored.select("customer_id", "probability", "bought_again")


def _feature_expressions() -> dict[str, Column]:
    mean_purchase_interval = col("since_first") / col("days")
    return {
        "silence": log1p("since_last"),
        "tenure": log1p("since_first"),
        "visits": log1p("days"),
        "recent_visits": log1p("recent_days"),
        "missed_visits": log1p(col("since_last") / mean_purchase_interval),
        "same_season": col("quarters_back").isin(0, _QUARTERS_PER_YEAR).cast("double"),
    }
