"""Fit, apply and evaluate logistic regression models for binary classification."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from retail_marts.config import Zones
from retail_marts.operators.ranking import compute_running_totals
from retail_marts.sources.sinks import publish

log = logging.getLogger(__name__)

_PRIOR_WEIGHT = 0.01


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression of a boolean label on numeric features.

    A weak prior of one synthetic example per class keeps the fit well defined when the training
    data is empty or has only one class, as can happen for a new shop.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0) for _ in feature_cols], col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    labelled = train_df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=1e-4, tol=1e-5, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(labelled.union(prior))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("chances")[1].alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with example and positive counts, the exact AUC and the mean squared error."""
    prob = col(probability_col)
    positives = col("positives")
    negatives = col("negatives")
    counts = scored.groupBy(probability_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    counts, _ = compute_running_totals(
        counts, [probability_col], {"negatives_below": negatives}
    )

    num_examples = F.sum(positives + negatives)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    concordant_pairs = F.sum(positives * (col("negatives_below") + negatives / 2))
    squared_error = F.sum(positives * (1 - prob) ** 2 + negatives * prob**2)
    return counts.agg(
        coalesce(num_examples, lit(0)).alias("examples"),
        coalesce(F.sum(positives), lit(0)).alias("positives"),
        try_divide(concordant_pairs, total_pairs).alias("auc"),
        (squared_error / num_examples).alias("mean_squared_error"),
    )


def report_metrics(metrics: DataFrame, zones: Zones, model_name: str) -> None:
    """Publish and log the ``evaluate_classifier`` metrics for the named model."""
    published = publish(metrics, zones.output_of(f"{model_name}_quality"))
    log.info("Held-out quality of %s: %s", model_name, published.first().asDict())
