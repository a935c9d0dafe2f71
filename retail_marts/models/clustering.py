"""Fit, save and apply the k-means models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from retail_marts.config import Zones
from retail_marts.models.registry import save_model


def fit_and_assign_clusters(
    df: DataFrame,
    feature_stages: Sequence[Estimator | Transformer],
    kmeans: KMeans,
    zones: Zones,
    model_name: str,
) -> DataFrame:
    """Fit and save a pipeline of the feature stages and k-means, then assign each row a cluster.

    The row solver is used because the block solver fails when it finds fewer distinct initial
    centroids than clusters. If the input is empty, no model is fitted or saved.
    """
    prediction_col = kmeans.getPredictionCol()
    if df.isEmpty():
        return df.withColumn(prediction_col, lit(0))
    model = Pipeline(stages=[*feature_stages, kmeans.setSolver("row")]).fit(df)
    return (
        save_model(model, zones, model_name)
        .transform(df)
        .select(*df.columns, prediction_col)
    )
