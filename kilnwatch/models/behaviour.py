"""Cluster sensors by behaviour (stable, spiking, noisy) using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.numbers import TOLERANCE, is_finite
from kilnwatch.sources.workspace import materialize

_KMEANS_RUNS = 3
_MAX_ATTEMPTS = 30


def cluster_behaviour(
    windows: DataFrame, model_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Return each sensor's ``hit_rate``, ``mean_std`` and ``cluster_no``, numbering clusters by minimum sensor id.

    The features are the hit rate and the log of the mean standard deviation, both standardised across the fleet. The
    scaling parameters and cluster centres are saved to ``<model_dir>/model`` as JSON.
    """
    sensors = materialize(
        windows.where(
            F.isnotnull("id") & is_finite("std_temp") & (F.col("std_temp") >= 0)
        )
        .groupBy("id")
        .agg(
            F.avg("num_anomaly").alias("hit_rate"), F.avg("std_temp").alias("mean_std")
        )
    )
    features = (F.col("hit_rate"), F.log(F.col("mean_std") + 0.01))
    means, stddevs = sensors.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    if means[0] is None:
        return sensors.withColumn("cluster_no", F.lit(0))
    scale_factors = [1 / stddev if stddev > TOLERANCE else 0.0 for stddev in stddevs]
    scaled = [
        (feature - mean) * factor
        for feature, mean, factor in zip(features, means, scale_factors)
    ]
    points = sensors.withColumn("point", F.array(*scaled))

    centres = _fit_centres(materialize(points.groupBy("point").count()), n_clusters)
    cluster_min_ids = (
        points.groupBy(_nearest_centre(centres))
        .agg(F.min("id").alias("least_id"))
        .collect()
    )
    centres = [
        centres[index]
        for index, _ in sorted(cluster_min_ids, key=lambda cluster: cluster.least_id)
    ]

    model_params = {
        "means": F.lit(means),
        "factors": F.lit(scale_factors),
        "centres": F.array(*map(F.lit, centres)),
    }
    windows.sparkSession.range(1).withColumns(model_params).drop("id").write.json(
        f"{model_dir}/model"
    )
    return points.select(
        "id", "hit_rate", "mean_std", _nearest_centre(centres).alias("cluster_no")
    )


def _fit_centres(distinct_points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Run k-means with several seeds and return the centres of the lowest-cost run with no empty clusters."""
    sample_rows = distinct_points.limit(n_clusters + 1).collect()
    if len(sample_rows) <= n_clusters:
        return [row.point for row in sample_rows]
    weighted_points = distinct_points.withColumn(
        "features", array_to_vector(F.col("point"))
    )
    models = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=200, tol=1e-3, weightCol="count"
        ).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            models.append(model)
        if len(models) == _KMEANS_RUNS:
            break
    if not models:
        raise RuntimeError(
            f"k-means found no {n_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts."
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _nearest_centre(centres: list[list[float]]) -> Column:
    point = F.col("point")
    distances = F.array(
        *[(point[0] - x) ** 2 + (point[1] - y) ** 2 for x, y in centres]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
