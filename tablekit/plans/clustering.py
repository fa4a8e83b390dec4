"""k-means clustering of labelled points: assignments, centres with their sizes, and the
silhouette score. The centres (k rows) come from the fitted model; sizes and the silhouette
are computed on the executors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.ml.vectors import with_features
from tablekit.plans.points import points_from_tables


@dataclass
class ClusterRun:
    model: KMeansModel
    assigned: DataFrame


def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> ClusterRun:
    featured = with_features(points)  # stored, so that the fit can keep its own form of it in memory
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
        distanceMeasure="euclidean", initMode="k-means||", initSteps=2,
    ).fit(featured)
    return ClusterRun(model, model.transform(featured))


def kmeans_assignments(run: ClusterRun) -> DataFrame:
    return run.assigned.select("label", "indices", "values", F.col("prediction").cast("int").alias("prediction"))


def kmeans_centers(spark: SparkSession, run: ClusterRun) -> DataFrame:
    """Each centre (k rows from the model) with the number of points assigned to it."""
    centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(run.model.clusterCenters())],
        "cluster int, center array<double>",
    )
    sizes = run.assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return centers.join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce(F.col("size"), F.lit(0).cast("long")).alias("size")
    )


def silhouette(run: ClusterRun) -> float:
    return ClusteringEvaluator(
        featuresCol="features", predictionCol="prediction", metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    ).evaluate(run.assigned)


def cluster_points(spark: SparkSession, run: ClusterRun) -> DataFrame:
    return kmeans_centers(spark, run).withColumn("silhouette", F.lit(silhouette(run)))


def run_cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_points(spark, fit_kmeans(points_from_tables(spark, tables_dir)))


def run_kmeans_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_assignments(fit_kmeans(points_from_tables(spark, tables_dir)))


def run_kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_centers(spark, fit_kmeans(points_from_tables(spark, tables_dir)))
