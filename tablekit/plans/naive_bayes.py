"""Multinomial naive Bayes on labelled points: accuracy on a held-out part, per-point
posteriors, and the fitted log priors and log weights.

Labels are indexed by frequency over all points before the seeded split, so class positions
follow that order whatever the label values are, and predictions come back as the original
label values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.ml.vectors import with_features
from tablekit.plans.points import POINT_ENTRIES_SQL, fit_label_indexer, points_from_tables, split_points

@dataclass
class NaiveBayesRun:
    train: DataFrame
    test: DataFrame
    model: PipelineModel
    predictions: DataFrame


def fit_naive_bayes(points: DataFrame, seed: int = 1234, train_share: float = 0.6, smoothing: float = 1.0) -> NaiveBayesRun:
    """Multinomial naive Bayes on a seeded split; predictions come back as original labels.

    Labels are indexed by frequency over all points first, so class positions follow that
    order whatever the label values are. A negative feature value fails the job.
    """
    featured = with_features(points, non_negative=True)
    labels = fit_label_indexer(featured)
    train, test = split_points(featured, train_share, seed)
    stages = [
        labels,
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels.labels),
    ]
    model = Pipeline(stages=stages).fit(train)
    predictions = model.transform(test).withColumn("predicted_label", F.col("predicted_text").cast("double"))
    return NaiveBayesRun(train, test, model, predictions)


def naive_bayes_accuracy(run: NaiveBayesRun) -> DataFrame:
    train_rows = run.train.count()
    return run.predictions.agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
    )


def naive_bayes_predictions(run: NaiveBayesRun) -> DataFrame:
    return run.predictions.select(
        "label",
        vector_to_array("probability").alias("probability"),
        F.col("predicted_label").alias("prediction"),
    )


def naive_bayes_weights(points: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Log priors and per-slot log weights of multinomial naive Bayes fitted on all points.

    The fit is two grouped sums (points per class, value per class and slot), exactly what the
    estimator computes, expressed as DataFrame aggregations so the output (classes x slots)
    is produced on the executors:
    ``log_prior = ln((n_c + a) / (N + K a))``, ``log_weight = ln((s_cj + a) / (sum_j s_cj + D a))``.
    """
    checked = points.withColumn(
        "values",
        F.when(
            F.exists("values", lambda v: v < 0),
            F.raise_error(F.lit("negative feature value; multinomial naive Bayes needs values >= 0")).cast("array<double>"),
        ).otherwise(F.col("values")),
    )
    a = F.lit(float(smoothing))
    classes = checked.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_c"),
        F.sum(F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v)).alias("total_c"),
        F.max("size").alias("d"),
    )
    # One row per class: windows over the class table give N and K.
    everything = Window.partitionBy()
    classes = classes.select(
        "label", "n_c", "total_c", "d",
        F.sum("n_c").over(everything).alias("n_all"),
        F.count(F.lit(1)).over(everything).alias("k"),
    )
    sums = (
        checked.select("label", F.explode(F.arrays_zip("indices", "values")).alias("e"))
        .groupBy("label", F.col("e.indices").alias("slot"))
        .agg(F.sum("e.values").alias("s"))
    )
    grid = classes.select("*", F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("slot"))
    return grid.join(sums, ["label", "slot"], "left").select(
        "label",
        F.col("slot").cast("int").alias("slot"),
        F.log((F.col("n_c") + a) / (F.col("n_all") + F.col("k") * a)).alias("log_prior"),
        F.log((F.coalesce(F.col("s"), F.lit(0.0)) + a) / (F.col("total_c") + F.col("d") * a)).alias("log_weight"),
    )


def run_naive_bayes_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_bayes_accuracy(fit_naive_bayes(points_from_tables(spark, tables_dir)))


def run_naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_bayes_predictions(fit_naive_bayes(points_from_tables(spark, tables_dir)))


def run_naive_bayes_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_bayes_weights(points_from_tables(spark, tables_dir))


NAIVE_BAYES_WEIGHTS_SQL = POINT_ENTRIES_SQL + """
, d AS (SELECT MAX(slot) + 1 AS d FROM entries)
, classes AS (SELECT label, COUNT(*) AS n_c FROM labels GROUP BY label)
, totals AS (SELECT l.label, COALESCE(SUM(e.val), 0) AS total_c FROM labels l LEFT JOIN entries e USING (rid) GROUP BY l.label)
, sums AS (SELECT l.label, e.slot, SUM(e.val) AS s FROM labels l JOIN entries e USING (rid) GROUP BY l.label, e.slot)
, grid AS (SELECT c.label, CAST(r.slot AS INTEGER) AS slot FROM classes c, d, range(0, d.d) r(slot))
SELECT g.label, g.slot,
       ln((c.n_c + 1.0) / ((SELECT SUM(n_c) FROM classes) + (SELECT COUNT(*) FROM classes))) AS log_prior,
       ln((COALESCE(s.s, 0) + 1.0) / (t.total_c + (SELECT d FROM d))) AS log_weight
FROM grid g JOIN classes c USING (label) JOIN totals t USING (label) LEFT JOIN sums s USING (label, slot)
"""
