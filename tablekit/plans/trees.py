"""Tree models on labelled points: one regression tree and a random forest classifier, each
with its metric, per-point predictions and a per-leaf profile of the test points.

Categorical slots (and, for the classifier, labels) are indexed on all points before the
seeded split; the forest's stages are fitted and applied as one chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.ml.pmml import PmmlModel, regression_tree_document
from tablekit.ml.vectors import with_features
from tablekit.plans.points import fit_label_indexer, fit_slot_indexer, label_text, points_from_tables, split_points
from tablekit.session import fresh_dir


@dataclass
class TreeRun:
    train: DataFrame
    test: DataFrame
    model: PipelineModel
    predictions: DataFrame


def fit_tree_regression(
    points: DataFrame,
    seed: int = 7,
    train_share: float = 0.7,
    max_categories: int = 4,
    max_depth: int = 5,
    max_bins: int = 32,
) -> TreeRun:
    """One regression tree on the label, with categorical slots indexed on all points first."""
    featured = with_features(points)
    slots = fit_slot_indexer(featured, max_categories)
    train, test = split_points(featured, train_share, seed)
    tree = DecisionTreeRegressor(
        featuresCol="indexed", labelCol="label", maxDepth=max_depth, maxBins=max_bins,
        impurity="variance", seed=seed, leafCol="leaf",
    )
    model = Pipeline(stages=[slots, tree]).fit(train)
    return TreeRun(train, test, model, model.transform(test))


def tree_regression_rmse(run: TreeRun) -> DataFrame:
    """Test rows and root mean squared error, aggregated on the executors."""
    err = F.col("prediction") - F.col("label")
    return run.predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def tree_regression_predictions(run: TreeRun) -> DataFrame:
    return run.predictions.select("label", "prediction")


def tree_leaf_profile(run: TreeRun) -> DataFrame:
    """Test points per leaf, their mean label and the leaf's prediction."""
    return run.predictions.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("mean_label"),
        F.max("prediction").alias("prediction"),
    )


def export_tree_model(run: TreeRun, path: str) -> DataFrame:
    """Write the fitted tree as a PMML document to ``path`` and score all points from it.

    Returns one row per train and test point with its label, the fitted tree's prediction and that
    of the document, which reads the points' own values (0 where a point omits a slot).
    """
    points = run.train.unionByName(run.test)
    spark, (slots, tree) = points.sparkSession, run.model.stages
    names = [f"slot_{slot}" for slot in range(tree.numFeatures)]
    document = regression_tree_document(tree, names, slots.categoryMaps, "document_prediction")
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.text(path)
    model = PmmlModel(spark.read.text(path, wholetext=True).where("value <> ''").first().value)

    def slot_value(name: str) -> F.Column:
        place = F.array_position("indices", F.lit(names.index(name))).cast("int") - 1
        return F.coalesce(F.get("values", place), F.lit(0.0))

    scored = run.model.transform(points).withColumns({name: slot_value(name) for name in model.active_fields()})
    return scored.select(
        "label", F.col("prediction").alias("model_prediction"), model.score().cast("double").alias(model.target)
    )


@dataclass
class ForestRun:
    train: DataFrame
    test: DataFrame
    model: PipelineModel
    predictions: DataFrame


def fit_forest_classification(
    points: DataFrame,
    seed: int = 11,
    train_share: float = 0.7,
    max_categories: int = 4,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
) -> ForestRun:
    """Index labels and slots on all points, split, then fit and apply one chain of stages:
    label index, slot index, forest, and label text restored from the predicted index."""
    featured = with_features(points).withColumn("label_text", label_text(F.col("label")))
    labels = fit_label_indexer(featured, "label_text", "label_index")
    slots = fit_slot_indexer(featured, max_categories)
    train, test = split_points(featured, train_share, seed)
    forest = RandomForestClassifier(
        labelCol="label_index", featuresCol="indexed", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", bootstrap=True, featureSubsetStrategy="auto",
        seed=seed, leafCol="leaves",
    )
    restore = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=labels.labels)
    # A model fitted on two labels holds its training summary with the session, which can't always be
    # sent to tasks. The stored model has none.
    path = fresh_dir(points.sparkSession, "forest")
    Pipeline(stages=[labels, slots, forest, restore]).fit(train).write().save(path)
    model = PipelineModel.load(path)
    return ForestRun(train, test, model, model.transform(test))


def forest_classification_error(run: ForestRun) -> DataFrame:
    hit = (F.col("predictedLabel") == F.col("label_text")).cast("double")
    return run.predictions.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy")).select(
        "test_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )


def forest_classification_predictions(run: ForestRun) -> DataFrame:
    return run.predictions.select(F.col("label").cast("double").alias("label"), "predictedLabel")


def forest_leaf_profile(run: ForestRun) -> DataFrame:
    """Test points and mean label index per (tree, leaf); one ``posexplode`` of the leaf vector."""
    leaves = run.predictions.select(
        F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"), "label_index"
    )
    return leaves.groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label_index").alias("mean_label")
    )


def run_tree_regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_regression_rmse(fit_tree_regression(points_from_tables(spark, tables_dir)))


def run_tree_regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_regression_predictions(fit_tree_regression(points_from_tables(spark, tables_dir)))


def run_tree_leaf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_leaf_profile(fit_tree_regression(points_from_tables(spark, tables_dir)))


def run_export_tree_model(spark: SparkSession, tables_dir: str, document_path: str | None = None) -> DataFrame:
    run = fit_tree_regression(points_from_tables(spark, tables_dir))
    return export_tree_model(run, document_path or fresh_dir(spark, "tree-model"))


def run_forest_classification_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_classification_error(fit_forest_classification(points_from_tables(spark, tables_dir)))


def run_forest_classification_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_classification_predictions(fit_forest_classification(points_from_tables(spark, tables_dir)))


def run_forest_leaf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_leaf_profile(fit_forest_classification(points_from_tables(spark, tables_dir)))
