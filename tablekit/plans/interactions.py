"""Positional feature and label files: pairing by row position, feature vectors, and a random
forest regressor trained on the pairs.

The two files share no key: the n-th row of a split in one file belongs with the n-th row of
that split in the other. Positions are computed per file split and offset by a small table of
split sizes (see :mod:`tablekit.operators.positional`), so no step funnels all rows through
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.positional import zip_by_position
from tablekit.session import stored
from tablekit.sources.files import read_csv, table_path

FEATURE_COLUMNS = ["visits", "minutes", "pages", "age_days", "mobile", "score"]


def read_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "interaction_features"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "interaction_labels"))


def zip_features_labels(features: DataFrame, labels: DataFrame, split_col: str = "split") -> DataFrame:
    """Each feature row with its position in its split and the label at that position.

    Fails when a split has different row counts in the two files.
    """
    feature_cols = [c for c in features.columns if c != split_col]
    label_cols = [c for c in labels.columns if c != split_col]
    paired = zip_by_position(features, labels, split_col)
    return paired.select(split_col, "row_index", *feature_cols, *label_cols)


def pairs_from_files(spark: SparkSession, train: tuple[str, str], test: tuple[str, str]) -> DataFrame:
    """Train and test pairs from four CSV files with headers: the features and the labels of each part."""
    parts = []
    for part, files in (("train", train), ("test", test)):
        features, labels = (read_csv(spark, path, infer_types=True).withColumn("split", F.lit(part)) for path in files)
        parts.append(zip_features_labels(features, labels))
    return parts[0].unionByName(parts[1])


def assemble_features(df: DataFrame, columns: list[str] = FEATURE_COLUMNS, output_col: str = "features") -> DataFrame:
    """Pack numeric columns into one vector; a null in any of them fails the job."""
    return VectorAssembler(inputCols=columns, outputCol=output_col, handleInvalid="error").transform(df)


def assemble_interaction_features(features: DataFrame) -> DataFrame:
    return assemble_features(features).select("split", vector_to_array("features").alias("features"))


@dataclass
class ForestRegressionRun:
    model: RandomForestRegressionModel
    predictions: DataFrame


def fit_forest_regression(
    pairs: DataFrame,
    label_col: str = "n_interactions",
    seed: int = 5,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
) -> ForestRegressionRun:
    """Train on ``split = train`` pairs, predict the ``split = test`` pairs."""
    feature_cols = [c for c in pairs.columns if c not in ("split", "row_index", label_col)]
    data = assemble_features(pairs, feature_cols).withColumn("label", F.col(label_col).cast("double"))
    data = stored(data, "pairs")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="variance", seed=seed,
    )
    model = forest.fit(data.where(F.col("split") == "train"))
    return ForestRegressionRun(model, model.transform(data.where(F.col("split") == "test")))


def forest_regression_rmse(run: ForestRegressionRun) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    return run.predictions.agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def forest_regression_predictions(run: ForestRegressionRun) -> DataFrame:
    return run.predictions.select("row_index", "label", "prediction")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_features_labels(read_features(spark, tables_dir), read_labels(spark, tables_dir))


def run_zip_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir)


def run_assemble_interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble_interaction_features(read_features(spark, tables_dir))


def run_forest_regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_regression_rmse(fit_forest_regression(_pairs(spark, tables_dir)))


def run_forest_regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_regression_predictions(fit_forest_regression(_pairs(spark, tables_dir)))


# Position within a split in stored order, for single-file tables given by path ({features},
# {labels}): a view over the file does not expose the stored row number.
ZIP_FEATURES_LABELS_SQL = """
WITH f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY split ORDER BY file_row_number) - 1 AS row_index
  FROM read_parquet('{features}', file_row_number = true)
), l AS (
  SELECT split, n_interactions, ROW_NUMBER() OVER (PARTITION BY split ORDER BY file_row_number) - 1 AS row_index
  FROM read_parquet('{labels}', file_row_number = true)
)
SELECT f.split, CAST(f.row_index AS BIGINT) AS row_index, visits, minutes, pages, age_days, mobile, score, n_interactions
FROM f JOIN l USING (split, row_index)
"""

ASSEMBLE_INTERACTION_FEATURES_SQL = """
SELECT split, [CAST(visits AS DOUBLE), CAST(minutes AS DOUBLE), CAST(pages AS DOUBLE), CAST(age_days AS DOUBLE),
               CAST(mobile AS DOUBLE), CAST(score AS DOUBLE)] AS features
FROM interaction_features
"""
