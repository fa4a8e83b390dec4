"""Weather rows scored with the shipped play-decision tree, and a keyed train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.ml.pmml import PmmlModel, packaged_model
from tablekit.operators.sampling import keyed_part
from tablekit.sources.files import read_table

# Declared input schema: ``windy`` is text ("true"/"false"), never inferred as boolean.
WEATHER_SCHEMA = "obs_id long, temperature double, humidity double, windy string, outlook string"


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = read_table(spark, tables_dir, "weather_obs")
    return obs.select(
        F.col("obs_id").cast("long"),
        F.col("temperature").cast("double"),
        F.col("humidity").cast("double"),
        F.col("windy").cast("string"),
        F.col("outlook").cast("string"),
    )


def score_weather(weather: DataFrame, model: PmmlModel | None = None, key: str = "obs_id") -> DataFrame:
    """``key`` and the model's prediction (``whatIdo``: will play, may play, no play or null)."""
    model = model or packaged_model("weather_tree.pmml")
    return weather.select(key, model.score())


def weather_prediction_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("whatIdo").agg(F.count(F.lit(1)).alias("n"))


def split_train_test(
    df: DataFrame,
    key: str = "obs_id",
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int | str = 0,
) -> DataFrame:
    """``key`` and the name of its part, decided by the keyed hash: the same for any layout."""
    return df.select(key, keyed_part(F.col(key), weights, names, seed).alias("part"))


def run_score_weather_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_weather(read_weather(spark, tables_dir))


def run_weather_prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_prediction_counts(run_score_weather_tree(spark, tables_dir))


def run_split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_train_test(read_weather(spark, tables_dir))


# The tree written out by hand as SQL, to check the compiled model against.
SCORE_WEATHER_TREE_SQL = """
SELECT obs_id,
  CASE
    WHEN (windy IS NOT NULL AND windy NOT IN ('true', 'false'))
      OR (outlook IS NOT NULL AND outlook NOT IN ('sunny', 'overcast', 'rain')) THEN NULL
    WHEN outlook = 'sunny' THEN
      CASE
        WHEN temperature > 50 AND temperature < 90 THEN
          CASE WHEN humidity < 80 THEN 'will play' WHEN humidity >= 80 THEN 'no play' END
        WHEN temperature >= 90 OR temperature <= 50 THEN 'no play'
      END
    WHEN outlook = 'overcast' OR outlook = 'rain' THEN
      CASE
        WHEN temperature > 60 AND temperature < 100 AND outlook = 'overcast' AND humidity < 70
             AND windy = 'false' THEN 'may play'
        WHEN outlook = 'rain' AND humidity < 70 THEN 'no play'
      END
  END AS whatIdo
FROM weather_obs
"""

WEATHER_PREDICTION_COUNTS_SQL = f"""
SELECT whatIdo, COUNT(*) AS n FROM ({SCORE_WEATHER_TREE_SQL}) GROUP BY whatIdo
"""

SPLIT_TRAIN_TEST_SQL = """
SELECT obs_id,
       CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part
FROM weather_obs
"""
