"""Results do not change when tasks fail and are retried, as they are after a lost executor.

The jobs run in a separate local session that allows three attempts per task, with a filter
that fails the first attempt of every even-numbered task. Each result is compared with the
same job run without failures.
"""

import json
import os
import subprocess
import sys

SCRIPT = r"""
import json, sys
from pyspark import TaskContext
from pyspark.sql import SparkSession, functions as F

spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
spark.sparkContext.setLogLevel("OFF")
tables = sys.argv[1]

from tablekit.operators.positional import zip_by_position
from tablekit.plans import ratings, weather
from tablekit.sources.files import read_table


@F.udf("boolean")
def passes(_):
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
        raise RuntimeError("failure injected into a first attempt")
    return True


def flaky(df):
    return df.where(passes(F.lit(1)))


def rows(df):
    return sorted(json.dumps(r.asDict(), sort_keys=True, default=str) for r in df.collect())


def check(name, clean, failing):
    return name, rows(clean) == rows(failing)


results = dict([
    check(
        "zip",
        zip_by_position(read_table(spark, tables, "interaction_features"), read_table(spark, tables, "interaction_labels"), "split"),
        zip_by_position(flaky(read_table(spark, tables, "interaction_features")), flaky(read_table(spark, tables, "interaction_labels")), "split"),
    ),
    check(
        "rating_stats",
        ratings.user_rating_stats(ratings.ratings_from_lines(ratings.read_rating_lines(spark, tables))),
        ratings.user_rating_stats(ratings.ratings_from_lines(flaky(ratings.read_rating_lines(spark, tables)))),
    ),
    check(
        "split",
        weather.split_train_test(weather.read_weather(spark, tables)),
        weather.split_train_test(flaky(weather.read_weather(spark, tables))),
    ),
])
print("RESULTS " + json.dumps(results))
"""


def test_results_survive_task_retries(sf001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, sf001], capture_output=True, text=True, env=env, timeout=600, cwd=repo
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith("RESULTS ")]
    assert lines, done.stderr[-3000:]
    results = json.loads(lines[-1][len("RESULTS "):])
    assert results == {"zip": True, "rating_stats": True, "split": True}
