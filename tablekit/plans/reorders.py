"""Which customers will order again: a model that is trained on past orders, stored and used later."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.sampling import keyed_part
from tablekit.plans.orders import CUSTOMER, read_orders
from tablekit.session import fresh_dir, stored

DAY = 86400

#: Orders are also counted over these last days before the cut.
RECENT_DAYS = [30, 90, 180]

FEATURES = ["log_orders", "log_recency", "log_tenure", "log_pace", *[f"log_orders_{days}" for days in RECENT_DAYS]]


def latest_order(orders: DataFrame) -> int | None:
    return orders.agg(F.max("timestamp")).first()[0]


def customer_history(orders: DataFrame, cut: int) -> DataFrame:
    """One row per customer with an order up to ``cut`` (epoch seconds): features of those orders.

    ``ordered_again`` tells whether there is a later order; nothing else about later orders counts.
    All orders are read once, and a customer with very many is summed up in each task first.
    """
    time = F.col("timestamp")
    past = time <= cut
    customers = orders.groupBy(*CUSTOMER).agg(
        F.count_if(past).alias("n"),
        F.min(F.when(past, time)).alias("first"),
        F.max(F.when(past, time)).alias("last"),
        *[F.count_if(past & (time > cut - days * DAY)).alias(f"n_{days}") for days in RECENT_DAYS],
        (F.max(time) > cut).alias("ordered_again"),
    )
    recency, tenure = (cut - F.col("last")) / DAY, (cut - F.col("first")) / DAY
    return customers.where("n > 0").select(
        *CUSTOMER,
        "ordered_again",
        F.log1p("n").alias("log_orders"),
        F.log1p(recency).alias("log_recency"),
        F.log1p(tenure).alias("log_tenure"),
        # How long the customer has been silent, measured by the usual time between two orders.
        F.log1p(recency * F.col("n") / (tenure + 1)).alias("log_pace"),
        *[F.log1p(f"n_{days}").alias(f"log_orders_{days}") for days in RECENT_DAYS],
    )


def fit_reorder_model(customers: DataFrame) -> PipelineModel:
    """A logistic regression of ``ordered_again`` on the features of :func:`customer_history`."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(customers.withColumn("label", F.col("ordered_again").cast("double")))


def reorder_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """The customers with ``probability``, the estimate that they order again."""
    found = model.transform(customers).withColumn("probability", vector_to_array("probability")[1])
    return found.select(*customers.columns, "probability")


def predict_reorders(orders: DataFrame, model_dir: str) -> DataFrame:
    """The chance that each customer orders again after the newest order, by a stored model."""
    cut = latest_order(orders)
    customers = customer_history(orders, 0 if cut is None else cut).drop("ordered_again")
    return reorder_probability(PipelineModel.load(model_dir), customers).select(*CUSTOMER, "probability")


def reorder_prediction(orders: DataFrame, model_dir: str, days: int = 90, test_share: float = 0.3, seed: int = 7) -> DataFrame:
    """Trains a model of who orders again within ``days``, stores it in ``model_dir`` and tests it.

    The model sees the orders up to ``days`` before the newest one, and learns from the later ones
    only whether a customer has any. ``is_test`` marks the customers held back from training, drawn by
    their name. If the training customers lack either outcome, there is nothing to learn: the result
    then gives all customers the outcome's share in training, or 0.5 without any, and no model is stored.
    """
    newest = latest_order(orders)
    customers = customer_history(orders, 0 if newest is None else newest - days * DAY)
    part = keyed_part(F.to_json(F.struct(*CUSTOMER)), [1.0 - test_share, test_share], seed=seed)
    # In a fixed order, so that equal orders give an equal model.
    marked = stored(customers.withColumn("is_test", part == "test").sortWithinPartitions(*CUSTOMER), "reorders")
    train = marked.where(~F.col("is_test"))
    n, again = train.agg(F.count(F.lit(1)), F.count_if("ordered_again")).first()
    if 0 < again < n:
        fit_reorder_model(train).write().save(model_dir)
        # A fitted model holds its training summary with the session, which can't always be sent to tasks.
        scored = reorder_probability(PipelineModel.load(model_dir), marked)
    else:
        scored = marked.withColumn("probability", F.lit(again / n if n else 0.5))
    return scored.select(*CUSTOMER, "is_test", "ordered_again", "probability")


def run_reorder_prediction(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    return reorder_prediction(read_orders(spark, tables_dir), model_dir or fresh_dir(spark, "reorder-model"))
