"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import fresh_dir


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links with the smallest neighbour of their ``a``, itself included."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link, named after its smallest node.

    ``links`` has the columns ``a`` and ``b``, in either direction and with repeats. Returns
    ``node`` and ``component``. Each pass ties the larger neighbours of every node to its smallest
    one, then the smaller neighbours, until each node has one link to the smallest of its
    component; the number of passes grows with the logarithm of the longest path. Passes are
    written to the shared checkpoint folder, so a lost executor costs one pass at most.
    """
    spark = links.sparkSession

    def saved(table: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "components")
        table.where("a <> b").distinct().write.parquet(path)
        table = spark.read.parquet(path)
        mark = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        return table, tuple(mark)

    table, mark = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while mark != before:
        before = mark
        both = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _with_smallest(large.where("a <> b").distinct())
        tied = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        table, mark = saved(tied)
    roots = table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
