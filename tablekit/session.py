"""Where jobs keep the tables and checkpoints they write.

Jobs that write intermediate or result tables (streams, recommendation tables, database
snapshots) put them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
which every executor can reach. Each run takes a fresh sub-folder, so runs never overwrite
each other and nothing needs to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    In local mode without either setting, a fresh local folder is registered as the checkpoint
    folder (as tests do). On a cluster the setting is required, because a machine-local folder
    is not visible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under :func:`shared_dir`, named after its purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def release_unused(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and cached blocks of tables that nothing refers to any more.

    Spark notices them when the driver's memory is cleaned up. With much memory free, that can come
    long after the disks are full.
    """
    spark._jvm.System.gc()


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written once to a new folder under :func:`shared_dir` and read from there.

    Later steps then read it as often as they need, also after executors were lost, and no memory
    stays in use.
    """
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
