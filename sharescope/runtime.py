"""Session-level helpers: the shared working folder.

Joins against the small dimension tables (member accounts, provider accounts)
carry no broadcast hint: Spark broadcasts a side only while its size estimate
is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-checks that against the measured size at run time, falling back to a
shuffle join beyond it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    Lineage cuts (``DataFrame.checkpoint``), streaming state and run outputs
    without an explicit destination live below it. Where neither is set, it is a
    folder in ``spark.sql.warehouse.dir``, which a cluster's executors share too.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.getCheckpointDir() is None:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/working"
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the shared working folder, unique to this call."""
    return f"{shared_dir(spark)}/sharescope/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once below the working folder and read back, so that its size is known to later joins."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
