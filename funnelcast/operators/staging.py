"""Intermediate tables that several later steps read, written once to the session's shared folder.

A written table cuts the lineage like a checkpoint and survives the loss of executors, and it keeps
columns apart, so later steps read only what they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Where ``spark.checkpoint.dir`` is unset, a local session gets a scratch folder of its own, and a
    cluster session an error: a folder of one machine would lose rows there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelcast-"))
    return sc.getCheckpointDir().rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
