"""The shared folder jobs write intermediate tables, models and checkpoints to.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach.  Only a local session, whose tasks all share one disk, may
leave it unset; a fresh local folder is then created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared folder, registering a local one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="postlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Used where several branches of a plan consume one intermediate result:
    it is computed once, survives the loss of executors and cuts the lineage.
    """
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
