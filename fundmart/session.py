"""Where jobs keep intermediate and output data.

Jobs that write (tables, stream checkpoints, lineage cuts of iterative
algorithms) place their files under the shared folder the session names in
``spark.checkpoint.dir``. When that setting is unset and Spark runs in local mode,
the session's warehouse folder (``spark.sql.warehouse.dir``) is used instead and
registered as the checkpoint folder. On a cluster that folder may lie on one machine
only, so the setting is required there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fundmart_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Cuts the lineage of iterative plans: later rounds read files, so a lost
    executor recomputes from the last written round, not from the start.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
