"""Session helpers: a tuned SparkSession, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or under this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def build_session(master: str | None = None, app_name: str = "evmarket", **conf: str) -> SparkSession:
    """Return a SparkSession configured for these jobs (AQE on, UTC, Arrow batches)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` of the session, which on a cluster names a folder that every
    executor can reach. A session without one is refused rather than given a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged, so Spark joins it by shuffle (or AQE
    converts the join at run time from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_join(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``s3a://`` intact."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be opened with the standard library."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small aggregates that several branches of one plan read (so the large input
    behind them is scanned once) and for results whose row ids must not be recomputed.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path_join(work_dir(df.sparkSession), "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Like :func:`materialize`, but the plan behind ``df`` is forgotten with all it says about the values. Loops
    need that, since a checkpoint keeps those facts and the optimiser combines them anew in every round.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
