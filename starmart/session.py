"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings that every session running the warehouse should have.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starmart", conf: dict | None = None) -> SparkSession:
    """A session with the warehouse settings; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


class WorkspaceError(RuntimeError):
    """Raised when no shared folder is configured on a cluster."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh folder under the system
    temporary directory is created and registered; on a cluster the setting
    is required, because executors must all see the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise WorkspaceError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def fresh_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/starmart/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def store_counted(df: DataFrame, label: str, counts: list[Column]) -> tuple[DataFrame, DataFrame]:
    """The copy of ``df`` that ``store_once`` gives, and one row of ``counts`` over its rows.

    The counts are taken while the rows are written, so the copy is not read for them,
    unless it is empty: Spark may then drop the observation from the plan.
    """
    seen = Observation()
    stored = store_once(df.observe(seen, *counts), label)
    if stored.isEmpty():
        return stored, stored.agg(*counts)
    return stored, df.sparkSession.range(1).select(*(F.lit(n).cast("long").alias(name) for name, n in seen.get.items()))


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a fresh shared folder and return the stored copy.

    Later reads start from these files: they prune columns, push filters down, and
    a lost executor replays nothing from before.  Zstandard makes them a third smaller
    than the default compression does.
    """
    path = f"{fresh_workspace(df.sparkSession, label)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
