"""Intermediate tables kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import fresh_workspace


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame that reads it back.

    The table lies under ``spark.checkpoint.dir``, which all executors share, so
    later steps neither recompute it nor lose it with an executor.
    """
    path = f"{fresh_workspace(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
