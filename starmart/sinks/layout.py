"""Physical layout of the stored sales fact.

The fact is partitioned by month (``period`` = yyyyMM) so date filters prune
whole folders, and rows are sorted by date and region inside each file so
Parquet min/max statistics skip row groups for region filters.  Bloom
filters on the product and customer keys serve point lookups; they are as large
as a file's keys need, not a megabyte in each of the many files.  Range
partitioning spreads a busy month over several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYOUT_COLUMNS = [
    "sale_id", "period", "date_key", "product_key", "customer_key", "region_key", "courier_key",
    "quantity", "net_amount", "gross_amount", "status_key",
]

BLOOM_COLUMNS = ("product_key", "customer_key")


def with_period(fact: DataFrame) -> DataFrame:
    """Add ``period``: the integer part of date_key / 100 (yyyyMM)."""
    return fact.withColumn("period", F.expr("CAST(date_key DIV 100 AS INT)"))


def write_fact_by_period(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by period, ordered by date and region; return the stored rows."""
    df = with_period(fact).select(*LAYOUT_COLUMNS)
    ordered = df.repartitionByRange("period", "date_key", "region_key").sortWithinPartitions(
        "period", "date_key", "region_key"
    )
    writer = ordered.write.mode("overwrite").partitionBy("period").option("parquet.bloom.filter.adaptive.enabled", "true")
    for col in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)
    schema = T.StructType([f for f in df.schema.fields])
    return fact.sparkSession.read.schema(schema).parquet(path).select(*LAYOUT_COLUMNS)
