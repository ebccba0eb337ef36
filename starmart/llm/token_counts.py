"""Document lengths from flat token files that have no index.

A flat token file is a run of unsigned 16- or 32-bit ids in which a separator
id closes each document.  Files come as tables of blocks (file, block, ids):
``ids`` holds the bytes of consecutive ids, and documents run on from block to
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.staging import stage

SCAN_SCHEMA = "file long, block long, n_ids long, ends array<long>"


def scan_separators(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """The number of ids of each block and the places after its separators, found in one vectorised search."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [np.frombuffer(x.as_buffer() or b"", f"<u{id_bytes}") for x in batch["ids"]]
            ends = [np.flatnonzero(x == separator) + 1 for x in flat]
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], pa.array([len(x) for x in flat], pa.int64()), pa.array(ends, pa.list_(pa.int64()))], names=["file", "block", "n_ids", "ends"])

    return blocks.select(F.col("file").cast("long").alias("file"), F.col("block").cast("long").alias("block"), "ids").mapInArrow(scan, SCAN_SCHEMA)


def count_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """One row per document of each file: file, document (from 0), start, n_tokens, closed.

    ``n_tokens`` includes the separator.  Ids after a file's last separator form
    a last document with ``closed`` false.  Running sums over one small row per
    block stitch the documents that cross blocks.  Blocks that are null or empty
    add nothing, an empty table gives no rows, and other columns are ignored.
    (file, block) must be unique.
    """
    scanned = stage(scan_separators(blocks, separator, id_bytes), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sized = scanned.select("file", "block", "n_ids", F.size("ends").cast("long").alias("n_ends"), F.expr("try_element_at(ends, -1)").alias("last_end"))
    placed = sized.withColumn("block_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    placed = placed.withColumn("last_end", F.col("block_start") + F.col("last_end"))
    placed = placed.withColumn("open_start", F.coalesce(F.max("last_end").over(before), F.lit(0))).withColumn("first_document", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
    placed = stage(placed, "block-starts")
    closed = (
        scanned.select("file", "block", F.posexplode(F.arrays_zip(F.col("ends").alias("end"), F.expr("slice(concat(array(-1L), ends), 1, size(ends))").alias("previous"))).alias("i", "at"))
        .join(placed.select("file", "block", "block_start", "open_start", "first_document"), ["file", "block"])
        .withColumn("start", F.when(F.col("i") == 0, F.col("open_start")).otherwise(F.col("block_start") + F.col("at.previous")))
        .select("file", (F.col("first_document") + F.col("i")).alias("document"), "start", (F.col("block_start") + F.col("at.end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("closed"))
    )
    files = placed.groupBy("file").agg(F.sum("n_ends").alias("document"), F.coalesce(F.max("last_end"), F.lit(0)).alias("start"), F.sum("n_ids").alias("size"))
    unclosed = files.where("size > start").select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(unclosed)
