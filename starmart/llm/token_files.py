"""Token files: whole texts as packed token ids in ascending document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.token_blocks import pack_ids, unpack_ids
from starmart.llm.tokens import encoded

# Ids after which a row of a token file is closed; a document is never cut.
ROW_TOKENS = 1 << 18

FILE_SCHEMA = "shard int, row int, shard_start long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id long, text string) and write them to ``path``.

    Every text is encoded whole and closed by ``end_id``.  A shard is what one
    task writes; shards, rows and the documents in them follow ascending doc_id
    (null first; equal ids by text).  Other columns are ignored.  A null text
    counts as empty; an empty table gives files without rows.  A row holds whole
    documents, so it grows beyond ``ROW_TOKENS`` only with a single long one.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, row, start = TaskContext.get().partitionId(), 0, 0
        held, names = [], []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = [[shard], [row], [start], [len(ids)], [names], [[len(x) for x in held]], [pack_ids(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "row", "shard_start", "n_tokens", "doc_ids", "lengths", "ids"])

        size = 0
        for batch in batches:
            texts = (x.as_py() for x in batch["text"])
            for name, ids in zip(batch["doc_id"].to_pylist(), encoded(texts, tokenizer, end_id), strict=True):
                held.append(ids)
                names.append(name)
                size += len(ids)
                if size >= ROW_TOKENS:
                    yield close()
                    row, start, size = row + 1, start + size, 0
                    held, names = [], []
        if held:
            yield close()

    ordered.mapInArrow(write, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the token files, each with the ids of all rows before it as ``start``.

    Only one number per shard is brought together to order the shards.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before")


def document_tokens(rows: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and, if wanted, its ids."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, lengths, data in zip(*(batch[c] for c in ("start", "doc_ids", "lengths", "ids")), strict=True):
                ids, sizes = unpack_ids(data.as_buffer()), np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                parts = [ids[e - n : e] for e, n in zip(ends, sizes, strict=True)]
                columns = [pa.array(names.as_py(), pa.int64()), pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in parts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in parts], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    return rows.select("start", "doc_ids", "lengths", "ids").mapInArrow(read, schema)
