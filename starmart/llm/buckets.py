"""Comparing the rows that share a bucket, whatever the bucket's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage
from starmart.operators.lookup import broadcast_if_bounded

# Rows of a bucket beyond which it is compared in several tasks.
BUCKET_ROWS = 50_000
# Rows whose buckets are compared in one go, and pairs that are held at once.
CHUNK_ROWS, CHUNK_PAIRS = 100_000, 400_000
# Larger buckets are compared as blocks of a matrix.
SMALL_BUCKET = 48


def deal_buckets(rows: DataFrame, keys: DataFrame | None = None, limit: int = BUCKET_ROWS) -> DataFrame:
    """``rows`` (bucket long, member long, ...) sorted by ``cell``, whole cells in one task each.

    ``keys`` may give the same buckets without the other columns, for counting.

    A bucket of up to ``limit`` rows is one cell.  A larger one is cut into blocks
    of members and each pair of blocks gets a cell, so that every two rows of a
    bucket still meet, in cells of bounded size.  ``side`` is 0 where all rows of a
    cell are to be compared, else 1 or 2: then only rows of different sides are.
    """
    large = (keys or rows).groupBy("bucket").count().where(F.col("count") > limit)
    large = stage(large.select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("blocks")), "large-buckets")
    dealt = rows.join(broadcast_if_bounded(large), "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    dealt = dealt.withColumn("cell", cell).withColumn("side", side.cast("byte")).drop("bucket", "blocks", "own", "other")
    return dealt.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold every cell whole."""
    held, size, wanted = [], 0, rows
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= wanted:
            table = pa.Table.from_batches(held)
            cell = table["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), size - cut
            wanted = max(rows, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def close_pairs(
    cell: np.ndarray,
    side: np.ndarray,
    close: Callable[[np.ndarray, np.ndarray], np.ndarray],
    close_block: Callable[[slice, slice], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j), i < j, of all close rows that share a cell, a bounded number at a time.

    ``close`` compares rows by pairs of places, ``close_block`` all rows of one
    slice with all of another.
    """
    start = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    size = np.diff(np.r_[start, len(cell)])
    end = np.repeat(start + size, size)
    i = np.flatnonzero(np.repeat((size > 1) & (size <= SMALL_BUCKET), size))
    step = 0
    while len(i):
        step += 1
        i = i[i + step < end[i]]
        for a in range(0, len(i), CHUNK_PAIRS):
            x = i[a : a + CHUNK_PAIRS]
            x = x[(side[x] == 0) | (side[x] != side[x + step])]
            x = x[close(x, x + step)]
            if len(x):
                yield x, x + step
    for s, n in zip(start[size > SMALL_BUCKET], size[size > SMALL_BUCKET], strict=True):
        height = max(1, min(n, 10 * CHUNK_PAIRS // n))
        for a in range(s, s + n, height):
            b = min(a + height, s + n)
            found = np.triu(close_block(slice(a, b), slice(a, s + n)), 1)
            x, y = np.nonzero(found)
            x, y = x + a, y + a
            ok = (side[x] == 0) | (side[x] != side[y])
            if ok.any():
                yield x[ok], y[ok]


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked places, and all that share their labels, the smallest label among them."""
    while True:
        a, b = label[i], label[j]
        differ = a != b
        if not differ.any():
            return
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
