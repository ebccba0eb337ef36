"""Keep one row per key, chosen by an explicit total order.

The winner is the first row of ``row_number()`` over a window partitioned by
the key.  Spark plans this as a top-1 group limit in two steps: each task
keeps only its best row per key before the shuffle, and the final step picks
the best of those.  A key holding a large share of the rows is therefore
reduced in every task instead of landing whole in one window partition.

Where most keys have one row, :func:`split_repeated` first sets those rows apart: they
are neither sorted nor shuffled, so wide rows do not fill a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_once

# Bits per repeated key of the filter that finds their rows, and its bits at most (32 MB, broadcast).
BITS_PER_KEY = 16
MOST_BITS = 1 << 28


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def keep_greatest(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` is compared left to right with nulls smallest, so callers add
    tie-breakers until the order is total.  All columns of ``df`` are
    returned unchanged, in their original order.
    """
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(*[_c(o).desc_nulls_last() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` no other row has, and all others with perhaps a few of these.

    Only a short hash of each key is shuffled.  Hashes seen more than once set bits of a
    filter, by which every task sorts out its rows; ``df`` is read three times.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(key), 24)
    repeated = df.groupBy(hashed.alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    repeated = store_once(repeated, "repeated-keys")
    bits = min(MOST_BITS, 1 << math.ceil(math.log2(BITS_PER_KEY * repeated.count() + 1)))
    slot = F.pmod(F.col("_hash"), F.lit(bits)) + 1
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = repeated.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_marks"))
    found = df.withColumn("_hash", hashed).join(F.broadcast(marks), bucket == F.col("_bucket"), "left")
    byte = F.substring("_marks", F.floor(position / 8).cast("int") + 1, F.lit(1))
    marked = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1, F.lit(False))
    return found.where(~marked).select(df.columns), found.where(marked).select(df.columns)


def keep_last_in_file_order(
    df: DataFrame, key: str, position: str = "line_no", read: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """One row per ``key``: the one with the greatest position (copies count once).

    ``read`` is applied to the rows before any is shuffled; it must keep ``key`` and ``position``.
    """
    single, repeated = split_repeated(df, key)
    return read(single).unionByName(keep_greatest(read(repeated), [key], [position]))
