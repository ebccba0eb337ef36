"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window sorts the whole table in one
task.  Instead rows are grouped into buckets that are contiguous in the
target order (a coarse prefix of the sort key), numbered inside each bucket
by a partitioned window, and shifted by the running size of all earlier
buckets.  Only the small table of bucket sizes is ordered globally.

The bucket sizes and the numbering each read the input, so store an input that
is costly to compute first.  Choose buckets whose size is bounded: for a
unique position column, ``position div width`` holds at most ``width`` rows,
so no bucket can take a hot share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store_once

DEFAULT_BUCKET_WIDTH = 1 << 16
# Positions per row of the table by which ``stored_position_keys`` finds keys, and its rows at most (about 120 MB, broadcast).
BLOCK_WORDS, WORD_BITS = 8, 64
MOST_BLOCKS = 1 << 20


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dense_keys(
    df: DataFrame,
    key_name: str,
    order: Sequence[Column | str],
    bucket: Sequence[Column | str],
    start: int = 1,
) -> DataFrame:
    """Add ``key_name`` = start, start+1, ... following the total order ``order``.

    ``bucket`` must be a coarsening of ``order``: sorting by ``bucket`` and
    then ``order`` gives the same sequence as sorting by ``order`` alone.
    """
    b = df.withColumn("_bk", F.struct(*[_c(x) for x in bucket]))
    sizes = b.groupBy("_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_bk").alias("_ob"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy("_bk").orderBy(*[_c(x) for x in order])
    numbered = b.withColumn("_rn", F.row_number().over(inside))
    joined = numbered.join(offsets, numbered["_bk"].eqNullSafe(offsets["_ob"]), "inner")
    key = (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("long")
    return joined.withColumn(key_name, key).drop("_bk", "_ob", "_rn", "_off")


def stored_dense_keys(df: DataFrame, key_name: str, order: Sequence[Column | str], bucket: Column, start: int = 1) -> DataFrame:
    """``dense_keys`` of a costly ``df``, which is read once and stored numbered within its buckets.

    Every read adds the sizes of earlier buckets, a small table, so the rows are not
    stored again with their final keys.
    """
    inside = Window.partitionBy("_bk").orderBy(*[_c(x) for x in order])
    numbered = store_once(df.withColumn("_bk", bucket).withColumn("_rn", F.row_number().over(inside)), "numbered")
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_bk").agg(F.count("*").alias("_n"))
    offsets = store_once(sizes.select(F.col("_bk").alias("_ob"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")), "offsets")
    joined = numbered.join(F.broadcast(offsets), F.col("_bk").eqNullSafe(F.col("_ob")))
    key = (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("long")
    return joined.withColumn(key_name, key).drop("_bk", "_ob", "_rn", "_off")


def stored_position_keys(stored: DataFrame, key_name: str, position: str, start: int = 1) -> DataFrame:
    """``dense_keys`` by a unique integer ``position`` of stored rows, which are neither moved nor sorted.

    A small table has a bit for each position that is taken and the number of rows before
    each block of positions; every task finds its rows' keys there.  If positions repeat or
    are missing, or lie so far apart that this table would be large, the rows are sorted.
    """
    place = F.col(position).cast("long")
    block = F.shiftright(place, (BLOCK_WORDS * WORD_BITS).bit_length() - 1)
    word = F.shiftright(place, WORD_BITS.bit_length() - 1).bitwiseAND(BLOCK_WORDS - 1)
    bit = place.bitwiseAND(WORD_BITS - 1).cast("int")

    def shifted(value: int) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), bit)

    words = [f"_word{i}" for i in range(BLOCK_WORDS)]
    marks = [F.bit_or(F.when(word == i, shifted(1)).otherwise(0)).alias(name) for i, name in enumerate(words)]
    taken = store_once(stored.groupBy(block.alias("_block")).agg(F.count("*").alias("_n"), *marks), "taken-positions")
    unique = F.col("_block").isNotNull() & (F.col("_n") == sum(F.bit_count(name) for name in words))
    found = taken.agg(F.count("*").alias("blocks"), F.count_if(~unique).alias("unclear")).first()
    if found.unclear or found.blocks > MOST_BLOCKS:
        return stored_dense_keys(stored, key_name, [position], position_bucket(position), start)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = store_once(taken.select("_block", *words, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")), "blocks")
    earlier = [F.when(word > i, F.lit(-1).cast("long")).when(word == i, F.bitwise_not(shifted(-1))).otherwise(0) for i in range(BLOCK_WORDS)]
    inside = sum(F.bit_count(F.col(name).bitwiseAND(bits)) for name, bits in zip(words, earlier))
    key = (F.col("_before") + inside + F.lit(start)).cast("long")
    return stored.join(F.broadcast(blocks), block == F.col("_block")).withColumn(key_name, key).drop("_block", "_before", *words)


def position_bucket(position: Column | str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Contiguous, bounded bucket of a unique integer position."""
    return F.floor(_c(position) / F.lit(width))
