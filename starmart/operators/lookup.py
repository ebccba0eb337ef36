"""Natural-key to surrogate-key lookups and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_once

# Reference tables (geography, aliases, calendar events) are broadcast only
# after counting them against this bound; larger ones use a shuffle join.
REFERENCE_ROW_LIMIT = 100_000
# A lookup has two short columns: this many rows take about 200 MB where they are broadcast.
LOOKUP_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = REFERENCE_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave it.

    The count reads at most ``max_rows + 1`` rows of a reference table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """The dimension reduced to one key per natural key: the greatest."""
    return dim.groupBy(natural).agg(F.max(key).alias(key))


def stored_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """``unique_lookup`` computed once into a shared folder.

    It is broadcast if it is small.  Else a join reads the stored keys straight
    from a shuffle, with no aggregate in between, so that adaptive execution can
    split the rows of a natural key that holds much of the data.
    """
    return broadcast_if_bounded(store_once(unique_lookup(dim, natural, key), "lookup"), LOOKUP_ROW_LIMIT)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_on: str,
    natural: str,
    key: str,
    on_missing: str = "null",
    default: Column | int | None = None,
) -> DataFrame:
    """Add ``key`` to ``df`` by exact match of ``df[left_on]`` to ``dim[natural]``.

    ``on_missing``: ``"drop"`` removes rows without a match, ``"default"``
    fills ``default``, ``"null"`` leaves null.  The dimension is first reduced
    to its greatest key per natural key, so a lookup never adds rows.
    """
    ref = stored_lookup(dim, natural, key).withColumnRenamed(natural, "_nat")
    how = "inner" if on_missing == "drop" else "left"
    out = df.join(ref, df[left_on] == ref["_nat"], how).drop("_nat")
    if on_missing == "default":
        fill = default if isinstance(default, Column) else F.lit(default)
        out = out.withColumn(key, F.coalesce(F.col(key), fill.cast("long")))
    return out
