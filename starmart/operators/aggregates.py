"""Grouped statistics expressed as partial-aggregating Spark aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median(value: str, type_name: str = "decimal(38,12)") -> Column:
    """Exact median as a decimal: the mean of the lower and upper middle values.

    Both middles come from ``percentile_disc``, whose per-group value counts
    merge across tasks, and the mean is taken in decimal arithmetic so an
    even count never picks up binary rounding.
    """
    lo = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
    hi = F.expr(f"-percentile_disc(0.5) WITHIN GROUP (ORDER BY -{value})")
    return ((lo.cast(type_name) + hi.cast(type_name)) / F.lit(2)).cast(type_name)


def modal_value(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent ``value`` per ``keys``; ties go to the smallest value.

    Counting pairs first is a map-side combined aggregate; picking the mode
    then reads only the small table of counts.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    pick = F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(pick.alias(out))
