"""Flag dates that fall inside inclusive ranges (a range join without row growth)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_any_range(days: DataFrame, day_col: str, ranges: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: the day lies within some [start_date, end_date] of ``ranges``.

    The ranges are expanded to the distinct days they cover and left-joined
    on the day, so overlapping ranges never duplicate a row.  The expansion
    grows with the covered days, not with the number of ranges times days.
    """
    covered = (
        ranges.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select(F.explode(F.sequence("start_date", "end_date")).alias("_day"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = days.join(covered, days[day_col] == covered["_day"], "left").drop("_day")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
