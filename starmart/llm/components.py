"""Connected components of link tables, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is its smallest node.

    Each round hangs all larger neighbours of a node on its smallest neighbour,
    then all smaller ones; it ends when a round changes nothing, after about as
    many rounds as the logarithm of the longest path.  Links with null ends and
    links of a node with itself are left out.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = stage(links.where("a <> b").select(high, low).distinct(), "links")
    state = None
    while True:
        ends = F.explode(F.array(F.struct(F.col("high").alias("u"), F.col("low").alias("v")), F.struct(F.col("low").alias("u"), F.col("high").alias("v")))).alias("e")
        both = links.select(ends).select("e.u", "e.v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        large = stage(large, "links")
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("m").alias("low"))
        links = stage(small.distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
