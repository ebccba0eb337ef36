"""Items that belong together because they share something, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_once


def linked_groups(shared: DataFrame) -> DataFrame:
    """(item, first) for every item of ``shared`` (item, feature): the smallest item of its group.

    Items with a feature in common are in one group, and so are groups with an item in
    common.  No pair of items is formed: each round tells every feature its items'
    smallest label and every item that of its features, then lets labels follow their
    own label, so that long chains need few rounds.  Null items and features link nothing.
    """
    shared = shared.where("item is not null and feature is not null").distinct()
    labels = store_once(shared.select("item").distinct().withColumn("first", F.col("item")), "groups")
    several = shared.groupBy("feature").agg(F.count("*").alias("items")).where("items > 1")
    shared = store_once(shared.join(several, "feature", "left_semi"), "shared")
    while True:
        least = store_once(shared.join(labels, "item").groupBy("feature").agg(F.min("first").alias("least")), "features")
        told = store_once(shared.join(least, "feature").groupBy("item").agg(F.min("least").alias("least")), "told")
        nearer = store_once(labels.join(told, "item", "left").select("item", "first", F.least("first", "least").alias("next")), "labels")
        ahead = nearer.select(F.col("item").alias("next"), F.col("next").alias("further"))
        moved = store_once(nearer.join(ahead, "next").select("item", F.col("further").alias("first"), (F.col("further") != F.col("first")).alias("moved")), "groups")
        labels = moved.select("item", "first")
        if moved.where("moved").isEmpty():
            return labels
