"""Keep a stored product history current with catalog feeds, whenever they arrive.

A feed that arrives late may split a version, or turn a later record that had
changed nothing into a change.  So every feed's record of a product is kept beside
the versions.  A merge adds the new records and numbers the versions of the products
in them anew; all other products keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_greatest
from ..plans.scd2 import VERSION_COLUMNS, feed_records, open_versions
from ..session import store_once
from ..settings import WarehouseParams
from ..sinks.partitions import PartitionedTables, stored_by
from ..sources.tables import flatten_catalog_feeds

RECORDS, VERSIONS = "product_records", "product_versions"
BUCKET = "product_bucket"
# Stored buckets depend on this number: a history keeps the one it was made with.
PRODUCT_BUCKETS = 32


class ProductHistory:
    """Product versions in a table of ``tables``, in buckets of product ids."""

    def __init__(self, tables: PartitionedTables, params: WarehouseParams):
        self.tables = tables
        self.params = params

    def versions(self) -> DataFrame:
        """The stored history: one row per product version."""
        rows = self.tables.read(VERSIONS)
        if rows is None:
            raise RuntimeError("no catalog feeds merged yet")
        return rows.select(VERSION_COLUMNS)

    def merge(self, feeds: DataFrame) -> None:
        """Merge catalog feeds, in any order; merging a feed again changes nothing.

        Records are replaced before versions, so a merge that was stopped is completed
        by repeating it.
        """
        bucket = F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS)).cast("int")
        incoming = store_once(feed_records(flatten_catalog_feeds(feeds), feeds).withColumn(BUCKET, bucket), "feed-records")
        buckets = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        listed = store_once(incoming.select(F.col("product_id").alias("_listed")).distinct(), "listed-products")
        same = F.col("product_id").eqNullSafe(F.col("_listed"))

        known = self._stored(RECORDS, buckets)
        records = incoming if known is None else keep_greatest(known.unionByName(incoming), ["product_id", "feed_id"], ["received_at"])
        records = stored_by(records, BUCKET, "feed-records")
        fresh = open_versions(records.join(listed, same, "left_semi"), self.params).withColumn(BUCKET, bucket)
        stored = self._stored(VERSIONS, buckets)
        versions = fresh if stored is None else stored.join(listed, same, "left_anti").unionByName(fresh)
        versions = stored_by(versions, BUCKET, "product-versions")
        self.tables.replace(RECORDS, records, BUCKET, buckets)
        self.tables.replace(VERSIONS, versions, BUCKET, buckets)

    def _stored(self, table: str, buckets: list[int]) -> DataFrame | None:
        rows = self.tables.read(table)
        return None if rows is None else rows.where(F.col(BUCKET).isin(buckets))
