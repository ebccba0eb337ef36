"""Sales and customers stored in matching buckets, so that joining them moves no sale.

A customer with more sales than a bucket should hold would fill a bucket alone.  The
sales of these few customers are stored apart, in no buckets, and joined by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_once
from .partitions import PartitionedTables

KEY = "customer_key"
SALES, CUSTOMERS = "sales_by_customer", "customers_by_key"
BUSY_SALES, BUSY_CUSTOMERS = "sales_of_busy_customers", "busy_customers"
# Sales in a bucket, about.
BUCKET_SALES = 5_000_000


class CustomerBuckets:
    """A sales fact and its customer dimension, among ``tables``, bucketed by customer key."""

    def __init__(self, tables: PartitionedTables):
        self.tables = tables

    def store(self, fact: DataFrame, dim_customer: DataFrame, bucket_sales: int = BUCKET_SALES) -> None:
        """Replace the stored sales and customers; ``fact`` is read three times.

        Both must have customer keys of one type.  Sales without a key are kept with
        those of busy customers, of whom there are fewer than buckets.
        """
        buckets = max(2, math.ceil(fact.count() / bucket_sales))
        busy = fact.groupBy(KEY).count().where((F.col("count") > bucket_sales) & F.col(KEY).isNotNull())
        busy = F.broadcast(store_once(busy.select(KEY, F.lit(True).alias("_busy")), "busy-customers"))
        sales = store_once(fact.join(busy, KEY, "left"), "marked-sales")
        apart = F.col("_busy").isNotNull() | F.col(KEY).isNull()
        self._bucket(SALES, sales.where(~apart).drop("_busy"), buckets)
        self._bucket(CUSTOMERS, dim_customer, buckets)
        self._write(BUSY_SALES, sales.where(apart).drop("_busy"))
        self._write(BUSY_CUSTOMERS, dim_customer.join(busy, KEY, "left_semi"))

    def _bucket(self, table: str, rows: DataFrame, buckets: int) -> None:
        placed = rows.repartition(buckets, KEY).sortWithinPartitions(KEY)
        placed.write.bucketBy(buckets, KEY).sortBy(KEY).mode("overwrite").saveAsTable(self.tables.name(table))

    def _write(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").saveAsTable(self.tables.name(table))

    def sales(self, attributes: Sequence[str]) -> DataFrame:
        """Each sale whose customer is known, with these attributes of the customer."""
        read = self.tables.read
        regular = read(SALES).join(read(CUSTOMERS).select(KEY, *attributes), KEY)
        busy = read(BUSY_SALES).join(F.broadcast(read(BUSY_CUSTOMERS).select(KEY, *attributes)), KEY)
        return regular.unionByName(busy)
