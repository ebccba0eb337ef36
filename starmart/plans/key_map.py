"""Customer keys that outlive a rebuild: each customer id keeps the key that it was given first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_once
from ..sinks.partitions import PartitionedTables
from .dimensions import customer_keys

TABLE = "customer_key_map"


class CustomerKeyMap:
    """Customer ids and their keys in a table of ``tables``, which only ever grows."""

    def __init__(self, tables: PartitionedTables):
        self.tables = tables

    def keys(self) -> DataFrame:
        """customer_id and customer_key of every customer that ever had a key."""
        rows = self.tables.read(TABLE)
        if rows is None:
            raise RuntimeError("no customers numbered yet")
        return rows

    def number(self, customers: DataFrame) -> None:
        """Give each of the cleaned ``customers`` without a key the next one, in order of registration.

        Stored keys never change and are not used again; numbering the same customers
        again changes nothing.
        """
        known = self.tables.read(TABLE)
        highest = 0
        if known is not None:
            highest = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
            customers = customers.join(known, "customer_id", "left_anti")
        customers = store_once(customers.select("customer_id", "signup_date", "line_no"), "new-customers")
        fresh = customer_keys(customers, start=highest + 1).select("customer_id", "customer_key")
        self.tables.append(TABLE, store_once(fresh, "new-keys"))
