"""The sales fact stored so that a search by any one of its keys opens few files.

Each key is cut into ranges that hold about as many sales.  The numbers of a sale's
ranges, with their bits interleaved, place it on a Z-order curve; a stretch of the
curve is one partition.  A search for a value of one key knows the bits of that
key's range, and Spark leaves out all partitions that have others.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_once
from .partitions import PartitionedTables

KEYS = ("date_key", "product_key", "customer_key", "region_key")
TABLE, RANGES, CELL = "indexed_sales", "indexed_ranges", "cell"
# Sales in a partition, about; a small fact still has two ranges of each key.
CELL_SALES = 5_000_000
QUANTILE_ERROR = 0.01


class KeyRanges(NamedTuple):
    """The first values of a key's ranges but the lowest, and the bits of a cell that hold the range's number."""

    starts: list[int]
    places: list[int]

    def bits(self, key: Column) -> Column:
        """The part of the cell that the range of ``key`` decides; a null key is in the lowest."""
        number = sum((F.coalesce((key >= s).cast("int"), F.lit(0)) for s in self.starts), F.lit(0))
        return sum((F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1)), place) for i, place in enumerate(self.places)), F.lit(0))

    @property
    def mask(self) -> int:
        return sum(1 << place for place in self.places)


class IndexedFact:
    """A sales fact in a table of ``tables``, partitioned along a curve through all its keys."""

    def __init__(self, tables: PartitionedTables):
        self.tables = tables

    def store(self, fact: DataFrame, cell_sales: int = CELL_SALES) -> None:
        """Replace the stored fact by the rows of ``fact``, which is read three times."""
        bits = max(len(KEYS), math.ceil(math.log2(fact.count() / cell_sales + 1)))
        places = {key: list(range(i, bits, len(KEYS))) for i, key in enumerate(KEYS)}
        ranges = {}
        for key in KEYS:
            count = 1 << len(places[key])
            starts = fact.approxQuantile(key, [i / count for i in range(1, count)], QUANTILE_ERROR)
            ranges[key] = KeyRanges(sorted({int(s) for s in starts}), places[key])
        cell = sum((r.bits(F.col(key)) for key, r in ranges.items()), F.lit(0))
        self.tables.rewrite(TABLE, fact.withColumn(CELL, cell.cast("int")), CELL, range(1 << bits))
        told = self.tables.spark.createDataFrame([(key, *r) for key, r in ranges.items()], "key string, starts array<long>, places array<int>")
        self.tables.replace(RANGES, store_once(told, RANGES))

    def search(self, key: str, value: int) -> DataFrame:
        """All sales with this value of ``key``."""
        found = self.tables.read(RANGES).where(F.col("key") == key).first()
        ranges = KeyRanges(found.starts, found.places)
        wanted = F.col(CELL).bitwiseAND(F.lit(ranges.mask)) == ranges.bits(F.lit(value))
        return self.sales().where(wanted & (F.col(key) == value))

    def sales(self) -> DataFrame:
        return self.tables.read(TABLE)


def search_costs(index: IndexedFact) -> DataFrame:
    """What a search for the greatest value of each key finds, and how many of the stored files it opens."""
    sales = index.sales()
    greatest = sales.agg(*(F.max(key).cast("long").alias(key) for key in KEYS)).first()
    files = len(sales.inputFiles())
    searches = []
    for key in KEYS:
        found = index.search(key, greatest[key])
        counted = found.agg(F.count("*").alias("sale_count"), F.sum("gross_amount").cast("decimal(22,2)").alias("gross_revenue"))
        costs = (F.lit(n).cast("long") for n in (files, len(found.inputFiles())))
        told = counted.select(F.lit(key).alias("key_column"), F.lit(greatest[key]).cast("long").alias("key_value"), "*", *(c.alias(n) for c, n in zip(costs, ("file_count", "files_read"), strict=True)))
        searches.append(told.where("sale_count > 0"))
    return searches[0].unionByName(searches[1]).unionByName(searches[2]).unionByName(searches[3])
