"""Catalog tables of which a change replaces only the partitions it touches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store_once
from .store import ddl_columns


class PartitionedTables:
    """The tables of one database of the catalog, each partitioned by one column.

    A new database keeps its files below ``location``; later sessions find the tables
    by name, if their catalog is one that lasts.  A change is not atomic: after a stop
    some partitions may be new and others old, so callers make changes that can be
    applied again.  One writer at a time may change a table.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, table: str) -> DataFrame | None:
        """The rows of a table, None if it was never written."""
        return self.spark.table(self.name(table)) if self.spark.catalog.tableExists(self.name(table)) else None

    def replace(self, table: str, rows: DataFrame, part: str | None = None, values: Iterable = ()) -> None:
        """Let ``rows`` be all rows of the partitions in ``values``, or of the whole table without ``part``.

        A partition without rows is dropped.  The rows must not be read from the table
        itself while it is written: store them first, see ``stored_by``.
        """
        name = self.name(table)
        if not self.spark.catalog.tableExists(name):
            # The table itself says that an overwrite keeps partitions without new rows.
            writer = rows.write.option("partitionOverwriteMode", "dynamic")
            (writer.partitionBy(part) if part else writer).saveAsTable(name)
            return
        rows.select(self.spark.table(name).columns).write.insertInto(name, overwrite=True)
        written = {r[0] for r in rows.select(part).distinct().collect()} if part else set()
        for value in set(values) - written:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{part}` = {value!r})")
        self.spark.catalog.refreshTable(name)

    def rewrite(self, table: str, rows: DataFrame, part: str, values: Iterable[int]) -> None:
        """``replace`` for a table partitioned by numbers, whose ``rows`` may be read from the table itself.

        They are written once, those of a partition together, and the partitions then
        move to the new files.  The old files stay for readers that began before.
        """
        name, folder = self.name(table), f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
        placed = rows.hint("rebalance", F.col(part))
        placed.write.option("compression", "zstd").partitionBy(part).parquet(f"{folder}/rows")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(rows.drop(part).schema, {})}, `{part}` int) "
            f"USING parquet PARTITIONED BY (`{part}`) LOCATION '{folder}/table'"
        )
        written = self.spark.read.schema(rows.schema).parquet(f"{folder}/rows").select(part).distinct()
        new, known = {r[0] for r in written.collect()}, set(self.parts(table))
        for value in new & known:
            self.spark.sql(f"ALTER TABLE {name} PARTITION (`{part}` = {value}) SET LOCATION '{folder}/rows/{part}={value}'")
        if new - known:
            added = " ".join(f"PARTITION (`{part}` = {value}) LOCATION '{folder}/rows/{part}={value}'" for value in new - known)
            self.spark.sql(f"ALTER TABLE {name} ADD {added}")
        self.drop_parts(table, part, set(values) & known - new)

    def parts(self, table: str) -> list[int]:
        """The numbers of a table's parts, see ``add_part``."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return []
        return sorted(int(r[0].partition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect())

    def stage(self, table: str, rows: DataFrame) -> tuple[DataFrame, str]:
        """``rows`` stored in a new folder, and this folder, which ``add_part`` can make part of the table."""
        folder = f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", "zstd").parquet(f"{folder}/rows")
        return self.spark.read.schema(rows.schema).parquet(f"{folder}/rows"), folder

    def add_part(self, table: str, rows: DataFrame, part: str, folder: str | None = None) -> int:
        """Store ``rows`` as the next numbered partition of a table and return its number.

        The rows may be read from the table itself.  They are written once, and readers
        see all of them or, after a stop, none.  Rows that ``stage`` has stored in
        ``folder`` are not written again.
        """
        name, number = self.name(table), max(self.parts(table), default=0) + 1
        folder = folder or self.stage(table, rows)[1]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(rows.schema, {})}, `{part}` int) "
            f"USING parquet PARTITIONED BY (`{part}`) LOCATION '{folder}/table'"
        )
        self.spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{part}` = {number}) LOCATION '{folder}/rows'")
        self.spark.catalog.refreshTable(name)
        return number

    def drop_parts(self, table: str, part: str, numbers: Iterable[int]) -> None:
        """Take partitions made by ``add_part`` out of their table; their files stay for readers that began before."""
        for number in numbers:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`{part}` = {number})")
        self.spark.catalog.refreshTable(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to an unpartitioned table; they must not be read from the table itself."""
        name = self.name(table)
        if self.spark.catalog.tableExists(name):
            rows.select(self.spark.table(name).columns).write.insertInto(name)
        else:
            rows.write.saveAsTable(name)


def stored_by(rows: DataFrame, part: str, label: str) -> DataFrame:
    """``rows`` stored once, those of a partition together.

    ``part`` names a column with few distinct values; rebalancing splits a partition
    that is too large for one task.
    """
    return store_once(rows.hint("rebalance", F.col(part)), label)
