"""Stored warehouse: catalog namespaces, typed tables, loads and report refresh.

Tables are external Parquet tables in Spark's catalog whose files live under
one location.  Loads keep the declared definition and replace rows as a
whole; reports, audits and single built tables are written to a fresh folder
before their name moves there.  A published run becomes current for all its
tables at once, by one row appended to a small log, so a reader never sees a
half-written warehouse.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..settings import DEFAULT_PARAMS, WarehouseParams

STAGING = "staging"
WAREHOUSE = "warehouse"
REPORTING = "reporting"
AUDIT = "audit"
# Tables as the job that builds one of them last left them.
BUILT = "built"
RUN_SCHEMA = "run long, paths map<string, string>"
NAMESPACES = (STAGING, WAREHOUSE, REPORTING)

DIMENSIONS = ("dim_date", "dim_product", "dim_customer", "dim_region", "dim_courier", "dim_status")
FACT = "fact_sales"
REPORTS = ("monthly_revenue", "top_products", "courier_performance")

TABLE_COMMENTS = {FACT: "One row per cleaned order line inside the calendar with a known product"}


def column_defaults(params: WarehouseParams) -> dict[str, str]:
    """SQL of the value that a row stored without the column gets."""
    return {
        "is_weekend": "false",
        "is_holiday": "false",
        "in_season": "false",
        "is_active": "true",
        "valid_from": f"DATE'{params.run_date}'",
        "valid_to": f"DATE'{params.open_end}'",
        "country": f"'{params.country}'",
        "discount_pct": "0",
        "loaded_at": f"TIMESTAMP_NTZ'{params.run_ts}'",
    }


def ddl_columns(schema: T.StructType, defaults: dict[str, str]) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        for f in schema.fields
    )


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in definition order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _column_types(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields]


@dataclass
class WarehouseStore:
    """The warehouse tables of one location, registered in the session catalog."""

    spark: SparkSession
    location: str
    params: WarehouseParams = DEFAULT_PARAMS

    def path(self, namespace: str, name: str) -> str:
        return f"{self.location.rstrip('/')}/{namespace}/{name}"

    @staticmethod
    def qualified(namespace: str, name: str) -> str:
        return f"{namespace}.{name}"

    def _current_location(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
        return rows[0].data_type if rows else None

    def _point(self, table: str, path: str, columns_ddl: str | None, comment: str | None = None) -> None:
        """Register ``table`` at ``path``.  An existing table moves there and never disappears, unless its columns differ."""
        current = self._current_location(table)
        if current is not None and current.rstrip("/").removeprefix("file:") == path.rstrip("/").removeprefix("file:"):
            return
        if current is not None and _column_types(self.spark.table(table)) == _column_types(self.spark.read.parquet(path)):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
            return
        if current is not None:
            self.spark.sql(f"DROP TABLE {table}")
        cols = f"({columns_ddl}) " if columns_ddl else ""
        note = f" COMMENT '{comment}'" if comment else ""
        self.spark.sql(f"CREATE TABLE {table} {cols}USING parquet LOCATION '{path}'{note}")

    def declare(self) -> None:
        """Create the namespaces, and those of the seven typed warehouse tables that do not exist yet.

        A table that exists stays where it is, with its rows: only a load replaces them.
        """
        for ns in (*NAMESPACES, AUDIT, BUILT):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
            if not self.spark.catalog.tableExists(self.qualified(WAREHOUSE, name)):
                self._point(self.qualified(WAREHOUSE, name), self.path(WAREHOUSE, name), ddl_columns(schema, column_defaults(self.params)), TABLE_COMMENTS.get(name))

    def table(self, name: str) -> DataFrame:
        ns = WAREHOUSE if name in schemas.WAREHOUSE_SCHEMAS else REPORTING
        return self.spark.table(self.qualified(ns, name))

    def load_table(self, name: str, df: DataFrame) -> bool:
        """Replace a warehouse table's rows, keeping its definition; empty input is skipped."""
        schema = schemas.WAREHOUSE_SCHEMAS[name]
        rows = conform_to(df, schema)
        if rows.isEmpty():
            return False
        rows.write.insertInto(self.qualified(WAREHOUSE, name), overwrite=True)
        return True

    def save(self, namespace: str, name: str, df: DataFrame) -> DataFrame:
        """Store a table in a fresh folder, let its name move there, and return the stored rows."""
        path = f"{self.path(namespace, name)}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        self._point(self.qualified(namespace, name), path, None)
        return self.spark.read.schema(df.schema).parquet(path)

    def repoint(self, paths: dict[str, str]) -> None:
        """Make the tables at ``paths`` (name -> folder) the current warehouse and reports."""
        for ns in (*NAMESPACES, AUDIT, BUILT):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        for name, path in paths.items():
            if name in schemas.WAREHOUSE_SCHEMAS:
                schema = schemas.WAREHOUSE_SCHEMAS[name]
                self._point(self.qualified(WAREHOUSE, name), path, ddl_columns(schema, column_defaults(self.params)), TABLE_COMMENTS.get(name))
            else:
                self._point(self.qualified(REPORTING, name), path, None)

    @property
    def _runs(self) -> str:
        return f"{self.location.rstrip('/')}/published_runs"

    def _latest_run(self) -> Row | None:
        try:
            runs = self.spark.read.schema(RUN_SCHEMA).parquet(self._runs)
        except AnalysisException as failure:
            if failure.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return runs.orderBy(F.col("run").desc()).first()

    def make_current(self, paths: dict[str, str]) -> None:
        """Publish the tables at ``paths`` (name -> folder) together, by one new row of the log of runs."""
        latest = self._latest_run()
        row = self.spark.createDataFrame([(latest.run + 1 if latest else 0, paths)], RUN_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._runs)

    def published_tables(self) -> dict[str, DataFrame]:
        """All tables of the latest published run, none before the first.

        They belong together, whatever is published while they are read.
        """
        latest = self._latest_run()
        return {name: self.spark.read.parquet(path) for name, path in latest.paths.items()} if latest else {}

    def open_published(self) -> list[str]:
        """Let this session read the latest published run by the names of its tables; returns these."""
        tables = self.published_tables()
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return sorted(tables)

    def list_objects(self) -> DataFrame:
        """(namespace, object_name, kind) for every table in the warehouse namespaces."""
        rows = []
        for ns in NAMESPACES:
            if not self.spark.catalog.databaseExists(ns):
                continue
            for t in self.spark.catalog.listTables(ns):
                if t.isTemporary:
                    continue
                rows.append((ns, t.name, "report" if ns == REPORTING else "table"))
        schema = "namespace string, object_name string, kind string"
        return self.spark.createDataFrame(rows, schema)


def export_tables_jdbc(tables: dict[str, DataFrame], url: str, properties: dict, batch_size: int = 5000) -> None:
    """Copy tables into a relational database: truncate each target, insert in batches.

    ``truncate`` keeps the target's definition (indexes, grants) instead of
    dropping it; each task inserts its partition in batches of ``batch_size``.
    """
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .jdbc(url, name, properties=properties)
        )
