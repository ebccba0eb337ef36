"""Readers for the raw warehouse inputs stored as Parquet tables.

Every reader declares its schema instead of inferring it and fails when the
input or one of the declared columns is missing, so a renamed export column
stops the build instead of silently turning into nulls.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import nullify_tokens


class MissingColumnError(ValueError):
    """Raised when a stored input lacks a declared column."""


def _check_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{where}: missing declared column(s) {missing}")
    for f in declared.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            got = have[f.name].dataType
            if not isinstance(got, T.ArrayType) or not isinstance(got.elementType, T.StructType):
                raise MissingColumnError(f"{where}: column {f.name} is not a list of records")
            _check_columns(got.elementType, f.dataType.elementType, f"{where}.{f.name}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet input with a declared schema.

    Only the file footers are consulted for the check; the scan itself uses
    the declared schema, so column pruning and filter pushdown still apply.
    """
    found = spark.read.parquet(path).schema  # raises when the path is missing
    _check_columns(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_order_rows(df: DataFrame) -> DataFrame:
    """Raw order lines: 14 columns, copies kept, file order in ``line_no``."""
    return df.select(*[f.name for f in schemas.ORDER_ROWS.fields])


def scan_shoppers(df: DataFrame) -> DataFrame:
    """Raw customer accounts: 11 text columns and their export position."""
    return df.select(*[f.name for f in schemas.SHOPPERS.fields])


def flatten_catalog_feeds(feeds: DataFrame, keep: tuple[str, ...] = ("feed_id", "received_at")) -> DataFrame:
    """One row per product record of each feed, in list order from 1, with the ``keep`` columns of the feed.

    A feed whose product list is null stops the read; an empty list gives no
    rows; repeated records give one row each.
    """
    guarded = feeds.select(
        *keep,
        F.when(
            F.col("products").isNull(),
            F.raise_error(F.concat(F.lit("catalog feed without products field: "), F.col(keep[0]).cast("string"))),
        )
        .otherwise(F.col("products"))
        .alias("products"),
    )
    exploded = guarded.select(*keep, F.posexplode("products").alias("pos", "p"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.product_id").alias("product_id"),
        F.col("p.name").alias("product_name"),
        F.col("p.category").alias("category"),
        F.col("p.subcategory").alias("subcategory"),
        F.col("p.brand").alias("brand"),
        F.col("p.supplier").alias("supplier"),
        F.col("p.list_price").alias("list_price"),
        F.col("p.origin_country").alias("origin_country"),
        F.col("p.created_date").alias("created_date"),
        F.col("p.active").alias("active"),
    )


def scan_cities(df: DataFrame) -> DataFrame:
    """City reference with blank, NA, N/A and null tokens turned into nulls."""
    return df.select(*[nullify_tokens(f.name).alias(f.name) for f in schemas.CITIES.fields])


@dataclass
class RawTables:
    """The six raw inputs of one warehouse build, read from a folder of Parquet tables."""

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return read_declared(self.spark, table_path(self.root, name), schemas.RAW_SCHEMAS[name])

    @cached_property
    def order_rows(self) -> DataFrame:
        return scan_order_rows(self._read("order_rows"))

    @cached_property
    def shoppers(self) -> DataFrame:
        return scan_shoppers(self._read("shoppers"))

    @cached_property
    def catalog_feeds(self) -> DataFrame:
        return self._read("catalog_feeds")

    @cached_property
    def product_records(self) -> DataFrame:
        return flatten_catalog_feeds(self.catalog_feeds)

    @cached_property
    def cities(self) -> DataFrame:
        return self._read("cities")

    @cached_property
    def city_aliases(self) -> DataFrame:
        return self._read("city_aliases")

    @cached_property
    def calendar_events(self) -> DataFrame:
        return self._read("calendar_events")
