"""Slowly changing product dimension (type 2) over the catalog feed history.

Feeds are applied in (received_at, feed_id) order.  A product's record opens
a new version when any tracked attribute differs, null-safely, from the
product's current version.  Because an unchanged record leaves the current
version as it is, the current version always equals the product's previous
record, so each record is compared to its predecessor with ``lag`` over a
window partitioned by product: each partition holds one product's history
(at most one row per feed), never a large share of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_from_key, lit_date
from ..operators.lookup import broadcast_if_bounded
from ..session import store_once
from ..settings import WarehouseParams
from .products import versioned_records

TRACKED = (
    "product_name", "category", "subcategory", "brand", "supplier",
    "list_price", "origin_country", "is_active",
)

VERSION_COLUMNS = [
    "product_id", "version", *TRACKED, "valid_from", "valid_to", "is_current",
]


def feed_records(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """The record that counts of every product in every feed, with the feed's date."""
    return versioned_records(records).join(feeds.select("feed_id", "feed_date"), "feed_id", "left")


def product_versions(records: DataFrame, feeds: DataFrame, params: WarehouseParams) -> DataFrame:
    """One row per product version with validity dates and a current flag."""
    return open_versions(feed_records(records, feeds), params)


def open_versions(per_feed: DataFrame, params: WarehouseParams) -> DataFrame:
    """The versions that ``feed_records`` of whole products open, one after another."""
    history = Window.partitionBy("product_id").orderBy("received_at", "feed_id")
    changed = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.lag(c).over(history)) for c in TRACKED],
    )
    first = F.lag("feed_id").over(history).isNull()
    opens = per_feed.withColumn("_opens", first | changed).where(F.col("_opens"))
    versions = Window.partitionBy("product_id").orderBy("received_at", "feed_id")
    numbered = opens.withColumn("version", F.row_number().over(versions))
    starts = numbered.withColumn(
        "valid_from",
        F.when(F.col("version") == 1, lit_date(params.unknown_member_valid_from)).otherwise(F.col("feed_date")),
    )
    nxt = F.lead("valid_from").over(versions)
    return starts.withColumns(
        {
            "valid_to": F.coalesce(nxt, lit_date(params.open_end)),
            "is_current": nxt.isNull(),
        }
    ).select(*VERSION_COLUMNS)


def price_history(versions: DataFrame, params: WarehouseParams) -> DataFrame:
    """Each product's list price month by month, as valid on the month's last day.

    Months run from the start of first versions to the month of the run.  A
    version is spread over the months whose last day it covers, so no product is
    joined with all months.
    """
    first, last = F.trunc(lit_date(params.unknown_member_valid_from), "month"), F.trunc(lit_date(params.run_ts.date()), "month")
    # The first month that ends on or after valid_from, and the last that ends before valid_to.
    begins = F.greatest(first, F.trunc("valid_from", "month"))
    ends = F.least(last, F.add_months(F.trunc("valid_to", "month"), -1))
    spread = versions.where(begins <= ends).select("product_id", "version", "list_price", F.explode(F.sequence(begins, ends, F.expr("interval 1 month"))).alias("month"))
    latest = spread.groupBy("product_id", "month").agg(F.max(F.struct("version", "list_price")).alias("v"))
    return latest.select("product_id", "month", F.col("v.version").cast("int").alias("version"), F.col("v.list_price").cast("decimal(10,2)").alias("list_price"))


def sold_versions(fact: DataFrame, dim_product: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with all columns of its product's version valid on the order date.

    Versions get their product key and are stored first.  The sales are then
    joined once, straight from their shuffle, so that adaptive execution can split
    the sales of a best-selling product; the date range keeps one version a sale.
    """
    keyed = versions.join(dim_product.select("product_id", F.col("product_key").alias("_key")), "product_id")
    keyed = broadcast_if_bounded(store_once(keyed, "versions"))
    day = date_from_key("date_key")
    return fact.join(
        keyed, (F.col("product_key") == F.col("_key")) & (F.col("valid_from") <= day) & (day < F.col("valid_to"))
    ).drop("_key")


def version_lookup(fact: DataFrame, dim_product: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with the version and list price of its product on the order date."""
    return sold_versions(fact, dim_product, versions).select("sale_id", "product_id", "version", "list_price")
