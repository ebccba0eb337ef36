"""Cleaning rules for supplier catalog records and the ``clean_products`` plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import double_to_money, parse_iso_date, strip_ws, title_case
from ..operators.aggregates import exact_median
from ..operators.dedup import keep_greatest
from .orders import unpivot_counts


def normalize_label(c: Column | str) -> Column:
    """Category text trimmed and title-cased; accents are kept."""
    return title_case(strip_ws(c))


def parse_active_flag(c: Column | str) -> Column:
    """True only when the trimmed, lower-cased text is ``true``; null is false."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("true"), F.lit(False))


def current_records(records: DataFrame) -> DataFrame:
    """Each product's record from its latest feed (ties: greatest feed_id), last position."""
    return keep_greatest(
        records, ["product_id"], ["received_at", "feed_id", "position"]
    )


def first_appearance(records: DataFrame) -> DataFrame:
    """Per product: earliest feed listing it (received_at, feed_id) and its position there."""
    first = F.min(F.struct("received_at", "feed_id", "position"))
    return records.groupBy("product_id").agg(first.alias("_first")).select(
        "product_id",
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_first.feed_id").alias("first_feed_id"),
        F.col("_first.position").alias("first_position"),
    )


def labelled(current: DataFrame) -> DataFrame:
    """Current records with title-cased category and subcategory."""
    return current.withColumns(
        {"category": normalize_label("category"), "subcategory": normalize_label("subcategory")}
    )


def impute_group_median(products: DataFrame) -> DataFrame:
    """Fill a null list_price with the subcategory median, else the category median.

    Both medians use original prices only.  Prices are then rounded to cents
    half away from zero as ``decimal(10,2)``.  The group tables hold one row
    per subcategory or category and are joined back by key.
    """
    products = products.withColumn("_orig_null", F.col("list_price").isNull())
    priced = products.where(F.col("list_price").isNotNull())
    by_sub = priced.groupBy("subcategory").agg(exact_median("list_price").alias("_sub_median"))
    by_cat = priced.groupBy("category").agg(exact_median("list_price").alias("_cat_median"))
    filled = (
        products.join(by_sub, "subcategory", "left")
        .join(by_cat, "category", "left")
        .withColumn(
            "_filled",
            F.coalesce(F.col("list_price").cast("decimal(38,12)"), F.col("_sub_median"), F.col("_cat_median")),
        )
    )
    return filled.withColumn(
        "list_price", F.round(F.col("_filled"), 2).try_cast("decimal(10,2)")
    ).withColumn("price_filled", F.col("_filled").isNotNull() & F.col("_orig_null")).drop(
        "_sub_median", "_cat_median", "_filled", "_orig_null"
    )


def clean_products(records: DataFrame) -> DataFrame:
    """One current, cleaned record per product; inactive products stay."""
    cur = labelled(current_records(records))
    filled = impute_group_median(cur)
    return filled.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "supplier",
        "list_price",
        "origin_country",
        parse_iso_date("created_date").alias("created_date"),
        parse_active_flag("active").alias("is_active"),
        "price_filled",
    )


CLEAN_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "brand", "supplier",
    "list_price", "origin_country", "created_date", "is_active",
]


def product_rule_counts() -> list[Column]:
    """Current records, inactive products, filled prices and rows out, as aggregates over :func:`clean_products`."""
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("is_active")).alias("inactive"),
        F.count_if(F.col("price_filled")).alias("prices_filled"),
        F.count(F.lit(1)).alias("rows_out"),
    ]


def product_audit_counts(counted: DataFrame) -> DataFrame:
    """The one row of :func:`product_rule_counts` as (dataset, rule, row_count)."""
    rules = [(n, F.col(n)) for n in ("rows_in", "inactive", "prices_filled", "rows_out")]
    return unpivot_counts(counted, "products", rules)


def versioned_records(records: DataFrame) -> DataFrame:
    """Per feed and product, the record that counts (last position), cleaned without imputation."""
    per_feed = keep_greatest(
        records, ["feed_id", "product_id"], ["position"]
    )
    return per_feed.select(
        "product_id",
        "feed_id",
        "received_at",
        "product_name",
        normalize_label("category").alias("category"),
        normalize_label("subcategory").alias("subcategory"),
        "brand",
        "supplier",
        double_to_money("list_price").alias("list_price"),
        "origin_country",
        parse_active_flag("active").alias("is_active"),
    )
