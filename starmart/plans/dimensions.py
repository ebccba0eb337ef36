"""Builders of the six warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import date_key, lit_date
from ..operators.aggregates import modal_value
from ..operators.keys import dense_keys, position_bucket
from ..operators.ranges import in_any_range
from ..settings import (
    STATUS_CANCELLED,
    STATUS_DELIVERED,
    STATUS_IN_PROGRESS,
    STATUS_RETURNED,
    STATUS_UNKNOWN,
    UNKNOWN_CITY,
    UNKNOWN_LABEL,
    WarehouseParams,
)
from .conform import enrich_region, harmonize_city
from .customers import full_name
from .orders import UNKNOWN_COURIER

# Fixed order statuses: key, code, label, group, terminal, positive.
STATUS_ROWS = [
    (1, STATUS_DELIVERED, "Delivered", "completed", True, True),
    (2, STATUS_CANCELLED, "Cancelled", "cancellation", True, False),
    (3, STATUS_RETURNED, "Returned", "return", True, False),
    (4, STATUS_IN_PROGRESS, "In progress", "active", False, True),
    (5, STATUS_UNKNOWN, "Unknown", "unknown", False, False),
]

STATUS_KEYS = {code: key for key, code, *_ in STATUS_ROWS}
UNKNOWN_STATUS_KEY = STATUS_KEYS[STATUS_UNKNOWN]

UNKNOWN_CUSTOMER_ID = "UNKNOWN"
UNKNOWN_CUSTOMER_NAME = "Client Inconnu"
UNKNOWN_COURIER_NAME = "Livreur Inconnu"
UNKNOWN_COURIER_ZONE = "Inconnue"
UNKNOWN_TRANSPORT = "Inconnu"
COURIER_NAME_PREFIX = "Livreur "
LOWEST_SEGMENT = "Bronze"


def calendar_size(params: WarehouseParams) -> int:
    return (params.calendar_end - params.calendar_start).days + 1


def calendar_dates(spark: SparkSession, params: WarehouseParams) -> DataFrame:
    """One row per calendar day (column ``d``), generated in parallel from a range."""
    return spark.range(calendar_size(params)).select(
        F.date_add(lit_date(params.calendar_start), F.col("id").cast("int")).alias("d")
    )


def dim_date(spark: SparkSession, events: DataFrame, params: WarehouseParams) -> DataFrame:
    """Daily calendar with ISO week, English names, weekend, holiday and season flags."""
    days = calendar_dates(spark, params)
    holidays = events.where(F.col("kind") == "holiday")
    seasons = events.where(F.col("kind") == "season")
    days = in_any_range(days, "d", holidays, "is_holiday")
    days = in_any_range(days, "d", seasons, "in_season")
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("iso_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        "is_holiday",
        "in_season",
    )


def dim_status(spark: SparkSession) -> DataFrame:
    """The five fixed order statuses."""
    return spark.createDataFrame(STATUS_ROWS, schemas.DIM_STATUS)


def stamp_validity(df: DataFrame, params: WarehouseParams) -> DataFrame:
    """Valid from the run date to the open end, current."""
    return df.withColumns(
        {"valid_from": lit_date(params.run_date), "valid_to": lit_date(params.open_end)}
    )


def dim_product(cleaned: DataFrame, first_seen: DataFrame, params: WarehouseParams) -> DataFrame:
    """Cleaned products keyed 1..n in order of first appearance in the feeds."""
    keyed = dense_keys(
        cleaned.join(first_seen, "product_id", "left"),
        "product_key",
        order=["first_received_at", "first_feed_id", "first_position"],
        bucket=["first_received_at", "first_feed_id", position_bucket("first_position")],
    )
    return stamp_validity(keyed, params).select(
        "product_key", "product_id", "product_name", "category", "subcategory", "brand",
        "supplier", "list_price", "origin_country", "valid_from", "valid_to", "is_active",
    )


def customer_keys(customers: DataFrame, start: int = 1) -> DataFrame:
    """Keys from ``start`` on by signup date (missing dates last), ties by line_no."""
    missing = F.col("signup_date").isNull()
    return dense_keys(
        customers,
        "customer_key",
        order=[missing, F.col("signup_date"), F.col("line_no")],
        bucket=[missing, F.col("signup_date"), position_bucket("line_no")],
        start=start,
    )


def unknown_customer(spark: SparkSession, params: WarehouseParams) -> DataFrame:
    """The placeholder customer that absorbs unmatched and merged-away ids."""
    row = [(
        0, UNKNOWN_CUSTOMER_ID, UNKNOWN_CUSTOMER_NAME, UNKNOWN_LABEL, None, UNKNOWN_CITY, UNKNOWN_CITY,
        LOWEST_SEGMENT, None, params.unknown_member_valid_from, params.open_end, True,
    )]
    return spark.createDataFrame(row, schemas.DIM_CUSTOMER)


def add_unknown_member(dim: DataFrame, params: WarehouseParams) -> DataFrame:
    return dim.unionByName(unknown_customer(dim.sparkSession, params))


def dim_customer_members(
    segmented: DataFrame, cities: DataFrame, customer_lookup: DataFrame, params: WarehouseParams
) -> DataFrame:
    """Real customers of the dimension, without the placeholder row."""
    df = harmonize_city(segmented, "city", customer_lookup, out="_std_city")
    df = enrich_region(df, "_std_city", cities, out="_admin_region")
    df = customer_keys(df)
    df = stamp_validity(df, params).withColumn("is_active", F.lit(True))
    return df.select(
        "customer_key", "customer_id", full_name().alias("full_name"), "age_band", "gender",
        F.col("_std_city").alias("city"), F.col("_admin_region").alias("admin_region"),
        "segment", "acquisition_channel", "valid_from", "valid_to", "is_active",
    )


def dim_customer(
    segmented: DataFrame, cities: DataFrame, customer_lookup: DataFrame, params: WarehouseParams
) -> DataFrame:
    """Customer dimension with harmonised city, region, segment and the unknown member."""
    return add_unknown_member(dim_customer_members(segmented, cities, customer_lookup, params), params)


def dim_region(cities: DataFrame, params: WarehouseParams) -> DataFrame:
    """Geography keyed 1..n by city code, with a constant country."""
    keyed = dense_keys(cities, "region_key", order=["city_code"], bucket=["city_code"])
    return keyed.select(
        "region_key", "city", "province", "admin_region", "geo_zone",
        F.lit(params.country).alias("country"),
    )


def modal_city(clean_orders: DataFrame) -> DataFrame:
    """Most frequent delivery city of each known courier; ties to the smallest city."""
    known = clean_orders.where(F.col("courier_id") != UNKNOWN_COURIER)
    return modal_value(known, ["courier_id"], "delivery_city", "city")


def dim_courier(clean_orders: DataFrame) -> DataFrame:
    """Couriers found in cleaned orders, keyed by id, with their modal city as zone."""
    zones = modal_value(clean_orders, ["courier_id"], "delivery_city", "_zone")
    keyed = dense_keys(zones, "courier_key", order=["courier_id"], bucket=["courier_id"])
    unknown = F.col("courier_id") == UNKNOWN_COURIER
    return keyed.select(
        "courier_key",
        "courier_id",
        F.when(unknown, F.lit(UNKNOWN_COURIER_NAME))
        .otherwise(F.concat(F.lit(COURIER_NAME_PREFIX), F.col("courier_id")))
        .alias("courier_name"),
        F.lit(UNKNOWN_TRANSPORT).alias("transport_type"),
        F.when(unknown, F.lit(UNKNOWN_COURIER_ZONE)).otherwise(F.col("_zone")).alias("coverage_zone"),
    )
