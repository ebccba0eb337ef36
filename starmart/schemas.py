"""Declared schemas of the raw inputs and of the stored warehouse tables.

Raw business fields are text as typed; nothing is inferred.  The warehouse
schemas are the fixed definitions that loads must keep.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


ORDER_ROWS = T.StructType(
    _strings(
        "order_id", "customer_id", "product_id", "order_date", "quantity",
        "unit_price", "status", "delivery_city", "payment_mode", "courier_id",
        "delivery_date", "source_file",
    )
    + [T.StructField("line_no", L, True), T.StructField("received_at", T.TimestampNTZType(), True)]
)

SHOPPERS = T.StructType(
    _strings(
        "customer_id", "last_name", "first_name", "email", "birth_date", "gender",
        "city", "phone", "signup_date", "acquisition_channel",
    )
    + [T.StructField("line_no", L, True)]
)

PRODUCT_RECORD = T.StructType(
    _strings("product_id", "name", "category", "subcategory", "brand", "supplier")
    + [T.StructField("list_price", T.DoubleType(), True)]
    + _strings("origin_country", "created_date", "active")
)

CATALOG_FEEDS = T.StructType(
    [
        T.StructField("feed_id", L, True),
        T.StructField("feed_date", T.DateType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("source", S, True),
        T.StructField("products", T.ArrayType(PRODUCT_RECORD, True), True),
    ]
)

CITIES = T.StructType(
    _strings("city_code", "city", "province", "admin_region", "geo_zone", "population", "postal_code")
)

CITY_ALIASES = T.StructType(
    [T.StructField("entry_no", L, True)] + _strings("alias", "city")
)

CALENDAR_EVENTS = T.StructType(
    [
        T.StructField("event_id", L, True),
        T.StructField("event_name", S, True),
        T.StructField("kind", S, True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_rows": ORDER_ROWS,
    "shoppers": SHOPPERS,
    "catalog_feeds": CATALOG_FEEDS,
    "cities": CITIES,
    "city_aliases": CITY_ALIASES,
    "calendar_events": CALENDAR_EVENTS,
}


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


# Stored warehouse tables, columns in definition order.
DIM_DATE = T.StructType(
    [
        T.StructField("date_key", I, False),
        T.StructField("day", I, True),
        T.StructField("month", I, True),
        T.StructField("quarter", I, True),
        T.StructField("year", I, True),
        T.StructField("iso_week", I, True),
        T.StructField("day_name", S, True),
        T.StructField("month_name", S, True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("is_holiday", T.BooleanType(), True),
        T.StructField("in_season", T.BooleanType(), True),
    ]
)

DIM_PRODUCT = T.StructType(
    [T.StructField("product_key", L, False)]
    + _strings("product_id", "product_name", "category", "subcategory", "brand", "supplier")
    + [T.StructField("list_price", dec(10, 2), True)]
    + _strings("origin_country")
    + [
        T.StructField("valid_from", T.DateType(), True),
        T.StructField("valid_to", T.DateType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

DIM_CUSTOMER = T.StructType(
    [T.StructField("customer_key", L, False)]
    + _strings(
        "customer_id", "full_name", "age_band", "gender", "city", "admin_region",
        "segment", "acquisition_channel",
    )
    + [
        T.StructField("valid_from", T.DateType(), True),
        T.StructField("valid_to", T.DateType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

DIM_REGION = T.StructType(
    [T.StructField("region_key", L, False)]
    + _strings("city", "province", "admin_region", "geo_zone", "country")
)

DIM_COURIER = T.StructType(
    [T.StructField("courier_key", L, False)]
    + _strings("courier_id", "courier_name", "transport_type", "coverage_zone")
)

DIM_STATUS = T.StructType(
    [
        T.StructField("status_key", I, False),
        T.StructField("status_code", S, True),
        T.StructField("label", S, True),
        T.StructField("status_group", S, True),
        T.StructField("is_terminal", T.BooleanType(), True),
        T.StructField("is_positive", T.BooleanType(), True),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sale_id", L, False),
        T.StructField("date_key", I, True),
        T.StructField("product_key", L, True),
        T.StructField("customer_key", L, True),
        T.StructField("region_key", L, True),
        T.StructField("courier_key", L, True),
        T.StructField("quantity", I, True),
        T.StructField("net_amount", dec(12, 2), True),
        T.StructField("gross_amount", dec(12, 2), True),
        T.StructField("shipping_cost", dec(8, 2), True),
        T.StructField("delay_days", I, True),
        T.StructField("discount_pct", dec(5, 2), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("status_key", I, True),
    ]
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_region": DIM_REGION,
    "dim_courier": DIM_COURIER,
    "dim_status": DIM_STATUS,
    "fact_sales": FACT_SALES,
}

CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", S, True),
        T.StructField("line_no", L, True),
        T.StructField("customer_id", S, True),
        T.StructField("product_id", S, True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("delivery_date", T.DateType(), True),
        T.StructField("quantity", dec(18, 6), True),
        T.StructField("unit_price", dec(18, 6), True),
        T.StructField("status", S, True),
        T.StructField("delivery_city", S, True),
        T.StructField("payment_mode", S, True),
        T.StructField("courier_id", S, True),
        T.StructField("net_amount", dec(12, 2), True),
        T.StructField("gross_amount", dec(12, 2), True),
    ]
)
