"""The sales fact: cleaned orders resolved to the six dimension keys.

All lookups run on one annotated frame.  Rows outside the calendar or with
an unknown product are flagged rather than removed first, so the audit
counts and the fact share one plan; Catalyst turns the final filter on the
flags back into a semi join and an inner join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clamped_delay, date_key, lit_dec, recode
from ..operators.keys import stored_position_keys
from ..operators.lookup import stored_lookup
from ..settings import UNKNOWN_CITY, WarehouseParams
from .dimensions import STATUS_KEYS, UNKNOWN_STATUS_KEY
from .orders import unpivot_counts

FACT_COLUMNS = [
    "sale_id", "date_key", "product_key", "customer_key", "region_key", "courier_key",
    "quantity", "net_amount", "gross_amount", "shipping_cost", "delay_days", "discount_pct",
    "loaded_at", "status_key",
]


def region_fallback_key(dim_region: DataFrame):
    """Key of the region named ``Non renseignée`` if present, else 1 (a scalar subquery)."""
    return dim_region.select(
        F.coalesce(F.max(F.when(F.col("city") == UNKNOWN_CITY, F.col("region_key"))), F.lit(1)).cast("long")
    ).scalar()


def status_key(status):
    return F.coalesce(
        recode(status, {k: str(v) for k, v in STATUS_KEYS.items()}, None).cast("int"),
        F.lit(UNKNOWN_STATUS_KEY),
    )


def annotated_sales(
    clean_orders: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    dim_courier: DataFrame,
    params: WarehouseParams,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Every cleaned order with its keys, measures and the flags that decide the fact.

    Columns of ``clean_orders`` named in ``extra`` are kept as they are.
    """
    o = clean_orders.withColumn("date_key", date_key("order_date"))
    # The calendar holds one row per day of a parameter range, so its size is bounded.
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("_cal_key")).distinct())
    o = o.join(cal, o["date_key"] == cal["_cal_key"], "left")
    reg = stored_lookup(dim_region, "city", "region_key").withColumnRenamed("city", "_rcity")
    o = o.join(reg, o["delivery_city"] == reg["_rcity"], "left")
    cour = stored_lookup(dim_courier, "courier_id", "courier_key").withColumnRenamed("courier_id", "_kid")
    o = o.join(cour, o["courier_id"] == cour["_kid"], "left")
    fallback = region_fallback_key(dim_region)
    # Products and customers may need a shuffle of all orders, so these carry short values by then.
    o = o.select(
        "order_id",
        "line_no",
        "date_key",
        "product_id",
        "customer_id",
        F.col("_cal_key").isNotNull().alias("in_calendar"),
        F.col("_rcity").isNotNull().alias("known_region"),
        F.coalesce(F.col("region_key"), fallback).alias("region_key"),
        "courier_key",
        F.col("quantity").cast("int").alias("quantity"),
        "net_amount",
        "gross_amount",
        clamped_delay("order_date", "delivery_date").alias("delay_days"),
        status_key(F.col("status")).alias("status_key"),
        *extra,
    )
    prod = stored_lookup(dim_product, "product_id", "product_key").withColumnRenamed("product_id", "_pid")
    o = o.join(prod, o["product_id"] == prod["_pid"], "left")
    o = o.withColumn("known_product", F.col("_pid").isNotNull()).drop("product_id", "_pid")
    cust = stored_lookup(dim_customer, "customer_id", "customer_key").withColumnRenamed("customer_id", "_cid")
    o = o.join(cust, o["customer_id"] == cust["_cid"], "left")
    return o.select(
        "order_id",
        "line_no",
        "date_key",
        "in_calendar",
        "known_product",
        F.col("_cid").isNotNull().alias("known_customer"),
        "known_region",
        "product_key",
        F.coalesce(F.col("customer_key"), F.lit(0).cast("long")).alias("customer_key"),
        "region_key",
        "courier_key",
        "quantity",
        "net_amount",
        "gross_amount",
        lit_dec("0", 8, 2).alias("shipping_cost"),
        "delay_days",
        lit_dec("0", 5, 2).alias("discount_pct"),
        F.lit(params.run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at"),
        "status_key",
        *extra,
    )


def fact_rows(annotated: DataFrame) -> DataFrame:
    """Orders inside the calendar with a known product, not yet numbered."""
    return annotated.where(F.col("in_calendar") & F.col("known_product"))


def unnumbered_sales(annotated: DataFrame) -> DataFrame:
    """The rows of the fact with their source line_no in place of a sale_id, and nothing else."""
    return fact_rows(annotated).select(*[c for c in FACT_COLUMNS if c != "sale_id"], "line_no")


def numbered_sales(sales: DataFrame) -> DataFrame:
    """The fact, with sale_id 1..n by ascending source line_no; ``sales`` are read repeatedly, so store them first."""
    return stored_position_keys(sales, "sale_id", "line_no").select(*FACT_COLUMNS)


def build_fact_sales(annotated: DataFrame) -> DataFrame:
    """The fact of stored, annotated orders."""
    return numbered_sales(unnumbered_sales(annotated))


def fact_rule_counts() -> list[Column]:
    """Rows outside the calendar, unknown products, customers and regions, and rows out, over :func:`annotated_sales`."""
    in_cal = F.col("in_calendar")
    kept = in_cal & F.col("known_product")
    return [
        F.count_if(~in_cal).alias("outside_calendar"),
        F.count_if(in_cal & ~F.col("known_product")).alias("unknown_products"),
        F.count_if(kept & ~F.col("known_customer")).alias("unknown_customers"),
        F.count_if(kept & ~F.col("known_region")).alias("unknown_regions"),
        F.count_if(kept).alias("rows_out"),
    ]


def fact_audit_counts(counted: DataFrame) -> DataFrame:
    """The one row of :func:`fact_rule_counts` as (dataset, rule, row_count)."""
    rules = [(n, F.col(n)) for n in ("outside_calendar", "unknown_products", "unknown_customers", "unknown_regions", "rows_out")]
    return unpivot_counts(counted, "fact", rules)
