"""Customer revenue tiers over a trailing window of delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lit_dec
from ..settings import STATUS_DELIVERED, WarehouseParams

GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"


def trailing_revenue(clean_orders: DataFrame, params: WarehouseParams) -> DataFrame:
    """Delivered gross revenue per customer id since (latest order date - 12 months).

    The anchor is the latest order date of any status, computed once as a
    scalar subquery.  Customer ids are kept as stored.
    """
    anchor = clean_orders.select(F.max("order_date")).scalar()
    start = F.add_months(anchor, -params.trailing_months)
    recent = clean_orders.where(
        (F.col("status") == STATUS_DELIVERED) & (F.col("order_date") >= start)
    )
    return recent.groupBy("customer_id").agg(
        F.sum("gross_amount").cast("decimal(22,2)").alias("revenue")
    )


def tier(revenue, params: WarehouseParams):
    return (
        F.when(revenue >= lit_dec(params.gold_threshold, 22, 2), F.lit(GOLD))
        .when(revenue >= lit_dec(params.silver_threshold, 22, 2), F.lit(SILVER))
        .otherwise(F.lit(BRONZE))
    )


def segmented_customers(clean_customers: DataFrame, revenue: DataFrame, params: WarehouseParams) -> DataFrame:
    """Cleaned customers with their trailing revenue (0 without orders) and tier."""
    joined = clean_customers.join(revenue, "customer_id", "left")
    rev = F.coalesce(F.col("revenue"), lit_dec("0", 22, 2))
    return joined.withColumn("revenue", rev).withColumn("segment", tier(F.col("revenue"), params))


def segment_customers(clean_customers: DataFrame, revenue: DataFrame, params: WarehouseParams) -> DataFrame:
    return segmented_customers(clean_customers, revenue, params).select("customer_id", "revenue", "segment")


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Cleaned customers per tier."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
