"""Sales sliced by attributes of the dimensions: subtotals, returns and customer cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_from_key
from ..settings import STATUS_CANCELLED, STATUS_DELIVERED, STATUS_IN_PROGRESS, STATUS_RETURNED, STATUS_UNKNOWN
from .dimensions import STATUS_KEYS

# The key by which a sale finds its row of each dimension, in the order in which attributes are looked up.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_region": "region_key",
    "dim_customer": "customer_key",
    "dim_courier": "courier_key",
    "dim_status": "status_key",
}


class UnknownAttribute(ValueError):
    """Raised for an attribute that no dimension has."""


def with_attributes(fact: DataFrame, dimensions: dict[str, DataFrame], attributes: Sequence[str]) -> DataFrame:
    """Each sale with the named attributes; only dimensions that provide one are joined.

    A name that several dimensions have means the first of them in ``DIMENSION_KEYS``,
    so a region is the delivery region; ``dim_customer.city`` names another one, and its
    column is called ``dim_customer_city``.
    """
    wanted: dict[str, list] = {}
    for attribute in attributes:
        table, _, name = attribute.rpartition(".")
        found = [d for d in DIMENSION_KEYS if d in dimensions and table in ("", d) and name in dimensions[d].columns]
        if not found:
            raise UnknownAttribute(f"no dimension has an attribute {attribute!r}")
        wanted.setdefault(found[0], []).append(F.col(name).alias(column_name(attribute)))
    measures = fact.select("quantity", "net_amount", "gross_amount", "shipping_cost", "delay_days", "discount_pct", *(F.col(DIMENSION_KEYS[d]).alias(f"_{d}") for d in wanted))
    for d, columns in wanted.items():
        measures = measures.join(dimensions[d].select(F.col(DIMENSION_KEYS[d]).alias(f"_{d}"), *columns), f"_{d}")
    return measures


def column_name(attribute: str) -> str:
    return attribute.replace(".", "_")


def sales_subtotals(fact: DataFrame, dimensions: dict[str, DataFrame], attributes: Sequence[str]) -> DataFrame:
    """Every measure by every subset of ``attributes``, the empty one included.

    ``attributes`` of a row names its subset.  The sales are grouped once, by all
    attributes; subtotals add up those few groups, with sums and counts instead of means.
    """
    names = [column_name(a) for a in attributes]
    sums = {"units": "quantity", "net_revenue": "net_amount", "gross_revenue": "gross_amount", "shipping_cost": "shipping_cost", "_delay": "delay_days", "_discount": "discount_pct"}
    counts = {"sale_count": F.lit(1), "_delays": F.col("delay_days"), "_discounts": F.col("discount_pct")}
    finest = with_attributes(fact, dimensions, attributes).groupBy(*names).agg(
        *(F.sum(c).alias(n) for n, c in sums.items()), *(F.count(c).alias(n) for n, c in counts.items())
    )
    grouping = F.concat_ws(",", *(F.when(F.grouping(n) == 0, F.lit(n)) for n in names)).alias("attributes") if names else F.lit("").alias("attributes")
    cube = finest.cube(*names) if names else finest.groupBy()
    totals = cube.agg(grouping, *(F.sum(n).alias(n) for n in (*sums, *counts))).where("sale_count > 0")
    return totals.select(
        "attributes", *names, "sale_count",
        F.col("units").cast("long").alias("units"),
        *(F.col(n).cast("decimal(22,2)").alias(n) for n in ("net_revenue", "gross_revenue")),
        F.col("shipping_cost").cast("decimal(18,2)").alias("shipping_cost"),
        F.try_divide(F.col("_delay").cast("double"), F.col("_delays")).alias("avg_delay_days"),
        F.try_divide(F.col("_discount").cast("double"), F.col("_discounts")).alias("avg_discount_pct"),
    )


def return_rates(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Sales by status, with the shares returned and cancelled, by quarter, category and delivery region.

    A returned order was delivered first, so returns are measured against both;
    cancellations against all finished orders.
    """
    def having(status: str):
        return F.col("status_key") == STATUS_KEYS[status]

    def percent(part, *whole):
        total = sum((F.col(c) for c in whole), F.lit(0)).cast("decimal(20,0)")
        return F.round(F.try_divide(F.col(part).cast("decimal(20,0)") * 100, total), 2).cast("decimal(5,2)")

    statuses = {"delivered": STATUS_DELIVERED, "returned": STATUS_RETURNED, "cancelled": STATUS_CANCELLED, "in_progress": STATUS_IN_PROGRESS, "unknown": STATUS_UNKNOWN}
    sales = (
        fact.join(F.broadcast(dim_date.select("date_key", "year", "quarter")), "date_key")
        .join(dim_product.select("product_key", "category"), "product_key")
        .join(dim_region.select("region_key", "admin_region"), "region_key")
    )
    revenue = F.sum(F.when(having(STATUS_RETURNED), F.col("gross_amount")).otherwise(0)).cast("decimal(22,2)")
    counted = sales.groupBy("year", "quarter", "category", "admin_region").agg(
        *(F.count_if(having(s)).alias(n) for n, s in statuses.items()), revenue.alias("returned_revenue")
    )
    return counted.select(
        "*",
        percent("returned", "delivered", "returned").alias("return_pct"),
        percent("cancelled", "delivered", "returned", "cancelled").alias("cancel_pct"),
    )


def cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers of each acquisition channel and first month who buy again in later months.

    Sales are first summed per customer and month, which bounds what any later step
    has to move; the unknown member is no single person and is left out.
    """
    month = F.trunc(date_from_key("date_key"), "month").alias("month")
    delivered = fact.where((F.col("status_key") == STATUS_KEYS[STATUS_DELIVERED]) & (F.col("customer_key") != 0))
    monthly = delivered.groupBy("customer_key", month).agg(F.sum("gross_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    known = monthly.withColumn("cohort_month", first).join(dim_customer.select("customer_key", "acquisition_channel"), "customer_key")
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    cells = known.groupBy("acquisition_channel", "cohort_month", after)
    cells = cells.agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("gross_revenue"))
    # Everyone in a cohort buys in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("acquisition_channel", "cohort_month"))
    cells = cells.withColumn("cohort_size", size)
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return cells.select("acquisition_channel", "cohort_month", "months_after", "cohort_size", "active_customers", "gross_revenue", retention)
