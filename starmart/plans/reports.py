"""Reports over the star: revenue by month, product ranking, courier delays, roll-ups.

Each report is a star join followed by a grouped aggregate.  The calendar
and status dimensions are bounded (a parameter range and five rows) and are
broadcast; the other dimensions are left to adaptive execution, which
broadcasts them only when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_from_key
from ..operators.lookup import broadcast_if_bounded
from ..session import store_once
from ..settings import STATUS_DELIVERED, STATUS_RETURNED, WarehouseParams


def _sum_money(col: Column | str, type_name: str = "decimal(22,2)"):
    return F.sum(col).cast(type_name)


def _avg_double(col: str):
    """Mean of a decimal column divided exactly, then turned into a double."""
    return F.try_divide(F.sum(col), F.count(col).cast("decimal(20,0)")).cast("double")


def _status_filter(dim_status: DataFrame, *codes: str) -> DataFrame:
    return F.broadcast(dim_status.where(F.col("status_code").isin(*codes)).select("status_key", "status_code"))


def star_join(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    dim_status: DataFrame,
) -> DataFrame:
    """Each sale with its date, product, customer, region and status attributes (inner joins)."""
    segments = dim_customer.select("customer_key", "segment")
    return star_of_customers(fact.join(segments, "customer_key"), dim_date, dim_product, dim_region, dim_status)


def star_of_customers(
    sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_region: DataFrame, dim_status: DataFrame
) -> DataFrame:
    """The star join of ``sales`` that have their customer's segment already."""
    return (
        sales.select("sale_id", "date_key", "product_key", "region_key", "status_key", "segment", "gross_amount")
        .join(F.broadcast(dim_date.select("date_key", "year", "quarter", "month")), "date_key")
        .join(dim_product.select("product_key", "category", "brand"), "product_key")
        .join(dim_region.select("region_key", "admin_region", "geo_zone"), "region_key")
        .join(F.broadcast(dim_status.select("status_key", "status_code")), "status_key")
        .select(
            "sale_id", "year", "quarter", "month", "category", "brand", "segment",
            "admin_region", "geo_zone", "status_code", "gross_amount",
        )
    )


REVENUE_GROUP = ["year", "month", "month_name", "in_season", "admin_region", "geo_zone", "category"]
PRODUCT_GROUP = ["year", "quarter", "product_name", "category", "brand"]
COURIER_GROUP = ["courier_name", "coverage_zone", "year", "month"]


def revenue_sales(
    fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame, dim_status: DataFrame
) -> DataFrame:
    """The delivered sales of ``monthly_revenue`` with the columns that group them."""
    delivered = fact.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
    return (
        delivered.join(F.broadcast(dim_date.select("date_key", "year", "month", "month_name", "in_season")), "date_key")
        .join(dim_region.select("region_key", "admin_region", "geo_zone"), "region_key")
        .join(dim_product.select("product_key", "category"), "product_key")
    )


def revenue_totals(sales: DataFrame) -> DataFrame:
    """The totals of each group of ``sales``, which are read twice.

    Totals are summed before a shuffle, but a distinct count has to move each customer of
    a group: so groups get numbers first, and only these move with the customers.
    """
    totals = sales.groupBy(*REVENUE_GROUP).agg(
        _sum_money("gross_amount").alias("gross_revenue"),
        _sum_money("net_amount").alias("net_revenue"),
        F.sum("quantity").cast("long").alias("units"),
        _avg_double("gross_amount").alias("avg_basket"),
        F.count(F.lit(1)).alias("order_count"),
    )
    totals = store_once(totals.withColumn("_group", F.monotonically_increasing_id()), "revenue-groups")
    groups = broadcast_if_bounded(totals.select(F.struct(*REVENUE_GROUP).alias("_values"), "_group"))
    buyers = sales.join(groups, F.struct(*REVENUE_GROUP) == F.col("_values")).select("_group", "customer_key").distinct()
    counted = buyers.groupBy("_group").agg(F.count("customer_key").alias("active_customers"))
    return totals.join(counted, "_group").select(
        *REVENUE_GROUP, "gross_revenue", "net_revenue", "active_customers", "units", "avg_basket", "order_count"
    )


def monthly_revenue(
    fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame, dim_status: DataFrame
) -> DataFrame:
    """Delivered revenue, volume, customers and basket by month, season, region, zone and category."""
    return revenue_totals(revenue_sales(fact, dim_date, dim_region, dim_product, dim_status))


def product_sales(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_status: DataFrame) -> DataFrame:
    """The delivered sales of ``top_products`` with the columns that group them."""
    delivered = fact.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
    return delivered.join(F.broadcast(dim_date.select("date_key", "year", "quarter")), "date_key").join(
        dim_product.select("product_key", "product_name", "category", "brand"), "product_key"
    )


def product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*PRODUCT_GROUP).agg(
        F.sum("quantity").cast("long").alias("units"),
        _sum_money("gross_amount").alias("gross_revenue"),
    )


def ranked(totals: DataFrame) -> DataFrame:
    """Product totals with their rank by revenue within year, quarter and category."""
    w = Window.partitionBy("year", "quarter", "category").orderBy(F.col("gross_revenue").desc())
    return totals.withColumn("rank_in_category", F.rank().over(w).cast("int"))


def top_products(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Delivered units and revenue per product and quarter, ranked within year, quarter and category."""
    return ranked(product_totals(product_sales(fact, dim_date, dim_product, dim_status)))


def courier_sales(fact: DataFrame, dim_courier: DataFrame, dim_date: DataFrame, dim_status: DataFrame) -> DataFrame:
    """The delivered or returned sales of ``courier_performance`` with the columns that group them."""
    done = fact.where(F.col("delay_days").isNotNull()).join(
        _status_filter(dim_status, STATUS_DELIVERED, STATUS_RETURNED), "status_key"
    )
    return done.join(dim_courier.select("courier_key", "courier_name", "coverage_zone"), "courier_key").join(
        F.broadcast(dim_date.select("date_key", "year", "month")), "date_key"
    )


def courier_totals(sales: DataFrame, params: WarehouseParams) -> DataFrame:
    agg = sales.groupBy(*COURIER_GROUP).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(F.col("delay_days").cast("double")).alias("avg_delay_days"),
        F.count_if(F.col("delay_days") > params.late_after_days).alias("late_deliveries"),
    )
    pct = F.round(F.col("late_deliveries").cast("decimal(20,0)") * F.lit(100) / F.col("deliveries").cast("decimal(20,0)"), 2)
    return agg.withColumn("late_pct", pct.try_cast("decimal(5,2)"))


def courier_performance(
    fact: DataFrame, dim_courier: DataFrame, dim_date: DataFrame, dim_status: DataFrame, params: WarehouseParams
) -> DataFrame:
    """Deliveries, mean delay and late share per courier and month."""
    return courier_totals(courier_sales(fact, dim_courier, dim_date, dim_status), params)


def measure_rollup(
    fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Every fact measure by year, administrative region and customer segment, all statuses."""
    joined = (
        fact.join(F.broadcast(dim_date.select("date_key", "year")), "date_key")
        .join(dim_region.select("region_key", "admin_region"), "region_key")
        .join(dim_customer.select("customer_key", "segment"), "customer_key")
    )
    return joined.groupBy("year", "admin_region", "segment").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("quantity").cast("long").alias("units"),
        _sum_money("net_amount").alias("net_revenue"),
        _sum_money("gross_amount").alias("gross_revenue"),
        _sum_money("shipping_cost", "decimal(18,2)").alias("shipping_cost"),
        F.avg(F.col("delay_days").cast("double")).alias("avg_delay_days"),
        _avg_double("discount_pct").alias("avg_discount_pct"),
    )


def basket_by_segment(fact: DataFrame, dim_customer: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Average delivered basket per current customer segment."""
    delivered = fact.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
    joined = delivered.join(dim_customer.select("customer_key", "segment"), "customer_key")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        _avg_double("gross_amount").alias("avg_basket"),
        _sum_money("gross_amount").alias("gross_revenue"),
    )


def approx_monthly_active_customers(
    fact: DataFrame, dim_date: DataFrame, dim_status: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct delivered customers per month.

    ``approx_count_distinct`` keeps a fixed-size sketch per group that merges
    across tasks, so the cost does not grow with the number of customers.
    """
    delivered = fact.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
    joined = delivered.join(F.broadcast(dim_date.select("date_key", "year", "month")), "date_key")
    return joined.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("active_customers_estimate")
    )


def season_uplift(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Delivered revenue per day in the sale season against the rest of the year, by year and category.

    Days count whether or not anything was sold; the uplift is null when one of
    the two parts of the year has no days or the rest of it no revenue.
    """
    season = F.col("in_season")
    days = dim_date.groupBy("year").agg(F.count_if(season).cast("int").alias("season_days"), F.count_if(~season).cast("int").alias("other_days"))
    revenue = (
        fact.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
        .join(F.broadcast(dim_date.select("date_key", "year", "in_season")), "date_key")
        .join(dim_product.select("product_key", "category"), "product_key")
        .groupBy("year", "category")
        .agg(
            _sum_money(F.when(season, F.col("gross_amount")).otherwise(0)).alias("season_revenue"),
            _sum_money(F.when(~season, F.col("gross_amount")).otherwise(0)).alias("other_revenue"),
        )
    )
    per_day = [F.try_divide(F.col(f"{part}_revenue").cast("double"), F.col(f"{part}_days")) for part in ("season", "other")]
    return revenue.join(F.broadcast(days), "year").select(
        "year", "category", "season_revenue", "other_revenue", "season_days", "other_days", F.try_divide(*per_day).alias("uplift")
    )


def category_trend_as_sold(sales: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Delivered revenue by quarter, category and brand against the same quarter a year earlier.

    ``sales`` carry the category and brand that their products had when sold.  The
    year before is looked up among the grouped rows, of which there are few.
    """
    day = date_from_key("date_key")
    grouped = (
        sales.join(_status_filter(dim_status, STATUS_DELIVERED), "status_key")
        .groupBy(F.year(day).alias("year"), F.quarter(day).alias("quarter"), "category", "brand")
        .agg(F.sum("quantity").cast("long").alias("units"), _sum_money("gross_amount").alias("gross_revenue"))
    )
    year_before = Window.partitionBy("quarter", "category", "brand").orderBy("year").rangeBetween(-1, -1)
    compared = grouped.withColumn("prior_year_revenue", F.max("gross_revenue").over(year_before))
    ratio = F.try_divide(F.col("gross_revenue").cast("double"), F.col("prior_year_revenue").cast("double"))
    return compared.withColumn("yoy_ratio", ratio)
