"""Cleaning audit, quarantine of rejected order lines, report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import split_repeated
from ..session import store_once
from ..settings import STATUS_DELIVERED, STATUS_RETURNED
from .build import WarehouseBuild
from .customers import customer_audit_counts
from .fact import fact_audit_counts
from .orders import order_audit_counts
from .products import product_audit_counts

SUPERSEDED = "superseded"
OUTSIDE_CALENDAR = "outside_calendar"
UNKNOWN_PRODUCT = "unknown_product"


def cleaning_audit(wb: WarehouseBuild) -> DataFrame:
    """Per dataset and rule, rows removed or changed, counted at the rule's point."""
    parts = [
        order_audit_counts(wb.raw.order_rows, wb.rule_counts("evaluated_orders")),
        customer_audit_counts(wb.raw.shoppers, wb.rule_counts("clean_customers")),
        product_audit_counts(wb.rule_counts("products_with_flags")),
        fact_audit_counts(wb.rule_counts("annotated_sales")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(wb: WarehouseBuild) -> DataFrame:
    """Each distinct raw line that yields no sale, with the first rule it failed.

    Superseded lines are found by joining each line of an order that has several to
    the order's greatest line_no; other lines are not shuffled.  The greatest ones are
    stored first: Spark can then split the lines of an order id that has very many.
    """
    _, repeated = split_repeated(wb.raw.order_rows.select("line_no", "order_id"), "order_id")
    lines = repeated.dropDuplicates(["line_no"])
    latest = lines.groupBy("order_id").agg(F.max("line_no").alias("_last"), F.min("line_no").alias("_first"))
    latest = store_once(latest.where("_first < _last").drop("_first"), "corrected-orders")
    superseded = (
        lines.join(latest, "order_id")
        .where(F.col("line_no") < F.col("_last"))
        .select("line_no", "order_id", F.lit(SUPERSEDED).alias("reason"))
    )
    invalid = wb.evaluated_orders.where(F.col("reject").isNotNull()).select(
        "line_no", "order_id", F.col("reject").alias("reason")
    )
    ann = wb.annotated_sales
    dropped = ann.where(~(F.col("in_calendar") & F.col("known_product"))).select(
        "line_no",
        "order_id",
        F.when(~F.col("in_calendar"), F.lit(OUTSIDE_CALENDAR)).otherwise(F.lit(UNKNOWN_PRODUCT)).alias("reason"),
    )
    return superseded.unionByName(invalid).unionByName(dropped)


# Report measures and the fact column that each sums; None counts sales.
RECONCILED = {
    "monthly_revenue": {"gross_revenue": "gross_amount", "net_revenue": "net_amount", "units": "quantity", "order_count": None},
    "top_products": {"units": "quantity", "gross_revenue": "gross_amount"},
    "courier_performance": {"deliveries": None},
}


def reconcile(reports: dict[str, DataFrame], fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Sum of each report measure next to the same sum over the matching sales.

    Each report and the fact are read once.
    """
    codes = F.broadcast(dim_status.select("status_key", "status_code"))
    delivered = F.col("status_code") == STATUS_DELIVERED
    handed = (
        F.col("status_code").isin(STATUS_DELIVERED, STATUS_RETURNED)
        & F.col("delay_days").isNotNull()
        & F.col("courier_key").isNotNull()
    )

    def total(amount: Column) -> Column:
        return F.sum(amount).cast("decimal(22,2)")

    sums, parts = [], []
    for report, measures in RECONCILED.items():
        matching = handed if report == "courier_performance" else delivered
        for measure, column in measures.items():
            counted = F.when(matching, F.lit(1) if column is None else F.col(column))
            amount = total(counted) if column else F.coalesce(total(counted), F.lit(0).cast("decimal(22,2)"))
            sums.append(F.struct(F.lit(report).alias("report_name"), F.lit(measure).alias("measure"), amount.alias("fact_total")))
        found = reports[report].agg(*[total(F.col(m)).alias(m) for m in measures])
        parts.append(found.unpivot([], list(measures), "measure", "report_total").withColumn("report_name", F.lit(report)))
    expected = fact.join(codes, "status_key", "left").agg(F.array(*sums).alias("sums")).select(F.inline("sums"))
    stated = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stated.join(expected, ["report_name", "measure"]).select("report_name", "measure", "report_total", "fact_total")
