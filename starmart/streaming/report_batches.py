"""Keep the three stored reports current when the sales fact changes.

A report is stored by year.  A change of the fact names the groups that gain or
lose a sale.  Only these are computed again, from the sales they then have, so
that distinct counts and means stay exact; groups without sales go, and ranks are
given anew among the stored totals.  The result equals a full refresh.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans import reports
from ..plans.build import WarehouseBuild
from ..session import store_once
from ..sinks.partitions import PartitionedTables, stored_by

YEAR = "year"
COUNTS = ["rows_added", "rows_removed", "rows_changed", "rows_kept"]


class FactChange(NamedTuple):
    """A change of the stored fact: the sales that came or went, and the couriers before and after."""

    changes: DataFrame
    sales: DataFrame
    couriers: DataFrame
    old_couriers: DataFrame | None


class Report(NamedTuple):
    """How a report's sales are found and grouped, totalled and, over all groups, completed."""

    group: list[str]
    sales: Callable[[WarehouseBuild, DataFrame, DataFrame], DataFrame]
    totals: Callable[[DataFrame, WarehouseBuild], DataFrame]
    complete: Callable[[DataFrame], DataFrame] = lambda totals: totals


REPORTS = {
    "monthly_revenue": Report(
        reports.REVENUE_GROUP,
        lambda b, sales, couriers: reports.revenue_sales(sales, b.dim_date, b.dim_region, b.dim_product, b.dim_status),
        lambda sales, b: reports.revenue_totals(sales),
    ),
    "top_products": Report(
        reports.PRODUCT_GROUP,
        lambda b, sales, couriers: reports.product_sales(sales, b.dim_date, b.dim_product, b.dim_status),
        lambda sales, b: reports.product_totals(sales),
        lambda totals: reports.ranked(totals.drop("rank_in_category")),
    ),
    "courier_performance": Report(
        reports.COURIER_GROUP,
        lambda b, sales, couriers: reports.courier_sales(sales, couriers, b.dim_date, b.dim_status),
        lambda sales, b: reports.courier_totals(sales, b.params),
    ),
}


def _relabelled_sales(change: FactChange) -> DataFrame:
    """All sales of couriers whose name or zone differs from before: they move to another group."""
    labels = ["courier_key", "courier_name", "coverage_zone"]
    moved = change.couriers.select(labels).exceptAll(change.old_couriers.select(labels))
    return change.sales.join(moved.select("courier_key"), "courier_key", "left_semi")


def _same_group(group: list[str], other: str) -> Column:
    """Equal values in all columns of ``group``, null equalling null."""
    return F.struct(*group) == F.col(other)


class StoredReports:
    """The three reports as tables of ``tables``; ``build`` provides the dimensions."""

    def __init__(self, tables: PartitionedTables, build: WarehouseBuild):
        self.tables = tables
        self.build = build

    def report(self, name: str) -> DataFrame:
        rows = self.tables.read(name)
        if rows is None:
            raise RuntimeError("no sales reported yet")
        return rows

    def update(self, change: FactChange) -> DataFrame:
        """Bring all reports up to date; returns one row per report.

        Columns: ``report_name`` and the number of its rows that were added, removed,
        changed and kept.  A repeated update changes nothing.
        """
        counts = [self._update(name, report, change).select(F.lit(name).alias("report_name"), *COUNTS) for name, report in REPORTS.items()]
        return counts[0].unionByName(counts[1]).unionByName(counts[2])

    def _touched_groups(self, report: Report, change: FactChange) -> DataFrame:
        changes, by_courier = change.changes, "courier_name" in report.group
        if by_courier and change.old_couriers is not None:
            changes = changes.select("date_key", "courier_key", "delay_days", "status_key")
            changes = changes.unionByName(_relabelled_sales(change).select(changes.columns))
        found = report.sales(self.build, changes, change.couriers).select(report.group)
        if by_courier and change.old_couriers is not None:
            found = found.unionByName(report.sales(self.build, changes, change.old_couriers).select(report.group))
        groups = found.distinct().select(YEAR, F.struct(*report.group).alias("_touched"))
        return store_once(groups, "touched-groups")

    def _update(self, name: str, report: Report, change: FactChange) -> DataFrame:
        touched = self._touched_groups(report, change)
        years = [r[0] for r in touched.select(YEAR).distinct().collect()]
        sales = change.sales.where(F.floor(F.col("date_key") / 10000).isin(years))
        affected = report.sales(self.build, sales, change.couriers).join(touched.select("_touched"), _same_group(report.group, "_touched"), "left_semi")
        fresh = report.totals(affected, self.build)
        stored = self.tables.read(name)
        if stored is None:
            old = report.complete(fresh).limit(0)
        else:
            old = store_once(stored.where(F.col(YEAR).isin(years)), name)
            kept = old.join(touched.select("_touched"), _same_group(report.group, "_touched"), "left_anti")
            fresh = kept.unionByName(fresh, allowMissingColumns=True)
        new = stored_by(report.complete(fresh), YEAR, name)
        others = 0 if stored is None else stored.where(~F.col(YEAR).isin(years)).count()
        self.tables.replace(name, new, YEAR, years)
        return _differences(old, new, report.group, others)


def _differences(old: DataFrame, new: DataFrame, group: list[str], others: int) -> DataFrame:
    """How many rows of a report were added, removed, changed and kept, ``others`` included."""
    values = [c for c in new.columns if c not in group]
    before = old.select(F.struct(*group).alias("_before"), F.struct(*values).alias("_old"))
    after = new.select(F.struct(*group).alias("_after"), F.struct(*values).alias("_new"))
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return before.join(after, F.col("_before") == F.col("_after"), "full").agg(
        F.count_if(F.col("_before").isNull()).alias("rows_added"),
        F.count_if(F.col("_after").isNull()).alias("rows_removed"),
        F.count_if(both & (F.col("_old") != F.col("_new"))).alias("rows_changed"),
        (F.count_if(both & (F.col("_old") == F.col("_new"))) + F.lit(others)).alias("rows_kept"),
    )
