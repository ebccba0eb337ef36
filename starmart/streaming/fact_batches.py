"""Keep the stored sales fact and its reports current with batches of order lines.

The fact is stored by month.  A batch decides its orders anew; where a newer
line wins, the sale of the order's earlier line goes and the sale of the newer
line, if it makes one, comes in.  Only months that lose or gain a sale are
rewritten.  The decisions that tell what changed are replaced last, so a batch
that stops half-way is completed by applying it again.

A line makes a sale if it passes the cleaning rules, its order date is in the
calendar and its product is in the product dimension.  Sales keep their
``sale_id``, couriers their key; new ones are numbered after the highest so far.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import dense_keys, stored_position_keys
from ..operators.lookup import LOOKUP_ROW_LIMIT, broadcast_if_bounded
from ..plans import dimensions, fact
from ..plans.build import WarehouseBuild
from ..session import store_once
from ..sinks.partitions import PartitionedTables
from .incremental import CleanedOrdersStore, valid
from .report_batches import FactChange, StoredReports

SALES = "sales_by_month"
COURIERS = "couriers"
PERIOD = "period"
STORED_COLUMNS = [*fact.FACT_COLUMNS, "line_no", PERIOD]


class ComparedOrders(NamedTuple):
    """Decisions that a batch brings in, stored ones that they replace, and stored ones that stay."""

    come: DataFrame
    go: DataFrame
    stay: DataFrame

    def changed(self) -> DataFrame:
        return self.come.withColumn("added", F.lit(True)).unionByName(self.go.withColumn("added", F.lit(False)))


def compared_orders(incoming: DataFrame, current: DataFrame | None) -> ComparedOrders:
    """What a batch does to the stored decisions; both tables hold one per order id.

    An incoming line that is not newer than the stored one changes nothing.  Only ids and
    line numbers are matched; the few orders in both tables then pick their rows.
    """
    if current is None:
        return ComparedOrders(incoming, incoming.limit(0), incoming.limit(0))
    stored = current.select("order_id", F.col("line_no").alias("_stored_line"))
    both = store_once(incoming.select("order_id", "line_no").join(stored, "order_id"), "orders-in-both")
    newer = F.coalesce(F.col("line_no") > F.col("_stored_line"), F.col("_stored_line").isNull())
    beaten = broadcast_if_bounded(both.where(newer).select("order_id"), LOOKUP_ROW_LIMIT)
    late = broadcast_if_bounded(both.where(~newer).select("order_id"), LOOKUP_ROW_LIMIT)
    return ComparedOrders(
        incoming.join(late, "order_id", "left_anti"),
        current.join(beaten, "order_id", "left_semi"),
        current.join(beaten, "order_id", "left_anti"),
    )


def keep_courier_keys(couriers: DataFrame, known: DataFrame | None) -> DataFrame:
    """Couriers with the keys they had in ``known``; others are numbered after the highest."""
    if known is None:
        return couriers
    kept = known.select("courier_id", F.col("courier_key").alias("_kept"))
    joined = couriers.join(kept, "courier_id", "left")
    highest = known.agg(F.coalesce(F.max("courier_key"), F.lit(0))).first()[0]
    fresh = joined.where("_kept is null").drop("courier_key", "_kept")
    fresh = dense_keys(fresh, "courier_key", order=["courier_id"], bucket=["courier_id"], start=highest + 1)
    old = joined.where("_kept is not null").withColumn("courier_key", F.col("_kept")).drop("_kept")
    return old.unionByName(fresh).select(couriers.columns)


class AppliedBatch(NamedTuple):
    """What a batch changed.

    ``months`` has one row per month whose sales changed: ``period``, ``sales_added``,
    ``sales_removed`` and, over all sales the month then has, ``sale_count`` and
    ``gross_revenue``.  ``reports`` has one row per report, see ``StoredReports.update``.
    """

    months: DataFrame
    reports: DataFrame


class MonthlySales:
    """The sales fact by month and its reports, with the order decisions and couriers they were built from.

    ``build`` provides the calendar, products, customers, regions and statuses, whose
    keys do not depend on orders.
    """

    def __init__(self, tables: PartitionedTables, build: WarehouseBuild):
        self.tables = tables
        self.build = build
        self.orders = CleanedOrdersStore(tables, build.orders_city_lookup, build.params)
        self.reports = StoredReports(tables, build)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer ids and keys alone: the other attributes would take all orders to build."""
        return store_once(dimensions.customer_keys(self.build.clean_customers).select("customer_id", "customer_key"), "customer-keys")

    def _table(self, name: str) -> DataFrame:
        rows = self.tables.read(name)
        if rows is None:
            raise RuntimeError("no order lines applied yet")
        return rows

    def sales(self) -> DataFrame:
        """The stored fact, with each sale's source line and month."""
        return self._table(SALES)

    def couriers(self) -> DataFrame:
        """The courier dimension that the stored fact refers to."""
        return self._table(COURIERS)

    def apply(self, lines: DataFrame) -> AppliedBatch:
        """Apply a batch of raw order lines; one that was applied before changes nothing."""
        batch, folder = self.orders.stage(lines)
        orders = compared_orders(batch, self.orders.decisions())
        known = self.tables.read(COURIERS)
        known = None if known is None else store_once(known, "known-couriers")
        couriers = store_once(self._all_couriers(orders, known), "couriers")
        changes = self._changed_sales(orders, couriers, known)
        counts = changes.groupBy(PERIOD).agg(
            F.count_if("added").alias("sales_added"), F.count_if(~F.col("added")).alias("sales_removed")
        )
        counts = store_once(counts, "changed-months")
        periods = [r[0] for r in counts.select(PERIOD).collect()]
        self.tables.rewrite(SALES, self._month_rows(changes, periods), PERIOD, periods)
        reports = self.reports.update(FactChange(changes, self.sales(), couriers, known))
        self.tables.replace(COURIERS, couriers)
        self.orders.keep(batch, folder)
        totals = self.sales().where(F.col(PERIOD).isin(periods)).groupBy(PERIOD).agg(
            F.count(F.lit(1)).alias("sale_count"), F.sum("gross_amount").alias("gross_revenue")
        )
        totals = store_once(totals, "month-totals")
        months = counts.join(totals, PERIOD, "left").select(
            PERIOD, "sales_added", "sales_removed",
            F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
            F.coalesce("gross_revenue", F.lit(0)).cast("decimal(22,2)").alias("gross_revenue"),
        )
        return AppliedBatch(months, reports)

    def _all_couriers(self, orders: ComparedOrders, known: DataFrame | None) -> DataFrame:
        """Couriers of all cleaned orders as they are once the batch is kept."""
        return keep_courier_keys(dimensions.dim_courier(valid(orders.stay.unionByName(orders.come))), known)

    def _changed_sales(self, orders: ComparedOrders, couriers: DataFrame, known: DataFrame | None) -> DataFrame:
        """Sales that come in (``added``) or go, stored once; those that go may be of couriers that have no others."""
        b = self.build
        if known is not None:
            couriers = couriers.unionByName(known.join(couriers, "courier_id", "left_anti").select(couriers.columns))
        annotated = fact.annotated_sales(
            valid(orders.changed()), b.dim_date, b.dim_product, self.customers, b.dim_region, couriers, b.params, extra=["added"]
        )
        rows = fact.fact_rows(annotated).withColumn(PERIOD, F.expr("cast(date_key div 100 as int)"))
        return store_once(rows, "changed-sales")

    def _month_rows(self, changes: DataFrame, periods: list[int]) -> DataFrame:
        """All sales of the changed months: the stored ones that stay and the new ones."""
        stored = self.tables.read(SALES)
        highest = 0 if stored is None else stored.agg(F.coalesce(F.max("sale_id"), F.lit(0))).first()[0]
        fresh = stored_position_keys(changes.where("added"), "sale_id", "line_no", start=highest + 1).select(STORED_COLUMNS)
        if stored is None:
            return fresh
        # New sales are there already if an earlier attempt at this batch was stopped.
        kept = stored.where(F.col(PERIOD).isin(periods)).join(changes.select("line_no"), "line_no", "left_anti")
        return kept.select(STORED_COLUMNS).unionByName(fresh)
