"""One warehouse build: every derived table as a lazily built, shared DataFrame.

A :class:`WarehouseBuild` hands out the same DataFrame object each time a
derived table is asked for, so one query that needs cleaned orders in three
places builds one sub-plan, and Spark can reuse its shuffles.  Inputs can be
replaced (``with_clean_orders``) by stored tables to cut lineage between
stages of a long job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import store_counted, store_once
from ..settings import DEFAULT_PARAMS, WarehouseParams
from ..sources.tables import RawTables
from . import conform, customers, dimensions, fact, orders, products, reports, segments


# Tables of which the build counts what the cleaning rules did to their rows.
RULE_COUNTS = {
    "evaluated_orders": orders.order_rule_counts,
    "clean_customers": customers.customer_rule_counts,
    "products_with_flags": products.product_rule_counts,
    "annotated_sales": fact.fact_rule_counts,
}

# Stored tables that no other derived table changes.
FROM_RAW = ("evaluated_orders", "clean_customers", "products_with_flags", "first_seen")


class WarehouseBuild:
    """Derived tables of one build over a set of raw inputs."""

    def __init__(
        self,
        raw: RawTables,
        params: WarehouseParams = DEFAULT_PARAMS,
        overrides: dict | None = None,
        materialize: bool = False,
    ):
        self.raw = raw
        self.spark = raw.spark
        self.params = params
        self.materialize = materialize
        self._overrides = dict(overrides or {})
        self._counted: dict[str, DataFrame] = {}

    def _get(self, name: str, make, shared: bool = True):
        """An override if given; else the derived table, stored once when shared and materializing."""
        if name in self._overrides:
            return self._overrides[name]
        df = make()
        if self.materialize and shared:
            df = self._stored(name, df)
        return df

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if name not in RULE_COUNTS:
            return store_once(df, name)
        df, self._counted[name] = store_counted(df, name, RULE_COUNTS[name]())
        return df

    def rule_counts(self, name: str) -> DataFrame:
        """One row of what the cleaning rules did to table ``name``; taken while it was written, if this build stored it."""
        df = getattr(self, name)
        return self._counted[name] if name in self._counted else df.agg(*RULE_COUNTS[name]())

    def with_stored(self, *names: str) -> "WarehouseBuild":
        """The build with each named table computed once, counted, and read back from its stored copy."""
        stored = self.with_tables()
        for name in names:
            stored._overrides[name] = stored._stored(name, getattr(self, name))
        return stored

    def with_tables(self, **tables: DataFrame) -> "WarehouseBuild":
        """A build that uses the given (for example stored) tables instead of deriving them.

        Tables that this build has stored and that come from raw tables alone are used again.
        """
        kept = {name: self.__dict__[name] for name in FROM_RAW if self.materialize and name in self.__dict__}
        kept |= self._overrides
        build = WarehouseBuild(self.raw, self.params, {**kept, **tables}, self.materialize)
        build._counted = {name: row for name, row in self._counted.items() if name not in tables and name in kept}
        return build

    # ---------------------------------------------------------- conform
    @cached_property
    def alias_dictionary(self) -> DataFrame:
        return conform.alias_dictionary(self.raw.cities, self.raw.city_aliases)

    @cached_property
    def orders_city_lookup(self) -> DataFrame:
        return conform.dictionary_lookup(self.alias_dictionary, conform.ORDERS)

    @cached_property
    def customers_city_lookup(self) -> DataFrame:
        return conform.dictionary_lookup(self.alias_dictionary, conform.CUSTOMERS)

    # ---------------------------------------------------------- cleaning
    @cached_property
    def deduplicated_orders(self) -> DataFrame:
        return orders.dedup_keep_last(self.raw.order_rows)

    @cached_property
    def evaluated_orders(self) -> DataFrame:
        return self._get(
            "evaluated_orders",
            lambda: orders.evaluate_last_lines(self.raw.order_rows, self.orders_city_lookup, self.params),
        )

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self._get(
            "clean_orders",
            lambda: orders.cleaned_columns(self.evaluated_orders.where(F.col("reject").isNull())),
            shared=False,
        )

    @cached_property
    def clean_customers(self) -> DataFrame:
        return self._get("clean_customers", lambda: customers.clean_customers(self.raw.shoppers, self.params))

    @cached_property
    def current_products(self) -> DataFrame:
        return products.labelled(products.current_records(self.raw.product_records))

    @cached_property
    def products_with_flags(self) -> DataFrame:
        return self._get("products_with_flags", lambda: products.clean_products(self.raw.product_records))

    @cached_property
    def clean_products(self) -> DataFrame:
        return self._get(
            "clean_products", lambda: self.products_with_flags.select(*products.CLEAN_PRODUCT_COLUMNS), shared=False
        )

    @cached_property
    def first_seen(self) -> DataFrame:
        return self._get("first_seen", lambda: products.first_appearance(self.raw.product_records))

    # ---------------------------------------------------------- segments
    @cached_property
    def trailing_revenue(self) -> DataFrame:
        return self._get("trailing_revenue", lambda: segments.trailing_revenue(self.clean_orders, self.params))

    @cached_property
    def segmented_customers(self) -> DataFrame:
        return segments.segmented_customers(self.clean_customers, self.trailing_revenue, self.params)

    @cached_property
    def segment_customers(self) -> DataFrame:
        return self.segmented_customers.select("customer_id", "revenue", "segment")

    # ---------------------------------------------------------- dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dimensions.dim_date(self.spark, self.raw.calendar_events, self.params))

    @cached_property
    def dim_status(self) -> DataFrame:
        return self._get("dim_status", lambda: dimensions.dim_status(self.spark), shared=False)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._get(
            "dim_product", lambda: dimensions.dim_product(self.clean_products, self.first_seen, self.params)
        )

    @cached_property
    def dim_customer_members(self) -> DataFrame:
        return self._get(
            "dim_customer_members",
            lambda: dimensions.dim_customer_members(
                self.segmented_customers, self.raw.cities, self.customers_city_lookup, self.params
            ),
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer", lambda: dimensions.add_unknown_member(self.dim_customer_members, self.params), shared=False
        )

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._get("dim_region", lambda: dimensions.dim_region(self.raw.cities, self.params))

    @cached_property
    def dim_courier(self) -> DataFrame:
        return self._get("dim_courier", lambda: dimensions.dim_courier(self.clean_orders))

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_region": self.dim_region,
            "dim_courier": self.dim_courier,
            "dim_status": self.dim_status,
        }

    # ---------------------------------------------------------- fact
    def _resolved_orders(self) -> DataFrame:
        return fact.annotated_sales(
            self.clean_orders, self.dim_date, self.dim_product, self.dim_customer,
            self.dim_region, self.dim_courier, self.params,
        )

    @cached_property
    def annotated_sales(self) -> DataFrame:
        return self._get("annotated_sales", self._resolved_orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The fact.  Its rows are stored before they are numbered, unless resolved orders are stored already.

        Only the columns of the fact are stored, so a join that shuffles all orders moves no others.
        """
        stored = "annotated_sales" in self._overrides or (self.materialize and "annotated_sales" in self.__dict__)
        return self._get(
            "fact_sales",
            lambda: fact.build_fact_sales(self.annotated_sales)
            if stored
            else fact.numbered_sales(store_once(fact.unnumbered_sales(self._resolved_orders()), "sales")),
            shared=False,
        )

    # ---------------------------------------------------------- reports
    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return reports.monthly_revenue(self.fact_sales, self.dim_date, self.dim_region, self.dim_product, self.dim_status)

    @cached_property
    def top_products(self) -> DataFrame:
        return reports.top_products(self.fact_sales, self.dim_date, self.dim_product, self.dim_status)

    @cached_property
    def courier_performance(self) -> DataFrame:
        return reports.courier_performance(self.fact_sales, self.dim_courier, self.dim_date, self.dim_status, self.params)

    def reports(self) -> dict[str, DataFrame]:
        return {
            "monthly_revenue": self.monthly_revenue,
            "top_products": self.top_products,
            "courier_performance": self.courier_performance,
        }
