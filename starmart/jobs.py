"""Runnable jobs over a folder of raw input tables.

Every job takes a Spark session and the folder that holds the raw Parquet
tables (``order_rows``, ``shoppers``, ``catalog_feeds``, ``cities``,
``city_aliases``, ``calendar_events``) and returns a DataFrame.  Jobs that
store tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per call.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import clamped_delay, date_key as date_key_of, parse_iso_date, parse_mixed_date, strip_ws
from .operators.lookup import lookup_key
from .operators.ranges import in_any_range
from .plans import conform, customers, dimensions, fact, orders, products, quality, reports, scd2, segments, slices
from .plans import rebuild
from .plans.build import WarehouseBuild
from .session import checkpoint_root, fresh_workspace
from .settings import DEFAULT_PARAMS, WarehouseParams
from .sinks.customer_buckets import CustomerBuckets
from .sinks.fact_index import IndexedFact, search_costs
from .sinks.partitions import PartitionedTables
from .sinks.store import AUDIT, BUILT, DIMENSIONS, REPORTING, WarehouseStore, column_defaults
from .sources.tables import RawTables


def warehouse(spark: SparkSession, root: str, params: WarehouseParams = DEFAULT_PARAMS) -> WarehouseBuild:
    """The build over the raw tables stored in ``root``; shared tables are computed once."""
    return WarehouseBuild(RawTables(spark, root), params, materialize=True)


def _store(spark: SparkSession, label: str) -> tuple[WarehouseStore, str]:
    work = fresh_workspace(spark, label)
    return WarehouseStore(spark, f"{work}/store"), f"{work}/work"


def _keep(spark: SparkSession, namespace: str, name: str, df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Replace the stored table ``name``, and its counts in ``audit``; returns the stored rows."""
    store, _ = _store(spark, name)
    if counts is not None:
        store.save(AUDIT, f"{name}_counts", counts)
    return store.save(namespace, name, df)


def _lines(wb: WarehouseBuild) -> DataFrame:
    """Raw order lines with exact copies (same line_no) counted once."""
    return wb.raw.order_rows.dropDuplicates(["line_no"])


# ------------------------------------------------------------------ sources


def scan_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order line, copies included, with its declared text schema."""
    return RawTables(spark, root).order_rows


def scan_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Every raw customer account with its declared text schema."""
    return RawTables(spark, root).shoppers


def scan_catalog_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per product record of every catalog feed."""
    return RawTables(spark, root).product_records


def scan_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city reference with blank and NA tokens as nulls."""
    from .sources.tables import scan_cities as nullify

    return nullify(RawTables(spark, root).cities)


# ------------------------------------------------------------------ order rules


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The last raw line in file order of each order id, unchanged."""
    return warehouse(spark, root).deduplicated_orders


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order or delivery date text and the date it denotes."""
    rows = RawTables(spark, root).order_rows
    texts = rows.select(F.col("order_date").alias("raw_text")).unionByName(
        rows.select(F.col("delivery_date").alias("raw_text"))
    ).distinct()
    return texts.select("raw_text", parse_mixed_date("raw_text").alias("parsed_date"))


def drop_undated(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated lines whose order date parses, with both dates parsed."""
    ev = warehouse(spark, root).deduplicated_orders.select(
        "order_id", "line_no",
        parse_mixed_date("order_date").alias("order_date"),
        parse_mixed_date("delivery_date").alias("delivery_date"),
    )
    return ev.where(F.col("order_date").isNotNull())


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw status spelling and the status it maps to."""
    raw = RawTables(spark, root).order_rows.select(F.col("status").alias("raw_status")).distinct()
    return raw.select("raw_status", orders.normalize_status("raw_status").alias("status"))


def filter_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose quantity is a number above zero, with that number."""
    df = _lines(warehouse(spark, root)).select("line_no", "order_id", orders.positive_decimal("quantity").alias("quantity"))
    return df.where(F.col("quantity").isNotNull())


def filter_price(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose unit price is a number above zero, with that number."""
    df = _lines(warehouse(spark, root)).select("line_no", "order_id", orders.positive_decimal("unit_price").alias("unit_price"))
    return df.where(F.col("unit_price").isNotNull())


def fill_missing_courier(spark: SparkSession, root: str) -> DataFrame:
    """Each line's courier id with null and empty ids replaced by -1."""
    return _lines(warehouse(spark, root)).select("line_no", orders.fill_missing_courier("courier_id").alias("courier_id"))


def derive_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Net and VAT-inclusive amounts of lines whose quantity and price pass."""
    wb = warehouse(spark, root)
    q = orders.positive_decimal("quantity")
    p = orders.positive_decimal("unit_price")
    df = _lines(wb).select("line_no", q.alias("q"), p.alias("p")).where(F.col("q").isNotNull() & F.col("p").isNotNull())
    net = orders.net_amount(F.col("q"), F.col("p"))
    return df.select("line_no", net.alias("net_amount"), orders.gross_amount(net, wb.params.vat_rate).alias("gross_amount"))


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    df = _lines(warehouse(spark, root)).select(
        "line_no",
        parse_mixed_date("order_date").alias("od"),
        parse_mixed_date("delivery_date").alias("dd"),
    )
    return df.where(F.col("od").isNotNull())


def delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to delivery per dated line; early deliveries count as 0."""
    return _dated_lines(spark, root).select("line_no", clamped_delay("od", "dd").alias("delay_days"))


def date_key(spark: SparkSession, root: str) -> DataFrame:
    """The yyyyMMdd key of each dated line's order date."""
    return _dated_lines(spark, root).select("line_no", date_key_of("od").alias("date_key"))


# ------------------------------------------------------------------ customer rules


def dedup_latest_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One account per normalised email: the latest registration."""
    return customers.dedup_latest_by_email(RawTables(spark, root).shoppers)


def normalize_gender(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw gender encoding and its code."""
    raw = RawTables(spark, root).shoppers.select(F.col("gender").alias("raw_gender")).distinct()
    return raw.select("raw_gender", customers.normalize_gender("raw_gender").alias("gender"))


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth and signup dates of every account, ISO texts only."""
    return RawTables(spark, root).shoppers.select(
        "customer_id",
        parse_iso_date("birth_date").alias("birth_date"),
        parse_iso_date("signup_date").alias("signup_date"),
    )


def _aged(spark: SparkSession, root: str, params: WarehouseParams = DEFAULT_PARAMS) -> DataFrame:
    birth = parse_iso_date("birth_date")
    age = customers.valid_age(birth, params)
    return RawTables(spark, root).shoppers.select(
        "customer_id", F.when(age.isNotNull(), birth).alias("birth_date"), age.alias("age")
    )


def validate_age(spark: SparkSession, root: str) -> DataFrame:
    """Age at the as-of date; ages outside the accepted range null age and birth date."""
    return _aged(spark, root)


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Validated age and its band, closed on the right."""
    df = _aged(spark, root)
    return df.select("customer_id", "age", customers.age_band(F.col("age"), DEFAULT_PARAMS).alias("age_band"))


def validate_email(spark: SparkSession, root: str) -> DataFrame:
    """Each account's email when well shaped, else null."""
    return RawTables(spark, root).shoppers.select("customer_id", customers.valid_email("email").alias("email"))


def full_name(spark: SparkSession, root: str) -> DataFrame:
    """Each account's display name from title-cased first and last names."""
    return RawTables(spark, root).shoppers.select("customer_id", customers.full_name().alias("full_name"))


# ------------------------------------------------------------------ product rules


def title_case(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw category or subcategory text and its title-cased form."""
    rec = RawTables(spark, root).product_records
    raw = rec.select(F.col("category").alias("raw_text")).unionByName(
        rec.select(F.col("subcategory").alias("raw_text"))
    ).distinct()
    return raw.select("raw_text", products.normalize_label("raw_text").alias("title"))


def parse_active_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw active text and the flag it means."""
    raw = RawTables(spark, root).product_records.select(F.col("active").alias("raw_active")).distinct()
    return raw.select("raw_active", products.parse_active_flag("raw_active").alias("is_active"))


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Current product prices with gaps filled by subcategory, else category, medians."""
    cur = warehouse(spark, root).current_products
    return products.impute_group_median(cur).select("product_id", "category", "subcategory", "list_price")


# ------------------------------------------------------------------ cleaning plans


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """One valid, typed row per order id; stored, with the lines that each rule removed or changed."""
    wb = warehouse(spark, root)
    counts = orders.order_audit_counts(wb.raw.order_rows, wb.rule_counts("evaluated_orders"))
    return _keep(spark, BUILT, "clean_orders", wb.clean_orders, counts)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per kept customer account; stored, with the accounts that each rule removed or changed."""
    wb = warehouse(spark, root)
    counts = customers.customer_audit_counts(wb.raw.shoppers, wb.rule_counts("clean_customers"))
    return _keep(spark, BUILT, "clean_customers", wb.clean_customers, counts)


def customer_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Each account's surviving account and its own delivered orders."""
    wb = warehouse(spark, root)
    return customers.customer_identity_map(wb.raw.shoppers, wb.clean_orders)


def link_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its person's first account, found by emails, phones, names and birth dates."""
    return customers.linked_accounts(RawTables(spark, root).shoppers)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One current, cleaned record per product; stored, with counts of inactive products and filled prices."""
    wb = warehouse(spark, root)
    return _keep(spark, BUILT, "clean_products", wb.clean_products, products.product_audit_counts(wb.rule_counts("products_with_flags")))


# ------------------------------------------------------------------ conform and lookups


def alias_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Both city dictionaries as (dictionary, alias, city)."""
    return warehouse(spark, root).alias_dictionary


def harmonize_city(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw delivery city and its standard name."""
    wb = warehouse(spark, root)
    raw = wb.raw.order_rows.select(F.col("delivery_city").alias("raw_city")).distinct()
    from .plans.conform import harmonize_city as harmonize

    return harmonize(raw, "raw_city", wb.orders_city_lookup, out="city")


def suggest_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities typed in orders and accounts that no dictionary knows, with what they probably mean."""
    wb = warehouse(spark, root)
    ordered = _lines(wb).select(F.lit(conform.ORDERS).alias("dictionary"), F.col("delivery_city").alias("city"))
    lived = wb.raw.shoppers.select(F.lit(conform.CUSTOMERS).alias("dictionary"), "city")
    return conform.suggest_cities(ordered.unionByName(lived), wb.alias_dictionary, wb.raw.cities)


def enrich_region(spark: SparkSession, root: str) -> DataFrame:
    """Administrative region of every harmonised delivery city."""
    wb = warehouse(spark, root)
    cities = wb.clean_orders.select(F.col("delivery_city").alias("city")).distinct()
    from .plans.conform import enrich_region as enrich

    return enrich(cities, "city", wb.raw.cities)


def restrict_to_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders whose order date is a calendar day, with its key."""
    wb = warehouse(spark, root)
    o = wb.clean_orders.select("order_id", date_key_of("order_date").alias("date_key"))
    return o.join(F.broadcast(wb.dim_date.select("date_key")), "date_key", "left_semi").select("order_id", "date_key")


def lookup_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Product key of each cleaned order; orders of unknown products are dropped."""
    wb = warehouse(spark, root)
    o = lookup_key(wb.clean_orders.select("order_id", "product_id"), wb.dim_product, "product_id", "product_id", "product_key", "drop")
    return o.select("order_id", "product_key")


def lookup_customer_key(spark: SparkSession, root: str) -> DataFrame:
    """Customer key of each cleaned order, 0 for unknown ids."""
    wb = warehouse(spark, root)
    o = lookup_key(wb.clean_orders.select("order_id", "customer_id"), wb.dim_customer, "customer_id", "customer_id", "customer_key", "default", 0)
    return o.select("order_id", "customer_key")


def lookup_region_key(spark: SparkSession, root: str) -> DataFrame:
    """Region key of each cleaned order's city, with the unknown-city fallback."""
    wb = warehouse(spark, root)
    fallback = fact.region_fallback_key(wb.dim_region)
    o = lookup_key(wb.clean_orders.select("order_id", "delivery_city"), wb.dim_region, "delivery_city", "city", "region_key", "default", fallback)
    return o.select("order_id", "region_key")


def lookup_courier_key(spark: SparkSession, root: str) -> DataFrame:
    """Courier key of each cleaned order; a miss stays null."""
    wb = warehouse(spark, root)
    o = lookup_key(wb.clean_orders.select("order_id", "courier_id"), wb.dim_courier, "courier_id", "courier_id", "courier_key", "null")
    return o.select("order_id", "courier_key")


def lookup_status_key(spark: SparkSession, root: str) -> DataFrame:
    """Status key 1-5 of each cleaned order."""
    return warehouse(spark, root).clean_orders.select("order_id", fact.status_key(F.col("status")).alias("status_key"))


def _flag_days(spark: SparkSession, root: str, kind: str, out: str) -> DataFrame:
    wb = warehouse(spark, root)
    days = dimensions.calendar_dates(spark, wb.params)
    events = wb.raw.calendar_events.where(F.col("kind") == kind)
    return in_any_range(days, "d", events, out).select(date_key_of("d").alias("date_key"), out)


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day and whether a holiday covers it."""
    return _flag_days(spark, root, "holiday", "is_holiday")


def flag_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day and whether a sale season covers it."""
    return _flag_days(spark, root, "season", "in_season")


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with its date, product, customer, region and status attributes."""
    wb = warehouse(spark, root)
    return reports.star_join(wb.fact_sales, wb.dim_date, wb.dim_product, wb.dim_customer, wb.dim_region, wb.dim_status)


def star_join_in_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The star join over sales and customers stored in matching buckets, which moves no sale to its customer."""
    wb = warehouse(spark, root)
    database = f"bucketed_{uuid.uuid4().hex[:12]}"
    stored = CustomerBuckets(PartitionedTables(spark, database, f"{fresh_workspace(spark, 'buckets')}/tables"))
    stored.store(wb.fact_sales, wb.dim_customer)
    return reports.star_of_customers(stored.sales(["segment"]), wb.dim_date, wb.dim_product, wb.dim_region, wb.dim_status)


# ------------------------------------------------------------------ dimensions and fact


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The daily calendar dimension."""
    return warehouse(spark, root).dim_date


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension."""
    return warehouse(spark, root).dim_product


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with its unknown member."""
    return warehouse(spark, root).dim_customer


def build_dim_region(spark: SparkSession, root: str) -> DataFrame:
    """The geography dimension."""
    return warehouse(spark, root).dim_region


def build_dim_courier(spark: SparkSession, root: str) -> DataFrame:
    """The courier dimension derived from cleaned orders."""
    return warehouse(spark, root).dim_courier


def build_dim_status(spark: SparkSession, root: str) -> DataFrame:
    """The five fixed order statuses."""
    return warehouse(spark, root).dim_status


def stamp_validity(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned product's validity window."""
    wb = warehouse(spark, root)
    return dimensions.stamp_validity(wb.clean_products.select("product_id"), wb.params)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense customer keys in registration order."""
    return dimensions.customer_keys(warehouse(spark, root).clean_customers).select("customer_id", "customer_key")


def add_unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension rows plus the placeholder customer."""
    wb = warehouse(spark, root)
    return dimensions.add_unknown_member(wb.dim_customer_members, wb.params).select(
        "customer_key", "customer_id", "full_name", "segment", "valid_from"
    )


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact; stored, with the orders dropped and the keys not found."""
    wb = warehouse(spark, root)
    return _keep(spark, BUILT, "fact_sales", fact.build_fact_sales(wb.annotated_sales), fact.fact_audit_counts(wb.rule_counts("annotated_sales")))


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """Stored product history: one row per version opened by a tracked change; replaced versions stay, closed."""
    wb = warehouse(spark, root)
    versions = scd2.product_versions(wb.raw.product_records, wb.raw.catalog_feeds, wb.params)
    return _keep(spark, BUILT, "product_versions", versions)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's list price month by month over its version history."""
    return scd2.price_history(scd2_apply(spark, root), DEFAULT_PARAMS)


def scd2_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the product version valid on its order date."""
    wb = warehouse(spark, root)
    versions = scd2.product_versions(wb.raw.product_records, wb.raw.catalog_feeds, wb.params)
    return scd2.version_lookup(wb.fact_sales, wb.dim_product, versions)


# ------------------------------------------------------------------ segments


def trailing_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered gross revenue per customer id over the trailing twelve months."""
    return warehouse(spark, root).trailing_revenue


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Revenue tier of each cleaned customer."""
    return warehouse(spark, root).segment_customers


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers per tier."""
    return segments.segment_distribution(warehouse(spark, root).segment_customers)


def modal_city(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent delivery city of each known courier."""
    return dimensions.modal_city(warehouse(spark, root).clean_orders)


# ------------------------------------------------------------------ reports


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue by month, season, region, zone and category."""
    return _keep(spark, REPORTING, "monthly_revenue", warehouse(spark, root).monthly_revenue)


def season_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per day in the sale season against the rest of the year, by category."""
    wb = warehouse(spark, root)
    return reports.season_uplift(wb.fact_sales, wb.dim_date, wb.dim_product, wb.dim_status)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by delivered revenue within year, quarter and category."""
    return _keep(spark, REPORTING, "top_products", warehouse(spark, root).top_products)


def courier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Courier deliveries, mean delay and late share per month."""
    return _keep(spark, REPORTING, "courier_performance", warehouse(spark, root).courier_performance)


def category_trend_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue year over year by the category and brand that products had when sold."""
    wb = warehouse(spark, root)
    versions = scd2.product_versions(wb.raw.product_records, wb.raw.catalog_feeds, wb.params)
    return reports.category_trend_as_sold(scd2.sold_versions(wb.fact_sales, wb.dim_product, versions), wb.dim_status)


def measure_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All fact measures by year, administrative region and segment."""
    wb = warehouse(spark, root)
    return reports.measure_rollup(wb.fact_sales, wb.dim_date, wb.dim_region, wb.dim_customer)


def sales_subtotals(spark: SparkSession, root: str, attributes: Sequence[str] = ("year", "category", "admin_region", "segment")) -> DataFrame:
    """All fact measures by every combination of the named attributes of dimensions."""
    wb = warehouse(spark, root)
    return slices.sales_subtotals(wb.fact_sales, wb.dimensions(), attributes)


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Returned and cancelled shares of sales by quarter, category and delivery region."""
    wb = warehouse(spark, root)
    return slices.return_rates(wb.fact_sales, wb.dim_date, wb.dim_product, wb.dim_region)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each channel and first month buy again, month by month."""
    wb = warehouse(spark, root)
    return slices.cohort_retention(wb.fact_sales, wb.dim_customer)


def basket_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Average delivered basket per customer segment."""
    wb = warehouse(spark, root)
    return reports.basket_by_segment(wb.fact_sales, wb.dim_customer, wb.dim_status)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct delivered customers per month."""
    wb = warehouse(spark, root)
    return reports.approx_monthly_active_customers(wb.fact_sales, wb.dim_date, wb.dim_status)


# ------------------------------------------------------------------ audits


def check_orphan_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose date key has no calendar row."""
    wb = warehouse(spark, root)
    return quality.check_orphan_dates(wb.fact_sales, wb.dim_date)


def check_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose product key has no product row."""
    wb = warehouse(spark, root)
    return quality.check_orphan_products(wb.fact_sales, wb.dim_product)


def check_orphan_customers(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose customer key has no customer row."""
    wb = warehouse(spark, root)
    return quality.check_orphan_customers(wb.fact_sales, wb.dim_customer)


def check_orphan_regions(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose region key has no region row."""
    wb = warehouse(spark, root)
    return quality.check_orphan_regions(wb.fact_sales, wb.dim_region)


def check_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Sales with a quantity of zero or less."""
    return quality.check_quantities(warehouse(spark, root).fact_sales)


def check_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Sales with a non-positive net or gross amount."""
    return quality.check_amounts(warehouse(spark, root).fact_sales)


def check_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose status is not one of the five defined ones."""
    wb = warehouse(spark, root)
    return quality.check_statuses(wb.fact_sales, wb.dim_status)


def check_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Product ids with more than one active row."""
    return quality.check_duplicate_products(warehouse(spark, root).dim_product)


def check_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with more than one active row."""
    return quality.check_duplicate_customers(warehouse(spark, root).dim_customer)


def check_vat(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose gross amount disagrees with net plus VAT."""
    wb = warehouse(spark, root)
    return quality.check_vat(wb.fact_sales, wb.params)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten integrity checks together."""
    wb = warehouse(spark, root)
    return quality.integrity_report(
        wb.fact_sales, wb.dim_date, wb.dim_product, wb.dim_customer, wb.dim_region, wb.dim_status, wb.params
    )


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, range, allowed-value, length and foreign-key rules of all warehouse tables."""
    wb = warehouse(spark, root)
    return quality.check_constraints(
        wb.dim_date, wb.dim_product, wb.dim_customer, wb.dim_region, wb.dim_courier, wb.dim_status,
        wb.fact_sales, wb.params,
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each built dimension (status aside) and of the fact."""
    wb = warehouse(spark, root)
    tables = {
        "dim_date": wb.dim_date,
        "dim_product": wb.dim_product,
        "dim_customer": wb.dim_customer,
        "dim_region": wb.dim_region,
        "dim_courier": wb.dim_courier,
        "fact_sales": wb.fact_sales,
    }
    return quality.row_counts(tables)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed or changed by every cleaning rule, per dataset."""
    from .plans.audit import cleaning_audit as audit

    return audit(warehouse(spark, root))


def quarantine_rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that yields no sale, with the first rule it failed."""
    from .plans.audit import quarantine

    return _keep(spark, AUDIT, "quarantined_order_lines", quarantine(warehouse(spark, root)))


def quarantine_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of newly built dimensions that break a column rule, stored before any dimension is."""
    wb = warehouse(spark, root)
    broken = quality.quarantine_dimension_rows(wb.dim_product, wb.dim_customer, wb.dim_region, wb.dim_courier)
    return _keep(spark, AUDIT, "forbidden_dimension_rows", broken)


def warehouse_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Type, default, nulls and distinct values of every column of the built warehouse tables."""
    store, _ = _store(spark, "dictionary")
    store.declare()
    wb = warehouse(spark, root)
    built = {**wb.dimensions(), "fact_sales": wb.fact_sales}
    del built["dim_status"]  # fixed rows, the same in every warehouse
    return quality.data_dictionary(built, column_defaults(wb.params))


def reconcile_reports_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Report totals next to the matching fact totals."""
    from .plans.audit import reconcile

    wb = warehouse(spark, root)
    return reconcile(wb.reports(), wb.fact_sales, wb.dim_status)


# ------------------------------------------------------------------ stored warehouse


def load_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Replace every stored dimension's rows; returns each stored row count."""
    store, _ = _store(spark, "load-dimension")
    store.declare()
    rebuild.load_dimensions(warehouse(spark, root), store)
    return quality.row_counts({n: store.table(n) for n in DIMENSIONS})


def load_fact(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored fact after auditing its constraints; returns the stored rows."""
    store, work = _store(spark, "load-fact")
    store.declare()
    wb = rebuild.load_dimensions(warehouse(spark, root), store)
    return rebuild.load_fact(wb, store, work)


def layout_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact stored partitioned by month and ordered by date and region, read back."""
    from .sinks.layout import write_fact_by_period

    work = fresh_workspace(spark, "layout-fact")
    return write_fact_by_period(warehouse(spark, root).fact_sales, f"{work}/fact_sales_by_period")


def index_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact for searches by any one key; returns what such searches find and open."""
    index = IndexedFact(PartitionedTables(spark, f"indexed_{uuid.uuid4().hex[:12]}", f"{fresh_workspace(spark, 'index')}/tables"))
    index.store(warehouse(spark, root).fact_sales)
    return search_costs(index)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse, then recompute and overwrite the three stored reports."""
    store, work = _store(spark, "refresh-reports")
    store.declare()
    wb = rebuild.staged_dimensions(rebuild.staged_build(RawTables(spark, root), DEFAULT_PARAMS), work)
    wb = rebuild.load_dimensions(wb, store)
    rebuild.load_fact(wb, store, work)
    stored = rebuild.refresh_reports(wb, store)
    return rebuild.object_counts(store, list(stored)).withColumnRenamed("object_name", "report_name")


def warehouse_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store every table and report; returns each stored object's row count."""
    store, work = _store(spark, "rebuild")
    return rebuild.full_rebuild(RawTables(spark, root), store, DEFAULT_PARAMS, work).counts


def list_warehouse_objects(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse, then list the objects of its namespaces."""
    store, work = _store(spark, "rebuild")
    rebuild.full_rebuild(RawTables(spark, root), store, DEFAULT_PARAMS, work)
    return store.list_objects()


def publish_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Write a rebuild to a fresh run folder and make it current only if all checks pass."""
    return rebuild.publish(RawTables(spark, root), published_store(spark), DEFAULT_PARAMS, fresh_workspace(spark, "published-run"))


def published_store(spark: SparkSession) -> WarehouseStore:
    """The store whose log of published runs every session with the same shared folder finds."""
    return WarehouseStore(spark, f"{checkpoint_root(spark)}/starmart/published")
