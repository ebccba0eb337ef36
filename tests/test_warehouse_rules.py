"""Rules of the stored warehouse and its reports, on small made-up rows."""

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.operators.lookup import lookup_key
from starmart.plans import customers, quality, rebuild, reports, scd2
from starmart.settings import DEFAULT_PARAMS
from starmart.sinks.store import WarehouseStore, column_defaults, ddl_columns
from starmart.sources.tables import RawTables

TABLES = ("order_rows", "shoppers", "catalog_feeds", "cities", "city_aliases", "calendar_events")


def test_an_empty_catalog_leaves_stored_products(spark, smallest, tmp_path):
    before = {r.table_name: r.row_count for r in jobs.load_dimension(spark, smallest).collect()}
    for name in TABLES:
        table = spark.read.parquet(f"{smallest}/{name}.parquet")
        (table.limit(0) if name == "catalog_feeds" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    after = {r.table_name: r.row_count for r in jobs.load_dimension(spark, str(tmp_path)).collect()}
    assert before["dim_product"] == after["dim_product"] > 0


def test_load_time_does_not_depend_on_the_clients_clock(spark, smallest, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = jobs.build_fact_sales(spark, smallest).select(F.col("loaded_at").cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-01-31 02:00:00"


def test_lookup_keeps_every_row_once(spark):
    rows = spark.createDataFrame([(i, "hot" if i < 90 else None if i < 95 else "gone") for i in range(100)], "n int, code string")
    dim = spark.createDataFrame([("hot", 1), ("hot", 7), ("cold", 2)], "code_id string, code_key long")
    found = lookup_key(rows, dim, "code", "code_id", "code_key", on_missing="default", default=0)
    assert {r.code_key: r["count"] for r in found.groupBy("code_key").count().collect()} == {7: 90, 0: 10}
    assert lookup_key(rows, dim, "code", "code_id", "code_key", on_missing="drop").count() == 90


def test_season_uplift_compares_days(spark):
    days = spark.createDataFrame([(1, 2023, True), (2, 2023, False), (3, 2023, False), (4, 2024, False)], "date_key int, year int, in_season boolean")
    products = spark.createDataFrame([(1, "Shoes"), (2, None)], "product_key long, category string")
    statuses = spark.createDataFrame([(1, "livré"), (2, "annulé")], "status_key int, status_code string")
    sales = [(1, 1, 1, "30.00"), (2, 1, 1, "10.00"), (2, 1, 2, "99.00"), (1, 2, 1, "5.00"), (4, 1, 1, "8.00")]
    fact = spark.createDataFrame([(d, p, s, Decimal(a)) for d, p, s, a in sales], "date_key int, product_key long, status_key int, gross_amount decimal(12,2)")
    found = {(r.year, r.category): (float(r.season_revenue), float(r.other_revenue), r.season_days, r.other_days, r.uplift) for r in reports.season_uplift(fact, days, products, statuses).collect()}
    assert found == {(2023, "Shoes"): (30, 10, 1, 2, 6.0), (2023, None): (5, 0, 1, 2, None), (2024, "Shoes"): (0, 8, 0, 1, None)}


def test_prices_are_those_of_the_months_last_day(spark):
    d = dt.date
    versions = [("P1", 1, Decimal("5.00"), d(2020, 1, 1), d(2020, 3, 31)), ("P1", 2, None, d(2020, 3, 31), d(2020, 4, 10)), ("P1", 3, Decimal("7.00"), d(2020, 4, 10), d(9999, 12, 31))]
    table = spark.createDataFrame(versions, "product_id string, version int, list_price decimal(10,2), valid_from date, valid_to date")
    found = {r.month: (r.version, r.list_price) for r in scd2.price_history(table, DEFAULT_PARAMS).collect()}
    assert len(found) == 61 and max(found) == d(2025, 1, 1)
    assert [found[d(2020, m, 1)][0] for m in (1, 2, 3, 4, 5)] == [1, 1, 2, 3, 3] and found[d(2020, 3, 1)][1] is None


def test_accounts_merge_only_by_a_well_shaped_email(spark):
    people = [("C1", "Ann@x.test ", "2024-01-01", 1), ("C2", "ann@x.test", "2024-05-01", 2), ("C3", "noemail", None, 3), ("C4", "noemail", None, 4), ("C5", None, None, 5)]
    shoppers = spark.createDataFrame(people, "customer_id string, email string, signup_date string, line_no long")
    sales = [("C1", "livré", "10.00"), ("C1", "livré", "2.50"), ("C1", "annulé", "9.00"), ("gone", "livré", "1.00")]
    orders = spark.createDataFrame([(c, s, Decimal(a)) for c, s, a in sales], "customer_id string, status string, gross_amount decimal(12,2)")
    found = {r[0]: (r[1], r[2], float(r[3])) for r in customers.customer_identity_map(shoppers, orders).collect()}
    assert found == {"C1": ("C2", 2, 12.5), "C2": ("C2", 0, 0), "C3": ("C3", 0, 0), "C4": ("C4", 0, 0), "C5": ("C5", 0, 0)}


def test_revenue_stays_with_the_category_at_the_time_of_sale(spark):
    statuses = spark.createDataFrame([(1, "livré"), (2, "annulé")], "status_key int, status_code string")
    products = spark.createDataFrame([(1, "P1")], "product_key long, product_id string")
    d = dt.date
    versions = [("P1", 1, "Shoes", None, d(2020, 1, 1), d(2024, 2, 1)), ("P1", 2, "Boots", None, d(2024, 2, 1), d(2099, 12, 31))]
    versions = spark.createDataFrame(versions, "product_id string, version int, category string, brand string, valid_from date, valid_to date")
    sales = [(20230110, 1, "10.00"), (20240110, 1, "15.00"), (20240131, 2, "99.00"), (20240201, 1, "7.00")]
    fact = spark.createDataFrame([(k, 1, s, 2, Decimal(a)) for k, s, a in sales], "date_key int, product_key long, status_key int, quantity int, gross_amount decimal(12,2)")
    trend = reports.category_trend_as_sold(scd2.sold_versions(fact, products, versions), statuses)
    found = {(r.year, r.quarter, r.category): (r.units, float(r.gross_revenue), r.yoy_ratio) for r in trend.collect()}
    assert found == {(2023, 1, "Shoes"): (2, 10, None), (2024, 1, "Shoes"): (2, 15, 1.5), (2024, 1, "Boots"): (2, 7, None)}


def test_each_broken_column_rule_is_listed(spark):
    rows = [(1, "P" * 20, "n" * 200, "c" * 101), (2, "P" * 21, None, None), (3, None, "é" * 201, "ok")]
    table = spark.createDataFrame(rows, "product_key long, product_id string, product_name string, category string")
    found = {(r.row_key, r.column_name, r.rule) for r in quality.forbidden_rows("dim_product", table, "product_key").collect()}
    assert found == {(1, "category", "too_long"), (2, "product_id", "too_long"), (2, "product_name", "not_null"), (3, "product_id", "not_null"), (3, "product_name", "too_long")}


def test_every_integrity_check_counts_its_problems(spark):
    good = (20240101, 1, 1, 1, 1, 1, "10.00", "12.00")
    bad = [(1, 1, 1, 1, 1, 1, "10.00", "12.00"), (20240101, 9, 1, 1, 1, 1, "10.00", "12.00"), (20240101, None, 1, 1, 1, 1, "10.00", "12.00"),
           (20240101, 1, 9, 1, 1, 1, "10.00", "12.00"), (20240101, 1, 1, 9, 1, 1, "10.00", "12.00"), (20240101, 1, 1, 1, 9, 1, "10.00", "12.00"),
           (20240101, 1, 1, 1, 1, 0, "10.00", "12.00"), (20240101, 1, 1, 1, 1, 1, "0.00", "0.00"), (20240101, 1, 1, 1, 1, 1, "10.00", "12.03")]
    schema = "date_key int, product_key long, customer_key long, region_key long, status_key int, quantity int, net_amount decimal(12,2), gross_amount decimal(12,2)"
    fact = spark.createDataFrame([(*r[:6], Decimal(r[6]), Decimal(r[7])) for r in [good, good, *bad]], schema)
    days = spark.createDataFrame([(20240101,)], "date_key int")
    products = spark.createDataFrame([(1, "P", True), (2, "P", True), (3, "Q", False), (4, "Q", True)], "product_key long, product_id string, is_active boolean")
    people = spark.createDataFrame([(1, "C", True), (2, "C", True)], "customer_key long, customer_id string, is_active boolean")
    regions = spark.createDataFrame([(1,)], "region_key long")
    statuses = spark.createDataFrame([(1, "livré")], "status_key int, status_code string")
    found = {r.check_name: r.problem_count for r in quality.integrity_report(fact, days, products, people, regions, statuses, DEFAULT_PARAMS).collect()}
    assert found == {"check_orphan_products": 2, **{f"check_{c}": 1 for c in ("orphan_dates", "orphan_customers", "orphan_regions", "quantities", "amounts", "statuses", "duplicate_products", "duplicate_customers", "vat")}}


def test_a_row_stored_without_some_columns_gets_their_defaults(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    ddl = ddl_columns(schemas.DIM_PRODUCT, column_defaults(DEFAULT_PARAMS))
    spark.sql(f"CREATE TABLE default.products_with_defaults ({ddl}) USING parquet LOCATION '{store.path('t', 'p')}'")
    try:
        spark.sql("INSERT INTO default.products_with_defaults (product_key, product_id) VALUES (1, 'P1')")
        row = spark.table("default.products_with_defaults").first()
        assert (row.is_active, row.valid_from, row.valid_to, row.brand) == (True, dt.date(2025, 1, 31), dt.date(2099, 12, 31), None)
    finally:
        spark.sql("DROP TABLE default.products_with_defaults")


def test_a_run_becomes_current_as_a_whole_and_only_if_checks_pass(spark, smallest, tmp_path):
    store = WarehouseStore(spark, f"{tmp_path}/store")
    assert store.published_tables() == {}
    result = rebuild.publish(RawTables(spark, smallest), store, DEFAULT_PARAMS, f"{tmp_path}/run1").collect()
    assert len(result) == 10 and all(r.is_current for r in result)
    sales = store.published_tables()["fact_sales"].count()
    assert sales > 0 and len(store.published_tables()) == 10
    assert spark.read.parquet(f"{tmp_path}/run1/{rebuild.SET_ASIDE}").where("quantity > 0").isEmpty()
    for name in TABLES:
        table = spark.read.parquet(f"{smallest}/{name}.parquet")
        # A price that rounds to an amount of 0, which an integrity check forbids.
        price = F.when(F.col("quantity") == "1", "0.001").otherwise(F.col("unit_price")) if name == "order_rows" else None
        (table if price is None else table.withColumn("unit_price", price)).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    rejected = rebuild.publish(RawTables(spark, f"{tmp_path}/raw"), store, DEFAULT_PARAMS, f"{tmp_path}/run2").collect()
    assert len(rejected) == 10 and not any(r.is_current for r in rejected)
    assert store.published_tables()["fact_sales"].count() == sales


def test_a_replaced_table_never_disappears(spark, tmp_path, monkeypatch):
    store = WarehouseStore(spark, str(tmp_path))
    store.save("audit", "moved", spark.range(3))
    asked = []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, run=type(spark).sql: asked.append(text) or run(self, text, *args))
    store.save("audit", "moved", spark.range(5))
    assert spark.table("audit.moved").count() == 5
    assert any("SET LOCATION" in text for text in asked) and not any("DROP" in text for text in asked)


def test_built_tables_are_stored_and_replaced(spark, smallest):
    for _ in range(2):
        cleaned = jobs.clean_products(spark, smallest).count()
        assert spark.table("built.clean_products").count() == cleaned
    counts = {r.rule: r.row_count for r in spark.table("audit.clean_products_counts").collect()}
    assert counts["rows_out"] == cleaned
    report = jobs.monthly_revenue(spark, smallest)
    assert spark.table("reporting.monthly_revenue").count() == report.count() > 0
