import uuid

from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.plans import rebuild
from starmart.session import fresh_workspace
from starmart.settings import DEFAULT_PARAMS
from starmart.sinks.layout import LAYOUT_COLUMNS, write_fact_by_period
from starmart.sinks.store import WarehouseStore
from starmart.sources.tables import RawTables


def test_quarantine_and_sales_cover_every_line(spark, smallest):
    lines = spark.read.parquet(f"{smallest}/order_rows.parquet").select("line_no").distinct().count()
    quarantined = jobs.quarantine_rejected_orders(spark, smallest)
    sales = jobs.build_fact_sales(spark, smallest).count()
    assert quarantined.count() + sales == lines
    assert quarantined.select("line_no").distinct().count() == quarantined.count()


def test_cleaning_audit_agrees_with_outputs(spark, smallest):
    audit = {(r.dataset, r.rule): r.row_count for r in jobs.cleaning_audit(spark, smallest).collect()}
    assert audit[("orders", "rows_out")] == jobs.clean_orders(spark, smallest).count()
    assert audit[("customers", "rows_out")] == jobs.clean_customers(spark, smallest).count()
    assert audit[("fact", "rows_out")] == jobs.build_fact_sales(spark, smallest).count()
    o = {k[1]: v for k, v in audit.items() if k[0] == "orders"}
    assert o["rows_in"] - o["duplicates_removed"] - o["undated_removed"] - o["quantity_removed"] - o["price_removed"] == o["rows_out"]


def test_loads_replace_rows_and_skip_empty_input(spark, smallest):
    store = WarehouseStore(spark, fresh_workspace(spark, "test-store"))
    store.declare()
    wb = jobs.warehouse(spark, smallest)
    for _ in range(2):
        rebuild.load_dimensions(wb, store)
    assert store.table("dim_region").count() == 24
    assert store.load_table("dim_region", wb.dim_region.limit(0)) is False
    assert store.table("dim_region").count() == 24
    assert store.table("dim_date").columns == schemas.DIM_DATE.fieldNames()


def test_rebuild_stores_every_object_and_lists_them(spark, smallest):
    counts = {r.object_name: r.row_count for r in jobs.warehouse_full_rebuild(spark, smallest).collect()}
    assert counts["fact_sales"] == jobs.build_fact_sales(spark, smallest).count()
    assert counts["dim_status"] == 5 and counts["dim_date"] == 2192
    listed = {(r.namespace, r.object_name, r.kind) for r in jobs.list_warehouse_objects(spark, smallest).collect()}
    assert ("warehouse", "fact_sales", "table") in listed and ("reporting", "top_products", "report") in listed
    assert len(listed) == 10


def test_layout_keeps_rows_and_filters(spark, smallest):
    fact = jobs.build_fact_sales(spark, smallest)
    stored = write_fact_by_period(fact, fresh_workspace(spark, "test-layout") + f"/{uuid.uuid4().hex}")
    assert stored.count() == fact.count()
    p = stored.select(F.max("period")).first()[0]
    by_period = stored.where(F.col("period") == p).count()
    assert by_period == fact.where((F.col("date_key") / 100).cast("int") == p).count()
    assert stored.where("region_key = 3").count() == fact.where("region_key = 3").count()


def test_another_session_reads_what_the_job_published(spark, smallest):
    counts = {r.object_name: r.row_count for r in jobs.publish_warehouse_run(spark, smallest).where("is_current").collect()}
    assert len(counts) == 10
    other = spark.newSession()
    assert jobs.published_store(other).open_published() == sorted(counts)
    assert {name: other.table(name).count() for name in counts} == counts
    assert other.table("fact_sales").where("quantity <= 0 or quantity is null").isEmpty()


def test_a_published_run_holds_its_sales_once(spark, smallest, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "store"))
    counts = rebuild.publish(RawTables(spark, smallest), store, DEFAULT_PARAMS, str(tmp_path / "run"))
    written = sum(spark.read.parquet(str(folder)).count() for folder in (tmp_path / "run").rglob("*") if folder.name in ("fact_sales", rebuild.SET_ASIDE))
    aside = spark.read.parquet(str(tmp_path / "run" / rebuild.SET_ASIDE)).count()
    assert written == aside + counts.where("object_name = 'fact_sales'").first().row_count


def test_every_sale_matches_one_product_version(spark, smallest):
    sales = jobs.build_fact_sales(spark, smallest)
    matched = jobs.scd2_lookup(spark, smallest)
    assert matched.count() == sales.count()
    assert matched.select("sale_id").distinct().count() == sales.count()
    versions = jobs.scd2_apply(spark, smallest)
    current = versions.where("is_current").groupBy("product_id").count()
    assert current.where("count <> 1").count() == 0


def test_filters_of_stored_months_are_as_small_as_their_keys_allow(spark, tmp_path):
    keys = [F.col("id").alias(c) for c in LAYOUT_COLUMNS if c not in ("period", "date_key")]
    fact = spark.range(100).select(*keys, (F.lit(20240101) + F.col("id") % 2 * 100).alias("date_key"))
    assert write_fact_by_period(fact, str(tmp_path / "sales")).count() == 100
    files = list((tmp_path / "sales").rglob("*.parquet"))
    assert len(files) >= 2 and max(f.stat().st_size for f in files) < 200_000
