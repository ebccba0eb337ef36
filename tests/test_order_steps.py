"""Orders and sales are moved and stored no more often than they must be.  All rows are made up."""

from types import SimpleNamespace

from pyspark.sql import functions as F
from test_plans import P, lookup, order_row

from starmart import jobs, schemas
from starmart.operators import dense_keys
from starmart.operators.keys import stored_dense_keys, stored_position_keys
from starmart.plans import audit, fact, orders


def test_stored_keys_equal_dense_keys(spark):
    rows = spark.range(50).select((F.col("id") * 7 % 50).alias("pos")).repartition(3)
    bucket = F.floor(F.col("pos") / 8)
    wanted = dense_keys(rows, "key", order=["pos"], bucket=[bucket], start=5)
    found = stored_dense_keys(rows, "key", order=["pos"], bucket=bucket, start=5)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_give_the_keys_of_dense_keys_without_moving_rows(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 3000 * F.when(F.col("id") % 2 == 0, 1).otherwise(5) - 900).alias("pos")).distinct().repartition(3)
    wanted = dense_keys(rows, "key", order=["pos"], bucket=[F.floor(F.col("pos") / 100)], start=5)
    found = stored_position_keys(rows.localCheckpoint(), "key", "pos", start=5)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    assert "Exchange hashpartitioning" not in plan_of(found) and "Window" not in plan_of(found)


def test_repeated_missing_and_distant_positions_give_keys_too(spark, monkeypatch):
    repeated = spark.createDataFrame([(5,), (5,), (None,), (9,)], "pos long").localCheckpoint()
    assert sorted(r.key for r in stored_position_keys(repeated, "key", "pos").collect()) == [1, 2, 3, 4]
    monkeypatch.setattr("starmart.operators.keys.MOST_BLOCKS", 2)
    distant = spark.range(0, 9_000_000, 1_000_000).toDF("pos").localCheckpoint()
    assert {(r.pos, r.key) for r in stored_position_keys(distant, "key", "pos").collect()} == {(i * 1_000_000, i + 1) for i in range(9)}


def test_values_are_read_before_lines_are_shuffled(spark):
    lines = spark.createDataFrame([order_row("O1", 1), order_row("O1", 2)], schemas.ORDER_ROWS)
    last = orders.evaluate_last_lines(lines, lookup(spark), P)
    assert not {"order_date", "delivery_date", "quantity", "unit_price", "source_file"} & set(last.columns)
    assert [r.line_no for r in last.collect()] == [2]


def test_given_dimensions_leave_stored_orders_in_use(spark, smallest):
    build = jobs.warehouse(spark, smallest)
    evaluated = build.evaluated_orders
    assert build.with_tables(dim_region=build.dim_region).evaluated_orders is evaluated


def test_a_shuffle_by_customer_moves_no_ids_of_orders_and_products(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.lookup.LOOKUP_ROW_LIMIT", 0)
    known = "order_date date, order_id string, line_no long, product_id string, customer_id string, delivery_city string, courier_id string"
    texts = spark.createDataFrame([], f"{known}, quantity decimal(18,6), net_amount decimal(12,2), gross_amount decimal(12,2), delivery_date date, status string")
    days = spark.createDataFrame([(20240501,)], "date_key int")
    ids = [spark.createDataFrame([("a", 1)], f"{name} string, {key} long") for name, key in
           (("product_id", "product_key"), ("customer_id", "customer_key"), ("city", "region_key"), ("courier_id", "courier_key"))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(fact.unnumbered_sales(fact.annotated_sales(texts, days, *ids, P)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = plan.split("Exchange hashpartitioning(customer_id")[1].splitlines()[1]
    assert "net_amount" in moved and "order_id" not in moved and "_pid" not in moved and "product_id" not in moved


def test_sales_are_stored_without_columns_that_the_fact_lacks(spark, smallest):
    files = [f for f in jobs.warehouse(spark, smallest).fact_sales.inputFiles() if "/sales-" in f]
    assert set(spark.read.parquet(*files).columns) == {*fact.FACT_COLUMNS, "line_no"} - {"sale_id"}


def test_quarantine_shuffles_only_lines_of_orders_that_have_several(spark):
    lines = [order_row("O1", 1), order_row("O1", 2), order_row("O1", 2), order_row("O2", 3), order_row(None, 4), order_row(None, 5), order_row("O3", 6), order_row("O3", 6)]
    raw = SimpleNamespace(order_rows=spark.createDataFrame(lines, schemas.ORDER_ROWS))
    evaluated = spark.createDataFrame([], "line_no long, order_id string, reject string")
    annotated = spark.createDataFrame([], "line_no long, order_id string, in_calendar boolean, known_product boolean")
    found = audit.quarantine(SimpleNamespace(raw=raw, evaluated_orders=evaluated, annotated_sales=annotated))
    assert [tuple(r) for r in found.collect()] == [(1, "O1", "superseded")]
    assert "_marks" in plan_of(found).split("Exchange hashpartitioning(line_no")[1]
