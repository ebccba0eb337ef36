import uuid

from pyspark.sql import functions as F

from starmart import jobs
from starmart.session import fresh_workspace, store_counted
from starmart.sinks.customer_buckets import CustomerBuckets
from starmart.sinks.partitions import PartitionedTables



def test_sales_find_their_customers_without_moving(spark):
    tables = PartitionedTables(spark, f"buckets_{uuid.uuid4().hex}", fresh_workspace(spark, "buckets") + "/tables")
    # Customer 0 has a third of all sales, 60 to 69 have no row, some sales have no customer.
    fact = spark.range(900).selectExpr("id as sale_id", "cast(if(id % 3 = 0, 0, if(id % 100 = 1, null, id % 70)) as int) customer_key")
    customers = spark.range(60).selectExpr("cast(id as int) customer_key", "concat('s', id % 4) segment")
    stored = CustomerBuckets(tables)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # the second replaces the first
            stored.store(fact, customers, bucket_sales=200)
        joined = stored.sales(["segment"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        expected = fact.join(customers, "customer_key").select("sale_id", "customer_key", "segment")
        assert sorted(joined.select(expected.columns).collect()) == sorted(expected.collect())
        assert tables.read("busy_customers").count() == 1
        assert tables.read("sales_by_customer").count() + tables.read("sales_of_busy_customers").count() == 900
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_bucketed_star_join_has_the_rows_of_the_star_join(spark, smallest):
    found, expected = jobs.star_join_in_buckets(spark, smallest), jobs.star_join(spark, smallest)
    assert found.schema == expected.schema and expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_counts_are_taken_while_rows_are_written(spark):
    counts = [F.count("*").alias("all_rows"), F.count_if(F.col("id") % 2 == 0).alias("even")]
    for rows in (0, 1000):
        df = spark.range(rows).groupBy("id").count()
        stored, counted = store_counted(df, "counted", counts)
        assert counted.first().asDict() == {"all_rows": rows, "even": rows // 2} and stored.count() == rows
    empty = spark.createDataFrame([], "id long")
    assert store_counted(empty, "counted", counts)[1].first().all_rows == 0
