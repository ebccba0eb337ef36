import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import dense_keys, exact_median, in_any_range, keep_greatest, lookup_key, modal_value, position_bucket
from starmart.operators.dedup import keep_last_in_file_order, split_repeated


def test_keep_greatest_uses_total_order_and_keeps_columns(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", 2, "z"), (None, 5, "n"), (None, 7, "m")],
        "k string, pos long, v string",
    )
    got = sorted(keep_greatest(df, ["k"], ["pos"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in got] == [("a", 3, "y"), ("b", 2, "z"), (None, 7, "m")]
    assert keep_greatest(df, ["k"], ["pos"]).columns == ["k", "pos", "v"]


def test_keep_greatest_nulls_rank_lowest_unless_flagged(spark):
    df = spark.createDataFrame(
        [("g", dt.date(2024, 1, 1), 1), ("g", None, 2), ("h", dt.date(2024, 1, 1), 3), ("h", dt.date(2023, 1, 1), 9)],
        "k string, d date, pos long",
    )
    out = keep_greatest(df, ["k"], [F.col("d").isNull(), F.col("d"), F.col("pos")])
    assert sorted((r.k, r.pos) for r in out.collect()) == [("g", 2), ("h", 3)]


def test_dense_keys_are_gapless_in_order_across_buckets(spark):
    rows = [(i, f"id{i}") for i in [5, 1, 9, 3, 7, 2, 8, 4, 6, 10]]
    df = spark.createDataFrame(rows, "pos long, name string").repartition(3)
    keyed = dense_keys(df, "key", order=["pos"], bucket=[position_bucket("pos", width=3)])
    got = sorted((r.pos, r.key) for r in keyed.collect())
    assert got == [(i, i) for i in range(1, 11)]


def test_dense_keys_with_null_bucket_last(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 1), (None, 2), (dt.date(2024, 1, 1), 3), (None, 0)], "d date, pos long")
    missing = F.col("d").isNull()
    keyed = dense_keys(df, "key", order=[missing, "d", "pos"], bucket=[missing, "d", position_bucket("pos", 2)])
    assert sorted((r.pos, r.key) for r in keyed.collect()) == [(0, 3), (1, 2), (2, 4), (3, 1)]


def test_lookup_modes_never_add_rows(spark):
    facts = spark.createDataFrame([("o1", "p1"), ("o2", "p2"), ("o3", "zz")], "order_id string, pid string")
    dim = spark.createDataFrame([("p1", 1), ("p1", 4), ("p2", 2)], "pid string, key long")
    dropped = lookup_key(facts, dim, "pid", "pid", "key", "drop")
    assert sorted((r.order_id, r.key) for r in dropped.collect()) == [("o1", 4), ("o2", 2)]
    filled = lookup_key(facts, dim, "pid", "pid", "key", "default", 0)
    assert sorted((r.order_id, r.key) for r in filled.collect()) == [("o1", 4), ("o2", 2), ("o3", 0)]
    kept = lookup_key(facts, dim, "pid", "pid", "key", "null")
    assert sorted((r.order_id, r.key) for r in kept.collect()) == [("o1", 4), ("o2", 2), ("o3", None)]


def test_exact_median_even_count_is_mean_of_middles(spark):
    df = spark.createDataFrame([("a", 10.10), ("a", 10.11), ("b", 1.0), ("b", 3.0), ("b", 100.0), ("c", None)], "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_median("x").alias("m")).collect()}
    assert got["a"] == Decimal("10.105") and got["b"] == Decimal("3") and got["c"] is None


def test_modal_value_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("L1", "b"), ("L1", "a"), ("L1", "b"), ("L1", "a"), ("L2", "z"), ("L2", "y"), ("L2", "z")], "k string, v string")
    got = {r.k: r.m for r in modal_value(df, ["k"], "v", "m").collect()}
    assert got == {"L1": "a", "L2": "z"}


def test_overlapping_ranges_flag_once(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, d),) for d in range(1, 8)], "d date")
    ranges = spark.createDataFrame([(dt.date(2024, 3, 2), dt.date(2024, 3, 4)), (dt.date(2024, 3, 3), dt.date(2024, 3, 5))], "start_date date, end_date date")
    out = in_any_range(days, "d", ranges, "hit")
    got = sorted((r.d.day, r.hit) for r in out.collect())
    assert got == [(1, False), (2, True), (3, True), (4, True), (5, True), (6, False), (7, False)]


def test_rows_with_a_key_of_their_own_are_set_apart(spark):
    rows = [(f"k{i}", i) for i in range(1000)] + [("k5", 2000), ("k7", 7), (None, 1), (None, None)]
    df = spark.createDataFrame(rows, "k string, pos long").repartition(3)
    single, repeated = split_repeated(df, "k")
    assert sorted(map(str, single.unionByName(repeated).collect())) == sorted(map(str, df.collect()))
    keys = [r.k for r in repeated.collect()]
    assert [keys.count(k) for k in ("k5", "k7", None)] == [2, 2, 2] and len(keys) < 200
    last = {r.k: r.pos for r in keep_last_in_file_order(df, "k", "pos").collect()}
    assert last == {f"k{i}": i for i in range(1000)} | {"k5": 2000, None: 1}
