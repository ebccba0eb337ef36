"""The stream of order files.  All rows are made up."""

from test_order_store import cleaned, lines_of, new_store
from test_plans import P, lookup, order_row

from starmart.plans import orders
from starmart.session import fresh_workspace
from starmart.streaming.order_files import run_order_stream


def test_a_stream_of_many_small_batches_gives_the_cleaned_orders(spark):
    store, work = new_store(spark), fresh_workspace(spark, "test")
    rows = [order_row(f"O{i % 7}", i, qty="x" if i % 5 == 0 else "2") for i in range(1, 13)]
    for half in (rows[6:], rows[:6]):
        lines_of(spark, half).repartition(3).write.mode("append").parquet(f"{work}/landing")
        run_order_stream(spark, f"{work}/landing", store, f"{work}/checkpoint", batch_bytes=1)
    wanted = orders.clean_orders(lines_of(spark, rows), lookup(spark), P)
    assert cleaned(store) == sorted((r.order_id, r.line_no) for r in wanted.collect())
