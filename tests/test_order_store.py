"""Merges into the stored cleaned orders.  All rows are made up."""

import uuid

from test_plans import P, lookup, order_row

from starmart import schemas
from starmart.session import fresh_workspace
from starmart.sinks.partitions import PartitionedTables
from starmart.streaming.incremental import DECISIONS, PART, CleanedOrdersStore


def new_store(spark):
    tables = PartitionedTables(spark, f"test_{uuid.uuid4().hex[:12]}", f"{fresh_workspace(spark, 'test')}/tables")
    return CleanedOrdersStore(tables, lookup(spark), P)


def lines_of(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_ROWS)


def cleaned(store):
    return sorted((r.order_id, r.line_no) for r in store.cleaned().collect())


def test_a_merge_writes_its_batch_alone(spark):
    store = new_store(spark)
    store.merge(lines_of(spark, [order_row(f"O{i}", i) for i in range(1, 9)]))
    batch = lines_of(spark, [order_row("O1", 11, qty="-1"), order_row("O2", 12), order_row("O9", 13)])
    wanted = [("O2", 12), *((f"O{i}", i) for i in range(3, 9)), ("O9", 13)]
    for _ in range(2):
        store.merge(batch)
        assert cleaned(store) == wanted
    assert [r[1] for r in store.tables.read(DECISIONS).groupBy(PART).count().orderBy(PART).collect()] == [8, 3, 3]
    store.fold()
    assert store.tables.read(DECISIONS).count() == 9 and cleaned(store) == wanted
    for i in range(20, 50, 10):
        store.merge(lines_of(spark, [order_row(f"P{n}", n) for n in range(i, i + 10)]))
    assert len(store.tables.parts(DECISIONS)) == 1 and len(cleaned(store)) == 38
