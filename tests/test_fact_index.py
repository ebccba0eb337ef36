import uuid

import pytest

from starmart.session import fresh_workspace
from starmart.sinks.fact_index import KEYS, IndexedFact, search_costs
from starmart.sinks.partitions import PartitionedTables


@pytest.fixture
def index(spark):
    return IndexedFact(PartitionedTables(spark, f"index_{uuid.uuid4().hex}", fresh_workspace(spark, "index") + "/tables"))


def test_searches_find_all_sales_in_few_files(spark, index):
    fact = spark.range(4000).selectExpr(
        "id as sale_id", "cast(20240101 + id % 28 as int) date_key", "if(id % 3 = 0, 7, id * 31 % 500) product_key",
        "id * 17 % 900 customer_key", "id * 7 % 24 region_key", "cast(id as decimal(12,2)) gross_amount",
    )
    index.store(fact, cell_sales=20)
    rows = fact.toPandas()
    assert index.sales().count() == len(rows)
    for r in search_costs(index).collect():
        same = rows[rows[r.key_column] == rows[r.key_column].max()]
        assert (r.key_value, r.sale_count, r.gross_revenue) == (rows[r.key_column].max(), len(same), same.gross_amount.sum())
        assert 1 <= r.files_read <= r.file_count / 2
    # A product with a third of all sales, and a value that does not occur.
    assert index.search("product_key", 7).count() == (rows.product_key == 7).sum()
    assert index.search("customer_key", -5).count() == 0


def test_an_empty_fact_has_nothing_to_find(spark, index):
    index.store(spark.createDataFrame([], "gross_amount decimal(12,2), " + ", ".join(f"{k} long" for k in KEYS)))
    assert search_costs(index).count() == 0
