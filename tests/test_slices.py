"""Sliced sales and a product history fed out of order, against values worked out by hand."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from starmart.plans import slices
from starmart.plans.scd2 import product_versions
from starmart.session import fresh_workspace
from starmart.settings import DEFAULT_PARAMS
from starmart.sinks.partitions import PartitionedTables
from starmart.sources.tables import flatten_catalog_feeds
from starmart.streaming.product_history import ProductHistory


@pytest.fixture(scope="module")
def sales(spark):
    """Ten finished January sales of one group, one sale in progress, two later ones; customer 0 is nobody known."""
    rows = [(20240131, 1, 1, 1, s, 1, "10.00", d) for s, d in [(1, 1)] * 4 + [(1, None)] * 2 + [(3, 5)] * 2 + [(2, None)] * 2]
    rows += [(20240131, 2, 1, 1, 4, 3, "7.00", None), (20240201, 1, 1, 1, 1, 1, "5.00", 2), (20240301, 1, 2, 0, 1, 2, "8.00", 4)]
    money = "decimal(12,2)"
    schema = f"date_key int, product_key long, region_key long, customer_key long, status_key int, quantity int, gross_amount {money}, delay_days int, net_amount {money}, shipping_cost decimal(8,2), discount_pct decimal(5,2)"
    rows = [(*r[:6], Decimal(r[6]), r[7], Decimal(r[6]), Decimal("0.50"), Decimal("1.00")) for r in rows]
    tables = {
        "dim_date": spark.createDataFrame([(20240131, 2024, 1), (20240201, 2024, 1), (20240301, 2024, 1)], "date_key int, year int, quarter int"),
        "dim_product": spark.createDataFrame([(1, None), (2, "Hats")], "product_key long, category string"),
        "dim_region": spark.createDataFrame([(1, "Haute", "Aville"), (2, "Val", "Bville")], "region_key long, admin_region string, city string"),
        "dim_customer": spark.createDataFrame([(0, None, None), (1, "web", "Cville")], "customer_key long, acquisition_channel string, city string"),
    }
    return spark.createDataFrame(rows, schema), tables


def test_subtotals_cover_every_combination(sales):
    fact, tables = sales
    found = {(r.attributes, r.category, r.city, r.dim_customer_city): r for r in slices.sales_subtotals(fact, tables, ["category", "city", "dim_customer.city"]).collect()}
    assert {k[0] for k in found} == {"", "category", "city", "dim_customer_city", "category,city", "category,dim_customer_city", "city,dim_customer_city", "category,city,dim_customer_city"}
    total, hats, none = found["", None, None, None], found["category", "Hats", None, None], found["category", None, None, None]
    assert (total.sale_count, total.units, total.gross_revenue, total.shipping_cost) == (13, 16, Decimal("120.00"), Decimal("6.50"))
    # Four delays of 1, two of 5, one of 2 and one of 4.
    assert total.avg_delay_days == 20 / 8 and total.avg_discount_pct == 1 and hats.avg_delay_days is None
    assert (hats.sale_count, none.sale_count) == (1, 12)
    assert found["city,dim_customer_city", None, "Bville", None].gross_revenue == 8
    assert [r.sale_count for r in slices.sales_subtotals(fact, tables, []).collect()] == [13]
    assert slices.sales_subtotals(fact.limit(0), tables, ["category"]).count() == 0


def test_unknown_attributes_are_refused(sales):
    for name in ("colour", "dim_date.city", "dim_colour.year"):
        with pytest.raises(slices.UnknownAttribute, match=name):
            slices.sales_subtotals(*sales, ["year", name])


def test_returns_are_measured_against_deliveries(sales):
    fact, tables = sales
    found = {(r.category, r.admin_region): r[4:] for r in slices.return_rates(fact.where("date_key = 20240131"), tables["dim_date"], tables["dim_product"], tables["dim_region"]).collect()}
    assert found == {
        (None, "Haute"): (6, 2, 2, 0, 0, Decimal("20.00"), Decimal("25.00"), Decimal("20.00")),
        ("Hats", "Haute"): (0, 0, 0, 1, 0, Decimal("0.00"), None, None),
    }


def test_cohorts_leave_out_unknown_customers(sales):
    fact, tables = sales
    found = sorted(tuple(r) for r in slices.cohort_retention(fact, tables["dim_customer"]).collect())
    january = dt.date(2024, 1, 1)
    assert found == [("web", january, 0, 1, 1, Decimal("60.00"), 1.0), ("web", january, 1, 1, 1, Decimal("5.00"), 1.0)]


def test_feeds_merged_in_any_order_give_one_history(spark):
    def feed(i, *products):
        listed = [dict(product_id=p, name=p, category="c", subcategory="s", brand=b, supplier="x", origin_country=None, created_date=None, active="true", list_price=1.0) for p, b in products]
        return (i, dt.date(2024, i, 1), dt.datetime(2024, i, 2), "desk", listed)

    # Alone, feed 3 changes nothing after feed 1; the late feed 2 makes it a change.
    rows = [feed(1, ("A", "old"), ("B", "b")), feed(2, ("A", "new")), feed(3, ("A", "old"), ("C", None))]
    record = "product_id string, name string, category string, subcategory string, brand string, supplier string, origin_country string, created_date string, active string, list_price double"
    feeds = spark.createDataFrame(rows, f"feed_id long, feed_date date, received_at timestamp_ntz, source string, products array<struct<{record.replace(' ', ':').replace(',:', ',')}>>")
    wanted = sorted(map(str, product_versions(flatten_catalog_feeds(feeds), feeds, DEFAULT_PARAMS).collect()))
    assert len(wanted) == 5
    history = ProductHistory(PartitionedTables(spark, f"history_{uuid.uuid4().hex}", fresh_workspace(spark, "history") + "/tables"), DEFAULT_PARAMS)
    history.merge(feeds.limit(0))
    for i in (3, 1, 2, 3):
        history.merge(feeds.where(f"feed_id = {i}"))
    assert sorted(map(str, history.versions().collect())) == wanted
