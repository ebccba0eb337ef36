"""Reports, dimensions and constraint rules against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans import audit, customers, dimensions, quality, reports, segments
from starmart.settings import DEFAULT_PARAMS

MONEY = "decimal(12,2)"


@pytest.fixture(scope="module")
def star(spark):
    """Five sales: three delivered in January (one in season), one cancelled, one delivered in February."""
    sale = (
        "sale_id long, date_key int, product_key long, customer_key long, region_key long, courier_key long, status_key int, "
        f"quantity int, net_amount {MONEY}, gross_amount {MONEY}, delay_days int, shipping_cost decimal(8,2), discount_pct decimal(5,2)"
    )
    sales = [
        (1, 20240110, 1, 1, 1, 1, 1, 2, "10.00", "12.00", 1),
        (2, 20240111, 1, 1, 1, 1, 1, 1, "20.00", "24.00", 4),
        (3, 20240120, 1, 0, 1, None, 1, 3, "5.00", "6.00", 9),
        (4, 20240110, 2, 2, 2, 2, 2, 1, "1.00", "1.20", None),
        (5, 20240205, 2, 2, 2, 2, 1, 5, "50.00", "60.00", None),
    ]
    zero = Decimal("0.00")
    rows = [(*r[:8], Decimal(r[8]), Decimal(r[9]), r[10], zero, zero) for r in sales]
    days = [(20240110, 10, 1, 1, 2024, "January", False), (20240111, 11, 1, 1, 2024, "January", False), (20240120, 20, 1, 1, 2024, "January", True), (20240205, 5, 2, 1, 2024, "February", False)]
    return {
        "fact": spark.createDataFrame(rows, sale),
        "days": spark.createDataFrame(days, "date_key int, day int, month int, quarter int, year int, month_name string, in_season boolean"),
        "products": spark.createDataFrame([(1, "boot", "Shoes", "b"), (2, "cap", "Hats", None)], "product_key long, product_name string, category string, brand string"),
        "people": spark.createDataFrame([(0, "Bronze"), (1, "Gold"), (2, "Bronze")], "customer_key long, segment string"),
        "regions": spark.createDataFrame([(1, "Haute", "Nord"), (2, "Val", "Sud")], "region_key long, admin_region string, geo_zone string"),
        "couriers": spark.createDataFrame([(1, "Livreur L1", "A"), (2, "Livreur L2", "B")], "courier_key long, courier_name string, coverage_zone string"),
        "statuses": spark.createDataFrame([(1, "livré"), (2, "annulé")], "status_key int, status_code string"),
    }


def test_monthly_revenue_splits_a_month_partly_in_season(star):
    found = reports.monthly_revenue(star["fact"], star["days"], star["regions"], star["products"], star["statuses"]).collect()
    got = {(r.month_name, r.in_season, r.geo_zone, r.category): (float(r.gross_revenue), float(r.net_revenue), r.active_customers, r.units, r.avg_basket, r.order_count) for r in found}
    assert got == {
        ("January", False, "Nord", "Shoes"): (36, 30, 1, 3, 18, 2),
        ("January", True, "Nord", "Shoes"): (6, 5, 1, 3, 6, 1),
        ("February", False, "Sud", "Hats"): (60, 50, 1, 5, 60, 1),
    }


def test_customers_of_a_group_are_counted_by_the_number_of_the_group(spark):
    schema = f"year int, month int, month_name string, in_season boolean, admin_region string, geo_zone string, category string, customer_key long, quantity int, net_amount {MONEY}, gross_amount {MONEY}"
    rows = [(2024, 1, "January", False, "Haute", None, category, customer, 1, Decimal(10), Decimal(12)) for category, customer in [(None, 1), (None, 1), (None, 2), ("Hats", 1), ("Hats", None)]]
    found = reports.revenue_totals(spark.createDataFrame(rows, schema))
    assert {(r.category, r.active_customers, r.order_count) for r in found.collect()} == {(None, 2, 3), ("Hats", 1, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [step for step in plan if "Aggregate(keys" in step and "customer_key" in step and "month_name" in step]


def test_star_join_needs_every_dimension_but_the_courier(star):
    args = [star["days"], star["products"], star["people"], star["regions"], star["statuses"]]
    found = {r.sale_id: r for r in reports.star_join(star["fact"], *args).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    assert tuple(found[4]) == (4, 2024, 1, 1, "Hats", None, "Bronze", "Val", "Sud", "annulé", Decimal("1.20"))
    args[1] = star["products"].where("product_key = 1")
    assert {r.sale_id for r in reports.star_join(star["fact"], *args).collect()} == {1, 2, 3}


def test_rollup_and_baskets(star):
    rolled = reports.measure_rollup(star["fact"], star["days"], star["regions"], star["people"]).collect()
    got = {(r.admin_region, r.segment): (r.sale_count, r.units, float(r.net_revenue), float(r.gross_revenue), r.avg_delay_days) for r in rolled}
    assert got == {("Haute", "Gold"): (2, 3, 30, 36, 2.5), ("Haute", "Bronze"): (1, 3, 5, 6, 9), ("Val", "Bronze"): (2, 6, 51, 61.2, None)}
    baskets = reports.basket_by_segment(star["fact"], star["people"], star["statuses"]).collect()
    assert {r.segment: (r.sale_count, r.customer_count, r.avg_basket) for r in baskets} == {"Gold": (2, 1, 18), "Bronze": (2, 2, 33)}


def test_report_totals_are_held_against_the_sales(star):
    made = {
        "monthly_revenue": reports.monthly_revenue(star["fact"], star["days"], star["regions"], star["products"], star["statuses"]),
        "top_products": reports.top_products(star["fact"], star["days"], star["products"], star["statuses"]),
        "courier_performance": reports.courier_performance(star["fact"], star["couriers"], star["days"], star["statuses"], DEFAULT_PARAMS),
    }
    got = {(r.report_name, r.measure): (float(r.report_total), float(r.fact_total)) for r in audit.reconcile(made, star["fact"], star["statuses"]).collect()}
    assert got == {
        ("monthly_revenue", "gross_revenue"): (102, 102), ("monthly_revenue", "net_revenue"): (85, 85),
        ("monthly_revenue", "units"): (11, 11), ("monthly_revenue", "order_count"): (4, 4),
        ("top_products", "units"): (11, 11), ("top_products", "gross_revenue"): (102, 102),
        ("courier_performance", "deliveries"): (2, 2),
    }
    made["monthly_revenue"] = made["monthly_revenue"].where("not in_season")
    got = {(r.report_name, r.measure): (float(r.report_total), float(r.fact_total)) for r in audit.reconcile(made, star["fact"], star["statuses"]).collect()}
    assert got[("monthly_revenue", "gross_revenue")] == (96, 102)


def test_active_customers_are_estimated_within_five_percent(spark, star):
    people = spark.range(40_000).selectExpr("20240110 as date_key", "id % 13000 as customer_key", "1 as status_key")
    few = spark.range(30).selectExpr("20240205 as date_key", "id % 3 as customer_key", "1 as status_key")
    found = reports.approx_monthly_active_customers(people.union(few), star["days"], star["statuses"]).collect()
    got = {r.month: r.active_customers_estimate for r in found}
    assert abs(got[1] - 13_000) <= 650 and got[2] == 3


def test_trailing_revenue_starts_twelve_months_before_the_latest_order(spark):
    d = dt.date
    rows = [("A", d(2023, 2, 28), "livré", "5.00"), ("A", d(2023, 2, 27), "livré", "100.00"), ("A", d(2023, 6, 1), "annulé", "7.00"),
            ("B", d(2024, 2, 29), "inconnu", "9.00"), ("a", d(2024, 1, 1), "livré", "1.00"), ("A", d(2024, 1, 1), "livré", "2.50")]
    orders = spark.createDataFrame([(c, o, s, Decimal(a)) for c, o, s, a in rows], f"customer_id string, order_date date, status string, gross_amount {MONEY}")
    found = {r.customer_id: r.revenue for r in segments.trailing_revenue(orders, DEFAULT_PARAMS).collect()}
    assert found == {"A": Decimal("7.50"), "a": Decimal("1.00")}


def test_couriers_are_numbered_by_id_with_their_usual_city(spark):
    orders = spark.createDataFrame([("l1", "B"), ("L1", "B"), ("L1", "A"), ("L2", "C"), ("L2", "C"), ("L2", "A"), ("-1", "A")], "courier_id string, delivery_city string")
    found = [tuple(r) for r in dimensions.dim_courier(orders).orderBy("courier_key").collect()]
    assert found == [
        (1, "-1", "Livreur Inconnu", "Inconnu", "Inconnue"), (2, "L1", "Livreur L1", "Inconnu", "A"),
        (3, "L2", "Livreur L2", "Inconnu", "C"), (4, "l1", "Livreur l1", "Inconnu", "B"),
    ]


def test_full_names_need_both_names(spark):
    names = spark.createDataFrame([("jean-luc", "d'arbes"), (None, "x"), ("x", None), (" élodie", "van  DER berg ")], "first_name string, last_name string")
    assert [r[0] for r in names.select(customers.full_name()).collect()] == ["Jean-Luc D'Arbes", None, None, "Élodie Van  Der Berg"]


def test_every_constraint_rule_counts_its_violations(spark, star):
    days = spark.createDataFrame([(1, 1, 1, 1), (2, 32, 13, 5), (None, 1, 1, 1), (3, 1, 1, 1), (3, 1, 1, 1)], "date_key int, day int, month int, quarter int")
    products = spark.createDataFrame([(1, "n" * 200), (1, "n" * 201)], "product_key long, product_name string")
    people = spark.createDataFrame([(1, "Gold"), (2, "gold"), (None, None)], "customer_key long, segment string")
    regions = spark.createDataFrame([(1,), (None,)], "region_key long")
    couriers = spark.createDataFrame([(1,), (1,), (1,)], "courier_key long")
    statuses = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y")], "status_key int, status_code string")
    sales = [(1, 1, 1, 1, 1, 1, 1, 1), (1, 9, 9, 9, 9, 9, 9, None), (None, None, None, None, None, None, None, 1)]
    fact = spark.createDataFrame(sales, "sale_id long, date_key int, product_key long, customer_key long, region_key long, courier_key long, status_key int, quantity int")
    fact = fact.selectExpr("*", "1 as net_amount", "1 as gross_amount")
    dims = [days, products, people, regions, couriers, statuses]
    got = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(*dims, fact, DEFAULT_PARAMS).collect()}
    keys = {"dim_date": (1, 2), "dim_product": (0, 2), "dim_customer": (1, 0), "dim_region": (1, 0), "dim_courier": (0, 3), "dim_status": (0, 2), "fact_sales": (1, 2)}
    wanted = {(t, rule): n for t, counts in keys.items() for rule, n in zip(("pk_not_null", "pk_unique"), counts)}
    wanted |= {("dim_date", f"{part}_range"): 1 for part in ("day", "month", "quarter")}
    wanted |= {("fact_sales", f"fk_{d}"): 1 for d in ("date", "product", "customer", "region", "courier", "status")}
    wanted |= {("dim_product", "product_name_length"): 1, ("dim_customer", "segment_allowed"): 2, ("dim_status", "code_unique"): 2, ("fact_sales", "measures_not_null"): 1}
    assert got == wanted
    with pytest.raises(quality.ConstraintViolation, match="dim_customer.segment_allowed=2"):
        quality.enforce_dimensions(dims, DEFAULT_PARAMS)
