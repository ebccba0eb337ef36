"""The sales fact and its dimensions against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from starmart.plans import conform, dimensions, fact
from starmart.settings import DEFAULT_PARAMS, UNKNOWN_CITY

D = dt.date
ORDERS = (
    "order_id string, line_no long, customer_id string, product_id string, order_date date, delivery_date date, quantity decimal(18,6), "
    "status string, delivery_city string, courier_id string, net_amount decimal(12,2), gross_amount decimal(12,2)"
)


def test_a_sale_needs_a_day_and_a_product_and_falls_back_for_the_rest(spark):
    def order(n, customer="C1", product="P1", day=D(2024, 5, 1), delivered=D(2024, 5, 4), quantity="2", status="livré", city="Lyon", courier="L1"):
        return (f"O{n}", 10 * n, customer, product, day, delivered, Decimal(quantity), status, city, courier, Decimal("10.00"), Decimal("12.00"))

    orders = [
        order(3),
        order(1, customer="merged away"),
        order(2, customer=None, city="Atlantis"),
        order(4, courier="L9", status="retourné", delivered=D(2024, 4, 30)),
        order(5, status="?", delivered=None, quantity="0.5"),
        order(6, day=D(2031, 1, 1)),
        order(7, product="p1"),
        order(8, product=None),
    ]
    days = spark.createDataFrame([(20240501,)], "date_key int")
    products = spark.createDataFrame([("P1", 7)], "product_id string, product_key long")
    people = spark.createDataFrame([("C1", 5), ("UNKNOWN", 0)], "customer_id string, customer_key long")
    regions = spark.createDataFrame([("Lyon", 3), (UNKNOWN_CITY, 4)], "city string, region_key long")
    couriers = spark.createDataFrame([("L1", 2)], "courier_id string, courier_key long")

    def build(regions):
        annotated = fact.annotated_sales(spark.createDataFrame(orders, ORDERS), days, products, people, regions, couriers, DEFAULT_PARAMS)
        return annotated, fact.build_fact_sales(annotated)

    annotated, sales = build(regions)
    columns = ["sale_id", "date_key", "product_key", "customer_key", "region_key", "courier_key", "status_key", "quantity", "delay_days"]
    assert sorted(tuple(r) for r in sales.select(columns).collect()) == [
        (1, 20240501, 7, 0, 3, 2, 1, 2, 3),
        (2, 20240501, 7, 0, 4, 2, 1, 2, 3),
        (3, 20240501, 7, 5, 3, 2, 1, 2, 3),
        (4, 20240501, 7, 5, 3, None, 3, 2, 0),
        (5, 20240501, 7, 5, 3, 2, 5, 0, None),
    ]
    counts = {r.rule: r.row_count for r in fact.fact_audit_counts(annotated.agg(*fact.fact_rule_counts())).collect()}
    assert counts == {"outside_calendar": 1, "unknown_products": 2, "unknown_customers": 2, "unknown_regions": 1, "rows_out": 5}
    # Without a region for unknown cities, the first one stands in.
    assert build(regions.where("region_key = 3"))[1].where("sale_id = 2").first().region_key == 1


def test_customers_are_keyed_by_registration_and_placed_by_city(spark):
    cities = spark.createDataFrame([("LYO", "Lyon", "Rhône", "Est", "Sud")], "city_code string, city string, province string, admin_region string, geo_zone string")
    aliases = spark.createDataFrame([], "entry_no long, alias string, city string")
    lookup = conform.dictionary_lookup(conform.alias_dictionary(cities, aliases), conform.CUSTOMERS)
    people = [
        ("C9", 1, "d'olive", "jean-luc", D(2023, 2, 1), " LYON ", "web", "26-35", "m", "Gold"),
        ("C8", 2, None, "ann", None, "lyo", None, "26-35", "f", "Silver"),
        ("C7", 3, "roe", "ann", D(2022, 1, 1), "Paris", "shop", "inconnu", "f", "Bronze"),
    ]
    schema = "customer_id string, line_no long, last_name string, first_name string, signup_date date, city string, acquisition_channel string, age_band string, gender string, segment string"
    found = {r.customer_key: r for r in dimensions.dim_customer(spark.createDataFrame(people, schema), cities, lookup, DEFAULT_PARAMS).collect()}
    told = {k: (r.customer_id, r.full_name, r.city, r.admin_region, r.segment) for k, r in found.items()}
    assert told == {
        0: ("UNKNOWN", "Client Inconnu", UNKNOWN_CITY, UNKNOWN_CITY, "Bronze"),
        1: ("C7", "Ann Roe", UNKNOWN_CITY, UNKNOWN_CITY, "Bronze"),
        2: ("C9", "Jean-Luc D'Olive", "Lyon", "Est", "Gold"),
        3: ("C8", None, "Lyon", "Est", "Silver"),
    }
    assert {(r.valid_from, r.valid_to, r.is_active) for k, r in found.items() if k} == {(D(2025, 1, 31), D(2099, 12, 31), True)}
    regions = [tuple(r) for r in dimensions.dim_region(cities, DEFAULT_PARAMS).collect()]
    assert regions == [(1, "Lyon", "Rhône", "Est", "Sud", DEFAULT_PARAMS.country)]


def test_products_are_keyed_by_first_appearance(spark):
    cleaned = spark.createDataFrame(
        [(p, f"name {p}", "Shoes", None, "b", "s", Decimal("5.00"), "FR", p != "P2") for p in ("P1", "P2", "P3")],
        "product_id string, product_name string, category string, subcategory string, brand string, supplier string, list_price decimal(10,2), origin_country string, is_active boolean",
    )
    seen = [("P1", dt.datetime(2024, 2, 1), 2, 1), ("P2", dt.datetime(2024, 1, 1), 1, 5), ("P3", dt.datetime(2024, 1, 1), 1, 2)]
    seen = spark.createDataFrame(seen, "product_id string, first_received_at timestamp_ntz, first_feed_id long, first_position int")
    found = dimensions.dim_product(cleaned, seen, DEFAULT_PARAMS).orderBy("product_key").collect()
    assert [(r.product_key, r.product_id, r.is_active, r.valid_from) for r in found] == [
        (1, "P3", True, D(2025, 1, 31)), (2, "P2", False, D(2025, 1, 31)), (3, "P1", True, D(2025, 1, 31)),
    ]
