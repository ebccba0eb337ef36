import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import conform, customers, dimensions, fact, orders, products, quality, reports, segments
from starmart.settings import DEFAULT_PARAMS

P = DEFAULT_PARAMS

CITIES = [
    ("QLN", "Quillonne", "Q-Est", "Haute", "Nord", "1", "1"),
    ("TRN", "Térune", "Térune", "Val", "Sud", "NA", ""),
]
ALIASES = [(1, "quil", "Quercival"), (2, "quil", "Quillonne"), (3, "Ter", "Térune")]


def lookup(spark, which=conform.ORDERS):
    cities = spark.createDataFrame(CITIES, schemas.CITIES)
    aliases = spark.createDataFrame(ALIASES, schemas.CITY_ALIASES)
    return conform.dictionary_lookup(conform.alias_dictionary(cities, aliases), which)


def order_row(order_id, line_no, qty="2", price="10.00", status="livré", city="quillonne", courier="L001",
              od="2024-03-05", dd="2024-03-07", customer="C1", product="P1"):
    return (order_id, customer, product, od, qty, price, status, city, "carte", courier, dd, "f.csv", line_no,
            dt.datetime(2024, 3, 5, 8, 0))


def test_alias_dictionary_rules(spark):
    cities = spark.createDataFrame(CITIES, schemas.CITIES)
    aliases = spark.createDataFrame(ALIASES, schemas.CITY_ALIASES)
    d = {(r.dictionary, r.alias): r.city for r in conform.alias_dictionary(cities, aliases).collect()}
    assert d[("orders", "terune")] == "Térune"
    assert ("customers", "terune") not in d
    assert d[("customers", "TÉRUNE")] == "Térune" and d[("customers", "QLN")] == "Quillonne"
    assert d[("orders", "quil")] == "Quillonne" and d[("customers", "quil")] == "Quillonne"
    assert d[("orders", "Ter")] == "Térune"


def test_clean_orders_last_line_decides(spark):
    rows = [
        order_row("O1", 1, qty="2"),
        order_row("O1", 2, qty="-1"),  # last line invalid: the order disappears
        order_row("O2", 3, qty="2.5", price="10.00", city="  QUIL "),
        order_row("O2", 3, qty="2.5", price="10.00", city="  QUIL "),  # exact copy
        order_row("O3", 4, od="N/A"),
        order_row("O4", 5, courier="", city="terune", status=" DONE "),
        order_row("O5", 6, courier=None, city="Térune", status="done"),
    ]
    raw = spark.createDataFrame(rows, schemas.ORDER_ROWS)
    got = {r.order_id: r for r in orders.clean_orders(raw, lookup(spark), P).collect()}
    assert sorted(got) == ["O2", "O4", "O5"]
    o2 = got["O2"]
    assert (o2.quantity, o2.net_amount, o2.gross_amount, o2.delivery_city) == (Decimal("2.5"), Decimal("25.00"), Decimal("30.00"), "Quillonne")
    assert (got["O4"].courier_id, got["O4"].delivery_city, got["O4"].status) == ("-1", "Térune", "livré")
    assert (got["O5"].courier_id, got["O5"].delivery_city, got["O5"].status) == ("-1", "Non renseignée", "inconnu")


def test_order_audit_counts_follow_rule_order(spark):
    rows = [order_row("O1", 1), order_row("O1", 2, qty="x"), order_row("O2", 3, od="bad"), order_row("O3", 4, price="0"),
            order_row("O4", 5, courier=""), order_row("O4", 5, courier="")]
    raw = spark.createDataFrame(rows, schemas.ORDER_ROWS)
    ev = orders.evaluate_lines(orders.dedup_keep_last(raw), lookup(spark), P)
    got = {r.rule: r.row_count for r in orders.order_audit_counts(raw, ev.agg(*orders.order_rule_counts())).collect()}
    assert got["rows_in"] == 6 and got["duplicates_removed"] == 2
    assert got["undated_removed"] == 1 and got["quantity_removed"] == 1 and got["price_removed"] == 1
    assert got["couriers_filled"] == 1 and got["rows_out"] == 1


def shopper(cid, line_no, email, signup, gender="m", birth="1990-01-01", first="jean-luc", last="d'olive"):
    return (cid, last, first, email, birth, gender, "quillonne", "0600000000", signup, "web", line_no)


def test_email_merge_latest_signup_and_null_wins(spark):
    # Invented accounts for the test.
    rows = [
        shopper("C1", 1, "A@x.example", "2024-01-01"),
        shopper("C2", 2, "a@x.example ", None),
        shopper("C3", 3, "noemail", "2022-01-01"),
        shopper("C4", 4, "noemail", "2023-01-01"),
        shopper("C5", 5, None, "2021-01-01"),
        shopper("C6", 6, None, "2021-01-01"),
    ]
    df = spark.createDataFrame(rows, schemas.SHOPPERS)
    kept = sorted(r.customer_id for r in customers.dedup_latest_by_email(df).collect())
    assert kept == ["C2", "C4", "C6"]
    cleaned = {r.customer_id: r for r in customers.clean_customers(df, P).collect()}
    assert cleaned["C2"].email is None and cleaned["C4"].email is None
    assert customers.clean_customers(df, P).columns == [
        "customer_id", "line_no", "last_name", "first_name", "email", "birth_date", "age", "age_band",
        "gender", "city", "phone", "signup_date", "acquisition_channel",
    ]


def product_feed(spark):
    rec = lambda pid, cat, sub, price, active="true", name=None: (pid, name or f"name {pid}", cat, sub, "b", "s", price, "X", "2020-01-01", active)
    feeds = [
        (1, dt.date(2023, 1, 1), dt.datetime(2023, 1, 1, 9), "desk", [
            rec("P1", "mode", "a", 10.0), rec("P2", "mode", "a", 20.0), rec("P3", "mode", "a", None),
            rec("P4", "mode", "b", 100.0), rec("P5", "mode", "c", None)]),
        (2, dt.date(2023, 6, 1), dt.datetime(2023, 6, 1, 9), "desk", [rec("P1", " MODE ", "a", 12.0, active=" False ")]),
        (3, dt.date(2023, 6, 1), dt.datetime(2023, 6, 1, 9), "desk", []),
    ]
    return spark.createDataFrame(feeds, schemas.CATALOG_FEEDS)


def test_clean_products_current_record_and_median_fill(spark):
    from starmart.sources.tables import flatten_catalog_feeds

    recs = flatten_catalog_feeds(product_feed(spark))
    got = {r.product_id: r for r in products.clean_products(recs).collect()}
    assert got["P1"].list_price == Decimal("12.00") and got["P1"].is_active is False and got["P1"].category == "Mode"
    # Subcategory a has 12 and 20 once P1's current price is used: median 16.
    assert got["P3"].list_price == Decimal("16.00")
    # Subcategory c has no price: the category median over 12, 20, 100.
    assert got["P5"].list_price == Decimal("20.00")


def test_scd2_versions_open_on_change_only(spark):
    from starmart.plans.scd2 import product_versions
    from starmart.sources.tables import flatten_catalog_feeds

    feeds = product_feed(spark)
    v = product_versions(flatten_catalog_feeds(feeds), feeds, P)
    p1 = sorted((r.version, r.valid_from, r.valid_to, r.is_current) for r in v.where("product_id = 'P1'").collect())
    assert p1 == [(1, dt.date(2020, 1, 1), dt.date(2023, 6, 1), False), (2, dt.date(2023, 6, 1), dt.date(2099, 12, 31), True)]
    assert v.where("product_id = 'P2'").count() == 1


def test_dim_date_calendar_attributes(spark):
    events = spark.createDataFrame(
        [(1, "h", "holiday", dt.date(2021, 1, 1), dt.date(2021, 1, 1)), (2, "s", "season", dt.date(2021, 1, 1), dt.date(2021, 1, 3)),
         (3, "s2", "season", dt.date(2021, 1, 2), dt.date(2021, 1, 4))],
        schemas.CALENDAR_EVENTS,
    )
    d = dimensions.dim_date(spark, events, P)
    assert d.count() == 2192
    r = d.where("date_key = 20210101").first()
    assert (r.year, r.iso_week, r.day_name, r.month_name, r.is_weekend, r.is_holiday, r.in_season) == (2021, 53, "Friday", "January", False, True, True)
    assert d.where("in_season").count() == 4


def test_segments_thresholds(spark):
    cc = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "customer_id string")
    rev = spark.createDataFrame([("A", Decimal("15000.00")), ("B", Decimal("14999.99")), ("C", Decimal("5000.00"))], "customer_id string, revenue decimal(22,2)")
    got = {r.customer_id: (r.revenue, r.segment) for r in segments.segment_customers(cc, rev, P).collect()}
    assert got == {"A": (Decimal("15000.00"), "Gold"), "B": (Decimal("14999.99"), "Silver"), "C": (Decimal("5000.00"), "Silver"), "D": (Decimal("0.00"), "Bronze")}


def fact_rows(spark, rows):
    cols = "sale_id long, date_key int, product_key long, customer_key long, region_key long, courier_key long, quantity int, net_amount decimal(12,2), gross_amount decimal(12,2), delay_days int, status_key int"
    return spark.createDataFrame(rows, cols).withColumns({
        "shipping_cost": F.lit(Decimal("0")).cast("decimal(8,2)"), "discount_pct": F.lit(Decimal("0")).cast("decimal(5,2)")})


def test_top_products_ranks_share_ties(spark):
    f = fact_rows(spark, [(1, 20240105, 1, 0, 1, 1, 1, Decimal("7.50"), Decimal("9.00"), 1, 1),
                          (2, 20240105, 2, 0, 1, 1, 1, Decimal("7.50"), Decimal("9.00"), 1, 1),
                          (3, 20240105, 3, 0, 1, 1, 1, Decimal("4.17"), Decimal("5.00"), 1, 1)])
    dd = dimensions.dim_date(spark, spark.createDataFrame([], schemas.CALENDAR_EVENTS), P)
    dp = spark.createDataFrame([(1, "a", "C", "b1"), (2, "b", "C", "b2"), (3, "c", "C", "b3")], "product_key long, product_name string, category string, brand string")
    ranks = sorted((r.product_name, r.rank_in_category) for r in reports.top_products(f, dd, dp, dimensions.dim_status(spark)).collect())
    assert ranks == [("a", 1), ("b", 1), ("c", 3)]


def test_courier_performance_counts_late_share(spark):
    f = fact_rows(spark, [(1, 20240105, 1, 0, 1, 1, 1, Decimal("1"), Decimal("1.2"), 3, 1),
                          (2, 20240105, 1, 0, 1, 1, 1, Decimal("1"), Decimal("1.2"), 4, 3),
                          (3, 20240105, 1, 0, 1, 1, 1, Decimal("1"), Decimal("1.2"), None, 1),
                          (4, 20240105, 1, 0, 1, None, 1, Decimal("1"), Decimal("1.2"), 9, 1)])
    dd = dimensions.dim_date(spark, spark.createDataFrame([], schemas.CALENDAR_EVENTS), P)
    dc = spark.createDataFrame([(1, "L1", "Livreur L1", "Inconnu", "Quillonne")], schemas.DIM_COURIER)
    r = reports.courier_performance(f, dc, dd, dimensions.dim_status(spark), P).first()
    assert (r.deliveries, r.avg_delay_days, r.late_deliveries, r.late_pct) == (2, 3.5, 1, Decimal("50.00"))


def test_vat_check_tolerance(spark):
    f = fact_rows(spark, [(1, 1, 1, 1, 1, 1, 1, Decimal("100.00"), Decimal("120.02"), 1, 1),
                          (2, 1, 1, 1, 1, 1, 1, Decimal("100.00"), Decimal("120.03"), 1, 1),
                          (3, 1, 1, 1, 1, 1, 1, None, Decimal("1.00"), 1, 1)])
    assert quality.check_vat(f, P).first().problem_count == 1
    assert quality.check_amounts(f).first().problem_count == 0
    assert quality.check_quantities(f.withColumn("quantity", F.lit(0))).first().problem_count == 3


def test_duplicate_and_orphan_checks_fire(spark):
    dim = spark.createDataFrame([("P1", True), ("P1", True), ("P1", True), ("P2", True), ("P2", False)], "product_id string, is_active boolean")
    assert quality.check_duplicate_products(dim).first().problem_count == 1
    f = fact_rows(spark, [(1, 1, 1, 1, 1, 1, 1, Decimal("1"), Decimal("1.2"), 1, 1), (2, 1, 9, 1, 1, 1, 1, Decimal("1"), Decimal("1.2"), 1, 1),
                          (3, 1, None, 1, 1, 1, 1, Decimal("1"), Decimal("1.2"), 1, 1)])
    dp = spark.createDataFrame([(1,)], "product_key long")
    assert quality.check_orphan_products(f, dp).first().problem_count == 2
    ds = dimensions.dim_status(spark)
    assert quality.check_statuses(f.withColumn("status_key", F.when(F.col("sale_id") == 1, 7).otherwise(1)), ds).first().problem_count == 1
