"""Linked accounts, lasting customer keys, city suggestions and partitioned tables, on made-up rows."""

import datetime as dt
import uuid

import pytest

from starmart.functions import strip_accents
from starmart.operators.groups import linked_groups
from starmart.plans import conform
from starmart.plans.customers import linked_accounts
from starmart.plans.key_map import CustomerKeyMap
from starmart.session import fresh_workspace
from starmart.sinks.partitions import PartitionedTables


@pytest.fixture
def tables(spark):
    return PartitionedTables(spark, f"tables_{uuid.uuid4().hex}", fresh_workspace(spark, "tables") + "/tables")


def test_accounts_match_by_email_or_two_other_details(spark):
    rows = [
        ("C1", "Ann@x.org ", "Doe", "Ann", "1990-01-01", "01 02"),
        ("C2", " ann@X.org", "Roe", "Ann", None, None),
        # Phone and birth date, then name and phone: one chain from C1 to C4.
        ("C3", None, "Poe", "Ann", "1990-01-01", "(01)02"),
        ("C4", "noemail", "POE", "ann", "no date", "0102"),
        # Only one detail each, or placeholders.
        ("C5", "noemail", "Doe", "Ann", "1980-05-05", None),
        ("C6", "", "", "", None, ""),
        ("C7", "", "", "", None, "--"),
    ]
    shoppers = spark.createDataFrame(rows, "customer_id string, email string, last_name string, first_name string, birth_date string, phone string")
    found = {r.customer_id: (r.person_id, r.account_count) for r in linked_accounts(shoppers).collect()}
    assert found == {**{f"C{i}": ("C1", 4) for i in range(1, 5)}, **{f"C{i}": (f"C{i}", 1) for i in range(5, 8)}}
    assert linked_accounts(shoppers.limit(0)).count() == 0


def test_groups_of_long_chains_and_common_features(spark):
    shared = [(i, f"link {i}") for i in range(1, 30)] + [(i + 1, f"link {i}") for i in range(1, 30)] + [(100 + i, "common") for i in range(300)]
    shared += [(900, "alone"), (901, None), (None, "common")]
    found = {r.item: r.first for r in linked_groups(spark.createDataFrame(shared, "item long, feature string")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{100 + i: 100 for i in range(300)}, 900: 900}


def test_customers_keep_their_keys(spark, tables):
    def customers(*rows):
        return spark.createDataFrame([(c, dt.date(2024, m, 1) if m else None, i) for i, (c, m) in enumerate(rows)], "customer_id string, signup_date date, line_no long")

    keys = CustomerKeyMap(tables)
    for batch in (customers(), customers(("B", 2), ("A", 3), ("Z", None)), customers(("D", 5), ("A", 3), ("C", 1)), customers(("C", 1), ("D", 5))):
        keys.number(batch)
    assert {r.customer_id: r.customer_key for r in keys.keys().collect()} == {"B": 1, "A": 2, "Z": 3, "C": 4, "D": 5}


def test_unknown_cities_get_the_nearest_names(spark):
    cities = spark.createDataFrame([("Évreux",), ("Evrons",), ("Lyon",), ("Ay",)], "city string")
    known = spark.createDataFrame([("orders", "lyon", "Lyon"), ("orders", "lugdunum", "Lyon")], "dictionary string, alias string, city string")
    texts = ["ÉVREUX", "evreu", "evrens", " Lyon ", "Lugdunum", "yLon", "x", "nowhere", "evreuxxx" * 40, None, " "]
    typed = spark.createDataFrame([("orders", t) for t in [*texts, "evreu"]] + [("customers", "lyon")], "dictionary string, city string")
    found = {(r.dictionary, r.typed_city, r.suggested_city, r.row_count, r.distance) for r in conform.suggest_cities(typed, known, cities).collect()}
    assert found == {
        ("orders", "évreux", "Évreux", 1, 0),
        ("orders", "evreu", "Évreux", 2, 1),
        ("orders", "evrens", "Evrons", 1, 1),
        ("orders", "ylon", "Lyon", 1, 2),
        ("orders", "x", "Ay", 1, 2),
        ("orders", "nowhere", None, 1, None),
        ("orders", "evreuxxx" * 40, None, 1, None),
        ("customers", "lyon", "Lyon", 1, 0),
    }


def test_accents_go_and_other_letters_stay(spark):
    row = spark.createDataFrame([("ÀÉîõŷ é ß ø 漢",)], "t string").select(strip_accents("t")).first()
    assert row[0] == "AEioy e ß ø 漢"


def test_only_touched_partitions_are_replaced(spark, tables):
    assert tables.read("t") is None
    tables.replace("t", spark.range(10).selectExpr("id", "id % 3 as part"), "part", range(3))
    files = {f for f in tables.read("t").where("part = 0").inputFiles()}
    # Partition 1 loses all its rows, 2 gets others and 5 is new.
    tables.replace("t", spark.sql("select 50L as id, 2L as part union all select 51L, 5L"), "part", [1, 2, 5])
    assert sorted(map(tuple, tables.read("t").collect())) == [(0, 0), (3, 0), (6, 0), (9, 0), (50, 2), (51, 5)]
    assert {f for f in tables.read("t").where("part = 0").inputFiles()} == files


def test_partitions_are_rewritten_from_their_own_rows(spark, tables):
    tables.rewrite("own", spark.range(10).selectExpr("id", "cast(id % 3 as int) as part"), "part", range(3))
    before = tables.read("own").where("part < 2")
    files = set(tables.read("own").where("part = 2").inputFiles())
    # Partition 0 loses two rows, 1 goes to a new partition 4.
    rows = before.where("id > 3 or id = 1").selectExpr("id", "if(part = 1, 4, part) as part")
    tables.rewrite("own", rows, "part", [0, 1, 4])
    found = tables.read("own")
    assert sorted(map(tuple, found.collect())) == [(1, 4), (2, 2), (4, 4), (5, 2), (6, 0), (7, 4), (8, 2), (9, 0)]
    assert set(found.where("part = 2").inputFiles()) == files


def test_a_staged_part_is_not_written_again(spark, tables):
    rows, folder = tables.stage("staged", spark.range(3).toDF("id"))
    tables.add_part("staged", rows, "part", folder)
    found = tables.read("staged")
    assert sorted(r.id for r in found.collect()) == [0, 1, 2] and set(found.inputFiles()) == set(rows.inputFiles())
