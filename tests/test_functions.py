import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    clamped_delay,
    date_key,
    parse_decimal,
    parse_iso_date,
    parse_mixed_date,
    strip_ws,
    title_case,
)
from starmart.plans.customers import age_band, normalize_gender, valid_age, valid_email
from starmart.plans.orders import fill_missing_courier, gross_amount, net_amount, normalize_status, positive_decimal
from starmart.plans.products import parse_active_flag
from starmart.settings import DEFAULT_PARAMS


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mixed_dates_follow_pattern_order(spark):
    got = one_col(spark, [
        "2024-03-05", "03/05/2024", "25/12/2024", "02/30/2024", "Mar 05 2024", "March 05 2024",
        "2024-03-05 14:30:00", "2023-02-30", "13/45/2023", "N/A", "", None, " 2024-3-5 ", "20245-01-01",
    ], parse_mixed_date)
    d = dt.date
    assert got == [
        d(2024, 3, 5), d(2024, 3, 5), d(2024, 12, 25), None, d(2024, 3, 5), d(2024, 3, 5),
        d(2024, 3, 5), None, None, None, None, None, d(2024, 3, 5), None,
    ]


def test_iso_dates_only(spark):
    got = one_col(spark, ["1990-03-15", "2023-02-29", "15/03/1990", " 2000-01-02 ", None, ""], parse_iso_date)
    assert got == [dt.date(1990, 3, 15), None, None, dt.date(2000, 1, 2), None, None]


def test_title_case_runs_start_after_non_letters(spark):
    got = one_col(spark, ["jean-luc d'olive", "prêt-à-porter", "thé & café", "jeux d'éveil", "ÉLECTRONIQUE", "a1b", None], title_case)
    assert got == ["Jean-Luc D'Olive", "Prêt-À-Porter", "Thé & Café", "Jeux D'Éveil", "Électronique", "A1B", None]


def test_strip_removes_all_white_space(spark):
    assert one_col(spark, ["  a b \t", " x\n", None], strip_ws) == ["a b", "x", None]


def test_status_is_case_sensitive_and_ignores_padding(spark):
    got = one_col(spark, [" DONE ", "done", "livre", "Livré", "KO", "OK", "retourne", "PENDING", "?", "", None], normalize_status)
    assert got == ["livré", "inconnu", "livré", "inconnu", "annulé", "en_cours", "retourné", "inconnu", "inconnu", "inconnu", "inconnu"]


def test_gender_encodings(spark):
    got = one_col(spark, ["m", " f ", "M", "1", "0", "h", "homme", "Femme", "male", "FEMALE", "x", "autre", "", None], normalize_gender)
    assert got == ["m", "f", "m", "m", "f", "m", "m", "f", "m", "f", "inconnu", "inconnu", "inconnu", "inconnu"]


def test_positive_numbers(spark):
    got = one_col(spark, ["3", " 3 ", "2.5", "0.5", "1e1", "NaN", "abc", "-1", "0", "0.00", "12,50", "1 299.00", "", None, "  45.10"], positive_decimal)
    D = Decimal
    assert got == [D("3"), D("3"), D("2.5"), D("0.5"), D("10"), None, None, None, None, None, None, None, None, None, D("45.1")]


def test_decimal_parse_keeps_sign_and_exponent(spark):
    assert one_col(spark, ["+4", "-2", "1E-2"], parse_decimal) == [Decimal("4"), Decimal("-2"), Decimal("0.01")]


def test_courier_fill_keeps_spaces_and_case(spark):
    assert one_col(spark, ["", None, " ", "l012", "L001"], fill_missing_courier) == ["-1", "-1", " ", "l012", "L001"]


def test_amounts_are_exact_decimals(spark):
    df = spark.createDataFrame([(Decimal("2.5"), Decimal("10.00")), (Decimal("3"), Decimal("0.335")), (Decimal("1"), Decimal("100.01"))], "q decimal(18,6), p decimal(18,6)")
    net = net_amount(F.col("q"), F.col("p"))
    rows = df.select(net.alias("n"), gross_amount(net, DEFAULT_PARAMS.vat_rate).alias("g")).collect()
    assert [(r.n, r.g) for r in rows] == [
        (Decimal("25.00"), Decimal("30.00")),
        (Decimal("1.01"), Decimal("1.21")),
        (Decimal("100.01"), Decimal("120.01")),
    ]


def test_age_limits_and_bands(spark):
    as_of = DEFAULT_PARAMS.as_of
    births = [dt.date(as_of.year - a, as_of.month, as_of.day) - dt.timedelta(days=a // 4 + 2) for a in (15, 16, 100, 101)]
    ages = one_col(spark, births, lambda c: valid_age(c, DEFAULT_PARAMS), "date")
    assert ages == [None, 16, 100, None]
    bands = one_col(spark, [18, 19, 25, 26, 65, 66, None], lambda c: age_band(c, DEFAULT_PARAMS), "int")
    assert bands == ["<18", "18-24", "18-24", "25-34", "55-64", "65+", "inconnu"]


def test_email_shape(spark):
    # Invented addresses for the test.
    got = one_col(spark, ["a_b@x.example", "a@", "a@b", "x@.test", "nom@domaine.c", " a@b.com", "a@b.com ", "é@b.com", "A.B@Mail.Example"], valid_email)
    assert got == ["a_b@x.example", None, None, None, None, None, None, None, "A.B@Mail.Example"]


def test_active_flag(spark):
    got = one_col(spark, ["true", " TRUE ", "True", "false", "yes", "1", "", None], parse_active_flag)
    assert got == [True, True, True, False, False, False, False, False]


def test_date_key_and_delay(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 5), dt.date(2024, 3, 8)), (dt.date(2024, 3, 5), dt.date(2024, 3, 1)), (dt.date(2024, 3, 5), None)],
        "o date, d date",
    )
    rows = df.select(date_key("o").alias("k"), clamped_delay("o", "d").alias("x")).collect()
    assert [(r.k, r.x) for r in rows] == [(20240305, 3), (20240305, 0), (20240305, None)]
