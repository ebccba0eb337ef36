"""Cleaning rules for raw customer accounts and the ``clean_customers`` plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lit_date, parse_iso_date, recode, strip_ws, title_case
from ..operators.dedup import keep_greatest
from ..operators.groups import linked_groups
from ..session import store_once
from ..settings import STATUS_DELIVERED, UNKNOWN_LABEL, WarehouseParams
from .orders import unpivot_counts

# Raw gender encodings (lower-cased and trimmed) and the code they mean.
GENDER_CODES = {
    "m": "m",
    "1": "m",
    "h": "m",
    "homme": "m",
    "male": "m",
    "f": "f",
    "0": "f",
    "femme": "f",
    "female": "f",
}

# An address shaped local@domain.tld with ASCII characters only.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_group(c: Column | str = "email") -> Column:
    """Grouping key of an account: the email lower-cased and trimmed."""
    return F.lower(strip_ws(c))


def dedup_latest_by_email(shoppers: DataFrame) -> DataFrame:
    """One account per normalised email: the latest signup, a missing one first.

    Null emails form one group and blank ones another, so shared placeholders
    merge unrelated people.  Remaining ties go to the greatest line_no.
    """
    signup = parse_iso_date("signup_date")
    return keep_greatest(
        shoppers,
        [email_group()],
        [signup.isNull(), signup, F.col("line_no")],
    )


def normalize_gender(c: Column | str) -> Column:
    """m, f or ``inconnu`` from any raw encoding; case and padding do not matter."""
    return recode(F.lower(strip_ws(c)), GENDER_CODES, UNKNOWN_LABEL)


def age_at(birth: Column, as_of) -> Column:
    """Whole years as floor(days / 365)."""
    return F.floor(F.datediff(lit_date(as_of), birth) / F.lit(365)).cast("int")


def valid_age(birth: Column, params: WarehouseParams) -> Column:
    """Age when it lies within the accepted range, else null."""
    age = age_at(birth, params.as_of)
    return F.when(age.between(params.min_age, params.max_age), age)


def age_band(age: Column, params: WarehouseParams) -> Column:
    """Label of the band holding ``age``; bands close on the right."""
    edges, labels = params.age_edges, params.age_labels
    expr = F.when(age.isNull(), F.lit(UNKNOWN_LABEL))
    for edge, label in zip(edges, labels):
        expr = expr.when(age <= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def valid_email(c: Column | str = "email") -> Column:
    """The raw, untrimmed address when it is well shaped, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(EMAIL_PATTERN), c)


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """Title-cased first and last names joined by a space, trimmed; null if either is null."""
    return strip_ws(F.concat(title_case(first), F.lit(" "), title_case(last)))


def clean_customers(shoppers: DataFrame, params: WarehouseParams) -> DataFrame:
    """Merge re-registrations, then normalise gender, age, age band and email."""
    kept = dedup_latest_by_email(shoppers)
    birth = parse_iso_date("birth_date")
    age = valid_age(birth, params)
    staged = kept.withColumns({"_age": age, "_birth": birth})
    return staged.select(
        "customer_id",
        "line_no",
        "last_name",
        "first_name",
        valid_email("email").alias("email"),
        F.when(F.col("_age").isNotNull(), F.col("_birth")).alias("birth_date"),
        F.col("_age").alias("age"),
        age_band(F.col("_age"), params).alias("age_band"),
        normalize_gender("gender").alias("gender"),
        "city",
        "phone",
        parse_iso_date("signup_date").alias("signup_date"),
        "acquisition_channel",
    )


def customer_identity_map(shoppers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Every account with the person's surviving account and its own delivered orders.

    Only accounts that share a well-shaped email merge; those with a missing,
    placeholder or malformed one survive as they are.  The surviving accounts are
    stored first, so that a join can split the accounts of a much used email.
    """
    group = F.when(email_group().rlike(EMAIL_PATTERN), email_group())
    accounts = shoppers.select("customer_id", group.alias("_email"))
    kept = dedup_latest_by_email(shoppers.where(group.isNotNull()))
    kept = store_once(kept.select(email_group().alias("_kept"), F.col("customer_id").alias("_survivor")), "survivors")
    delivered = (
        clean_orders.where(F.col("status") == STATUS_DELIVERED)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("gross_amount").alias("_revenue"))
    )
    return (
        accounts.join(kept, F.col("_email") == F.col("_kept"), "left")
        .join(delivered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("_survivor", "customer_id").alias("surviving_customer_id"),
            F.coalesce("_orders", F.lit(0)).cast("long").alias("delivered_orders"),
            F.coalesce("_revenue", F.lit(0)).cast("decimal(22,2)").alias("delivered_revenue"),
        )
    )


def linked_accounts(shoppers: DataFrame) -> DataFrame:
    """Every account with the first account of its person and the number of accounts that person has.

    Accounts match by a well-shaped email, or by two of phone, full name and birth
    date.  Each way to match makes one text per account; accounts with equal texts, and
    all that these match in turn, are one person.
    """
    name, birth = full_name(), parse_iso_date("birth_date").cast("string")
    phone = F.regexp_replace("phone", "[^0-9]", "")
    known = shoppers.select(
        F.col("customer_id").alias("item"),
        F.when(email_group().rlike(EMAIL_PATTERN), email_group()).alias("email"),
        F.when(phone != "", phone).alias("phone"),
        F.when(name != "", name).alias("name"),
        birth.alias("birth"),
    )
    ways = [("email", "email"), ("phone", "name"), ("phone", "birth"), ("name", "birth")]
    # Lengths keep texts of different parts apart.
    texts = [F.concat(F.lit(f"{a}+{b}:"), F.char_length(a).cast("string"), F.lit(":"), F.col(a), F.col(b)) for a, b in ways]
    first = linked_groups(known.select("item", F.explode(F.array(*texts)).alias("feature")))
    people = shoppers.select("customer_id").join(first, F.col("customer_id") == F.col("item"), "left")
    people = store_once(people.select("customer_id", F.coalesce("first", "customer_id").alias("person_id")), "people")
    sizes = store_once(people.groupBy("person_id").agg(F.count("*").alias("account_count")), "person-sizes")
    return people.join(sizes, "person_id").select("customer_id", "person_id", "account_count")


def customer_rule_counts() -> list[Column]:
    """What each customer rule did, as aggregates over the rows of :func:`clean_customers`."""
    return [
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("gender") == UNKNOWN_LABEL).alias("genders_unknown"),
        F.count_if(F.col("age").isNull()).alias("ages_invalid"),
        F.count_if(F.col("email").isNull()).alias("emails_invalid"),
    ]


def customer_audit_counts(shoppers: DataFrame, counted: DataFrame) -> DataFrame:
    """Rows removed or changed by each customer rule, as (dataset, rule, row_count).

    ``counted`` is the one row of :func:`customer_rule_counts` over the customers cleaned from ``shoppers``.
    """
    rows_in = shoppers.select(F.count(F.lit(1))).scalar()
    counts = counted.withColumn("rows_in", rows_in)
    rules = [
        ("rows_in", F.col("rows_in")),
        ("duplicates_removed", F.col("rows_in") - F.col("rows_out")),
        ("genders_unknown", F.col("genders_unknown")),
        ("ages_invalid", F.col("ages_invalid")),
        ("emails_invalid", F.col("emails_invalid")),
        ("rows_out", F.col("rows_out")),
    ]
    return unpivot_counts(counts, "customers", rules)
