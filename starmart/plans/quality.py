"""Data-quality audits of the warehouse: integrity checks and constraint rules.

Each check returns ``(check_name, problem_count)`` where 0 passes.  Row rules
of one table share a single aggregation; orphan checks are left anti joins;
duplicate checks group by the natural key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import lit_dec
from ..settings import (
    STATUS_CANCELLED,
    STATUS_DELIVERED,
    STATUS_IN_PROGRESS,
    STATUS_RETURNED,
    STATUS_UNKNOWN,
    WarehouseParams,
)
from .segments import BRONZE, GOLD, SILVER

STATUS_CODES = (STATUS_DELIVERED, STATUS_CANCELLED, STATUS_RETURNED, STATUS_IN_PROGRESS, STATUS_UNKNOWN)

def _one(name: str, count_df: DataFrame) -> DataFrame:
    """Name a one-column, one-row count."""
    return count_df.toDF("_v").select(F.lit(name).alias("check_name"), F.col("_v").cast("long").alias("problem_count"))


def orphan_count(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Facts whose key matches no dimension key; a null key is an orphan too.

    Sales are counted per key first, so the rows of a best-selling product never
    meet in one task.
    """
    keys = dim.select(F.col(dim_key or key).alias("_dk"))
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_key.join(keys, F.col(key) == F.col("_dk"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)))


def check_orphan_dates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return _one("check_orphan_dates", orphan_count(fact, "date_key", F.broadcast(dim_date)))


def check_orphan_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return _one("check_orphan_products", orphan_count(fact, "product_key", dim_product))


def check_orphan_customers(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _one("check_orphan_customers", orphan_count(fact, "customer_key", dim_customer))


def check_orphan_regions(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    return _one("check_orphan_regions", orphan_count(fact, "region_key", dim_region))


def bad_quantity() -> Column:
    return F.col("quantity") <= 0


def bad_amount() -> Column:
    return (F.col("gross_amount") <= 0) | (F.col("net_amount") <= 0)


def bad_vat(params: WarehouseParams) -> Column:
    """True where |gross - (1 + rate) x net| exceeds the tolerance, in exact decimals."""
    factor = lit_dec(1, 4, 0) + lit_dec(params.vat_rate, 6, 4)
    return F.abs(F.col("gross_amount") - factor * F.col("net_amount")) > lit_dec(params.vat_tolerance, 6, 4)


def check_quantities(fact: DataFrame) -> DataFrame:
    return _one("check_quantities", fact.agg(F.count_if(bad_quantity())))


def check_amounts(fact: DataFrame) -> DataFrame:
    return _one("check_amounts", fact.agg(F.count_if(bad_amount())))


def check_statuses(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Sales whose status key finds no status row, or one with an undefined code."""
    ref = F.broadcast(dim_status.select(F.col("status_key").alias("_sk"), "status_code"))
    joined = fact.select("status_key").join(ref, F.col("status_key") == F.col("_sk"), "left")
    ok = F.col("_sk").isNotNull() & F.col("status_code").isin(*STATUS_CODES)
    return _one("check_statuses", joined.agg(F.count_if(~F.coalesce(ok, F.lit(False)))))


def duplicate_active_keys(dim: DataFrame, natural: str) -> DataFrame:
    """Natural keys with more than one active row (keys, not rows, are counted)."""
    per_key = dim.where(F.col("is_active")).groupBy(natural).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1))


def check_duplicate_products(dim_product: DataFrame) -> DataFrame:
    return _one("check_duplicate_products", duplicate_active_keys(dim_product, "product_id"))


def check_duplicate_customers(dim_customer: DataFrame) -> DataFrame:
    return _one("check_duplicate_customers", duplicate_active_keys(dim_customer, "customer_id"))


def check_vat(fact: DataFrame, params: WarehouseParams) -> DataFrame:
    """Sales whose gross amount disagrees with net plus VAT."""
    return _one("check_vat", fact.agg(F.count_if(bad_vat(params))))


def integrity_report(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    dim_status: DataFrame,
    params: WarehouseParams,
) -> DataFrame:
    """All ten integrity checks, one row each; the rules on a sale's own values share one pass."""
    rules = {"check_quantities": bad_quantity(), "check_amounts": bad_amount(), "check_vat": bad_vat(params)}
    own_values = fact.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    parts = [
        check_orphan_dates(fact, dim_date),
        check_orphan_products(fact, dim_product),
        check_orphan_customers(fact, dim_customer),
        check_orphan_regions(fact, dim_region),
        check_statuses(fact, dim_status),
        check_duplicate_products(dim_product),
        check_duplicate_customers(dim_customer),
        own_values.unpivot([], list(rules), "check_name", "problem_count"),
    ]
    return _union(parts)


# ---------------------------------------------------------------- constraints

NAME_LENGTH_RULE = "product_name_length"


def _rules_row(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Count offending rows of several row rules in one aggregation."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    arr = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n, _ in rules])
    return agg.select(F.explode(arr).alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.violations")


def _pk_rules(table: str, df: DataFrame, key: str) -> DataFrame:
    """Null surrogate keys, and rows whose key occurs more than once."""
    nulls = df.agg(F.count_if(F.col(key).isNull()).alias("v"))
    dup = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    )
    return nulls.select(F.lit(table).alias("table_name"), F.lit("pk_not_null").alias("rule"), F.col("v").cast("long").alias("violations")).unionByName(
        dup.select(F.lit(table).alias("table_name"), F.lit("pk_unique").alias("rule"), F.col("v").cast("long").alias("violations"))
    )


def _fk_rule(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, rule: str) -> DataFrame:
    """Non-null fact keys with no dimension row; null keys are skipped."""
    orphans = orphan_count(fact.where(F.col(key).isNotNull()), key, dim, dim_key)
    return orphans.toDF("v").select(
        F.lit("fact_sales").alias("table_name"), F.lit(rule).alias("rule"), F.col("v").cast("long").alias("violations")
    )


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_constraints(
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    dim_courier: DataFrame,
    dim_status: DataFrame,
    params: WarehouseParams,
) -> DataFrame:
    """Key, range, allowed-value and length rules of the dimensions, one row per rule."""
    c = F.col
    return _union([
        _pk_rules("dim_date", dim_date, "date_key"),
        _rules_row("dim_date", dim_date, [
            ("day_range", ~c("day").between(1, 31)),
            ("month_range", ~c("month").between(1, 12)),
            ("quarter_range", ~c("quarter").between(1, 4)),
        ]),
        _pk_rules("dim_product", dim_product, "product_key"),
        _rules_row("dim_product", dim_product, [(NAME_LENGTH_RULE, F.length("product_name") > params.max_product_name_length)]),
        _pk_rules("dim_customer", dim_customer, "customer_key"),
        _rules_row("dim_customer", dim_customer, [
            ("segment_allowed", ~F.coalesce(c("segment").isin(GOLD, SILVER, BRONZE), F.lit(False))),
        ]),
        _pk_rules("dim_region", dim_region, "region_key"),
        _pk_rules("dim_courier", dim_courier, "courier_key"),
        _pk_rules("dim_status", dim_status, "status_key"),
        _code_unique(dim_status),
    ])


def check_constraints(
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    dim_region: DataFrame,
    dim_courier: DataFrame,
    dim_status: DataFrame,
    fact: DataFrame,
    params: WarehouseParams,
) -> DataFrame:
    """The rules of the dimensions, and the key, foreign-key and not-null rules of the fact."""
    c = F.col
    return _union([
        dimension_constraints(dim_date, dim_product, dim_customer, dim_region, dim_courier, dim_status, params),
        _pk_rules("fact_sales", fact, "sale_id"),
        _fk_rule(fact, "date_key", F.broadcast(dim_date), "date_key", "fk_date"),
        _fk_rule(fact, "product_key", dim_product, "product_key", "fk_product"),
        _fk_rule(fact, "customer_key", dim_customer, "customer_key", "fk_customer"),
        _fk_rule(fact, "region_key", dim_region, "region_key", "fk_region"),
        _fk_rule(fact, "courier_key", dim_courier, "courier_key", "fk_courier"),
        _fk_rule(fact, "status_key", F.broadcast(dim_status), "status_key", "fk_status"),
        _rules_row("fact_sales", fact, [
            ("measures_not_null", c("quantity").isNull() | c("net_amount").isNull() | c("gross_amount").isNull()),
        ]),
    ])


def enforce_dimensions(dims: Sequence[DataFrame], params: WarehouseParams) -> None:
    """Raise when a dimension breaks a rule; over-long product names are only reported."""
    rules = dimension_constraints(*dims, params)
    enforce(rules.where(F.col("rule") != NAME_LENGTH_RULE))


def _code_unique(dim_status: DataFrame) -> DataFrame:
    dup = (
        dim_status.groupBy("status_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    )
    return dup.select(F.lit("dim_status").alias("table_name"), F.lit("code_unique").alias("rule"), F.col("v").cast("long").alias("violations"))


class ConstraintViolation(RuntimeError):
    """Raised when a table breaks a declared rule before it is written."""


def enforce(violations: DataFrame, tables: Iterable[str] | None = None) -> None:
    """Raise when any rule of the given tables has violations (reads the small rule table)."""
    v = violations
    if tables is not None:
        v = v.where(F.col("table_name").isin(*list(tables)))
    bad = v.where(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation(", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, one aggregation per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _union(parts)


# ---------------------------------------------------------------- column rules

REQUIRED_TEXTS = ("product_id", "product_name", "customer_id")
# Characters a stored text may have; None: any number.  Other texts may have 100.
TEXT_LIMITS = {
    "age_band": 10,
    "product_id": 20,
    "customer_id": 20,
    "courier_id": 20,
    "segment": 20,
    "origin_country": 50,
    "acquisition_channel": 50,
    "geo_zone": 50,
    "country": 50,
    "transport_type": 50,
    "product_name": 200,
    "full_name": 200,
    "gender": None,
}
OTHER_TEXT_LIMIT = 100


def forbidden_rows(table: str, df: DataFrame, key: str) -> DataFrame:
    """Each broken column rule of each row of a dimension, with the offending text.

    Texts are measured in characters as stored; exactly the limit passes.
    """
    broken = []
    for name in (f.name for f in df.schema.fields if f.dataType.typeName() == "string"):
        rules = []
        if name in REQUIRED_TEXTS or (table, name) == ("dim_region", "city"):
            rules.append(("not_null", F.col(name).isNull()))
        if name == "segment":
            rules.append(("not_allowed", ~F.col(name).isin(GOLD, SILVER, BRONZE)))
        limit = TEXT_LIMITS.get(name, OTHER_TEXT_LIMIT)
        if limit is not None:
            rules.append(("too_long", F.length(name) > limit))
        broken += [
            F.when(is_broken, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(name).alias("value")))
            for rule, is_broken in rules
        ]
    found = df.select(F.col(key).cast("long").alias("row_key"), F.explode(F.array_compact(F.array(*broken))).alias("b"))
    return found.select(F.lit(table).alias("table_name"), "row_key", "b.column_name", "b.rule", "b.value")


def quarantine_dimension_rows(
    dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame, dim_courier: DataFrame
) -> DataFrame:
    """Rows of four dimensions that break a column rule, one row per broken rule."""
    return _union([
        forbidden_rows("dim_product", dim_product, "product_key"),
        forbidden_rows("dim_customer", dim_customer, "customer_key"),
        forbidden_rows("dim_region", dim_region, "region_key"),
        forbidden_rows("dim_courier", dim_courier, "courier_key"),
    ])


def describe_columns(table: str, df: DataFrame, defaults: Iterable[str]) -> DataFrame:
    """Position, type, default, nulls and exact distinct values of each column of a table.

    Each column is read and grouped by itself, so a task holds the values of one column only.
    """
    def described(position: int, field: T.StructField) -> DataFrame:
        values = df.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        return values.agg(nulls.alias("null_count"), F.count("value").alias("distinct_count")).select(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in defaults).alias("has_default"),
            "null_count",
            "distinct_count",
        )

    return _union(described(i, f) for i, f in enumerate(df.schema.fields, start=1))


def data_dictionary(tables: dict[str, DataFrame], defaults: Iterable[str]) -> DataFrame:
    """``describe_columns`` of every table."""
    return _union([describe_columns(name, df, defaults) for name, df in tables.items()])
