"""Cleaning rules for raw order lines and the ``clean_orders`` plan.

Rules run in this order: keep the last line per order id, parse dates and
drop undated lines, harmonise the delivery city, map the status, keep
positive quantities and prices, fill the courier, derive amounts.  The last
line per order is chosen *before* any validation, so an order whose last
line fails a rule has no cleaned row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lit_dec, parse_decimal, parse_mixed_date, recode, round_money, strip_ws
from ..operators.dedup import keep_last_in_file_order
from ..settings import (
    STATUS_CANCELLED,
    STATUS_DELIVERED,
    STATUS_IN_PROGRESS,
    STATUS_RETURNED,
    STATUS_UNKNOWN,
    UNKNOWN_CITY,
    WarehouseParams,
)
from .conform import harmonize_city

# Raw status spellings and the status each one means; matching is exact and
# case-sensitive after trimming, every other text is unknown.
STATUS_SPELLINGS = {
    "livré": STATUS_DELIVERED,
    "livre": STATUS_DELIVERED,
    "LIVRE": STATUS_DELIVERED,
    "DONE": STATUS_DELIVERED,
    "annulé": STATUS_CANCELLED,
    "annule": STATUS_CANCELLED,
    "KO": STATUS_CANCELLED,
    "en_cours": STATUS_IN_PROGRESS,
    "OK": STATUS_IN_PROGRESS,
    "retourné": STATUS_RETURNED,
    "retourne": STATUS_RETURNED,
}

UNKNOWN_COURIER = "-1"

# Reasons a line yields no cleaned order, in rule order.
UNDATED = "undated"
BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"


def normalize_status(c: Column | str) -> Column:
    """Trimmed status spelling mapped to one of four statuses, else ``inconnu``."""
    return recode(strip_ws(c), STATUS_SPELLINGS, STATUS_UNKNOWN)


def positive_decimal(c: Column | str) -> Column:
    """The number in the text when it is above zero, else null."""
    v = parse_decimal(c)
    return F.when(v > 0, v)


def fill_missing_courier(c: Column | str) -> Column:
    """Null or empty courier ids become ``-1``; every other text is kept as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_COURIER)).otherwise(c)


def net_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, rounded to cents half away from zero."""
    return round_money(quantity * unit_price)


def gross_amount(net: Column, vat_rate) -> Column:
    """The rounded net amount with VAT added, rounded the same way."""
    return round_money(net * (lit_dec(1, 4, 0) + lit_dec(vat_rate, 6, 4)))


def read_values(lines: DataFrame) -> DataFrame:
    """Raw order lines with their dates, numbers and status read (``c_*``) in place of the texts.

    A line is about half as large afterwards, so read the values before lines are
    shuffled.
    """
    return lines.select(
        "order_id",
        "line_no",
        "customer_id",
        "product_id",
        "payment_mode",
        "delivery_city",
        "courier_id",
        parse_mixed_date("order_date").alias("c_order_date"),
        parse_mixed_date("delivery_date").alias("c_delivery_date"),
        normalize_status("status").alias("c_status"),
        positive_decimal("quantity").alias("c_quantity"),
        positive_decimal("unit_price").alias("c_unit_price"),
    )


def evaluate_lines(lines: DataFrame, city_lookup: DataFrame, params: WarehouseParams) -> DataFrame:
    """Apply every per-line rule to raw order lines and name the first failure.

    Gives the cleaned columns (``c_*``) and ``reject`` (null for a valid line).
    City and status are computed for every line so audits can count them.
    """
    return apply_rules(read_values(lines), city_lookup, params)


def evaluate_last_lines(order_rows: DataFrame, city_lookup: DataFrame, params: WarehouseParams) -> DataFrame:
    """:func:`evaluate_lines` of the last line of each order id."""
    return apply_rules(keep_last_in_file_order(order_rows, "order_id", "line_no", read_values), city_lookup, params)


def apply_rules(values: DataFrame, city_lookup: DataFrame, params: WarehouseParams) -> DataFrame:
    """The rules of :func:`evaluate_lines` on lines whose values are read."""
    df = values.withColumn("c_courier_id", fill_missing_courier("courier_id"))
    df = harmonize_city(df, "delivery_city", city_lookup, out="c_delivery_city").drop("delivery_city")
    net = net_amount(F.col("c_quantity"), F.col("c_unit_price"))
    reject = (
        F.when(F.col("c_order_date").isNull(), F.lit(UNDATED))
        .when(F.col("c_quantity").isNull(), F.lit(BAD_QUANTITY))
        .when(F.col("c_unit_price").isNull(), F.lit(BAD_PRICE))
    )
    return df.withColumns(
        {
            "c_net_amount": net,
            "c_gross_amount": gross_amount(net, params.vat_rate),
            "reject": reject,
        }
    )


def cleaned_columns(evaluated: DataFrame, keep_reject: bool = False) -> DataFrame:
    """Project evaluated lines onto the cleaned orders schema (plus ``reject`` if asked)."""
    extra = ["reject"] if keep_reject else []
    return evaluated.select(
        "order_id",
        "line_no",
        "customer_id",
        "product_id",
        F.col("c_order_date").alias("order_date"),
        F.col("c_delivery_date").alias("delivery_date"),
        F.col("c_quantity").alias("quantity"),
        F.col("c_unit_price").alias("unit_price"),
        F.col("c_status").alias("status"),
        F.col("c_delivery_city").alias("delivery_city"),
        "payment_mode",
        F.col("c_courier_id").alias("courier_id"),
        F.col("c_net_amount").alias("net_amount"),
        F.col("c_gross_amount").alias("gross_amount"),
        *extra,
    )


def dedup_keep_last(order_rows: DataFrame) -> DataFrame:
    """One raw line per order id (compared as stored): the greatest line_no."""
    return keep_last_in_file_order(order_rows, "order_id", "line_no")


def clean_orders(order_rows: DataFrame, city_lookup: DataFrame, params: WarehouseParams) -> DataFrame:
    """One valid, typed row per order id, following the rule order above."""
    evaluated = evaluate_last_lines(order_rows, city_lookup, params)
    return cleaned_columns(evaluated.where(F.col("reject").isNull()))


def order_rule_counts() -> list[Column]:
    """What each order rule did, as aggregates over the lines of :func:`evaluate_lines`."""
    dated = F.col("c_order_date").isNotNull()
    qty_ok = dated & F.col("c_quantity").isNotNull()
    valid = F.col("reject").isNull()
    return [
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(~dated).alias("undated_removed"),
        F.count_if(dated & (F.col("c_delivery_city") == UNKNOWN_CITY)).alias("cities_unmapped"),
        F.count_if(dated & (F.col("c_status") == STATUS_UNKNOWN)).alias("statuses_unknown"),
        F.count_if(dated & F.col("c_quantity").isNull()).alias("quantity_removed"),
        F.count_if(qty_ok & F.col("c_unit_price").isNull()).alias("price_removed"),
        F.count_if(valid & (F.col("courier_id").isNull() | (F.col("courier_id") == ""))).alias("couriers_filled"),
        F.count_if(valid).alias("rows_out"),
    ]


def order_audit_counts(order_rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Rows removed or changed by each order rule, as (dataset, rule, row_count).

    ``counted`` is the one row of :func:`order_rule_counts` over the
    deduplicated lines.  Each count is taken at its rule's point in the sequence.
    """
    rows_in = order_rows.select(F.count(F.lit(1))).scalar()
    both = counted.withColumn("rows_in", rows_in)
    rules = [
        ("rows_in", F.col("rows_in")),
        ("duplicates_removed", F.col("rows_in") - F.col("distinct_ids")),
        ("undated_removed", F.col("undated_removed")),
        ("cities_unmapped", F.col("cities_unmapped")),
        ("statuses_unknown", F.col("statuses_unknown")),
        ("quantity_removed", F.col("quantity_removed")),
        ("price_removed", F.col("price_removed")),
        ("couriers_filled", F.col("couriers_filled")),
        ("rows_out", F.col("rows_out")),
    ]
    return unpivot_counts(both, "orders", rules)


def unpivot_counts(one_row: DataFrame, dataset: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Turn one row of named counts into (dataset, rule, row_count) rows."""
    arr = F.array(*[F.struct(F.lit(n).alias("rule"), c.cast("long").alias("row_count")) for n, c in rules])
    return one_row.select(F.explode(arr).alias("r")).select(
        F.lit(dataset).alias("dataset"), "r.rule", "r.row_count"
    )
