"""City dictionaries and the lookups that conform typed cities to the reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fold_accents, strip_accents, strip_ws
from ..operators.lookup import broadcast_if_bounded
from ..session import store_once
from ..settings import UNKNOWN_CITY

ORDERS = "orders"
CUSTOMERS = "customers"


def _derived(cities: DataFrame, dictionary: str, variants: list[Column]) -> DataFrame:
    name = strip_ws("city")
    code = strip_ws("city_code")
    return cities.select(
        F.lit(dictionary).alias("dictionary"),
        F.explode(F.array(*variants)).alias("alias"),
        name.alias("city"),
        F.lit(0).alias("_prio"),
        F.lit(None).cast("long").alias("_entry"),
        code.alias("_code"),
    )


def alias_dictionary(cities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both city dictionaries as rows (dictionary, alias, city).

    The orders dictionary holds the lower-cased name, the lower-cased code and
    the name with its accents folded; the customers dictionary holds the name
    in lower, upper and stored case and the code in lower and upper case.
    Manual aliases override derived entries in both; among equal manual
    aliases the greatest ``entry_no`` wins, among derived clashes the greatest
    city code.
    """
    name = strip_ws("city")
    code = strip_ws("city_code")
    orders = _derived(cities, ORDERS, [F.lower(name), F.lower(code), fold_accents(F.lower(name))])
    customers = _derived(
        cities, CUSTOMERS, [F.lower(name), F.upper(name), name, F.lower(code), F.upper(code)]
    )
    manual = aliases.select(
        F.explode(F.array(F.lit(ORDERS), F.lit(CUSTOMERS))).alias("dictionary"),
        F.col("alias"),
        F.col("city"),
        F.lit(1).alias("_prio"),
        F.col("entry_no").alias("_entry"),
        F.lit(None).cast("string").alias("_code"),
    )
    entries = orders.unionByName(customers).unionByName(manual).where(F.col("alias").isNotNull())
    winner = F.max_by(F.col("city"), F.struct("_prio", "_entry", "_code"))
    return entries.groupBy("dictionary", "alias").agg(winner.alias("city"))


def dictionary_lookup(dictionary: DataFrame, which: str) -> DataFrame:
    """One dictionary as a broadcastable (alias, city) table."""
    d = dictionary.where(F.col("dictionary") == which).select(
        F.col("alias").alias("_alias"), F.col("city").alias("_dict_city")
    )
    return broadcast_if_bounded(d)


def harmonize_city(df: DataFrame, column: str, lookup: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` by its standard city: trim, lower-case, exact lookup.

    A miss, a blank and null all give ``Non renseignée``.
    """
    out = out or column
    key = F.lower(strip_ws(column))
    joined = df.withColumn("_ckey", key).join(lookup, F.col("_ckey") == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_dict_city"), F.lit(UNKNOWN_CITY))).drop(
        "_ckey", "_alias", "_dict_city"
    )


def _with_letters_left_out(text: Column) -> Column:
    """The text and all texts that leaving out one or two of its characters gives."""

    def shorter(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    once = F.array_distinct(shorter(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, shorter))))


def suggest_cities(typed: DataFrame, dictionary: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed cities that a dictionary lacks, with the nearest standard cities at most two edits away.

    ``typed`` has one row per (dictionary, city) as typed by someone, nulls allowed.
    Accents and case do not count as edits.  Two texts that are two edits apart become
    equal when up to two characters of each are left out, so candidates come from an
    equal join on such shortened texts instead of comparing all texts with all cities.
    A typed city without a suggestion has one row with nulls.
    """
    text = F.lower(strip_ws("city")).alias("typed_city")
    counted = typed.select("dictionary", text).where("typed_city <> ''").groupBy("dictionary", "typed_city").agg(F.count("*").alias("row_count"))
    aliases = dictionary.select("dictionary", F.col("alias").alias("typed_city"))
    unknown = store_once(counted.join(broadcast_if_bounded(aliases), ["dictionary", "typed_city"], "left_anti"), "unknown-cities")

    names = cities.select(strip_ws("city").alias("suggested_city")).distinct()
    names = names.withColumn("_name", strip_accents(F.lower("suggested_city")))
    longest = names.agg(F.coalesce(F.max(F.char_length("_name")), F.lit(0))).first()[0]
    keyed = names.withColumn("_part", F.explode(_with_letters_left_out(F.col("_name"))))
    texts = unknown.select("typed_city", strip_accents("typed_city").alias("_text")).distinct()
    texts = texts.where(F.char_length("_text") <= longest + 2)
    close = texts.withColumn("_part", F.explode(_with_letters_left_out(F.col("_text")))).join(broadcast_if_bounded(keyed), "_part")
    close = close.select("typed_city", "suggested_city", F.levenshtein("_text", "_name").alias("distance")).where("distance <= 2").distinct()
    nearest = close.withColumn("_least", F.min("distance").over(Window.partitionBy("typed_city"))).where("distance = _least").drop("_least")
    return unknown.join(nearest, "typed_city", "left").select("dictionary", "typed_city", "suggested_city", "row_count", "distance")


def region_lookup(cities: DataFrame) -> DataFrame:
    """(city, admin_region) of the reference, one row per city, broadcastable."""
    ref = cities.groupBy("city").agg(F.max("admin_region").alias("_ref_region"))
    return broadcast_if_bounded(ref.withColumnRenamed("city", "_ref_city"))


def enrich_region(df: DataFrame, city_col: str, cities: DataFrame, out: str = "admin_region") -> DataFrame:
    """Add the administrative region of an exact city match, else ``Non renseignée``."""
    ref = region_lookup(cities)
    joined = df.join(ref, df[city_col] == ref["_ref_city"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_ref_region"), F.lit(UNKNOWN_CITY))).drop(
        "_ref_city", "_ref_region"
    )
