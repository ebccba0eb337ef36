"""Full warehouse rebuild and publication as a sequence of stored stages.

Each stage is written and read back before the next one starts, so lineage
stays short: a lost executor only recomputes the current stage from files,
and the cleaned orders, which feed the courier dimension, the customer
segments and the fact, are computed once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..settings import WarehouseParams
from ..sinks.store import AUDIT, DIMENSIONS, FACT, REPORTING, REPORTS, WarehouseStore, conform_to
from ..sources.tables import RawTables
from . import audit, quality, reports
from .build import WarehouseBuild

FACT_BLOOM_COLUMNS = ("product_key", "customer_key")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored copy."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class RebuildResult:
    build: WarehouseBuild
    store: WarehouseStore
    counts: DataFrame
    integrity: DataFrame


def staged_build(raw: RawTables, params: WarehouseParams) -> WarehouseBuild:
    """A build whose cleaned inputs are stored, counted and read back."""
    return WarehouseBuild(raw, params).with_stored("evaluated_orders", "clean_customers", "products_with_flags", "first_seen")


def staged_dimensions(wb: WarehouseBuild, work: str) -> WarehouseBuild:
    """The build with its six dimensions stored under ``work``, not yet loaded."""
    built = wb.dimensions()
    return wb.with_tables(**{n: stage(conform_to(built[n], schemas.WAREHOUSE_SCHEMAS[n]), f"{work}/{n}") for n in DIMENSIONS})


def load_dimensions(wb: WarehouseBuild, store: WarehouseStore) -> WarehouseBuild:
    """Replace the six stored dimensions (empty input skipped); use the stored ones from here on.

    None is replaced if one of them breaks a key, range or allowed-value rule.
    """
    built = wb.dimensions()
    quality.enforce_dimensions([built[name] for name in DIMENSIONS], wb.params)
    for name, df in built.items():
        store.load_table(name, df)
    return wb.with_tables(**{name: store.table(name) for name in DIMENSIONS})


def load_fact(wb: WarehouseBuild, store: WarehouseStore, work: str, enforce: bool = True) -> DataFrame:
    """Write the fact to a fresh folder, audit its constraints, then make it the stored fact.

    The stored table is re-registered at the new folder rather than copied;
    an empty fact leaves the stored one unchanged.
    """
    path = f"{work}/{FACT}-{uuid.uuid4().hex[:8]}"
    rows = conform_to(wb.fact_sales, schemas.FACT_SALES)
    writer = rows.sortWithinPartitions("date_key").write.mode("overwrite").option("compression", "zstd")
    for col in FACT_BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)
    staged = wb.spark.read.parquet(path)
    if staged.isEmpty():
        return store.table(FACT)
    if enforce:
        dims = {name: store.table(name) for name in DIMENSIONS}
        violations = quality.check_constraints(
            dims["dim_date"], dims["dim_product"], dims["dim_customer"], dims["dim_region"],
            dims["dim_courier"], dims["dim_status"], staged, wb.params,
        )
        quality.enforce(violations, tables=[FACT])
    store.repoint({FACT: path})
    wb.spark.catalog.refreshTable(f"warehouse.{FACT}")
    return store.table(FACT)


def stored_build(wb: WarehouseBuild, store: WarehouseStore) -> WarehouseBuild:
    """The build reading dimensions and fact from the store."""
    return wb.with_tables(**{name: store.table(name) for name in (*DIMENSIONS, FACT)})


def refresh_reports(wb: WarehouseBuild, store: WarehouseStore) -> dict[str, DataFrame]:
    """Recompute the three reports from the stored tables and overwrite them."""
    sb = stored_build(wb, store)
    fresh = sb.reports()
    for name in REPORTS:
        store.save(REPORTING, name, fresh[name])
    return {name: store.table(name) for name in REPORTS}


def object_counts(store: WarehouseStore, names) -> DataFrame:
    parts = [
        store.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("object_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_rebuild(raw: RawTables, store: WarehouseStore, params: WarehouseParams, work: str) -> RebuildResult:
    """Clean, conform, model, load, refresh the reports, then audit what was stored."""
    store.declare()
    wb = staged_dimensions(staged_build(raw, params), work)
    forbidden = quality.quarantine_dimension_rows(wb.dim_product, wb.dim_customer, wb.dim_region, wb.dim_courier)
    store.save(AUDIT, "forbidden_dimension_rows", forbidden)
    wb = load_dimensions(wb, store)
    # The fact, the cleaning counts and the quarantine all read the resolved orders.
    wb = wb.with_stored("annotated_sales")
    load_fact(wb, store, work)
    sb = stored_build(wb, store)
    refresh_reports(sb, store)
    integrity = quality.integrity_report(
        sb.fact_sales, sb.dim_date, sb.dim_product, sb.dim_customer, sb.dim_region, sb.dim_status, params
    )
    store.save(AUDIT, "integrity_checks", integrity)
    store.save(AUDIT, "cleaning_audit", audit.cleaning_audit(sb))
    store.save(AUDIT, "quarantined_order_lines", audit.quarantine(sb))
    counts = object_counts(store, (*DIMENSIONS, FACT, *REPORTS))
    return RebuildResult(sb, store, counts, store.spark.table("audit.integrity_checks"))


SET_ASIDE = "sales_set_aside"


def publish(raw: RawTables, store: WarehouseStore, params: WarehouseParams, run_dir: str) -> DataFrame:
    """Write a complete rebuild under ``run_dir`` and make it current only if every check passes.

    Sales without a positive quantity are set aside, beside the run, before the fact and
    its reports.  All ten objects are written and checked first; then one row of the
    store's log makes them current together.  A stop at any earlier point leaves the
    published warehouse as it was.  Returns one row per object: its name, number of
    rows and whether this run became current.
    """
    wb = staged_build(raw, params)
    paths = {name: f"{run_dir}/warehouse/{name}" for name in (*DIMENSIONS, FACT)}
    built = wb.dimensions()
    stored = {name: stage(conform_to(built[name], schemas.WAREHOUSE_SCHEMAS[name]), paths[name]) for name in DIMENSIONS}
    sales = conform_to(wb.with_tables(**stored).fact_sales, schemas.FACT_SALES)
    positive = F.coalesce(F.col("quantity") > 0, F.lit(False))
    stage(sales.where(~positive), f"{run_dir}/{SET_ASIDE}")
    stored[FACT] = stage(sales.where(positive), paths[FACT])
    for name, df in wb.with_tables(**stored).reports().items():
        paths[name] = f"{run_dir}/reporting/{name}"
        stored[name] = stage(df, paths[name])
    checks = quality.integrity_report(
        stored[FACT], stored["dim_date"], stored["dim_product"], stored["dim_customer"],
        stored["dim_region"], stored["dim_status"], params,
    )
    checks = stage(checks, f"{run_dir}/integrity_checks")
    sound = checks.where(F.col("problem_count") > 0).isEmpty()
    if sound:
        store.make_current(paths)
    counts = [df.agg(F.lit(name).alias("object_name"), F.count("*").alias("row_count")) for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts).withColumn("is_current", F.lit(sound))
