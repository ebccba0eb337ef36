"""Each job that ships reference SQL returns exactly the rows the SQL computes."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from starmart import jobs
from starmart.plans.sql_reference import reference_sql

TABLES = ("order_rows", "shoppers", "catalog_feeds", "cities", "city_aliases", "calendar_events")
SQL = reference_sql()
FOLDERS = ("sf0.001", "sf0.01", "odd")


def norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    expected = con.execute(SQL[name])
    cols = [d[0] for d in expected.description]
    want = expected.fetchall()
    got_df = getattr(jobs, name)(spark, folder)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    assert rows_key(got) == rows_key(want)
