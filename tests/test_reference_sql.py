"""Each query against its reference SQL run by DuckDB over the same tables."""

import decimal
import glob
import math
import os

import duckdb
import pytest

from spokehouse import jobs
from spokehouse.plans import operations
from spokehouse.plans.reference_sql import REFERENCE_SQL


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job = getattr(jobs, name, None) or getattr(operations, name)
    got = job(spark, folder)
    expected = con.execute(REFERENCE_SQL[name])
    assert got.columns == [c[0] for c in expected.description]
    assert _sorted(got.collect()) == _sorted(expected.fetchall())
