"""Every job with a SQL statement of its result gives the same rows as DuckDB.

Jobs and statements are paired by name: job ``city_spend`` in a module of
``shoplens.plans`` is checked against ``CITY_SPEND_SQL`` of the same
module.  The statements run over the data folder's Parquet tables,
registered under their own names.
"""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import math
import pkgutil
from collections import Counter

import duckdb
import pytest

import shoplens.plans
from tests.conftest import DATA_ROOT


def _pairs():
    for info in pkgutil.iter_modules(shoplens.plans.__path__):
        module = importlib.import_module(f"shoplens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            params = list(inspect.signature(fn).parameters)
            if sql and params[:2] == ["spark", "data_dir"]:
                yield pytest.param(fn, sql, id=f"{info.name}.{name}")


PAIRS = list(_pairs())


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    data_dir = DATA_ROOT / request.param
    con = duckdb.connect()
    for path in sorted(data_dir.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    yield str(data_dir), con
    con.close()


def test_every_statement_is_paired():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_statement(spark, folder, job, sql):
    data_dir, con = folder
    df = job(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    want = rel.fetchall()
    assert df.columns == [c.lower() for c in rel.columns]
    assert _bag(got) == _bag(want)
