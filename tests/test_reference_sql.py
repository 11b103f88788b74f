"""Each query with reference SQL returns the same rows as DuckDB over the raw tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from edpulse.plans import comparisons, reports, totals
from edpulse.plans.sql import available, reference_sql

TABLES = ("ae_monthly_returns", "ae_provider_returns", "nel_growth_returns", "supplementary_cells",
          "activity_cells", "performance_cells", "ae_event_feed")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, root, name, folder_name):
    folder = os.path.join(data_dir, folder_name)
    fn = next(getattr(m, name) for m in (reports, comparisons, totals) if hasattr(m, name))
    kwargs = {"root": root} if "root" in fn.__code__.co_varnames else {}
    df = fn(spark, folder, **kwargs)
    want, cols = duck_rows(folder, reference_sql(name))
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(want)
