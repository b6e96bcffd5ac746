"""Each report and audit job agrees with its SQL statement, run on DuckDB."""

import datetime as dt
import decimal

import duckdb
import pytest

from spendlens.plans import audits, landing, reports, stateful

TABLES = ("raw_campaign", "raw_ad_group", "raw_ad", "raw_ad_daily", "landed_lines", "load_log")
CASES = [
    (mod, name[:-4].lower(), name)
    for mod in (reports, audits, landing, stateful)
    for name in dir(mod)
    if name.endswith("_SQL") and name != "MART_SQL"
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return root, con


@pytest.mark.parametrize("mod,query,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, tables, mod, query, sql_name):
    root, con = tables
    got = _rows(getattr(mod, query)(spark, root).collect())
    want = _rows(con.execute(getattr(mod, sql_name)).fetchall())
    assert got == want
