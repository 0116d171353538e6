"""Jobs against SQL statements of the same result, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from adreach.plans import archive

TABLES = ["ad_log", "api_pages", "run_catalog", "run_metrics", "search_terms", "ads_export", "advertiser_report"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _sql_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_sums_equal_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    expected = {r[0]: r[1:] for r in _sql_rows(data_dir, archive.DAILY_DELIVERY_SQL)}
    got = {r[0]: tuple(r)[1:] for r in archive.daily_delivery_job(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for day, row in got.items():
        assert row == pytest.approx(expected[day], rel=1e-9), day
