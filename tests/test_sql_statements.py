"""Each job with a DuckDB statement returns the same rows as the statement."""

import os

import duckdb
import pytest

from gridcast import reports
from gridcast.sql import available, load_sql

from support import assert_same_rows

JOBS = {
    "current_plays": reports.current_play_records,
    "play_corrections_log": reports.play_corrections,
}


def job_for(name):
    return JOBS.get(name) or getattr(reports, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("plays", "season_totals", "games", "teams"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    got = job_for(name)(spark, folder).toPandas()
    expected = con.execute(load_sql(name)).df()
    assert_same_rows(got, expected)
