"""The daily run and the backfill agree with independent SQL on the sf0.1 tables."""

from __future__ import annotations

import os

import pytest

from storylens import jobs
from storylens.plans import daily

from .conftest import TABLES, assert_matches_sql


@pytest.fixture(scope="module")
def duck_sf01(data_root):
    duckdb = pytest.importorskip("duckdb")
    root = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", [(jobs.daily_run, daily.DAILY_RUN_SQL),
                                     (jobs.backfill_runs, daily.BACKFILL_RUNS_SQL),
                                     (jobs.daily_run_history, daily.DAILY_RUN_HISTORY_SQL)],
                         ids=["daily_run", "backfill_runs", "daily_run_history"])
def test_composed_job_matches_sql(spark, data_root, duck_sf01, job, sql):
    assert_matches_sql(job(spark, os.path.join(data_root, "sf0.1")), duck_sf01, sql)
