"""Reruns that find less than before, batches that fail validation, and empty tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storylens import __main__ as cli
from storylens import jobs
from storylens.plans import dashboard
from storylens.schemas import LANDING
from storylens.sources import storage
from storylens.tables import read_table

from tests.helpers import GOLDEN_ITEMS, landing_rows

DAY = dt.date(2024, 1, 8)


def _warehouse(folder, **tables) -> str:
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_rewriting_a_date_without_rows_removes_the_old_ones(spark, tmp_path):
    rows = jobs.landed_stories(landing_rows(spark, GOLDEN_ITEMS)).drop("landed_at", "payload")
    other = rows.withColumn("run_date", F.date_add("run_date", 1))
    root = str(tmp_path / "processed")
    storage.write_processed(rows.union(other), root)
    kept = storage.read_processed(spark, root, DAY + dt.timedelta(1)).count()
    storage.write_processed(rows.where("false"), root, DAY)
    assert storage.read_processed(spark, root, DAY).count() == 0
    assert storage.read_processed(spark, root, DAY + dt.timedelta(1)).count() == kept > 0


def test_one_bad_row_aborts_the_newest_batch(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "stored_stories").limit(3)
    items = [*GOLDEN_ITEMS, {**GOLDEN_ITEMS[0], "id": None}]
    root = _warehouse(tmp_path, stored_stories=stored, landed_items=landing_rows(spark, items))
    assert sorted(map(tuple, jobs.load_new_stories(spark, root).collect())) == sorted(
        map(tuple, stored.collect()))
    audit = jobs.load_audit(spark, root).first()
    assert (audit["rows_before"], audit["inserted"], audit["rows_after"]) == (3, 0, 3)


def test_empty_landing_fails_its_first_check_only(spark, tmp_path):
    root = _warehouse(tmp_path, landed_items=spark.createDataFrame([], LANDING))
    found = jobs.check_raw_landing(spark, root).collect()
    assert [(r["check"], r["status"]) for r in found] == [("raw_exists", "FAIL")]


def test_dashboard_values(spark, sf001, tmp_path):
    stats = read_table(spark, sf001, "daily_stats")
    stories = spark.createDataFrame(
        [(1, "a", "ann", 10, 5, "x.example", "Article"), (2, "b", "bob", 20, 5, "x.example", "Ask HN"),
         (3, "c", "ann", None, 7, "", "Article"), (4, "d", None, 3, 7, None, "Article")],
        "id int, title string, by string, score int, hour_posted int, domain string, story_type string"
    ).withColumn("posted_at", F.lit(dt.datetime(2025, 1, 1)))
    out = str(tmp_path / "full")
    sizes = dict(map(tuple, dashboard.refresh(spark, stories, stats, out).collect()))
    read = lambda name: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()))
    assert sizes == {"recent_daily_stats": min(30, stats.count()), "top_stories": 4, "type_distribution": 2,
                     "hour_distribution": 2, "top_domains": 1, "overview": 1}
    assert read("type_distribution") == [("Article", 3, 6.5), ("Ask HN", 1, 20.0)]
    assert read("hour_distribution") == [(5, 2, 15.0), (7, 2, 3.0)]
    assert read("top_domains") == [("x.example", 2, 15.0)]
    assert read("overview") == [(4, 11.0, 20, 2)]
    assert [r[0] for r in spark.read.parquet(f"{out}/top_stories").collect()] == ["b", "a", "d", "c"]
    nothing = dashboard.refresh(spark, stories.where("false"), stats, str(tmp_path / "none"))
    assert dict(map(tuple, nothing.collect()))["overview"] == 1


def test_kept_daily_run_reports_its_failed_gate(spark, sf001, tmp_path, capsys):
    # The small sample lands too few rows a day for the raw gate.
    keep = str(tmp_path / "live")
    args = ["daily_run", sf001, "--keep", keep, "--run-date", "2025-02-03"]
    assert cli.main(args) == 1
    assert "run of 2025-02-03 stopped at" in capsys.readouterr().err
    before = read_table(spark, sf001, "stored_stories").count()
    assert spark.read.parquet(f"{keep}/stories").count() == before
    assert cli.main(args) == 1
    assert spark.read.parquet(f"{keep}/stories").count() == before
