"""The set-based backfill equals replaying the run dates one after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storylens.operators import load, quality, rollup, transform
from storylens.plans import daily
from storylens.plans.warehouse import Warehouse
from storylens.schemas import DAILY_STATS_COLUMNS, STORY_COLUMNS
from storylens.sources import landing
from storylens.tables import read_table

# Lowered thresholds so that the small sample exercises every branch: some
# dates fail the raw gate, the loaded gate fails until enough rows arrive.
RAW, PROCESSED, LOADED = 30, 25, 1560
LAST_DATE = dt.date(2025, 2, 14)


def _sequential(spark, stored, stats, landed):
    """Replay the run dates one by one with the stage operators (slow, obviously right)."""
    table = [tuple(r) for r in stored.select(*STORY_COLUMNS).collect()]
    schema = stored.select(*STORY_COLUMNS).schema
    stats_rows = {r["stat_date"]: tuple(r) for r in stats.select(*DAILY_STATS_COLUMNS).collect()}
    dates = sorted(r[0] for r in landed.select("run_date").distinct().collect())
    for day in dates:
        rows = landing.for_run_dates(landed, day)
        as_of = quality.as_of_default(day)
        raw = quality.check_raw(landing.read_landing(rows), as_of, min_rows=RAW).collect()
        if any(r["status"] == "FAIL" for r in raw):
            continue
        parsed = landing.parse_payloads(rows, keep_payload=True)
        batch = transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))
        n = batch.count()
        proc = quality.check_processed(batch, n > 0, min_rows=PROCESSED).collect()
        if any(r["status"] == "FAIL" for r in proc):
            continue
        if not load.conform_report(batch).first()["ok"]:
            continue
        current = spark.createDataFrame(table, schema)
        new = load.as_story_rows(load.new_rows(batch, current)).collect()
        table += [tuple(r) for r in new]
        current = spark.createDataFrame(table, schema)
        loaded = quality.check_loaded(current, min_rows=LOADED).collect()
        if any(r["status"] == "FAIL" for r in loaded):
            continue
        for r in rollup.daily_stats(current, [day]).collect():
            stats_rows[r["stat_date"]] = tuple(r)
    return sorted(table, key=lambda r: r[0]), sorted(stats_rows.values(), key=lambda r: r[0])


def test_plan_equals_sequential_replay(spark, sf001):
    landed = read_table(spark, sf001, "landed_items").where(F.col("run_date") <= LAST_DATE)
    stored = read_table(spark, sf001, "stored_stories")
    stats = read_table(spark, sf001, "daily_stats")
    parsed = landing.parse_payloads(landed, keep_payload=True)
    plan = daily.plan_backfill(stored, stats, parsed, raw_min_rows=RAW,
                               processed_min_rows=PROCESSED, loaded_min_rows=LOADED)
    outcomes = plan.outcomes.collect()
    assert {r["stopped_at"] for r in outcomes} >= {None, "loaded"}
    want_stories, want_stats = _sequential(spark, stored, stats, landed)
    got_stories = sorted((tuple(r) for r in plan.stories.collect()), key=lambda r: r[0])
    got_stats = sorted((tuple(r) for r in plan.daily_stats.collect()), key=lambda r: r[0])
    assert got_stories == want_stories
    assert got_stats == want_stats


def test_backfill_twice_changes_nothing(spark, sf001, tmp_path):
    landed = read_table(spark, sf001, "landed_items").where(F.col("run_date") <= LAST_DATE)
    wh = Warehouse.under(str(tmp_path / "wh"))
    wh.initialize(read_table(spark, sf001, "stored_stories"),
                  read_table(spark, sf001, "daily_stats"))
    daily.backfill_runs(spark, wh, landed)
    first = (sorted(map(tuple, wh.stories(spark).collect())),
             sorted(map(tuple, wh.daily_stats(spark).collect())))
    daily.backfill_runs(spark, wh, landed)
    second = (sorted(map(tuple, wh.stories(spark).collect())),
              sorted(map(tuple, wh.daily_stats(spark).collect())))
    assert first == second
