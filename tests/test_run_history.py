"""Running every day in one pass equals running the days one after another, and settled days are left alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storylens.operators import quality
from storylens.plans import daily
from storylens.plans.warehouse import Warehouse
from storylens.tables import read_table

from .helpers import landing_rows

LAST = dt.date(2025, 2, 3)


def _tables(spark, root):
    return [read_table(spark, root, n) for n in
            ("feed_pulls", "item_store", "landed_items", "stored_stories", "daily_stats")]


def _state(spark, wh):
    return (sorted(map(tuple, wh.stories(spark).collect())), sorted(map(tuple, wh.daily_stats(spark).collect())),
            sorted(map(tuple, daily.read_runs(spark, wh).collect()), key=lambda r: r[0]))


def test_equals_one_run_after_another(spark, data_root, tmp_path):
    pulls, items, landed, stored, stats = _tables(spark, os.path.join(data_root, "sf0.1"))
    pulls = pulls.where(F.to_date("pulled_at") <= LAST)
    landed = landed.where(F.col("run_date") <= LAST)
    together, single = (Warehouse.under(str(tmp_path / n)) for n in ("together", "single"))
    for wh in (together, single):
        wh.initialize(stored, stats)
    daily.run_every_day(spark, together, pulls, items, landed)
    for n in range(LAST.day):
        daily.daily_run(spark, single, pulls, items, landed, dt.date(2025, 2, 1 + n))
    want = _state(spark, single)
    assert {r[1] for r in want[2]} >= {None, "raw"}
    assert _state(spark, together) == want
    # A second call keeps everything as it is.
    daily.run_every_day(spark, together, pulls, items, landed)
    assert _state(spark, together) == want


def _day(spark, day, first_id, n=400):
    """Made-up stories posted on ``day``."""
    noon = int(dt.datetime(day.year, day.month, day.day, 7, tzinfo=dt.timezone.utc).timestamp())
    return landing_rows(spark, [{"id": first_id + i, "type": "story", "title": f"Story {i}", "by": "ann", "score": 1,
                                 "time": noon} for i in range(n)], run_date=day)


def test_only_new_or_changed_dates_are_replayed(spark, sf001, tmp_path, monkeypatch):
    *_, stored, stats = _tables(spark, sf001)
    wh = Warehouse.under(str(tmp_path / "wh"))
    wh.initialize(stored.limit(0), stats.limit(0))
    parsed = []
    stage = daily.stage_landing

    def watched(spark, landed, path):
        parsed.append(sorted(r[0].day for r in landed.select("run_date").distinct().collect()))
        return stage(spark, landed, path)
    monkeypatch.setattr(daily, "stage_landing", watched)

    first, short = _day(spark, dt.date(2024, 1, 8), 1), _day(spark, dt.date(2024, 1, 9), 301, n=399)
    runs = daily.backfill_runs(spark, wh, first.union(short))
    with pytest.raises(quality.GateFailed, match=r"2024-01-09 at raw \(raw_min_rows\)"):
        daily.require_completed(runs)
    third = _day(spark, dt.date(2024, 1, 10), 601)
    daily.backfill_runs(spark, wh, first.union(short).union(third))
    whole = _day(spark, dt.date(2024, 1, 9), 301)
    runs = daily.backfill_runs(spark, wh, first.union(whole).union(third))
    assert parsed == [[8, 9], [10], [9]]
    daily.require_completed(runs)
    got = {r["run_date"].day: (r["rows_before"], r["inserted"], r["skipped"], r["rows_after"])
           for r in runs.collect()}
    # The mended date runs last: the others already hold 200 of its ids.
    assert got == {8: (0, 400, 0, 400), 10: (400, 400, 0, 800), 9: (800, 200, 200, 1000)}
    assert wh.stories(spark).select("id").distinct().count() == wh.stories(spark).count() == 1000
