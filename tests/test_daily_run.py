"""The gated daily run: a failed gate changes nothing, a rerun gives the same tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from storylens.plans import daily
from storylens.plans.warehouse import Warehouse
from storylens.tables import read_table


def _tables(spark, root):
    return [read_table(spark, root, n) for n in
            ("feed_pulls", "item_store", "landed_items", "stored_stories", "daily_stats")]


def _snapshot(spark, wh):
    return (sorted(map(tuple, wh.stories(spark).collect())),
            sorted(map(tuple, wh.daily_stats(spark).collect())))


def test_failed_gate_leaves_tables_untouched(spark, sf001, tmp_path):
    pulls, items, landed, stored, stats = _tables(spark, sf001)
    wh = Warehouse.under(str(tmp_path / "wh"))
    wh.initialize(stored, stats)
    before = _snapshot(spark, wh)
    # A landed run date without pulls: ingestion finds no ids, or the raw gate
    # fails on its ~40 rows; either way nothing is loaded.
    day = landed.agg(F.max("run_date")).first()[0]
    result = daily.daily_run(spark, wh, pulls, items, landed, day)
    assert result.stopped_at in ("ingest", "raw")
    assert _snapshot(spark, wh) == before
    runs = daily.read_runs(spark, wh).collect()
    assert [(r["run_date"], r["completed"]) for r in runs] == [(day, False)]


def test_completed_run_is_repeatable(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.1")
    pulls, items, landed, stored, stats = _tables(spark, root)
    wh = Warehouse.under(str(tmp_path / "wh"))
    wh.initialize(stored, stats)
    _, stats_table = wh.register(spark, "repeatable_run")
    day = dt.date(2025, 2, 1)
    first = daily.daily_run(spark, wh, pulls, items, landed, day)
    assert first.completed and first.load.inserted > 0
    after_first = _snapshot(spark, wh)
    assert any(r[0] == day for r in after_first[1])
    second = daily.daily_run(spark, wh, pulls, items, landed, day)
    assert second.completed and second.load.inserted == 0
    assert _snapshot(spark, wh) == after_first
    summary = {r["stage"]: r["blocking"] for r in daily.run_summary(spark, first).collect()}
    assert summary == {"raw": False, "processed": False, "loaded": False}
    # Readers of the catalog table see the date the run wrote.
    assert spark.table(stats_table).where(f"stat_date = DATE'{day}'").count() == 1


def test_raw_gate_failure_at_scale(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.1")
    pulls, items, landed, stored, stats = _tables(spark, root)
    wh = Warehouse.under(str(tmp_path / "wh"))
    wh.initialize(stored, stats)
    before = _snapshot(spark, wh)
    result = daily.daily_run(spark, wh, pulls, items, landed, dt.date(2025, 2, 2))
    assert result.stopped_at == "raw"
    assert _snapshot(spark, wh) == before
