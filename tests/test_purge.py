"""Purging deleted items: what goes, what stays as it is, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from storylens.plans import purge
from storylens.plans.warehouse import Warehouse
from storylens.schemas import DAILY_STATS, ITEM, LANDING
from storylens.sources import storage

from .helpers import UTC

D1, D2, D3 = (dt.date(2024, 1, n) for n in (1, 2, 3))


def _story(i, day, loaded, by="ann"):
    return (i, f"t{i}", by, i, dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC), 12, "a.example", "Article", loaded)


# Made-up items: 2 and 5 are deleted at the source, 3 is only flagged, 9 is not in the source at all.
ITEMS = [{"id": 1, "type": "story", "time": 1}, {"id": 2, "type": "story", "time": 1, "deleted": True},
         {"id": 3, "type": "story", "time": 1, "dead": True}, {"id": 5, "type": "story", "time": 1, "deleted": True}]
STORIES = [_story(1, D1, None), _story(2, D1, None, "bob"), _story(3, D2, D2), _story(5, D3, D3), _story(9, D2, D2)]
PAYLOADS = [(D1, {"id": 1}), (D1, {"id": 2}), (D1, {"id": 2}), (D2, {"id": 3}), (D2, {"id": 3}), (D3, {"id": 5}),
            (D3, {"title": "no id"}), (D3, "cut off {"), (D3, {"id": "2"})]


@pytest.fixture
def kept(spark, tmp_path):
    wh = Warehouse.under(str(tmp_path))
    storage.create_daily_stats_table(spark.createDataFrame(
        [(D1, 2, 1.5, "old", "old"), (D2, 7, 7.0, "stale", "stale"), (D3, 1, 5.0, "old", "old")], DAILY_STATS),
        wh.daily_stats_path)
    storage.append_stories(spark.createDataFrame(STORIES, storage.stories_table_schema()), wh.stories_path)
    rows = [(day, dt.datetime(2024, 1, 5, tzinfo=UTC), p if isinstance(p, str) else json.dumps(p)) for day, p in PAYLOADS]
    landed = spark.createDataFrame(rows, LANDING)
    landed.write.partitionBy("run_date").parquet(f"{tmp_path}/landed")
    landed.drop("landed_at").write.partitionBy("run_date").text(wh.landing_root)
    return wh


def run(spark, wh):
    base = str(Path(wh.stories_path).parent)
    return purge.purge_deleted(spark, wh, spark.createDataFrame(ITEMS, ITEM), f"{base}/work", f"{base}/aside",
                               f"{base}/landed")


def state(spark, wh):
    """All tables as plain rows, and how often each set-aside payload was kept."""
    base = Path(wh.stories_path).parent
    landed = spark.read.schema(LANDING).parquet(f"{base}/landed").collect()
    aside = spark.read.schema(LANDING).parquet(f"{base}/aside/landed").collect()
    return {"stories": sorted(r["id"] for r in wh.stories(spark).collect()),
            "stats": sorted(map(tuple, wh.daily_stats(spark).collect())),
            "landed": sorted((str(r["run_date"]), r["payload"]) for r in landed),
            "lines": sorted(r["value"] for r in spark.read.text(wh.landing_root).collect()),
            "aside": sorted(r["payload"] for r in aside)}


PURGED = {
    "stories": [1, 3, 9],
    "stats": [(D1, 1, 1.0, "a.example", "ann"), (D2, 7, 7.0, "stale", "stale")],
    "landed": [("2024-01-01", '{"id": 1}'), ("2024-01-02", '{"id": 3}'), ("2024-01-02", '{"id": 3}')],
    "lines": ['{"id": 1}', '{"id": 3}', '{"id": 3}'],
    "aside": ["cut off {", '{"id": "2"}', '{"title": "no id"}'],
}


def files(wh):
    base = Path(wh.stories_path).parent
    return {p: p.stat().st_mtime_ns for t in ("stories", "landed", "landing", "daily_stats")
            for p in (base / t).rglob("part-*")}


def test_only_what_is_deleted_goes_and_other_dates_are_not_rewritten(spark, kept):
    before = files(kept)
    assert run(spark, kept) == {"landed": 2, "landing": 2, "stories": 2, "daily_stats": 2}
    assert state(spark, kept) == PURGED
    after = files(kept)
    assert {p for p in before if "2024-01-02" in str(p)} <= {p for p in after if after[p] == before.get(p)}
    assert set(run(spark, kept).values()) == {0}
    assert files(kept) == after and state(spark, kept) == PURGED


@pytest.mark.parametrize("steps", [0, 2])
def test_a_stop_half_way_loses_nothing(spark, kept, monkeypatch, steps):
    replace, done = storage.replace_partitions, []

    def stopping(*args):
        if len(done) == steps:
            raise RuntimeError("stopped")
        done.append(replace(*args))
    monkeypatch.setattr(storage, "replace_partitions", stopping)
    with pytest.raises(RuntimeError):
        run(spark, kept)
    monkeypatch.undo()
    run(spark, kept)
    assert state(spark, kept) == PURGED
