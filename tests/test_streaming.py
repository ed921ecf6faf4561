"""The streaming load does not depend on how the stream is cut and resumes after a stop."""

from __future__ import annotations

import datetime as dt

from storylens.streaming import jobs as stream
from storylens.sources import storage

from .helpers import GOLDEN_ITEMS, UTC, landing_rows


def _files(spark, folder):
    """Three landing files written in arrival order; id 1 arrives twice, one row lacks an id."""
    t = dt.datetime(2024, 1, 8, 8, tzinfo=UTC)
    chunks = [
        landing_rows(spark, GOLDEN_ITEMS[:3], dt.date(2024, 1, 8), t),
        landing_rows(spark, [dict(GOLDEN_ITEMS[0], score=77), GOLDEN_ITEMS[3],
                             {"title": "no id", "time": 1704672000}], dt.date(2024, 1, 9),
                     t + dt.timedelta(days=1)),
        landing_rows(spark, GOLDEN_ITEMS[4:], dt.date(2024, 1, 7), t + dt.timedelta(days=2)),
    ]
    for c in chunks:
        c.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, base, source, per_trigger):
    storage.create_stories_table(
        spark.createDataFrame([], storage.stories_table_schema()), f"{base}/stories")
    q = stream.start_story_load(spark, source, f"{base}/stories", f"{base}/ckpt",
                                f"{base}/aside", f"{base}/log", per_trigger)
    q.awaitTermination()
    return sorted(map(tuple, storage.read_stories_table(spark, f"{base}/stories").collect()))


def test_batch_cut_does_not_matter(spark, tmp_path):
    source = str(tmp_path / "src")
    _files(spark, source)
    one_by_one = _run(spark, str(tmp_path / "a"), source, 1)
    all_at_once = _run(spark, str(tmp_path / "b"), source, None)
    assert one_by_one == all_at_once
    ids = [r[0] for r in one_by_one]
    assert ids == [1, 2, 3, 4, 5, 7, 8]
    assert [r for r in one_by_one if r[0] == 1][0][3] == 10  # first arrival wins
    aside = spark.read.parquet(str(tmp_path / "a" / "aside"))
    assert aside.count() == 1


def test_restart_resumes_where_it_stopped(spark, tmp_path):
    full = str(tmp_path / "full")
    _files(spark, full)
    expected = _run(spark, str(tmp_path / "ref"), full, 1)
    files = sorted((p for p in (tmp_path / "full").iterdir() if p.suffix == ".parquet"),
                   key=lambda p: p.stat().st_mtime_ns)
    partial = tmp_path / "partial"
    partial.mkdir()
    (partial / files[0].name).write_bytes(files[0].read_bytes())
    base = str(tmp_path / "run")
    _run(spark, base, str(partial), 1)
    for f in files[1:]:
        (partial / f.name).write_bytes(f.read_bytes())
    q = stream.start_story_load(spark, str(partial), f"{base}/stories", f"{base}/ckpt",
                                f"{base}/aside", f"{base}/log", 1)
    q.awaitTermination()
    resumed = sorted(map(tuple, storage.read_stories_table(spark, f"{base}/stories").collect()))
    assert resumed == expected
