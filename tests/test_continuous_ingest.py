"""Continuous ingest lands every story once, however the pulls are cut and wherever it stopped."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from storylens.schemas import FEED_PULL, ITEM
from storylens.sources import storage
from storylens.streaming import feeds

from .helpers import UTC


def _at(day, hour):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made-up pulls. Id 6 is not in the item source, 5 is a job, 4 is stored already, the last pull failed.
PULLS = [
    (1, "topstories", _at(1, 9), 200, [1, 2, 6, None]),
    (2, "beststories", _at(1, 10), 200, [3, 5]),
    (3, "newstories", _at(1, 10), 200, [3, 1]),
    (4, "topstories", _at(2, 1), 200, [4, 2, 7, 7]),
    (5, "newstories", _at(2, 2), 200, []),
    (6, "topstories", _at(2, 3), 200, [0] * 200 + [8]),
    (7, "topstories", _at(2, 4), 500, None),
]
EXPECTED = [(1, 1, dt.date(2024, 1, 1)), (2, 1, dt.date(2024, 1, 1)), (3, 2, dt.date(2024, 1, 1)),
            (7, 4, dt.date(2024, 1, 2))]


def _item(i):
    about = {"id": i, "type": "job" if i == 5 else "story", "title": f"line\n{i}", "time": i, "kids": [i, i + 1]}
    return about | ({"deleted": True} if i == 7 else {})


@pytest.fixture
def run(spark, tmp_path):
    """Lands PULLS[first:last] from one file each, ``per_batch`` files at a time."""
    items = spark.createDataFrame([_item(i) for i in (1, 2, 3, 4, 5, 7, 8)], ITEM)

    def start(name, first=0, last=len(PULLS), per_batch=1):
        base = tmp_path / name
        if not base.exists():
            stored = spark.createDataFrame([(4, "t", None, 1, None, None, None, "Article", None)],
                                           storage.stories_table_schema())
            storage.create_stories_table(stored, f"{base}/stories")
        for pull in PULLS[first:last]:
            spark.createDataFrame([pull], FEED_PULL).coalesce(1).write.mode("append").parquet(f"{base}/source")
        feeds.start_continuous_ingest(spark, f"{base}/source", items, f"{base}/stories", f"{base}/landing",
                                      f"{base}/log", f"{base}/ckpt", per_batch).awaitTermination()
        landed = feeds.read_landed(spark, f"{base}/landing").collect()
        assert all(r["title"] == f"line\n{r['id']}" and r["kids"] == [r["id"], r["id"] + 1] for r in landed)
        return sorted((r["id"], r["pull_id"], r["run_date"]) for r in landed)
    return start


def test_any_cut_into_batches_lands_the_same_stories(run):
    assert run("one by one") == EXPECTED
    assert run("all at once", per_batch=100) == EXPECTED


def test_a_later_start_goes_on_where_the_stream_stopped(run):
    assert run("resumed", last=3) == EXPECTED[:3]
    assert run("resumed", first=3) == EXPECTED


@pytest.mark.parametrize("lost", ["all", "half"])
def test_a_stop_between_log_and_landing_loses_and_repeats_nothing(run, tmp_path, lost):
    """Spark runs a batch again when its commit is missing, whatever the batch had written by then."""
    run("stopped", per_batch=100)
    base = tmp_path / "stopped"
    (base / "ckpt" / "commits" / "0").unlink()
    (base / "ckpt" / "commits" / ".0.crc").unlink(missing_ok=True)
    if lost == "all":
        shutil.move(base / "landing", base / "lost landing")
    else:
        shutil.move(base / "landing" / "run_date=2024-01-01", base / "lost date")
    assert run("stopped", first=len(PULLS)) == EXPECTED


def test_a_new_stream_on_the_same_landing_repeats_nothing(run, tmp_path):
    run("kept")
    shutil.move(tmp_path / "kept" / "ckpt", tmp_path / "old ckpt")
    assert run("kept", first=len(PULLS), per_batch=2) == EXPECTED
