"""Hand-written rows for inputs that real landings hold only now and then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storylens import jobs
from storylens.functions import columns as C
from storylens.operators import ingest, quality
from storylens.sources import landing, storage
from tests.helpers import landing_rows

SMALLEST = -(1 << 63)


def test_a_payload_is_one_whole_json_object(spark):
    # Made-up payloads, some deliberately corrupted.
    payloads = ['{"id":1} trailing', '{"id":2}{"id":3}', '{"id":4},{"id":5}', '{"id":6}]', '{"id":7,"id":8}',
                ' {"id":9} ', 'null', '']
    rows = landing.parse_payloads(landing_rows(spark, payloads), keep_payload=True).collect()
    assert {r["payload"]: r["id"] for r in rows if r["readable"]} == {'{"id":7,"id":8}': 8, ' {"id":9} ': 9}


def test_the_smallest_time_is_no_posting_time_but_has_an_age(spark):
    row = spark.createDataFrame([(SMALLEST,)], "time long").select(
        C.posted_at("time"), C.age_hours("time", F.lit(dt.datetime(2024, 1, 1)))).first()
    assert row[0] is None and row[1] > 2e15


def test_an_item_without_a_type_is_not_missing(spark):
    day = dt.date(2024, 1, 8)
    candidates = spark.createDataFrame([(day, 1), (day, 2), (day, 3), (day, 4)], "run_date date, id long")
    items = spark.createDataFrame([(1, "story"), (2, None), (3, "job")], "id long, type string")
    assert {r["id"]: r["reason"] for r in ingest.unfetched(candidates, items).collect()} == {
        2: "not_story", 3: "not_story", 4: "missing"}


def test_csv_export_keeps_spaces(spark, tmp_path):
    storage.export_csv(spark.createDataFrame([("  a b ",)], "title string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert back.first()["title"] == "  a b "


def test_streamed_stories_with_long_text_are_loaded_from_their_first_arrival(spark, tmp_path):
    from storylens.streaming import jobs as streaming
    item = {"type": "story", "title": "t", "by": "b" * 300, "time": 1704502800, "url": f"https://{'x' * 300}.example/"}
    rows = landing_rows(spark, [item | {"id": 1, "score": 1}, item | {"id": 1, "score": 2},
                                item | {"id": 2, "score": 1 << 40}, item])
    stories = str(tmp_path / "stories")
    storage.append_stories(spark.createDataFrame([], streaming.BATCH_LOG).drop("landed_at").withColumnRenamed(
        "run_date", storage.LOAD_DATE), stories)
    streaming.load_batch(rows, 0, stories, str(tmp_path / "aside"), str(tmp_path / "log"))
    loaded = {r["id"]: (r["score"], len(r["domain"])) for r in storage.read_stories_table(spark, stories).collect()}
    assert loaded == {1: (1, 308), 2: (None, 308)}
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 1


def test_text_after_an_object_is_unreadable_even_with_the_end_mark(spark):
    """Made-up payloads that close the array in which they are parsed."""
    payloads = ['{"id":1},"end of payload"] ', '{"id":1},"end of payload"', '{"id":1}, {"id":2}',
                '{"id":1,"title":"end of payload"}', ' {"id":1} ']
    rows = landing.read_landing(landing_rows(spark, payloads)).orderBy("landed_at").collect()
    assert [r["readable"] for r in rows] == [False, False, False, True, True]


def test_extreme_times_have_an_age(spark):
    as_of = F.lit("2024-01-01 00:00:00").cast("timestamp")
    times = spark.createDataFrame([(-2 ** 63,), (2 ** 63 - 1,), (1704063600,)], "time long")
    ages = [r[0] for r in times.select(C.age_hours("time", as_of)).collect()]
    assert ages[0] > 2e15 and ages[1] < -2e15 and ages[2] == 1.0
    old = landing_rows(spark, [{"id": 1, "time": -2 ** 63, "title": "t", "by": "b", "score": 1}])
    report = quality.check_raw(landing.read_landing(old), dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)).collect()
    assert {r["check"]: r["status"] for r in report}["raw_fresh"] == "WARN"


def test_failed_gates_are_named(spark, sf001):
    with pytest.raises(quality.GateFailed, match="raw.raw_min_rows"):
        jobs.gate_summary(spark, sf001, enforce=True)
