"""Payload parsing edge cases and the quality gates at their thresholds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storylens.operators import quality, transform
from storylens.schemas import LANDING, QUALITY_REPORT
from storylens.sources import landing

from .helpers import UTC, landing_rows


def test_readability_rules(spark):
    payloads = [
        '{"id": 1, "title": "ok", "score": 3, "extra": [1, {"a": 2}]}',  # readable
        '{"id": "1", "title": "number as string"}',                      # wrong type
        '{"id": 12345678901234567890}',                                   # beyond 64 bits
        '{"id": 1.0}',                                                    # not an integer
        '{"title": 12}',                                                  # number for a string
        'null', '[{"id": 1}]', '5', '"text"',                             # not objects
        '{"id": 2, "title": "cut off',                                    # invalid JSON
        '{"id": null, "title": null}',                                    # JSON nulls: readable
        ' \n{"id": 3, "title": "Ni\\u00f1o  ", "by": ""}',                # escapes, spaces kept
        '{"id": -9223372036854775808, "time": 0}',                        # smallest long
    ]
    rows = landing.parse_payloads(landing_rows(spark, payloads)).collect()
    flags = [(r["readable"], r["reason"]) for r in rows]
    assert flags == [(True, None), (False, "wrong_type"), (False, "wrong_type"),
                     (False, "wrong_type"), (False, "wrong_type"),
                     (False, "not_object"), (False, "not_object"), (False, "not_object"),
                     (False, "not_object"), (False, "not_object"),
                     (True, None), (True, None), (True, None)]
    assert rows[11]["title"] == "Niño  " and rows[11]["by"] == ""
    assert rows[12]["id"] == -9223372036854775808
    assert all(r["id"] is None for r in rows[1:10])


def test_corrupt_rows_and_status(spark):
    payloads = [{"id": i, "title": "t"} for i in range(400)]
    ok = landing_rows(spark, payloads)
    status = landing.landing_status(ok, 400).first()
    assert (status["readable"], status["unreadable"], status["can_skip"]) == (400, 0, True)
    one_bad = landing_rows(spark, payloads + ['{"id": 1'])
    s2 = landing.landing_status(one_bad, 400).first()
    assert (s2["total_rows"], s2["unreadable"], s2["can_skip"]) == (401, 1, False)
    assert landing.corrupt_rows(one_bad).first()["reason"] == "not_object"
    short = landing_rows(spark, payloads[:399])
    assert landing.landing_status(short, 400).first()["can_skip"] is False


def _raw_report(spark, payloads, as_of):
    parsed = landing.read_landing(landing_rows(spark, payloads))
    return {r["check"]: (r["status"], r["observed"], r["threshold"])
            for r in quality.check_raw(parsed, as_of).collect()}


def _item(i, **kw):
    base = {"id": i, "title": "t", "by": "a", "score": 1, "time": 1704672000}
    base.update(kw)
    return base


AS_OF = dt.datetime(2024, 1, 10, 0, 0, tzinfo=UTC)  # 48 hours after 1704672000


def test_raw_gate_boundaries(spark):
    full = [_item(i) for i in range(400)]
    r = _raw_report(spark, full, AS_OF)
    assert r["raw_min_rows"][0] == "PASS" and r["raw_fresh"] == ("PASS", 48.0, 48.0)
    assert _raw_report(spark, full[:399], AS_OF)["raw_min_rows"][0] == "FAIL"
    late = _raw_report(spark, full, AS_OF + dt.timedelta(seconds=1))
    assert late["raw_fresh"][0] == "WARN"
    # One NULL id passes, two NULL ids are one surplus row.
    one_null = [_item(None)] + full[1:]
    assert _raw_report(spark, one_null, AS_OF)["raw_unique_ids"][0] == "PASS"
    two_null = [_item(None), _item(None)] + full[2:]
    assert _raw_report(spark, two_null, AS_OF)["raw_unique_ids"] == ("FAIL", 1.0, 0.0)
    # 40 of 400 incomplete passes, 41 fails.
    forty = [_item(i, by=None) if i < 40 else _item(i) for i in range(400)]
    assert _raw_report(spark, forty, AS_OF)["raw_complete"] == ("PASS", 40.0, 40.0)
    forty_one = [_item(i, by=None) if i < 41 else _item(i) for i in range(400)]
    assert _raw_report(spark, forty_one, AS_OF)["raw_complete"][0] == "FAIL"
    # Scores: exactly 10000 passes, 10001 warns; zero scores are ignored.
    assert _raw_report(spark, full[:-1] + [_item(399, score=10000)], AS_OF)[
        "raw_max_score"][0] == "PASS"
    assert _raw_report(spark, full[:-1] + [_item(399, score=10001)], AS_OF)[
        "raw_max_score"] == ("WARN", 10001.0, 10000.0)
    zeros = _raw_report(spark, [_item(i, score=0, time=0) for i in range(3)], AS_OF)
    assert zeros["raw_max_score"] == ("PASS", 0.0, 10000.0) and "raw_fresh" not in zeros


def test_raw_gate_on_empty_input(spark):
    empty = spark.createDataFrame([], LANDING)
    rows = quality.check_raw(landing.read_landing(empty), AS_OF).collect()
    assert [(r["check"], r["status"], r["observed"]) for r in rows] == [
        ("raw_exists", "FAIL", 0.0)]


def _processed(spark, n, null_domains=0, types=("Article", "Show HN")):
    items = []
    for i in range(n):
        title = ("Show HN: x" if types[i % len(types)] == "Show HN" else "plain")
        url = None if i < null_domains else "https://a.example/"
        items.append(_item(i, title=title, url=url))
    return transform.transform_stories(landing.parse_payloads(landing_rows(spark, items)))


def test_processed_gate_boundaries(spark):
    def report(df, exists=True):
        return {r["check"]: (r["status"], r["observed"])
                for r in quality.check_processed(df, exists).collect()}
    assert report(_processed(spark, 300))["processed_min_rows"][0] == "PASS"
    assert report(_processed(spark, 299))["processed_min_rows"][0] == "FAIL"
    assert report(_processed(spark, 300, null_domains=90))["processed_domain_coverage"] == (
        "PASS", 30.0)
    assert report(_processed(spark, 300, null_domains=91))["processed_domain_coverage"][0] == (
        "WARN")
    assert report(_processed(spark, 300, types=("Article",)))["processed_type_variety"] == (
        "WARN", 1.0)
    missing = report(_processed(spark, 1), exists=False)
    assert missing == {"processed_exists": ("FAIL", 0.0)}


def test_loaded_gate_and_summary(spark):
    stories = _processed(spark, 300)
    rows = quality.check_loaded(stories).collect()
    checks = {r["check"]: r["status"] for r in rows}
    assert checks == {"loaded_min_rows": "PASS", "loaded_unique_ids": "PASS",
                      "loaded_date_spread": "PASS"}
    dup = quality.check_loaded(stories.unionByName(stories.limit(2))).collect()
    assert {r["check"]: r["observed"] for r in dup}["loaded_unique_ids"] == 2.0
    summary = {r["stage"]: tuple(r)[1:] for r in quality.summarize(
        quality.check_loaded(stories.limit(299))).collect()}
    assert summary["loaded"] == (2, 0, 1, True)
    with pytest.raises(quality.GateFailed, match="loaded_min_rows"):
        quality.enforce(quality.check_loaded(stories.limit(299)))


def test_stage_error_becomes_one_failure(spark):
    def broken():
        raise RuntimeError("checks could not run")
    rows = quality.run_stage(spark, "raw", broken)
    assert len(rows) == 1 and rows[0]["status"] == "FAIL"
    summary = quality.summarize(spark.createDataFrame(rows, QUALITY_REPORT)).first()
    assert (summary["passed"], summary["warned"], summary["failed"], summary["blocking"]) == (
        0, 0, 1, True)


def test_strict_domain_filter_reaches_scan_as_range(spark, tmp_path):
    path = str(tmp_path / "stories")
    spark.createDataFrame([(1, dt.datetime(2024, 1, 6, tzinfo=UTC))], "id long, posted_at timestamp"
                          ).write.parquet(path)
    df = spark.read.parquet(path).where(F.to_date("posted_at") == F.lit("2024-01-06").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "posted_at" in plan


def test_json_array_landing_files(spark, tmp_path):
    # A made-up legacy landing: one indented JSON array in one file.
    text = '[\n  {"id": 1, "title": "a", "score": 2},\n  {"id": "2", "title": "b"},\n  {"id": 3}\n]'
    (tmp_path / "raw.json").write_text(text)
    rows = landing.read_json_array_files(spark, str(tmp_path), dt.date(2024, 1, 8))
    parsed = landing.parse_payloads(rows).collect()
    got = sorted(((r["id"], r["readable"]) for r in parsed), key=lambda x: (x[0] is None, x[0]))
    assert got == [(1, True), (3, True), (None, False)]
    assert all(r["run_date"] == dt.date(2024, 1, 8) for r in parsed)


def test_posted_on_and_since(spark):
    stories = transform.transform_stories(landing.parse_payloads(landing_rows(spark, [
        _item(1, time=1704499199), _item(2, time=1704499200), _item(3, time=1704585599),
        _item(4, time=1704585600)])))
    on_day = transform.posted_on(stories, dt.date(2024, 1, 6)).select("id").collect()
    assert sorted(r[0] for r in on_day) == [2, 3]
    since = transform.posted_since(stories, dt.datetime(2024, 1, 13, 12, tzinfo=UTC), 7)
    assert sorted(r[0] for r in since.select("id").collect()) == [2, 3, 4]
