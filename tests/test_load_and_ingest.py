"""Insert-only loading and feed ingestion on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storylens.operators import ingest, load, transform
from storylens.schemas import FEED_PULL, ITEM
from storylens.sources import landing, storage

from .helpers import GOLDEN_ITEMS, UTC, landing_rows


def _batch(spark, items, run_date=dt.date(2024, 1, 8), start=None):
    rows = landing_rows(spark, items, run_date, start)
    parsed = landing.parse_payloads(rows, keep_payload=True)
    return transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))


def test_second_batch_inserts_only_new_ids(spark, tmp_path):
    path = str(tmp_path / "stories")
    first = _batch(spark, GOLDEN_ITEMS)
    storage.create_stories_table(load.as_story_rows(first), path)
    again = [dict(GOLDEN_ITEMS[0], score=500),
             {"id": 9, "title": "nine", "by": "eve", "score": 3, "time": 1704672000},
             {"id": 9, "title": "nine again", "by": "eve", "score": 4, "time": 1704672000}]
    result = load.load_stories(_batch(spark, again), path, dt.date(2024, 1, 9))
    assert (result.ok, result.inserted, result.skipped) == (True, 1, 2)
    table = {r["id"]: r for r in storage.read_stories_table(spark, path).collect()}
    assert table[1]["score"] == 10 and table[9]["title"] == "nine"
    # Loading the same batch again changes nothing.
    again_result = load.load_stories(_batch(spark, again), path, dt.date(2024, 1, 9))
    assert (again_result.inserted, again_result.skipped) == (0, 3)
    assert storage.read_stories_table(spark, path).count() == len(table)


def test_first_landing_wins_by_run_date_then_time_then_payload(spark):
    t = dt.datetime(2024, 1, 8, 9, tzinfo=UTC)
    late_date = _batch(spark, [{"id": 5, "title": "b", "score": 1}], dt.date(2024, 1, 9), t)
    early = _batch(spark, [{"id": 5, "title": "z", "score": 2},
                           {"id": 5, "title": "a", "score": 3}], dt.date(2024, 1, 8), t)
    same_time = _batch(spark, [{"id": 6, "title": "y"}], dt.date(2024, 1, 8), t).unionByName(
        _batch(spark, [{"id": 6, "title": "x"}], dt.date(2024, 1, 8), t))
    rows = load.first_landings(late_date.unionByName(early).unionByName(same_time)).collect()
    got = {r["id"]: r["title"] for r in rows}
    assert got == {5: "z", 6: "x"}


def test_conform_limits_count_characters(spark):
    ok = {"id": 1, "title": "t", "by": "é" * 255, "url": "https://" + "d" * 255 + "/"}
    bad = {"id": 2, "title": "t", "by": "é" * 256, "score": 2 ** 31}
    nulls = {"title": "no id"}
    report = load.conform_report(_batch(spark, [ok, bad, nulls])).first()
    assert (report["long_by"], report["long_domain"], report["score_overflow"],
            report["null_ids"], report["ok"]) == (1, 0, 1, 1, False)


def test_failed_validation_loads_nothing(spark, tmp_path):
    path = str(tmp_path / "stories")
    storage.create_stories_table(load.as_story_rows(_batch(spark, GOLDEN_ITEMS[:2])), path)
    result = load.load_stories(_batch(spark, [{"title": "no id"}, {"id": 50, "title": "x"}]),
                               path)
    assert not result.ok and result.inserted == 0 and result.skipped == 2
    assert storage.read_stories_table(spark, path).count() == 2


def test_load_audit_matches_a_real_load(spark, tmp_path):
    path = str(tmp_path / "stories")
    existing = load.as_story_rows(_batch(spark, GOLDEN_ITEMS[:4]))
    storage.create_stories_table(existing, path)
    batch = _batch(spark, GOLDEN_ITEMS)
    audit = load.load_audit(batch, existing).first()
    result = load.load_stories(batch, path)
    assert (audit["rows_before"], audit["inserted"], audit["skipped"], audit["rows_after"]) == (
        result.rows_before, result.inserted, result.skipped, result.rows_after)
    assert audit["inserted"] + audit["skipped"] == batch.count()


def _pulls(spark):
    t = dt.datetime(2025, 3, 1, 6, tzinfo=UTC)
    rows = [
        (1, "topstories", t, 200, [10, 11, 12]),
        (2, "topstories", t + dt.timedelta(hours=5), 200, [13, 13, 10]),  # latest: picked
        (3, "topstories", t + dt.timedelta(hours=6), 429, None),         # failed: ignored
        (4, "newstories", t, 200, [20, 10]),
        (5, "newstories", t, 200, [21]),                                   # same time, larger id
        (6, "beststories", t, 200, list(range(100, 300))),                 # head of 100
        (7, "newstories", t + dt.timedelta(days=1), 200, []),              # empty, still picked
        (8, "topstories", t + dt.timedelta(days=2), 500, None),           # a date of failures
    ]
    return spark.createDataFrame(rows, FEED_PULL)


def test_candidate_selection(spark):
    pulls = _pulls(spark)
    cand = {(r["run_date"], r["id"]): r["feeds"] for r in ingest.candidate_ids(pulls).collect()}
    day = dt.date(2025, 3, 1)
    assert {i for d, i in cand if d == day} == {13, 10, 21, *range(100, 200)}
    assert cand[(day, 13)] == 1
    heads = ingest.feed_heads(pulls).where(F.col("pull_id") == 6).count()
    assert heads == 100
    repeated = ingest.feed_heads(pulls).where(F.col("pull_id") == 2).collect()
    assert [(r["position"], r["id"]) for r in repeated] == [(0, 13), (1, 13), (2, 10)]


def test_hydrate_and_audit(spark):
    pulls = _pulls(spark)
    items = spark.createDataFrame(
        [(13, "story", "a", 1, "t", None, None, 1, 0, None, None, None, True, None),
         (10, "job", "b", 1, "t", None, None, 1, 0, None, None, None, None, None),
         (21, "story", None, 1, None, None, None, None, None, None, None, None, None, True)],
        ITEM)
    hydrated = ingest.hydrate(ingest.candidate_ids(pulls), items).collect()
    assert sorted(r["id"] for r in hydrated) == [13, 21]
    missing = {r["id"]: (r["reason"], r["item_type"])
               for r in ingest.unfetched(ingest.candidate_ids(pulls), items).collect()}
    assert missing[10] == ("not_story", "job") and missing[100] == ("missing", None)
    audit = {r["run_date"]: r for r in ingest.ingest_audit(pulls, items, 2).collect()}
    d1, d2, d3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    assert (audit[d1]["unique_ids"], audit[d1]["fetched"], audit[d1]["too_few"]) == (
        103, 2, False)
    assert audit[d2]["no_ids"] and audit[d3]["no_ids"] and audit[d3]["unique_ids"] == 0


def test_csv_export_round_trip_keeps_awkward_titles(spark, tmp_path):
    from storylens.schemas import RAW_FIELDS, WIDE_EXTRA_FIELDS
    # A made-up title with a comma, a quote and a line break.
    items = [{"id": 1, "type": "story", "title": 'a, "quoted"\nsecond line', "by": "ann",
              "score": 1, "time": 1704672000, "url": "https://a.example/"}]
    parsed = landing.parse_payloads(landing_rows(spark, items),
                                    fields=(*RAW_FIELDS, *WIDE_EXTRA_FIELDS))
    wide = transform.transform_stories_wide(parsed)
    path = str(tmp_path / "wide")
    storage.export_csv(wide, path)
    back = storage.read_csv_export(spark, path, wide.schema).first()
    assert back["title"] == 'a, "quoted"\nsecond line' and back["domain"] == "a.example"
    header = next(p for p in (tmp_path / "wide").iterdir() if p.suffix == ".csv").read_text()
    assert header.splitlines()[0].startswith("id,type,title,by,score")


def test_upsert_is_visible_through_the_catalog(spark, tmp_path):
    from storylens.operators import rollup
    path = str(tmp_path / "stats")
    first = _batch(spark, GOLDEN_ITEMS[:2])
    storage.create_daily_stats_table(rollup.daily_stats(first), path)
    storage.register_daily_stats(spark, path, "stats_visibility_check")
    before = spark.table("stats_visibility_check").count()
    storage.upsert_daily_stats(spark, rollup.daily_stats(_batch(spark, GOLDEN_ITEMS)), path,
                               "stats_visibility_check")
    after = spark.table("stats_visibility_check").collect()
    assert before == 1 and len(after) == 3
