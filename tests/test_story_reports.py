"""Story versions, feed spells, score forecasts, reposted links and title reports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from storylens import jobs
from storylens.operators import feed_spells, forecast, history, links, titles
from storylens.schemas import FEED_PULL, ITEM, STORY
from storylens.sources import landing

from .helpers import UTC, landing_rows


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# --- story history

def test_versions_start_where_news_arrives(spark):
    def landed(day, **fields):
        return landing_rows(spark, [{"id": 1, "title": "a", "by": "ann", "score": 1, **fields}], dt.date(2024, 1, day), _at(day))

    rows = (landed(1, by=None, url=None)
            .union(landed(1, by=None, url=None))                # a copy changes nothing
            .union(landed(2))                                   # the author becomes known
            .union(landed(3, score=None, by=None))              # NULL is no news
            .union(landed(4, score=5)).union(landed(5, score=1))  # a value that returns is a new version
            .union(landed(6, title=None, score=99)))            # no title, no row
    found = history.story_history(landing.parse_payloads(rows, keep_payload=True)).orderBy("version").collect()
    assert [(r["version"], r["by"], r["url"], r["score"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day,
             r["is_current"]) for r in found] == [
        (1, None, None, 1, 1, 2, False), (2, "ann", None, 1, 2, 4, False), (3, "ann", None, 5, 4, 5, False),
        (4, "ann", None, 1, 5, None, True)]


def test_versions_within_a_day_and_at_equal_times_follow_the_payload(spark):
    rows = landing_rows(spark, [{"id": 1, "title": t} for t in "ba"]).withColumn("landed_at", F.lit(_at(1)))
    found = history.story_history(landing.parse_payloads(rows, keep_payload=True)).orderBy("version").collect()
    assert [(r["title"], r["valid_from"] == r["valid_to"]) for r in found] == [("a", True), ("b", False)]


# --- spells in the feed's head

def test_spells_end_at_pulls_that_do_not_name_the_id(spark):
    pulls = [(1, _at(1, 9), 200, [7, 8]), (2, _at(1, 10), 500, None), (3, _at(1, 11), 200, [None, 9, 7, 7]),
             (4, _at(2, 1), 200, [7]), (5, _at(4, 1), 200, []), (6, _at(4, 2), 200, [0] * 200 + [7]),
             (7, _at(5, 1), 200, [8, 7])]
    rows = [(i, "topstories", t, status, ids) for i, t, status, ids in pulls] + [(8, "newstories", _at(4, 1), 200, [7])]
    found = feed_spells.feed_spells(spark.createDataFrame(rows, FEED_PULL)).where("id > 0").orderBy("id", "spell").collect()
    utc = lambda t: t and t.replace(tzinfo=UTC)
    assert [(r["id"], r["spell"], utc(r["entered_at"]), utc(r["last_seen"]), utc(r["left_at"]), r["pulls"],
             r["best_position"]) for r in found] == [
        (7, 1, _at(1, 9), _at(2, 1), _at(4, 1), 3, 0), (7, 2, _at(5, 1), _at(5, 1), None, 1, 1),
        (8, 1, _at(1, 9), _at(1, 9), _at(1, 11), 1, 1), (8, 2, _at(5, 1), _at(5, 1), None, 1, 0),
        (9, 1, _at(1, 11), _at(1, 11), _at(2, 1), 1, 1)]


# --- score forecasts

def _landings(spark, scores):
    """``(id, run date, score)`` as transformed rows of stories posted at midnight of their first date."""
    first = {}
    for i, day, _ in scores:
        first[i] = min(day, first.get(i, day))
    noon = lambda day: dt.datetime.combine(day, dt.time(12), UTC)
    midnight = lambda day: dt.datetime.combine(day, dt.time(), UTC)
    return spark.createDataFrame([(i, day, noon(day), f"{i} {day}", s, midnight(first[i])) for i, day, s in scores],
                                 "id long, run_date date, landed_at timestamp, payload string, score long, posted_at timestamp")


def test_forecasts_follow_past_growth_and_ignore_later_rows(spark):
    start = dt.date(2024, 1, 1)
    past = [(i, start + dt.timedelta(days=d), 9 * (d + 1) + d) for i in range(30) for d in (0, 1)]  # 9 becomes 19
    cut = start + dt.timedelta(days=40)
    fresh = [(100, cut, 9), (101, cut, -5), (102, cut + dt.timedelta(days=30), 99)]
    predicted = lambda rows: {r["id"]: r["predicted_score"] for r in
                              forecast.score_forecasts(_landings(spark, rows)).collect()}
    alone = predicted(past + fresh)
    assert alone.keys() == {100, 101, 102} and alone[100] == pytest.approx(19, rel=0.01)
    assert all(math.isfinite(p) and p >= 0 for p in alone.values())
    later = [(100, cut + dt.timedelta(days=3), 5000), (5, cut + dt.timedelta(days=3), 7000)]
    assert predicted(past + fresh + later) == alone
    assert predicted(fresh) == pytest.approx({100: 9, 101: 0, 102: 99})


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_are_nearer_than_first_scores(spark, data_root, folder):
    rows = jobs.final_score_forecast(spark, os.path.join(data_root, folder)).where("last_run_date > first_run_date")
    log = lambda c: F.log1p(F.greatest(F.col(c), F.lit(0)))
    off = lambda c: F.avg(F.abs(log(c) - log("last_score")))
    ours, first = rows.agg(off("predicted_score"), off("first_score")).first()
    assert ours < 0.6 * first


# --- reposted links

@pytest.mark.parametrize(("url", "link"), [
    ("  http://A.Example/Path/ ", "a.example/Path"), ("HTTPS://a.example//", "a.example"),
    ("http://https://a.example", "https://a.example"), ("a.example/#x/y", "a.example"), ("a.example/?Q=1", "a.example/?Q=1"),
    ("https://WWW.a.example:80?Q#", "www.a.example:80?Q"), ("ftp://A.example", "ftp://A.example"),
    ("http:// b", " b"), ("ÄB.example/x", "Äb.example/x"), ("https:///", ""), ("#", "")])
def test_spellings_of_a_link(spark, url, link):
    assert spark.createDataFrame([(url,)], "url string").select(links.link_of(F.col("url"))).first()[0] == link


def test_first_and_best_posts(spark):
    smallest = -2 ** 63
    items = [(1, "a", 20, 5), (2, "b", 10, None), (3, None, 10, 7), (4, "a", 30, 7)]
    rows = [{"id": i, "type": "story", "by": by, "time": t, "score": s, "url": "x.example"} for i, by, t, s in items]
    rows += [{"id": 5, "type": "story", "url": "y", "time": 2, "score": smallest}, {"id": 6, "type": "story", "url": "y/", "time": 1},
             {"id": 7, "type": "job", "url": "z", "time": 1}, {"id": 8, "type": "story", "url": "z", "time": 1}]
    found = links.reposted_links(spark.createDataFrame(rows, ITEM)).orderBy("link").collect()
    assert [tuple(r) for r in found] == [("x.example", 4, 2, 2, None, 3, 7), ("y", 2, 0, 6, None, 5, smallest)]


# --- titles

def _stories(spark, rows):
    return spark.createDataFrame([(i, t, None, 1, at, 0, "", "Article") for i, (at, t) in enumerate(rows)], STORY)


def test_trending_words_with_ties_and_weeks_without_stories(spark):
    # 1, 8, 15 and 22 January 2024 are Mondays.
    rows = [(_at(1), "old b a"), (_at(7), "old"), (_at(15), "B, b! new"), (_at(16), "a new"), (None, "new")]
    rows.append((dt.datetime(2024, 2, 26, tzinfo=UTC), "alone"))
    found = titles.trending_words(_stories(spark, rows)).orderBy("word").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 15), "new", 2, 1.0, 0.0)]
    tied = [(_at(1), "x"), (_at(8), "c b a"), (_at(8), "é́ É́")]
    found = titles.trending_words(_stories(spark, tied), n=3).collect()
    assert sorted(r["word"] for r in found) == ["a", "b", "c"]


# Made-up titles, rated by hand.
RATED = {
    "positive": ["A brilliant little compiler", "Show HN: A fast and simple database", "Why I love Postgres",
                 "Our new parser is better", "An elegant proof of an old theorem", "Faster builds for free",
                 "The project never failed", "Open source wins again"],
    "negative": ["Massive data breach at a bank", "The worst bug I have ever seen", "Layoffs hit the game industry",
                 "This update is slow and broken", "A scam that fooled everyone", "Not a good week for crypto",
                 "Editor crashes on start", "Lawsuit over leaked emails"],
    "neutral": ["A history of the bicycle", "Ask HN: Which laptop do you use?", "Notes on distributed systems",
                "Moving from Python to Rust", "", "The city of Zürich in maps", "How compilers read your code",
                "Version 4 released"],
}


def test_hand_rated_titles(spark):
    rated = [(_at(1), t) for titles_of in RATED.values() for t in titles_of]
    found = {r["title"]: r["sentiment"] for r in titles.title_sentiment(_stories(spark, rated)).collect()}
    right = sum(found[t] == label for label, titles_of in RATED.items() for t in titles_of)
    assert right >= 22, [(t, found[t]) for label, titles_of in RATED.items() for t in titles_of if found[t] != label]


def test_tones_are_learned_from_company(spark):
    said = [(_at(1), f"amazing lucid {n}") for n in range(40)] + [(_at(1), f"terrible murky {n}") for n in range(40)]
    said += [(_at(1), f"{w} plain") for w in ("amazing", "terrible") for _ in range(40)]
    found = {r["title"]: r["sentiment"] for r in titles.title_sentiment(
        _stories(spark, said + [(_at(1), t) for t in ("Lucid notes", "Murky notes", "Plain notes", None)])).collect()}
    assert [found[t] for t in ("Lucid notes", "Murky notes", "Plain notes", None)] == [
        "positive", "negative", "neutral", "neutral"]
