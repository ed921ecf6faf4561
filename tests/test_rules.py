"""Column rules, the two transforms and the daily roll-up on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storylens.functions import columns as C
from storylens.operators import analytics, rollup, transform
from storylens.schemas import RAW_FIELDS, WIDE_EXTRA_FIELDS
from storylens.sources import landing

from .helpers import GOLDEN_ITEMS, landing_rows

DOMAIN_CASES = [
    (None, None, None),
    ("https://www.A.com/x", "www.A.com", "www.A.com"),
    ("https://a.com?x=1", "a.com?x=1", "a.com"),
    ("http://u:p@a.com:8080/x", "u:p@a.com:8080", "u:p@a.com:8080"),
    ("ftp://a.com/x", "", "a.com"),
    ("HTTPS://A.com/x", "", "A.com"),
    ("a.com/x", "", ""),
    ("a.com/r?u=https://b.org/x", "b.org", ""),
    (" https://lead.example/x", "lead.example", ""),
    ("https://a.com#frag", "a.com#frag", "a.com"),
    ("", "", ""),
    ("http:///x https://b.example/", "b.example", ""),
]


def test_domain_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in DOMAIN_CASES], "url string")
    got = df.select(C.strict_domain("url"), C.authority_domain("url")).collect()
    assert [tuple(r) for r in got] == [(s, a) for _, s, a in DOMAIN_CASES]


@pytest.mark.parametrize("title,kind", [
    ("Show HN: x", "Show HN"), ("Ask HN: is Show HN useful?", "Show HN"),
    ("Ask HN: y", "Ask HN"), ("show hn: lower", "Article"), ("Why Ask HNs", "Ask HN"),
    ("", "Article"), ("  Show HN  spaced", "Show HN")])
def test_story_type(spark, title, kind):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(C.story_type("title")).first()[0] == kind


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    cases = [([201] + [1] * 199, None), ([1, 2], 1.5), ([1, 1, 2], 1.33), ([5, 0, 10, 7], 5.5),
             ([-1, -2], -1.5), ([-1, -1, -2], -1.33), ([2, 3, 3], 2.67), ([None], None),
             ([1] * 7 + [2], 1.13)]
    for values, expected in cases:
        df = spark.createDataFrame([(v,) for v in values], "score int")
        got = df.agg(C.rounded_mean("score")).first()[0]
        if expected is None and values != [None]:
            exact = Decimal(sum(values)) / Decimal(len(values))
            expected = float(exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
        assert got == expected, (values, got)


def test_rounded_mean_has_no_double_rounding(spark):
    # 20001 rows summing to 20101: the mean 1.0049997500... rounds to 1.00.  A decimal
    # quotient rounded to six places first (1.005000) would wrongly give 1.01.
    df = spark.range(20001).select(F.when(F.col("id") < 100, 2).otherwise(1).alias("score"))
    assert df.agg(C.rounded_mean("score")).first()[0] == 1.0
    # 6501 / 4000 = 1.62525 rounds half away from zero to 1.63.
    df2 = spark.range(4000).select(F.when(F.col("id") < 2501, 2).otherwise(1).alias("score"))
    assert df2.agg(C.rounded_mean("score")).first()[0] == 1.63


def test_is_weekend_uses_monday_first_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 1, 7, 23, 59, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc),), (None,)],
                               "ts timestamp")
    assert [r[0] for r in df.select(C.is_weekend("ts")).collect()] == [True, True, False, False]


def _golden(spark):
    return landing.parse_payloads(landing_rows(spark, GOLDEN_ITEMS))


def test_scheduled_transform_golden_rows(spark):
    out = {r["id"]: r for r in transform.transform_stories(_golden(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 7, 8]
    assert out[1]["hour_posted"] == 0 and out[1]["story_type"] == "Show HN"
    assert out[2]["domain"] is None and out[2]["story_type"] == "Ask HN"
    assert out[3]["domain"] == "a.example?x=1" and out[3]["story_type"] == "Show HN"
    assert out[4]["domain"] == "" and out[4]["story_type"] == "Article"
    assert out[5]["domain"] == "u@b.example:8080"
    assert out[7]["hour_posted"] == 23 and out[7]["domain"] == "c.example"
    assert out[8]["domain"] == "" and out[8]["posted_at"].day == 8


def test_wide_transform_golden_rows(spark):
    parsed = landing.parse_payloads(landing_rows(spark, GOLDEN_ITEMS),
                                    fields=(*RAW_FIELDS, *WIDE_EXTRA_FIELDS))
    out = {r["id"]: r for r in transform.transform_stories_wide(parsed).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 8]
    assert out[3]["domain"] == "a.example" and out[4]["domain"] == "b.example"
    assert out[1]["is_weekend"] is True and out[8]["is_weekend"] is False
    assert out[8]["domain"] == ""


def test_daily_stats_golden(spark):
    stories = transform.transform_stories(_golden(spark))
    got = {r["stat_date"]: tuple(r)[1:] for r in rollup.daily_stats(stories).collect()}
    assert got == {
        dt.date(2024, 1, 5): (1, 1.0, "c.example", "dan"),
        dt.date(2024, 1, 6): (5, 5.5, "a.example", "ann"),
        dt.date(2024, 1, 8): (1, 10001.0, "N/A", "N/A"),
    }
    # The three-aggregate form gives the same rows.
    alt = rollup.attach_leaders(rollup.daily_metrics(stories), rollup.daily_top_domain(stories),
                                rollup.daily_top_author(stories))
    assert sorted(map(tuple, alt.collect())) == sorted(
        (d, *v) for d, v in got.items())


def test_dashboard_golden(spark):
    stories = transform.transform_stories(_golden(spark))
    ov = analytics.overview(stories).first()
    assert (ov["total_stories"], ov["max_score"], ov["unique_authors"]) == (7, 10001, 3)
    assert ov["avg_score"] == pytest.approx(10024 / 6)
    order = [r["score"] for r in analytics.top_stories(stories, 10).collect()]
    assert order == [10001, 10, 7, 5, 1, 0, None]
    best = analytics.best_hour(stories).first()
    assert best["hour_posted"] == 0 and best["avg_score"] == pytest.approx(5005.5)
    ranks = analytics.ranked_top_stories(stories, 3).collect()
    assert [r["rank"] for r in ranks] == [1, 2, 3]


def test_repartitioning_changes_no_result(spark):
    stories = transform.transform_stories(_golden(spark))
    a = sorted(map(tuple, rollup.daily_stats(stories).collect()))
    b = sorted(map(tuple, rollup.daily_stats(stories.repartition(5, "id")).collect()))
    assert a == b


def test_time_beyond_the_timestamp_range_gives_null(spark):
    df = spark.createDataFrame([(1704672000,), (9_000_000_000_000_000,), (None,)], "time long")
    got = [r[0] for r in df.select(C.posted_at("time")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None
