"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storylens import jobs
from storylens.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_unique_authors_within_five_percent(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    est = jobs.approx_unique_authors(spark, root).first()
    exact = jobs.overview_totals(spark, root).first()
    assert est["total_stories"] == exact["total_stories"]
    assert abs(est["unique_authors_est"] - exact["unique_authors"]) <= 0.05 * exact[
        "unique_authors"]


def test_empty_author_counts_as_one(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("A",)], "by string")
    from storylens.operators import approx
    assert approx.unique_authors(df).first()["unique_authors_est"] == 3.0


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_daily_unique_authors(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    stories = read_table(spark, root, "stored_stories").where(F.col("posted_at").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in stories.groupBy(F.to_date("posted_at")).agg(
        F.count(F.lit(1)), F.count_distinct("by")).collect()}
    for r in jobs.approx_daily_unique_authors(spark, root).collect():
        rows, authors = exact[r["stat_date"]]
        assert r["stories"] == rows
        limit = 1 if authors < 20 else 0.05 * authors
        assert abs(r["authors_est"] - authors) <= limit


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_top_domains_counts_within_bound(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    stories = read_table(spark, root, "stored_stories").where(
        F.col("domain").isNotNull() & (F.col("domain") != ""))
    n = stories.count()
    exact = {r[0]: r[1] for r in stories.groupBy("domain").count().collect()}
    got = {r["domain"]: r["est_count"] for r in jobs.approx_top_domains(spark, root).collect()}
    assert len(got) == min(15, len(exact))
    for d, c in got.items():
        assert abs(c - exact[d]) <= 0.001 * n
    fifteenth = sorted(exact.values(), reverse=True)[min(15, len(exact)) - 1]
    must = {d for d, c in exact.items() if c > fifteenth + 0.002 * n}
    assert must <= set(got)
