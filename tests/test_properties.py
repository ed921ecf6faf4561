"""Properties checked on generated inputs (small, with NULLs and repeated ids)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storylens.functions import columns as C
from storylens.operators import load, transform
from storylens.sources import landing, storage

from .helpers import landing_rows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_rounded_mean_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "score long")
    got = df.agg(C.rounded_mean("score")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
        return
    exact = Decimal(sum(present)) / Decimal(len(present))
    want = float(abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                 * (1 if exact >= 0 else -1))
    assert got == want


URL_PARTS = st.sampled_from(["http://", "https://", "HTTP://", "ftp://", "//", "", " ", "/",
                             "a.example", "b.test", "?q=1", "#f", "user@", ":8080",
                             "https://", "x/"])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(URL_PARTS, max_size=6).map("".join)),
                min_size=1, max_size=20))
def test_strict_domain_matches_its_definition(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(C.strict_domain("url")).collect()]
    for url, domain in zip(urls, got):
        if url is None:
            assert domain is None
            continue
        m = re.search(r"https?://([^/]+)", url)
        assert domain == (m.group(1) if m else "")


ITEM = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.integers(1, 12)),
    "title": st.one_of(st.none(), st.sampled_from(["", "Show HN: a", "Ask HN: b", "c"])),
    "by": st.one_of(st.none(), st.sampled_from(["ann", "bob", ""])),
    "score": st.one_of(st.none(), st.integers(0, 50)),
    "time": st.integers(1704067200, 1704672000),
})


@SETTINGS
@given(st.lists(ITEM, min_size=1, max_size=25), st.lists(ITEM, min_size=1, max_size=25))
def test_load_audit_equals_the_load_and_loading_twice_changes_nothing(spark, tmp_path_factory,
                                                                      stored_items, items):
    def batch(rows, day):
        parsed = landing.parse_payloads(landing_rows(spark, rows, day), keep_payload=True)
        return transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))

    path = str(tmp_path_factory.mktemp("stories") / "t")
    seed = batch([r for r in stored_items if r["id"] is not None], dt.date(2024, 1, 7))
    existing = load.as_story_rows(load.first_landings(seed))
    storage.create_stories_table(existing, path)
    new = batch(items, dt.date(2024, 1, 8))
    audit = load.load_audit(new, storage.read_stories_table(spark, path)).first()
    result = load.load_stories(new, path)
    assert (audit["rows_before"], audit["inserted"], audit["skipped"], audit["rows_after"]) == (
        result.rows_before, result.inserted, result.skipped, result.rows_after)
    assert result.inserted + result.skipped == new.count()
    again = load.load_stories(new, path)
    assert again.inserted == 0
    ids = [r["id"] for r in storage.read_stories_table(spark, path).collect()]
    assert len(ids) == len(set(ids))
