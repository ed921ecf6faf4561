"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from storylens.schemas import LANDING

UTC = dt.timezone.utc


def landing_rows(spark, payloads, run_date=dt.date(2024, 1, 8), start=None):
    """Landing rows from payload texts (or dicts, dumped to JSON), one second apart."""
    t0 = start or dt.datetime(2024, 1, 8, 8, 0, tzinfo=UTC)
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((run_date, t0 + dt.timedelta(seconds=i), text))
    return spark.createDataFrame(rows, LANDING)


# Eight made-up items covering NULLs, ties and URL shapes.
GOLDEN_ITEMS = [
    {"id": 1, "type": "story", "title": "Show HN: tiny db", "by": "ann", "score": 10,
     "time": 1704499200, "url": "https://a.example/x"},
    {"id": 2, "type": "story", "title": "Ask HN: why?", "by": "bob", "score": 5,
     "time": 1704502800, "url": None},
    {"id": 3, "type": "story", "title": "Ask HN: is Show HN useful?", "by": "ann", "score": 0,
     "time": 1704506400, "url": "https://a.example?x=1"},
    {"id": 4, "type": "story", "title": "show hn: lower case", "by": "bob", "score": None,
     "time": 1704506400, "url": "ftp://b.example/f"},
    {"id": 5, "type": "story", "title": "Port and user", "by": None, "score": 7,
     "time": 1704510000, "url": "http://u@b.example:8080/p"},
    {"id": 6, "type": "story", "title": None, "by": "cat", "score": 99,
     "time": 1704510000, "url": "https://c.example/"},
    {"id": 7, "type": "job", "title": "Hiring", "by": "dan", "score": 1,
     "time": 1704499199, "url": "https://c.example/j"},
    {"id": 8, "type": "story", "title": "No author, no link", "by": None, "score": 10001,
     "time": 1704672000, "url": "item?id=8"},
]
