"""Poll participation on made-up polls: ties, missing options, no votes, repeated rows."""

from __future__ import annotations

from decimal import Decimal

from storylens.operators.polls import poll_participation

SHAPE = "id long, type string, title string, score long, parts array<long>"


def test_votes_leaders_and_missing_options(spark):
    items = spark.createDataFrame([
        (1, "poll", "Tie", 9, [12, 11, None, 12]),
        (2, "poll", "Missing option", 9, [13, 99, 14, 15]),
        (3, "poll", "No votes", 9, [16]),
        (4, "poll", None, None, None),
        (4, "poll", None, None, None),
        (11, "pollopt", None, 5, None), (12, "pollopt", None, 5, None),
        (13, "pollopt", None, -3, None), (14, "pollopt", None, 7, None),
        (15, "story", None, 50, None), (16, "pollopt", None, None, None),
        (5, "story", "Not a poll", 1, [11]),
    ], SHAPE)
    rows = sorted(map(tuple, poll_participation(items).collect()), key=lambda r: r[0])
    assert rows == [
        (1, "Tie", [12, 11], [5, 5], Decimal(10), 12, 0.5),
        (2, "Missing option", [13, 99, 14, 15], [0, None, 7, None], Decimal(7), 14, 1.0),
        (3, "No votes", [16], [None], Decimal(0), None, None),
        (4, None, [], [], Decimal(0), None, None),
        (4, None, [], [], Decimal(0), None, None),
    ]


def test_no_items(spark):
    assert poll_participation(spark.createDataFrame([], SHAPE)).collect() == []
