"""Unbroken stays of items in the head of a feed.

Pulls are numbered in time order, so a stay is a run of consecutive numbers.  The numbers come from the
place of a pull in its day and the pulls of the days before: no step has all pulls, let alone all list
entries, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.operators import ingest


def numbered_pulls(pulls: DataFrame, feed: str) -> DataFrame:
    """The successful pulls of a feed with their number ``n`` in time order and the time of the next one."""
    ok = ingest.successful(pulls).where(F.col("feed") == F.lit(feed)).select(
        F.to_date("pulled_at").alias("day"), "pulled_at", "pull_id", "ids")
    days = ok.groupBy("day").agg(F.count(F.lit(1)).alias("pulls"), F.min("pulled_at").alias("first"))
    # One row per day.
    in_order = Window.orderBy("day")
    days = days.select(
        "day", F.lead("first").over(in_order).alias("next_day_first"),
        F.coalesce(F.sum("pulls").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("day").orderBy("pulled_at", "pull_id")
    ranked = ok.withColumns({"place": F.row_number().over(in_day), "next_in_day": F.lead("pulled_at").over(in_day)})
    return ranked.join(F.broadcast(days), "day").select(
        (F.col("before") + F.col("place")).alias("n"), "pulled_at",
        F.coalesce("next_in_day", "next_day_first").alias("next_at"), "ids")


def feed_spells(pulls: DataFrame, feed: str = ingest.TOP_FEED) -> DataFrame:
    """Per id and stay in the feed's head: when it entered and left, pulls seen in, and its best position."""
    heads = numbered_pulls(pulls, feed).select(
        "n", "pulled_at", "next_at", F.posexplode(F.slice("ids", 1, ingest.FEED_LIMITS[feed])).alias("position", "id"))
    # Within a run of consecutive pulls, number and rank rise together; an id named twice by a pull ranks once.
    by_id = Window.partitionBy("id").orderBy("n")
    runs = heads.where(F.col("id").isNotNull()).withColumn("run", F.col("n") - F.dense_rank().over(by_id))
    spells = runs.groupBy("id", "run").agg(
        F.min("pulled_at").alias("entered_at"), F.max("pulled_at").alias("last_seen"),
        F.max_by("next_at", "n").alias("left_at"), (F.max("n") - F.min("n") + 1).alias("pulls"),
        F.min("position").cast("int").alias("best_position"))
    return spells.select("id", F.row_number().over(Window.partitionBy("id").orderBy("run")).alias("spell"),
                         "entered_at", "last_seen", "left_at", "pulls", "best_position")


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

TOP_FEED_SPELLS_SQL = f"""
WITH p AS (
  SELECT pull_id, pulled_at, row_number() OVER w AS n, lead(pulled_at) OVER w AS next_at
  FROM feed_pulls WHERE feed = 'topstories' AND status = 200 AND ids IS NOT NULL
  WINDOW w AS (ORDER BY pulled_at, pull_id)),
named AS (
  SELECT h.id, n, p.pulled_at, next_at, min(position) AS position
  FROM ({ingest.FEED_HEADS_SQL}) h JOIN p USING (pull_id)
  WHERE h.id IS NOT NULL AND h.feed = 'topstories' GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS run FROM named)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY run) AS INTEGER) AS spell, min(pulled_at) AS entered_at,
       max(pulled_at) AS last_seen, arg_max_null(next_at, n) AS left_at, count(*) AS pulls,
       min(position) AS best_position
FROM runs GROUP BY id, run
"""
