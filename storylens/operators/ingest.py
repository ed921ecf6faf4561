"""Selecting each run date's stories from the ranked feed pulls.

A run date D takes, for each feed, the latest successful pull whose
``pulled_at`` falls on D (UTC; ties to the larger ``pull_id``), keeps the
head of its list (200 top, 200 new, 100 best), unions the feeds and looks
the ids up in the item source, keeping items of type ``story``.

The latest pull per (date, feed) is a ``max(struct(pulled_at, pull_id,
ids))`` aggregate, so no window or self-join is needed; the head is a
``slice`` before ``posexplode``, so ids past the limit are never expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Head length kept from each feed's ranked list.
FEED_LIMITS = {"topstories": 200, "newstories": 200, "beststories": 100}
TOP_FEED = "topstories"
OK_STATUS = 200
MIN_STORIES = 300


def _limit(feed: Column, limits: dict[str, int]) -> Column:
    expr = F.lit(0)
    for name, n in limits.items():
        expr = F.when(feed == F.lit(name), F.lit(n)).otherwise(expr)
    return expr


def successful(pulls: DataFrame) -> DataFrame:
    return pulls.where((F.col("status") == OK_STATUS) & F.col("ids").isNotNull())


def feed_heads(pulls: DataFrame, limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """One row per successful pull and list position below the feed's limit."""
    heads = successful(pulls).select(
        "pull_id", "feed", "pulled_at",
        F.slice("ids", 1, F.greatest(_limit(F.col("feed"), limits), F.lit(0))).alias("head"))
    return heads.select("pull_id", "feed", "pulled_at",
                        F.posexplode("head").alias("position", "id")).select(
        "pull_id", "feed", "pulled_at", F.col("position").cast("int").alias("position"), "id")


def picked_pulls(pulls: DataFrame) -> DataFrame:
    """Per (run_date, feed): the latest successful pull of that UTC date."""
    ok = pulls.where(F.col("status") == OK_STATUS)
    latest = ok.groupBy(F.to_date("pulled_at").alias("run_date"), "feed").agg(
        F.max(F.struct("pulled_at", "pull_id", "ids")).alias("p"))
    return latest.select("run_date", "feed", F.col("p.pull_id").alias("pull_id"),
                         F.col("p.pulled_at").alias("pulled_at"), F.col("p.ids").alias("ids"))


def picked_heads(pulls: DataFrame, limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """(run_date, feed, position, id) of the heads of each date's picked pulls."""
    picked = picked_pulls(pulls).select(
        "run_date", "feed",
        F.slice(F.coalesce("ids", F.array().cast("array<bigint>")), 1,
                F.greatest(_limit(F.col("feed"), limits), F.lit(0))).alias("head"))
    return picked.select("run_date", "feed", F.posexplode("head").alias("position", "id"))


def candidate_ids(pulls: DataFrame, limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """Distinct (run_date, id) named by the picked heads, with how many feeds name it."""
    heads = picked_heads(pulls, limits).where(F.col("id").isNotNull())
    return heads.groupBy("run_date", "id").agg(
        F.count_distinct("feed").cast("int").alias("feeds"))


def feed_overlap(pulls: DataFrame, limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """Per run date and feed combination: how many candidate ids exactly that combination names."""
    heads = picked_heads(pulls, limits).where(F.col("id").isNotNull())
    flags = heads.groupBy("run_date", "id").agg(
        *[F.max(F.col("feed") == F.lit(f)).alias(a)
          for f, a in (("topstories", "in_top"), ("newstories", "in_new"),
                       ("beststories", "in_best"))])
    return flags.groupBy("run_date", "in_top", "in_new", "in_best").agg(
        F.count(F.lit(1)).alias("ids"))


def hydrate(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Candidates that exist in the item source with type ``story`` (all item columns).

    The type filter reaches the item scan.  The candidate side is small (a
    few hundred ids per date), so adaptive execution broadcasts it when its
    measured size allows, and runtime filters prune the item scan.
    """
    stories = items.where(F.col("type") == F.lit("story"))
    cand = candidates.select("run_date", "id")
    return cand.join(stories, "id", "inner").select("run_date", *items.columns)


def unfetched(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Candidates that did not become stories: ``missing`` or ``not_story`` with the type."""
    kinds = items.select("id", F.col("type").alias("item_type"), F.lit(True).alias("found"))
    j = candidates.select("run_date", "id").join(kinds, "id", "left")
    out = j.where(~F.col("item_type").eqNullSafe(F.lit("story")))
    return out.select("run_date", "id",
                      F.when(F.col("found").isNull(), F.lit("missing"))
                      .otherwise(F.lit("not_story")).alias("reason"), "item_type")


def ingest_audit(pulls: DataFrame, items: DataFrame, min_stories: int = MIN_STORIES,
                 limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """Per pull date: candidate ids, stories fetched, failures and the two stop flags."""
    dates = pulls.select(F.to_date("pulled_at").alias("run_date")).distinct()
    cand = candidate_ids(pulls, limits)
    story_ids = items.where(F.col("type") == F.lit("story")).select(
        "id", F.lit(True).alias("is_story"))
    per_date = (cand.join(story_ids, "id", "left").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("unique_ids"),
        F.count_if(F.col("is_story").isNotNull()).alias("fetched")))
    j = dates.join(per_date, "run_date", "left")
    unique_ids = F.coalesce("unique_ids", F.lit(0)).cast("long")
    fetched = F.coalesce("fetched", F.lit(0)).cast("long")
    return j.select("run_date", unique_ids.alias("unique_ids"), fetched.alias("fetched"),
                    (unique_ids - fetched).alias("failed"), (unique_ids == 0).alias("no_ids"),
                    (fetched < min_stories).alias("too_few"))


def story_peak_rank(pulls: DataFrame, feed: str = TOP_FEED) -> DataFrame:
    """Per id listed by a successful pull of ``feed``: best position, first/last seen, pulls."""
    rows = successful(pulls).where(F.col("feed") == F.lit(feed)).select(
        "pull_id", "pulled_at", F.posexplode("ids").alias("position", "id"))
    return rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("position").cast("int").alias("best_position"),
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
        F.count_distinct("pull_id").alias("pulls"))


# Position bands of the top feed, as (label, first position, last position).
RANK_BANDS = (("01-10", 0, 9), ("11-30", 10, 29), ("31-100", 30, 99), ("101+", 100, None))


def rank_band(position: Column) -> Column:
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(RANK_BANDS):
        cond = position >= lo if hi is None else position.between(lo, hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def top_feed_rank_vs_score(pulls: DataFrame, stories: DataFrame) -> DataFrame:
    """Stored stories by the best top-feed position they reached: how rank relates to score.

    One row per position band: stories in the band, their mean stored score
    and mean number of top-feed pulls that listed them.
    """
    peaks = story_peak_rank(pulls)
    joined = peaks.join(stories.select("id", "score"), "id", "inner")
    return joined.groupBy(rank_band(F.col("best_position")).alias("rank_band")).agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"),
        F.avg("pulls").alias("avg_pulls"))


def previous_pulls(pulls: DataFrame) -> DataFrame:
    """Each successful pull with the previous successful pull of the same feed.

    The predecessor is found within (feed, UTC date) first; the first pull of
    a date takes the last pull of the feed's latest earlier date.  Both
    windows stay small: one holds a feed's pulls of one date, the other one
    row per feed and date.
    """
    ok = successful(pulls).select("pull_id", "feed", "pulled_at",
                                  F.to_date("pulled_at").alias("run_date"))
    in_day = Window.partitionBy("feed", "run_date").orderBy("pulled_at", "pull_id")
    seq = ok.withColumn("prev_in_day", F.lag("pull_id").over(in_day))
    last = ok.groupBy("feed", "run_date").agg(
        F.max(F.struct("pulled_at", "pull_id")).getField("pull_id").alias("last_pull"))
    by_day = Window.partitionBy("feed").orderBy("run_date")
    carried = last.select("feed", "run_date",
                          F.lag("last_pull").over(by_day).alias("prev_day_last"))
    return seq.join(carried, ["feed", "run_date"]).select(
        "pull_id", "feed", "run_date",
        F.coalesce("prev_in_day", "prev_day_last").alias("prev_pull"))


def feed_churn(pulls: DataFrame, limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """Per feed and UTC date: ids entering and leaving the head between consecutive pulls.

    Each successful pull's head (the feed's limit) is compared with the head
    of the feed's previous successful pull; a feed's first pull has nothing
    to compare with.  Heads are sets (an id listed twice counts once).  The
    comparison is two anti-joins on (pull, id), so no feed or date is
    gathered into one task.
    """
    heads = successful(pulls).select(
        "pull_id", F.explode(F.array_distinct(F.slice(
            "ids", 1, F.greatest(_limit(F.col("feed"), limits), F.lit(0))))).alias("id")
    ).where(F.col("id").isNotNull())
    pairs = previous_pulls(pulls).where(F.col("prev_pull").isNotNull())
    cur = pairs.join(heads, "pull_id").select("pull_id", "feed", "run_date", "id")
    prev = (pairs.join(heads.withColumnRenamed("pull_id", "prev_pull"), "prev_pull")
            .select("pull_id", "feed", "run_date", "id"))
    entered = (cur.join(prev.select("pull_id", "id"), ["pull_id", "id"], "left_anti")
               .groupBy("feed", "run_date").agg(F.count(F.lit(1)).alias("entered")))
    left = (prev.join(cur.select("pull_id", "id"), ["pull_id", "id"], "left_anti")
            .groupBy("feed", "run_date").agg(F.count(F.lit(1)).alias("left")))
    compared = pairs.groupBy("feed", "run_date").agg(F.count(F.lit(1)).alias("pulls_compared"))
    out = (compared.join(entered, ["feed", "run_date"], "left")
           .join(left, ["feed", "run_date"], "left"))
    return out.select("feed", "run_date", "pulls_compared",
                      F.coalesce("entered", F.lit(0)).alias("entered"),
                      F.coalesce("left", F.lit(0)).alias("left"))


def posting_lag_by_feed(pulls: DataFrame, items: DataFrame,
                        limits: dict[str, int] = FEED_LIMITS) -> DataFrame:
    """Per feed: how long after posting an item first appears in the feed's head.

    Each (feed, id) is reduced to its first sighting (a partial aggregate),
    joined with the item's posting time by id, then summarised per feed:
    items seen, mean and longest lag in hours, and the share seen within an
    hour of posting.  Items without a posting time are left out.
    """
    first = feed_heads(pulls, limits).where(F.col("id").isNotNull()).groupBy("feed", "id").agg(
        F.min("pulled_at").alias("first_seen"))
    timed = items.where(F.col("time").isNotNull()).select("id", "time")
    lag = (first.join(timed, "id")
           .select("feed", ((F.unix_micros("first_seen") / F.lit(1e6) - F.col("time"))
                            / F.lit(3600.0)).alias("lag_hours")))
    return lag.groupBy("feed").agg(
        F.count(F.lit(1)).alias("items"), F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        (F.count_if(F.col("lag_hours") <= 1) / F.count(F.lit(1))).alias("within_hour_share"))


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

_LIMIT_SQL = ("CASE feed WHEN 'topstories' THEN 200 WHEN 'newstories' THEN 200 "
              "WHEN 'beststories' THEN 100 ELSE 0 END")

FEED_HEADS_SQL = f"""
SELECT pull_id, feed, pulled_at, CAST(pos AS INTEGER) AS position, ids[pos + 1] AS id
FROM (SELECT *, unnest(range(least(len(ids), {_LIMIT_SQL}))) AS pos
      FROM feed_pulls WHERE status = 200 AND ids IS NOT NULL)
"""

_PICKED_HEADS_SQL = f"""
SELECT run_date, feed, ids[pos + 1] AS id FROM (
  SELECT run_date, feed, ids, unnest(range(least(len(ids), {_LIMIT_SQL}))) AS pos FROM (
    SELECT *, CAST(timezone('UTC', pulled_at) AS DATE) AS run_date,
           row_number() OVER (PARTITION BY CAST(timezone('UTC', pulled_at) AS DATE), feed
                              ORDER BY pulled_at DESC, pull_id DESC) AS rn
    FROM feed_pulls WHERE status = 200)
  WHERE rn = 1 AND ids IS NOT NULL)
"""

CANDIDATE_IDS_SQL = f"""
SELECT run_date, id, CAST(count(DISTINCT feed) AS INTEGER) AS feeds
FROM ({_PICKED_HEADS_SQL}) WHERE id IS NOT NULL GROUP BY run_date, id
"""

HYDRATE_CANDIDATES_SQL = f"""
SELECT c.run_date, i.* FROM ({CANDIDATE_IDS_SQL}) c JOIN item_store i ON i.id = c.id
WHERE i.type = 'story'
"""

UNFETCHED_CANDIDATES_SQL = f"""
SELECT c.run_date, c.id, CASE WHEN i.id IS NULL THEN 'missing' ELSE 'not_story' END AS reason,
       i.type AS item_type
FROM ({CANDIDATE_IDS_SQL}) c LEFT JOIN item_store i ON i.id = c.id
WHERE i.id IS NULL OR i.type IS DISTINCT FROM 'story'
"""

INGEST_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', pulled_at) AS DATE) AS run_date FROM feed_pulls),
c AS (SELECT c.run_date, count(*) AS unique_ids, count(i.id) AS fetched
      FROM ({CANDIDATE_IDS_SQL}) c LEFT JOIN (SELECT id FROM item_store WHERE type = 'story') i
           ON i.id = c.id
      GROUP BY c.run_date)
SELECT d.run_date, coalesce(unique_ids, 0) AS unique_ids, coalesce(fetched, 0) AS fetched,
       coalesce(unique_ids, 0) - coalesce(fetched, 0) AS failed,
       coalesce(unique_ids, 0) = 0 AS no_ids, coalesce(fetched, 0) < 300 AS too_few
FROM d LEFT JOIN c USING (run_date)
"""

FEED_OVERLAP_SQL = f"""
SELECT run_date, in_top, in_new, in_best, count(*) AS ids FROM (
  SELECT run_date, id, bool_or(feed = 'topstories') AS in_top,
         bool_or(feed = 'newstories') AS in_new, bool_or(feed = 'beststories') AS in_best
  FROM ({_PICKED_HEADS_SQL}) WHERE id IS NOT NULL GROUP BY run_date, id)
GROUP BY run_date, in_top, in_new, in_best
"""

STORY_PEAK_RANK_SQL = """
SELECT id, CAST(min(pos) AS INTEGER) AS best_position, min(pulled_at) AS first_seen,
       max(pulled_at) AS last_seen, count(DISTINCT pull_id) AS pulls
FROM (SELECT pull_id, pulled_at, ids[pos + 1] AS id, pos FROM (
        SELECT *, unnest(range(len(ids))) AS pos FROM feed_pulls
        WHERE feed = 'topstories' AND status = 200 AND ids IS NOT NULL))
WHERE id IS NOT NULL GROUP BY id
"""

TOP_FEED_RANK_VS_SCORE_SQL = f"""
SELECT CASE WHEN best_position <= 9 THEN '01-10' WHEN best_position <= 29 THEN '11-30'
            WHEN best_position <= 99 THEN '31-100' ELSE '101+' END AS rank_band,
       count(*) AS stories, avg(s.score) AS avg_score, avg(pulls) AS avg_pulls
FROM ({STORY_PEAK_RANK_SQL}) p JOIN stored_stories s ON s.id = p.id
GROUP BY 1
"""

FEED_CHURN_SQL = f"""
WITH ok AS (
  SELECT pull_id, feed, pulled_at, CAST(timezone('UTC', pulled_at) AS DATE) AS run_date,
         lag(pull_id) OVER (PARTITION BY feed ORDER BY pulled_at, pull_id) AS prev_pull,
         list_distinct(list_filter(ids[1:{_LIMIT_SQL}], lambda x: x IS NOT NULL)) AS head
  FROM feed_pulls WHERE status = 200 AND ids IS NOT NULL),
h AS (SELECT pull_id, unnest(head) AS id FROM ok),
pairs AS (SELECT pull_id, feed, run_date, prev_pull FROM ok WHERE prev_pull IS NOT NULL),
cur AS (SELECT p.pull_id, p.feed, p.run_date, h.id FROM pairs p JOIN h ON h.pull_id = p.pull_id),
prev AS (SELECT p.pull_id, p.feed, p.run_date, h.id FROM pairs p JOIN h ON h.pull_id = p.prev_pull)
SELECT c.feed, c.run_date, c.pulls_compared,
       coalesce(e.entered, 0) AS entered, coalesce(l."left", 0) AS "left"
FROM (SELECT feed, run_date, count(*) AS pulls_compared FROM pairs GROUP BY ALL) c
LEFT JOIN (SELECT feed, run_date, count(*) AS entered FROM cur
           WHERE NOT EXISTS (SELECT 1 FROM prev WHERE prev.pull_id = cur.pull_id AND prev.id = cur.id)
           GROUP BY ALL) e USING (feed, run_date)
LEFT JOIN (SELECT feed, run_date, count(*) AS "left" FROM prev
           WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.pull_id = prev.pull_id AND cur.id = prev.id)
           GROUP BY ALL) l USING (feed, run_date)
"""

POSTING_LAG_BY_FEED_SQL = f"""
WITH f AS (SELECT feed, id, min(pulled_at) AS first_seen FROM ({FEED_HEADS_SQL})
           WHERE id IS NOT NULL GROUP BY feed, id),
l AS (SELECT f.feed, (epoch(f.first_seen) - i.time) / 3600.0 AS lag_hours
      FROM f JOIN item_store i ON i.id = f.id WHERE i.time IS NOT NULL)
SELECT feed, count(*) AS items, avg(lag_hours) AS avg_lag_hours, max(lag_hours) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE lag_hours <= 1) AS DOUBLE) / count(*) AS within_hour_share
FROM l GROUP BY feed
"""
