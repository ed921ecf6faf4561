"""Dashboard and report queries over the stories and daily_stats tables.

Every top-k is ``orderBy(...).limit(n)`` with a complete tie-break, which
Spark runs as a per-partition top-k followed by a merge of at most
``n x partitions`` rows, never a global sort.  Descending score orders put
NULL scores last; ties fall to the smaller id or key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions import columns as C
from storylens.operators.transform import posted_since, with_author, with_domain


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _by_score(stories: DataFrame) -> DataFrame:
    return stories.orderBy(F.desc_nulls_last("score"), F.asc("id"))


def top_stories(stories: DataFrame, n: int = 20) -> DataFrame:
    """Highest scores of all time: ``title, score, domain, author, posted_at``."""
    return _by_score(stories).limit(n).select(
        "title", "score", "domain", F.col("by").alias("author"), "posted_at")


def ranked_top_stories(stories: DataFrame, n: int = 20) -> DataFrame:
    """The top ``n`` numbered 1..n without shared ranks.

    The numbering window runs after the limit, so it only ever sees ``n`` rows.
    """
    top = _by_score(stories).limit(n).select("id", "title", "score", "by", "domain")
    order = Window.orderBy(F.desc_nulls_last("score"), F.asc("id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "title", "score",
                      F.col("by").alias("author"), "domain")


def top_recent_stories(stories: DataFrame, as_of, days: int = 7, n: int = 10) -> DataFrame:
    """Highest scores posted since midnight ``days`` before ``as_of``'s date (no upper bound)."""
    recent = posted_since(stories, _as_of(as_of), days)
    return _by_score(recent).limit(n).select(
        "title", "score", F.col("by").alias("author"), "domain")


def type_distribution(stories: DataFrame) -> DataFrame:
    """Rows and mean score per story type, most frequent first."""
    return (stories.groupBy("story_type")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
            .orderBy(F.desc("count"), F.asc_nulls_first("story_type")))


def hour_distribution(stories: DataFrame) -> DataFrame:
    """Rows and mean score per posting hour, in hour order; empty hours are absent."""
    return (stories.groupBy("hour_posted")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
            .orderBy(F.asc_nulls_first("hour_posted")))


def hours_by_score(stories: DataFrame) -> DataFrame:
    """Every posting hour with posts and mean score, best average first."""
    return (stories.groupBy("hour_posted")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("avg_score"))
            .orderBy(F.desc_nulls_last("avg_score"), F.asc_nulls_first("hour_posted")))


def best_hour(stories: DataFrame) -> DataFrame:
    """The hour with the highest mean score; the earliest hour wins ties."""
    hours = hour_distribution(stories).where(
        F.col("hour_posted").isNotNull() & F.col("avg_score").isNotNull())
    return (hours.orderBy(F.desc("avg_score"), F.asc("hour_posted")).limit(1)
            .select("hour_posted", "avg_score", "count"))


def top_domains(stories: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent non-empty domains with row counts and mean scores."""
    return (with_domain(stories).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
            .orderBy(F.desc("count"), F.asc("domain")).limit(n))


def popular_domains(stories: DataFrame, n: int = 15) -> DataFrame:
    """As :func:`top_domains`, but the empty domain is a group of its own."""
    return (with_domain(stories, keep_empty=True).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))
            .orderBy(F.desc("stories"), F.asc("domain")).limit(n))


def top_authors(stories: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` authors with most stories, with mean and highest score."""
    return (with_author(stories).groupBy(F.col("by").alias("author"))
            .agg(F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"),
                 F.max("score").alias("max_score"))
            .orderBy(F.desc("stories"), F.asc("author")).limit(n))


def overview(stories: DataFrame) -> DataFrame:
    """One row: total stories, mean score, highest score, exact distinct authors."""
    return stories.agg(
        F.count(F.lit(1)).alias("total_stories"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.count_distinct("by").alias("unique_authors"),
    )


def weekday_hour_scores(stories: DataFrame) -> DataFrame:
    """Posts and mean score by weekend flag and UTC posting hour."""
    rows = stories.where(F.col("posted_at").isNotNull())
    return rows.groupBy(C.is_weekend("posted_at").alias("is_weekend"),
                        C.hour_posted("posted_at").alias("hour_posted")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("avg_score"))


def newcomers_by_date(stories: DataFrame) -> DataFrame:
    """Per UTC posting date: stories, authors and domains seen for the first time that day.

    Only aggregates, each partially combined before its shuffle, so a prolific
    author or domain costs one row per map task: stories per (author, day),
    then each author's first day and that day's count as
    ``min(struct(day, count))``, then counts per first day.
    ``stories_by_new_authors`` is the day's stories by first-time authors.
    """
    rows = stories.where(F.col("posted_at").isNotNull()).withColumn(
        "stat_date", C.posted_date("posted_at"))
    author_days = rows.where(F.col("by").isNotNull()).groupBy("by", "stat_date").agg(
        F.count(F.lit(1)).alias("n"))
    first_author = author_days.groupBy("by").agg(F.min(F.struct("stat_date", "n")).alias("f"))
    new_authors = first_author.groupBy(F.col("f.stat_date").alias("stat_date")).agg(
        F.count(F.lit(1)).alias("new_authors"),
        F.sum("f.n").alias("stories_by_new_authors"))
    first_domain = rows.where(F.col("domain").isNotNull() & (F.col("domain") != "")).groupBy(
        "domain").agg(F.min("stat_date").alias("stat_date"))
    new_domains = first_domain.groupBy("stat_date").agg(F.count(F.lit(1)).alias("new_domains"))
    per_day = rows.groupBy("stat_date").agg(F.count(F.lit(1)).alias("stories"))
    out = per_day.join(new_authors, "stat_date", "left").join(new_domains, "stat_date", "left")
    return out.select("stat_date", "stories",
                      F.coalesce("new_authors", F.lit(0)).alias("new_authors"),
                      F.coalesce("stories_by_new_authors", F.lit(0)).cast("long")
                      .alias("stories_by_new_authors"),
                      F.coalesce("new_domains", F.lit(0)).alias("new_domains"))


def author_return_rate(stories: DataFrame, weeks: int = 4) -> DataFrame:
    """Per ISO posting week: authors, those posting again within ``weeks`` weeks, and the share.

    The share is NULL for weeks that so many full weeks do not follow yet.
    Activity is first reduced to one row per (author, week), partially
    combined, so the window that finds each author's next active week sees
    at most one row per week even for the most prolific author.
    """
    rows = stories.where(F.col("by").isNotNull() & F.col("posted_at").isNotNull())
    active = rows.select(F.col("by").alias("author"),
                         F.to_date(F.date_trunc("week", "posted_at")).alias("week_start")
                         ).distinct()
    nxt = F.lead("week_start").over(Window.partitionBy("author").orderBy("week_start"))
    gaps = active.withColumn("next_week", nxt)
    back = (F.col("next_week").isNotNull()
            & (F.datediff("next_week", "week_start") <= 7 * weeks))
    per_week = gaps.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("authors"), F.count_if(back).alias("returning"))
    # One row per week.
    newest = F.max("week_start").over(Window.partitionBy())
    known = F.datediff(newest, "week_start") > 7 * weeks
    return per_week.withColumn("return_rate", F.when(known, F.col("returning") / F.col("authors")))


def domain_score_lift(stories: DataFrame, min_stories: int = 20) -> DataFrame:
    """Per domain with at least ``min_stories`` scored stories: mean score against its posting hours.

    ``expected_score`` averages, over the domain's stories, the site-wide mean
    score of each story's posting hour; ``lift`` is the domain's mean over
    that.  The hour means are at most 24 rows (one per hour, plus NULL), a
    proven bound, so they are broadcast to the stories.
    """
    scored = stories.where(F.col("score").isNotNull())
    hours = scored.groupBy("hour_posted").agg(F.avg("score").alias("hour_mean"))
    rows = (with_domain(scored)
            .join(F.broadcast(hours), scored["hour_posted"].eqNullSafe(hours["hour_posted"]))
            .select("domain", "score", "hour_mean"))
    per_domain = rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"),
        F.avg("hour_mean").alias("expected_score"))
    return (per_domain.where(F.col("stories") >= min_stories)
            .withColumn("lift", F.try_divide(F.col("avg_score"), F.col("expected_score"))))


# Title length bands in characters, as (label, shortest, longest); the last is open-ended.
TITLE_BANDS = (("0", 0, 0), ("1-20", 1, 20), ("21-40", 21, 40), ("41-60", 41, 60),
               ("61-80", 61, 80), ("81+", 81, None))


def title_band(title: Column) -> Column:
    n = F.char_length(title)
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(TITLE_BANDS):
        cond = n >= lo if hi is None else n.between(lo, hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def title_length_scores(stories: DataFrame) -> DataFrame:
    """Stories and mean score by title length band (characters) and story type."""
    rows = stories.where(F.col("title").isNotNull())
    return rows.groupBy(title_band(F.col("title")).alias("title_band"), "story_type").agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))


def comment_activity(items: DataFrame) -> DataFrame:
    """Per story type and UTC posting hour: stories, mean comments, mean score, comments per point.

    Reads titled items of type ``story`` from the item source (their current
    comment count is ``descendants``); ``comments_per_point`` is total
    comments over total score, NULL when the scores add up to zero.
    """
    rows = items.where((F.col("type") == F.lit("story")) & F.col("title").isNotNull())
    ts = C.posted_at("time")
    return rows.groupBy(C.story_type("title").alias("story_type"),
                        C.hour_posted(ts).alias("hour_posted")).agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("descendants").alias("avg_comments"),
        F.avg("score").alias("avg_score"),
        F.try_divide(F.sum("descendants").cast("double"), F.sum("score").cast("double"))
        .alias("comments_per_point"))


def dead_and_deleted_share(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC posting date: stories in the item source, flagged or deleted ones, and how many were stored.

    ``removed_but_stored`` counts flagged or deleted stories that the stories
    table holds, rows an insert-only load keeps.  The join with the stored
    ids is keyed by id on both sides.
    """
    stories = items.where((F.col("type") == F.lit("story")) & F.col("time").isNotNull())
    removed = F.coalesce(F.col("dead"), F.lit(False)) | F.coalesce(F.col("deleted"), F.lit(False))
    flagged = stories.select("id", C.posted_date(C.posted_at("time")).alias("stat_date"),
                             F.coalesce(F.col("dead"), F.lit(False)).alias("dead"),
                             F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
                             removed.alias("removed"))
    joined = flagged.join(stored.select("id", F.lit(True).alias("stored")), "id", "left")
    return joined.where(F.col("stat_date").isNotNull()).groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("stories"),
        F.count_if("dead").alias("dead"),
        F.count_if("deleted").alias("deleted"),
        (F.count_if("removed") / F.count(F.lit(1))).alias("removed_share"),
        F.count_if(F.col("removed") & F.col("stored").isNotNull()).alias("removed_but_stored"))


def repeated_ids(df: DataFrame) -> DataFrame:
    """``id, cnt`` for every id on more than one row (a partially combined count per id)."""
    return (df.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def recent_date_distribution(stories: DataFrame, n: int = 7) -> DataFrame:
    """Rows per posting date for the ``n`` latest dates that have stories."""
    rows = stories.where(F.col("posted_at").isNotNull())
    return (rows.groupBy(C.posted_date("posted_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("date")).limit(n))


def recent_daily_stats(daily_stats: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest stored statistics rows (stored rows, not calendar days)."""
    return daily_stats.orderBy(F.desc("stat_date")).limit(n)


def latest_daily_stats(daily_stats: DataFrame) -> DataFrame:
    """The newest stored statistics row, or no row."""
    return recent_daily_stats(daily_stats, 1)


def stats_for(daily_stats: DataFrame, day: dt.date | str) -> DataFrame:
    """The stored statistics row of one date, or no row."""
    return daily_stats.where(F.col("stat_date") == F.lit(day).cast("date"))


def daily_stats_trend(daily_stats: DataFrame, days: int = 7) -> DataFrame:
    """Moving averages over the ``days`` calendar days ending at each stored date.

    The window is a range over the date as a day number, so a missing date
    shortens the window instead of stretching it over older rows.  The
    table holds one row per date, so the single ordered window stays small.
    ``score_avg`` averages the stored daily means (NULL days are skipped).
    """
    day = F.unix_date("stat_date")
    window = Window.orderBy(day).rangeBetween(-(days - 1), 0)
    return daily_stats.select(
        "stat_date", "total_stories", "avg_score",
        F.avg("total_stories").over(window).alias("stories_avg"),
        F.avg("avg_score").over(window).alias("score_avg"),
        F.count(F.lit(1)).over(window).alias("days_in_window"))


def type_counts(processed: DataFrame) -> DataFrame:
    """Rows per non-NULL story type."""
    return (processed.where(F.col("story_type").isNotNull()).groupBy("story_type")
            .agg(F.count(F.lit(1)).alias("count")))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: NULL rows, all rows and the NULL share in percent.

    One aggregate over the input, then an unpivot of its single row.
    """
    cols = columns or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                        for i, c in enumerate(cols)])
    long = wide.select(F.inline(entries), F.col("_rows").alias("total_rows"))
    return long.select(
        "column_name", "nulls", "total_rows",
        F.try_divide(F.col("nulls") * F.lit(100.0), F.col("total_rows")).alias("null_percent"))


def author_activity_by_week(stories: DataFrame) -> DataFrame:
    """Per author and ISO week (Monday start, UTC): stories and unrounded mean score.

    Follows how the most active handles post over time; one aggregate keyed
    by (author, week), partially combined before its shuffle.
    """
    rows = stories.where(F.col("by").isNotNull() & F.col("posted_at").isNotNull())
    week = F.to_date(F.date_trunc("week", "posted_at"))
    return rows.groupBy(F.col("by").alias("author"), week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))


# --- Reference SQL (DuckDB) over the stored tables, used as tests ------------------

TOP_STORIES_ALL_TIME_SQL = """
SELECT title, score, domain, "by" AS author, posted_at
FROM stored_stories ORDER BY score DESC NULLS LAST, id LIMIT 20
"""

RANKED_TOP_STORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS rank,
       title, score, "by" AS author, domain
FROM (SELECT * FROM stored_stories ORDER BY score DESC NULLS LAST, id LIMIT 20)
"""

TYPE_DISTRIBUTION_SQL = """
SELECT story_type, count(*) AS count, avg(score) AS avg_score
FROM stored_stories GROUP BY story_type ORDER BY count DESC, story_type NULLS FIRST
"""

HOUR_DISTRIBUTION_SQL = """
SELECT hour_posted, count(*) AS count, avg(score) AS avg_score
FROM stored_stories GROUP BY hour_posted ORDER BY hour_posted NULLS FIRST
"""

HOURS_BY_SCORE_SQL = """
SELECT hour_posted, count(*) AS posts, avg(score) AS avg_score
FROM stored_stories GROUP BY hour_posted
ORDER BY avg_score DESC NULLS LAST, hour_posted NULLS FIRST
"""

BEST_HOUR_SQL = """
SELECT hour_posted, avg(score) AS avg_score, count(*) AS count
FROM stored_stories GROUP BY hour_posted
HAVING hour_posted IS NOT NULL AND avg(score) IS NOT NULL
ORDER BY avg_score DESC, hour_posted LIMIT 1
"""

TOP_DOMAINS_SQL = """
SELECT domain, count(*) AS count, avg(score) AS avg_score
FROM stored_stories WHERE domain IS NOT NULL AND domain <> ''
GROUP BY domain ORDER BY count DESC, domain LIMIT 15
"""

POPULAR_DOMAINS_SQL = """
SELECT domain, count(*) AS stories, avg(score) AS avg_score
FROM stored_stories WHERE domain IS NOT NULL
GROUP BY domain ORDER BY stories DESC, domain LIMIT 15
"""

TOP_AUTHORS_SQL = """
SELECT "by" AS author, count(*) AS stories, avg(score) AS avg_score, max(score) AS max_score
FROM stored_stories WHERE "by" IS NOT NULL
GROUP BY "by" ORDER BY stories DESC, author LIMIT 20
"""

OVERVIEW_TOTALS_SQL = """
SELECT count(*) AS total_stories, avg(score) AS avg_score, max(score) AS max_score,
       count(DISTINCT "by") AS unique_authors
FROM stored_stories
"""

WEEKDAY_HOUR_SCORES_SQL = """
SELECT isodow(timezone('UTC', posted_at)) >= 6 AS is_weekend,
       CAST(hour(timezone('UTC', posted_at)) AS INTEGER) AS hour_posted,
       count(*) AS posts, avg(score) AS avg_score
FROM stored_stories WHERE posted_at IS NOT NULL
GROUP BY 1, 2
"""

RECENT_DATE_DISTRIBUTION_SQL = """
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS date, count(*) AS cnt
FROM stored_stories WHERE posted_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 7
"""

RECENT_DAILY_STATS_SQL = """
SELECT * FROM daily_stats ORDER BY stat_date DESC LIMIT 30
"""

LATEST_DAILY_STATS_SQL = """
SELECT * FROM daily_stats ORDER BY stat_date DESC LIMIT 1
"""

# As of the newest stored posting time: stories since midnight seven days before its date.
TOP_RECENT_STORIES_SQL = """
SELECT title, score, "by" AS author, domain FROM stored_stories
WHERE timezone('UTC', posted_at) >= CAST(
        CAST(timezone('UTC', (SELECT max(posted_at) FROM stored_stories)) AS DATE) - 7 AS TIMESTAMP)
ORDER BY score DESC NULLS LAST, id LIMIT 10
"""

# The stored statistics of the newest stored posting date.
STATS_FOR_DATE_SQL = """
SELECT * FROM daily_stats
WHERE stat_date = (SELECT max(CAST(timezone('UTC', posted_at) AS DATE)) FROM stored_stories)
"""

AUTHOR_ACTIVITY_BY_WEEK_SQL = """
SELECT "by" AS author, CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE) AS week_start,
       count(*) AS stories, avg(score) AS avg_score
FROM stored_stories WHERE "by" IS NOT NULL AND posted_at IS NOT NULL
GROUP BY 1, 2
"""

NEWCOMERS_BY_DATE_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', posted_at) AS DATE) AS stat_date
           FROM stored_stories WHERE posted_at IS NOT NULL),
fa AS (SELECT "by", min(stat_date) AS first_date FROM r WHERE "by" IS NOT NULL GROUP BY "by"),
fd AS (SELECT domain, min(stat_date) AS first_date FROM r
       WHERE domain IS NOT NULL AND domain <> '' GROUP BY domain)
SELECT d.stat_date, d.stories,
       coalesce((SELECT count(*) FROM fa WHERE fa.first_date = d.stat_date), 0) AS new_authors,
       coalesce((SELECT count(*) FROM r JOIN fa USING ("by")
                 WHERE r.stat_date = d.stat_date AND fa.first_date = d.stat_date), 0)
         AS stories_by_new_authors,
       coalesce((SELECT count(*) FROM fd WHERE fd.first_date = d.stat_date), 0) AS new_domains
FROM (SELECT stat_date, count(*) AS stories FROM r GROUP BY stat_date) d
"""

DAILY_STATS_TREND_SQL = """
SELECT stat_date, total_stories, avg_score,
       avg(total_stories) OVER w AS stories_avg,
       avg(avg_score) OVER w AS score_avg,
       count(*) OVER w AS days_in_window
FROM daily_stats
WINDOW w AS (ORDER BY stat_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

AUTHOR_RETURN_RATE_SQL = """
WITH a AS (SELECT DISTINCT "by" AS author,
                  CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE) AS week_start
           FROM stored_stories WHERE "by" IS NOT NULL AND posted_at IS NOT NULL),
g AS (SELECT *, lead(week_start) OVER (PARTITION BY author ORDER BY week_start) AS next_week FROM a)
SELECT week_start, count(*) AS authors,
       count(*) FILTER (WHERE next_week IS NOT NULL AND next_week - week_start <= 28) AS returning,
       CASE WHEN (SELECT max(week_start) FROM a) - week_start > 28 THEN
         CAST(count(*) FILTER (WHERE next_week IS NOT NULL AND next_week - week_start <= 28) AS DOUBLE)
         / count(*) END AS return_rate
FROM g GROUP BY week_start
"""

DOMAIN_SCORE_LIFT_SQL = """
WITH s AS (SELECT * FROM stored_stories WHERE score IS NOT NULL),
h AS (SELECT hour_posted, avg(score) AS hour_mean FROM s GROUP BY hour_posted),
d AS (SELECT s.domain, count(*) AS stories, avg(s.score) AS avg_score,
             avg(h.hour_mean) AS expected_score
      FROM s JOIN h ON s.hour_posted IS NOT DISTINCT FROM h.hour_posted
      WHERE s.domain IS NOT NULL AND s.domain <> ''
      GROUP BY s.domain)
SELECT domain, stories, avg_score, expected_score,
       CASE WHEN expected_score <> 0 THEN avg_score / expected_score END AS lift
FROM d WHERE stories >= 20
"""

TITLE_LENGTH_SCORES_SQL = """
SELECT CASE WHEN length(title) = 0 THEN '0' WHEN length(title) <= 20 THEN '1-20'
            WHEN length(title) <= 40 THEN '21-40' WHEN length(title) <= 60 THEN '41-60'
            WHEN length(title) <= 80 THEN '61-80' ELSE '81+' END AS title_band,
       story_type, count(*) AS stories, avg(score) AS avg_score
FROM stored_stories WHERE title IS NOT NULL
GROUP BY 1, 2
"""

COMMENT_ACTIVITY_SQL = f"""
SELECT CASE WHEN contains(title, 'Show HN') THEN 'Show HN'
            WHEN contains(title, 'Ask HN') THEN 'Ask HN' ELSE 'Article' END AS story_type,
       CAST(hour(timezone('UTC', CASE WHEN abs(time) <= {C.MAX_TIMESTAMP_SECONDS}
                                      THEN to_timestamp(time) END)) AS INTEGER) AS hour_posted,
       count(*) AS stories, avg(descendants) AS avg_comments, avg(score) AS avg_score,
       CASE WHEN sum(score) <> 0 THEN CAST(sum(descendants) AS DOUBLE) / CAST(sum(score) AS DOUBLE)
       END AS comments_per_point
FROM item_store WHERE type = 'story' AND title IS NOT NULL
GROUP BY 1, 2
"""

DEAD_AND_DELETED_SHARE_SQL = f"""
WITH s AS (
  SELECT i.id, CAST(timezone('UTC', CASE WHEN abs(i.time) <= {C.MAX_TIMESTAMP_SECONDS}
                                         THEN to_timestamp(i.time) END) AS DATE) AS stat_date,
         coalesce(i.dead, false) AS dead, coalesce(i.deleted, false) AS deleted,
         coalesce(i.dead, false) OR coalesce(i.deleted, false) AS removed,
         i.id IN (SELECT id FROM stored_stories WHERE id IS NOT NULL) AS stored
  FROM item_store i WHERE i.type = 'story' AND i.time IS NOT NULL)
SELECT stat_date, count(*) AS stories, count(*) FILTER (WHERE dead) AS dead,
       count(*) FILTER (WHERE deleted) AS deleted,
       CAST(count(*) FILTER (WHERE removed) AS DOUBLE) / count(*) AS removed_share,
       count(*) FILTER (WHERE removed AND stored) AS removed_but_stored
FROM s WHERE stat_date IS NOT NULL GROUP BY stat_date
"""
