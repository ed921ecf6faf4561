"""Daily statistics: one row per posting date.

The roll-up is computed from the stored stories table, never from a batch.
:func:`daily_stats` makes **one scan** of the stories: each story is fanned
out into three keyed entries (the date total, its domain, its author), one
hash aggregate counts every key with map-side partial aggregation, and a
second aggregate per date picks the leaders with ``min(struct(-count, key))``
(most rows first, ties to the smallest key in binary order).  The second
aggregate is also partially combined before its shuffle, so a date holding a
third of all stories, or an author writing a tenth of them, does not land in
one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions import columns as C
from storylens.schemas import DAILY_STATS_COLUMNS

_TOTAL, _DOMAIN, _AUTHOR = 0, 1, 2


def _dates_filter(df: DataFrame, dates: Iterable | None, col: str = "stat_date") -> DataFrame:
    if dates is None:
        return df
    values = sorted(set(dates))
    return df.where(F.col(col).isin([F.lit(d).cast("date") for d in values]))


def dated(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Stories with a posting time, with their UTC posting date as ``stat_date``.

    With ``dates``, a plain ``posted_at`` range around them is added so the
    Parquet scan can skip row groups (a filter on ``to_date(posted_at)``
    cannot be pushed down), then the exact date set is applied.
    """
    base = stories.where(F.col("posted_at").isNotNull())
    if dates is not None:
        values = sorted(set(dates))
        if values:
            lo = F.lit(min(values)).cast("date").cast("timestamp")
            hi = F.date_add(F.lit(max(values)).cast("date"), 1).cast("timestamp")
            base = base.where((F.col("posted_at") >= lo) & (F.col("posted_at") < hi))
    base = base.withColumn("stat_date", C.posted_date("posted_at"))
    return _dates_filter(base, dates)


def _leader(kind: int) -> Column:
    entry = F.struct((-F.col("n")).alias("neg_rows"), F.col("key").alias("key"))
    return F.min(F.when(F.col("kind") == kind, entry))


def keyed_counts(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Rows, score sum and score count per (date, kind, key) in one pass.

    kind 0 is the date total (key NULL), 1 a non-empty domain, 2 a non-NULL author.
    """
    base = dated(stories, dates)
    score = F.col("score").cast("long")
    domain = F.when(F.col("domain").isNotNull() & (F.col("domain") != F.lit("")), F.col("domain"))
    no_score = F.lit(None).cast("long")
    entries = F.array(
        F.struct(F.lit(_TOTAL).alias("kind"), F.lit(None).cast("string").alias("key"),
                 score.alias("score")),
        F.struct(F.lit(_DOMAIN).alias("kind"), domain.alias("key"), no_score.alias("score")),
        F.struct(F.lit(_AUTHOR).alias("kind"), F.col("by").alias("key"), no_score.alias("score")),
    )
    fanned = base.select("stat_date", F.inline(entries)).where(
        (F.col("kind") == _TOTAL) | F.col("key").isNotNull())
    return fanned.groupBy("stat_date", "kind", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("decimal(38,0)")).alias("score_sum"),
        F.count("score").alias("score_n"),
    )


def daily_stats(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """The five-column roll-up for every posting date that has stories.

    ``dates`` restricts the computation to some posting dates; a date without
    stories gives no row.  Columns: ``stat_date, total_stories, avg_score,
    top_domain, most_active_author``.
    """
    counts = keyed_counts(stories, dates)
    per_date = counts.groupBy("stat_date").agg(
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("n"))).alias("total"),
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("score_sum"))).alias("score_sum"),
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("score_n"))).alias("score_n"),
        _leader(_DOMAIN).alias("dom"),
        _leader(_AUTHOR).alias("auth"),
    )
    return per_date.select(
        "stat_date",
        F.col("total").cast("int").alias("total_stories"),
        C.mean_from_sums("score_sum", "score_n").alias("avg_score"),
        C.or_na(F.col("dom.key")).alias("top_domain"),
        C.or_na(F.col("auth.key")).alias("most_active_author"),
    )


def daily_metrics(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Per posting date: rows (NULL scores included) and the rounded mean score."""
    return dated(stories, dates).groupBy("stat_date").agg(
        F.count(F.lit(1)).cast("int").alias("total_stories"),
        C.rounded_mean("score").alias("avg_score"),
    )


def _daily_leader(rows: DataFrame, key: str, out: str) -> DataFrame:
    counts = rows.groupBy("stat_date", key).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("stat_date").agg(
        F.min(F.struct((-F.col("n")).alias("neg_rows"), F.col(key).alias("key"))).alias("b"))
    return best.select("stat_date", F.col("b.key").alias(out),
                       (-F.col("b.neg_rows")).alias("stories"))


def daily_top_domain(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Per posting date: the most frequent non-empty domain and its row count."""
    rows = dated(stories, dates).where(F.col("domain").isNotNull() & (F.col("domain") != ""))
    return _daily_leader(rows, "domain", "top_domain")


def daily_top_author(stories: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Per posting date: the author with most rows ('' counts) and that count."""
    rows = dated(stories, dates).where(F.col("by").isNotNull())
    return _daily_leader(rows, "by", "most_active_author")


def attach_leaders(metrics: DataFrame, domains: DataFrame, authors: DataFrame) -> DataFrame:
    """Add each date's leading domain and author to its metrics, ``N/A`` when none."""
    joined = (metrics.join(domains.select("stat_date", "top_domain"), "stat_date", "left")
              .join(authors.select("stat_date", "most_active_author"), "stat_date", "left"))
    return joined.select(
        "stat_date", "total_stories", "avg_score",
        C.or_na("top_domain").alias("top_domain"),
        C.or_na("most_active_author").alias("most_active_author"))


def replace_by_key(existing: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``updates`` win on a key conflict; other existing rows survive."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def upsert_daily_stats(stories: DataFrame, stored: DataFrame,
                       dates: Iterable | None = None) -> DataFrame:
    """The daily_stats table after recomputing ``dates`` (all posting dates by default)."""
    fresh = daily_stats(stories, dates)
    return replace_by_key(stored.select(*DAILY_STATS_COLUMNS), fresh, "stat_date")


def replace_stats_by_date(stories: DataFrame, stored: DataFrame,
                          dates: Iterable | None = None) -> DataFrame:
    """Merge per-date metrics and leaders, joined by date, into the stored rows."""
    updates = attach_leaders(daily_metrics(stories, dates), daily_top_domain(stories, dates),
                             daily_top_author(stories, dates))
    return replace_by_key(stored.select(*DAILY_STATS_COLUMNS), updates, "stat_date")


def daily_type_counts(stories: DataFrame) -> DataFrame:
    """Per posting date and story type: rows and unrounded mean score."""
    return dated(stories).groupBy("stat_date", "story_type").agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))


def daily_domain_counts(stories: DataFrame) -> DataFrame:
    """Per posting date and non-empty domain: rows and unrounded mean score."""
    rows = dated(stories).where(F.col("domain").isNotNull() & (F.col("domain") != ""))
    return rows.groupBy("stat_date", "domain").agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("avg_score"))


def stale_daily_stats(stories: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare stored statistics with a fresh computation, date by date.

    ``status`` is ``only_stored``, ``only_computed``, ``same`` (all four values
    match, averages compared at 2 decimals, two NULL averages matching) or
    ``differs``.  Both sides hold one row per date, so the full outer join is
    small; adaptive execution broadcasts it at run time when it fits.
    """
    s = stored.select(
        "stat_date", F.col("total_stories").alias("stored_total"),
        F.col("avg_score").alias("stored_avg"), F.col("top_domain").alias("stored_top_domain"),
        F.col("most_active_author").alias("stored_author"), F.lit(True).alias("_s"))
    c = daily_stats(stories).select(
        "stat_date", F.col("total_stories").alias("computed_total"),
        F.col("avg_score").alias("computed_avg"),
        F.col("top_domain").alias("computed_top_domain"),
        F.col("most_active_author").alias("computed_author"), F.lit(True).alias("_c"))
    j = s.join(c, "stat_date", "full_outer")
    same = (F.col("stored_total").eqNullSafe(F.col("computed_total"))
            & F.round("stored_avg", 2).eqNullSafe(F.round("computed_avg", 2))
            & F.col("stored_top_domain").eqNullSafe(F.col("computed_top_domain"))
            & F.col("stored_author").eqNullSafe(F.col("computed_author")))
    status = (F.when(F.col("_c").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_computed"))
              .when(same, F.lit("same")).otherwise(F.lit("differs")))
    return j.select("stat_date", "stored_total", "computed_total", "stored_avg", "computed_avg",
                    "stored_top_domain", "computed_top_domain", "stored_author",
                    "computed_author", status.alias("status"))


# --- Reference SQL (DuckDB) over the stored tables, used as tests ------------------

# Rounded mean of ``score`` in exact integer arithmetic, half away from zero.
_ROUNDED_MEAN_SQL = (
    "CASE WHEN count(score) > 0 THEN CAST(sign(sum(score)) * "
    "((200 * abs(sum(score)) + count(score)) // (2 * count(score))) AS DOUBLE) / 100 END")

_POSTED_DATE_SQL = "CAST(timezone('UTC', posted_at) AS DATE)"

DAILY_METRICS_SQL = f"""
SELECT {_POSTED_DATE_SQL} AS stat_date,
       CAST(count(*) AS INTEGER) AS total_stories,
       {_ROUNDED_MEAN_SQL} AS avg_score
FROM stored_stories
WHERE posted_at IS NOT NULL
GROUP BY 1
"""

DAILY_TOP_DOMAIN_SQL = f"""
WITH c AS (
  SELECT {_POSTED_DATE_SQL} AS stat_date, domain, count(*) AS n
  FROM stored_stories
  WHERE posted_at IS NOT NULL AND domain IS NOT NULL AND domain <> ''
  GROUP BY 1, 2)
SELECT stat_date, domain AS top_domain, n AS stories
FROM (SELECT *, row_number() OVER (PARTITION BY stat_date ORDER BY n DESC, domain) AS r FROM c)
WHERE r = 1
"""

DAILY_TOP_AUTHOR_SQL = f"""
WITH c AS (
  SELECT {_POSTED_DATE_SQL} AS stat_date, "by", count(*) AS n
  FROM stored_stories
  WHERE posted_at IS NOT NULL AND "by" IS NOT NULL
  GROUP BY 1, 2)
SELECT stat_date, "by" AS most_active_author, n AS stories
FROM (SELECT *, row_number() OVER (PARTITION BY stat_date ORDER BY n DESC, "by") AS r FROM c)
WHERE r = 1
"""

DAILY_STATS_ALL_DATES_SQL = f"""
WITH m AS ({DAILY_METRICS_SQL}),
d AS ({DAILY_TOP_DOMAIN_SQL}),
a AS ({DAILY_TOP_AUTHOR_SQL})
SELECT m.stat_date, m.total_stories, m.avg_score,
       coalesce(d.top_domain, 'N/A') AS top_domain,
       coalesce(a.most_active_author, 'N/A') AS most_active_author
FROM m LEFT JOIN d USING (stat_date) LEFT JOIN a USING (stat_date)
"""

# Upsert of every computed date into the stored table (the default date set).
DAILY_STATS_UPSERT_SQL = f"""
WITH fresh AS ({DAILY_STATS_ALL_DATES_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.stat_date, s.total_stories, s.avg_score, s.top_domain, s.most_active_author
FROM daily_stats s
WHERE s.stat_date NOT IN (SELECT stat_date FROM fresh)
"""

DAILY_TYPE_COUNTS_SQL = f"""
SELECT {_POSTED_DATE_SQL} AS stat_date, story_type, count(*) AS stories, avg(score) AS avg_score
FROM stored_stories WHERE posted_at IS NOT NULL
GROUP BY 1, 2
"""

DAILY_DOMAIN_COUNTS_SQL = f"""
SELECT {_POSTED_DATE_SQL} AS stat_date, domain, count(*) AS stories, avg(score) AS avg_score
FROM stored_stories
WHERE posted_at IS NOT NULL AND domain IS NOT NULL AND domain <> ''
GROUP BY 1, 2
"""

STALE_DAILY_STATS_SQL = f"""
WITH c AS ({DAILY_STATS_ALL_DATES_SQL})
SELECT coalesce(s.stat_date, c.stat_date) AS stat_date,
       s.total_stories AS stored_total, c.total_stories AS computed_total,
       s.avg_score AS stored_avg, c.avg_score AS computed_avg,
       s.top_domain AS stored_top_domain, c.top_domain AS computed_top_domain,
       s.most_active_author AS stored_author, c.most_active_author AS computed_author,
       CASE WHEN c.stat_date IS NULL THEN 'only_stored'
            WHEN s.stat_date IS NULL THEN 'only_computed'
            WHEN s.total_stories IS NOT DISTINCT FROM c.total_stories
             AND round(s.avg_score, 2) IS NOT DISTINCT FROM round(c.avg_score, 2)
             AND s.top_domain IS NOT DISTINCT FROM c.top_domain
             AND s.most_active_author IS NOT DISTINCT FROM c.most_active_author THEN 'same'
            ELSE 'differs' END AS status
FROM daily_stats s FULL OUTER JOIN c ON s.stat_date = c.stat_date
"""
