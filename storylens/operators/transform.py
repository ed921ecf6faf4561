"""Turning parsed raw items into typed story rows.

Two transforms exist.  The scheduled one (:func:`transform_stories`) keeps
every titled row, whatever its type, and derives four columns with the
strict domain rule.  The wide export (:func:`transform_stories_wide`) keeps
only titled stories, every raw column, and uses the URL-authority rule.
Both are a single filter and projection, fused into one code-generated stage
with the JSON parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions import columns as C
from storylens.schemas import RAW_FIELDS, WIDE_EXTRA_FIELDS


def drop_untitled(items: DataFrame) -> DataFrame:
    """Drop rows with a NULL title; an empty title stays."""
    return items.where(F.col("title").isNotNull())


def only_stories(items: DataFrame) -> DataFrame:
    """Keep rows whose type is exactly ``story`` (NULL types drop out)."""
    return items.where(F.col("type") == F.lit("story"))


def with_domain(stories: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Rows with a domain: NULL always drops out, ``''`` only unless ``keep_empty``."""
    cond = F.col("domain").isNotNull()
    if not keep_empty:
        cond = cond & (F.col("domain") != F.lit(""))
    return stories.where(cond)


def with_author(stories: DataFrame) -> DataFrame:
    """Rows with a non-NULL author; an empty author stays."""
    return stories.where(F.col("by").isNotNull())


def posted_on(stories: DataFrame, day) -> DataFrame:
    """Stories posted on one UTC date, as a timestamp range the scan can push down."""
    start = F.lit(day).cast("date").cast("timestamp")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    return stories.where((F.col("posted_at") >= start) & (F.col("posted_at") < end))


def posted_since(stories: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Stories posted at or after midnight ``days`` before ``as_of``'s date; no upper bound."""
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    since = F.date_sub(F.to_date(ts), days).cast("timestamp")
    return stories.where(F.col("posted_at") >= since)


def transform_stories(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scheduled transform: typed story rows from parsed raw items.

    Keeps rows with a title (type is not tested) and returns ``id, title, by,
    score, posted_at, hour_posted, domain, story_type`` plus any ``keep``
    columns in front.
    """
    ts = C.posted_at("time")
    return drop_untitled(items).select(
        *keep,
        "id", "title", "by", "score",
        ts.alias("posted_at"),
        C.hour_posted(ts).alias("hour_posted"),
        C.strict_domain("url").alias("domain"),
        C.story_type("title").alias("story_type"),
    )


def transform_stories_wide(items: DataFrame) -> DataFrame:
    """Wide export rows: every raw column plus five derived ones.

    Keeps titled rows of type ``story``; the domain is the URL authority.
    """
    raw = [n for n, _ in (*RAW_FIELDS, *WIDE_EXTRA_FIELDS)]
    ts = C.posted_at("time")
    return only_stories(drop_untitled(items)).select(
        *raw,
        ts.alias("posted_at"),
        C.hour_posted(ts).alias("hour_posted"),
        C.is_weekend(ts).alias("is_weekend"),
        C.authority_domain("url").alias("domain"),
        C.story_type("title").alias("story_type"),
    )


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

_TS_SQL = f"CASE WHEN abs(time) <= {C.MAX_TIMESTAMP_SECONDS} THEN to_timestamp(time) END"


def transformed_sql(parsed_sql: str) -> str:
    """DuckDB query applying the scheduled transform to parsed landing rows."""
    return f"""
SELECT run_date, landed_at, payload, id, title, "by", score,
       {_TS_SQL} AS posted_at,
       CAST(hour(timezone('UTC', {_TS_SQL})) AS INTEGER) AS hour_posted,
       regexp_extract(url, '{C.STRICT_DOMAIN_PATTERN}', 1) AS domain,
       CASE WHEN contains(title, 'Show HN') THEN 'Show HN'
            WHEN contains(title, 'Ask HN') THEN 'Ask HN' ELSE 'Article' END AS story_type
FROM ({parsed_sql}) WHERE title IS NOT NULL
"""


def wide_sql(parsed_sql: str) -> str:
    """DuckDB query applying the wide export's transform to parsed landing rows."""
    return f"""
SELECT id, type, title, "by", score, time, url, text, descendants,
       {_TS_SQL} AS posted_at,
       CAST(hour(timezone('UTC', {_TS_SQL})) AS INTEGER) AS hour_posted,
       coalesce(isodow(timezone('UTC', {_TS_SQL})) >= 6, false) AS is_weekend,
       regexp_extract(url, '{C.AUTHORITY_PATTERN}', 1) AS domain,
       CASE WHEN contains(title, 'Show HN') THEN 'Show HN'
            WHEN contains(title, 'Ask HN') THEN 'Ask HN' ELSE 'Article' END AS story_type
FROM ({parsed_sql}) WHERE title IS NOT NULL AND type = 'story'
"""


def _landing_sqls():
    from storylens.schemas import RAW_FIELDS as _RAW
    from storylens.sources.landing import parsed_landing_sql
    return parsed_landing_sql(_RAW), parsed_landing_sql((*_RAW, *WIDE_EXTRA_FIELDS))


_PARSED_SQL, _PARSED_WIDE_SQL = _landing_sqls()

# Transformed rows of every run date, with run date, landing time and payload.
TRANSFORMED_LANDING_SQL = transformed_sql(_PARSED_SQL)

_LATEST_RUN_DATE_SQL = "(SELECT max(run_date) FROM landed_items)"

TRANSFORM_LANDING_SQL = f"""
SELECT id, title, "by", score, posted_at, hour_posted, domain, story_type
FROM ({TRANSFORMED_LANDING_SQL}) WHERE run_date = {_LATEST_RUN_DATE_SQL}
"""

PROCESSED_PARTITION_READ_SQL = f"""
SELECT run_date, id, title, "by", score, posted_at, hour_posted, domain, story_type
FROM ({TRANSFORMED_LANDING_SQL}) WHERE run_date = {_LATEST_RUN_DATE_SQL}
"""

TRANSFORM_LANDING_WIDE_SQL = f"""
SELECT * FROM ({wide_sql(f"SELECT * FROM ({_PARSED_WIDE_SQL}) WHERE run_date = {_LATEST_RUN_DATE_SQL}")})
"""

TYPE_COUNTS_SQL = f"""
SELECT story_type, count(*) AS count FROM ({TRANSFORM_LANDING_SQL})
WHERE story_type IS NOT NULL GROUP BY story_type
"""

NULL_COUNTS_SQL = f"""
WITH t AS ({TRANSFORM_LANDING_SQL}), n AS (SELECT count(*) AS total_rows FROM t)
SELECT column_name, nulls, total_rows,
       CASE WHEN total_rows > 0 THEN CAST(nulls AS DOUBLE) * 100.0 / total_rows END AS null_percent
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM t UNION ALL
  SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM t UNION ALL
  SELECT 'by', count(*) FILTER (WHERE "by" IS NULL) FROM t UNION ALL
  SELECT 'score', count(*) FILTER (WHERE score IS NULL) FROM t UNION ALL
  SELECT 'posted_at', count(*) FILTER (WHERE posted_at IS NULL) FROM t UNION ALL
  SELECT 'hour_posted', count(*) FILTER (WHERE hour_posted IS NULL) FROM t UNION ALL
  SELECT 'domain', count(*) FILTER (WHERE domain IS NULL) FROM t UNION ALL
  SELECT 'story_type', count(*) FILTER (WHERE story_type IS NULL) FROM t), n
"""
