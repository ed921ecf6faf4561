"""The versions of each landed story over time, which the insert-only stories table does not keep.

Versions need each story's rows in order.  A story may be landed very often, so its rows are first put in
order per day, where most of them change nothing and drop out; only the others are ordered per story.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.sources.landing import PARSED_LANDING_SQL

# What makes a version; a NULL in any but the title is no news.
TRACKED = ("title", "by", "url", "score")


def _carried_on(rows: DataFrame, window) -> DataFrame:
    """The tracked values with the last known one in place of a NULL."""
    up_to_here = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({c: F.last(c, ignorenulls=True).over(up_to_here) for c in TRACKED})


def _changes(rows: DataFrame, window) -> DataFrame:
    """The first row and those whose tracked values differ from the row before."""
    values: Column = F.struct(*TRACKED)
    marked = rows.withColumns({"_same": values.eqNullSafe(F.lag(values).over(window)),
                               "_place": F.row_number().over(window)})
    return marked.where(~F.col("_same") | (F.col("_place") == 1)).drop("_same")


def story_history(parsed: DataFrame) -> DataFrame:
    """One row per version of a story: its values and from when to when they held.

    ``parsed`` holds parsed landing rows with the payload.  Rows without id or title are left out.  A version
    begins with the first row and with every row that changes title, author, link or score.
    """
    rows = parsed.where(F.col("id").isNotNull() & F.col("title").isNotNull()).select(
        "id", F.to_date("landed_at").alias("day"), "landed_at", "run_date", "payload", *TRACKED)
    in_day = Window.partitionBy("id", "day").orderBy("landed_at", "run_date", "payload")
    daily = _changes(_carried_on(rows, in_day), in_day).select("id", "day", "_place", "landed_at", *TRACKED)
    overall = Window.partitionBy("id").orderBy("day", "at")
    versions = _changes(_carried_on(daily.withColumnRenamed("_place", "at"), overall), overall)
    until = F.lead("landed_at").over(overall)
    return versions.select("id", F.row_number().over(overall).alias("version"), *TRACKED,
                           F.col("landed_at").alias("valid_from"), until.alias("valid_to"),
                           until.isNull().alias("is_current"))


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

STORY_HISTORY_SQL = f"""
WITH filled AS (
  SELECT id, landed_at, run_date, payload, title,
         last_value("by" IGNORE NULLS) OVER w AS "by", last_value(url IGNORE NULLS) OVER w AS url,
         last_value(score IGNORE NULLS) OVER w AS score
  FROM ({PARSED_LANDING_SQL}) WHERE id IS NOT NULL AND title IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY landed_at, run_date, payload
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
marked AS (
  SELECT *, row_number() OVER w = 1 OR title <> lag(title) OVER w OR "by" IS DISTINCT FROM lag("by") OVER w
         OR url IS DISTINCT FROM lag(url) OVER w OR score IS DISTINCT FROM lag(score) OVER w AS starts
  FROM filled WINDOW w AS (PARTITION BY id ORDER BY landed_at, run_date, payload))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, title, "by", url, score, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY id ORDER BY landed_at, run_date, payload)
"""
