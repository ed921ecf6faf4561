"""Audits of the raw landings: duplicates, gaps, rule disagreements, drift and lateness.

All of them start from the parsed landing rows (see
:mod:`storylens.sources.landing`) and are plain aggregations and joins on
``id`` or ``run_date``, partially combined before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.functions import columns as C
from storylens.operators.load import FIRST_LANDING_ORDER


def duplicate_ids(parsed: DataFrame) -> DataFrame:
    """(run_date, id) pairs seen on more than one landing row of that date."""
    return (parsed.where(F.col("id").isNotNull()).groupBy("run_date", "id")
            .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1))


def incomplete_rows(parsed: DataFrame) -> DataFrame:
    """Landing rows lacking a required field, naming the missing fields in order."""
    return (parsed.where(C.is_incomplete())
            .select("run_date", "landed_at", "id", C.missing_fields().alias("missing")))


def domain_rule_disagreements(parsed: DataFrame) -> DataFrame:
    """Distinct URLs for which the strict and the authority domain rules differ."""
    urls = (parsed.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count(F.lit(1)).alias("rows")))
    return (urls.select("url", C.strict_domain("url").alias("strict_domain"),
                        C.authority_domain("url").alias("authority_domain"), "rows")
            .where(F.col("strict_domain") != F.col("authority_domain")))


def _ordered(cols: tuple[str, ...], *extra: str):
    return F.struct(*[F.col(c) for c in (*cols, *extra)])


def score_drift(stories: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landed id: first and last run, number of runs, first/last landed and stored score.

    ``stories`` are transformed landing rows with ``run_date``, ``landed_at``
    and ``payload``.  First and last rows come from ``min``/``max`` of an
    ordered struct, so no per-id sort or window is needed.
    """
    rows = stories.where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count_distinct("run_date").alias("runs"),
        F.min(_ordered(FIRST_LANDING_ORDER, "score")).alias("_first"),
        F.max(_ordered(FIRST_LANDING_ORDER, "score")).alias("_last"),
    )
    joined = per_id.join(stored.select("id", F.col("score").alias("stored_score")), "id", "left")
    return joined.select("id", "first_run_date", "last_run_date", "runs",
                         F.col("_first.score").alias("first_score"),
                         F.col("_last.score").alias("last_score"), "stored_score")


def coverage_by_run(parsed: DataFrame, stored: DataFrame, stale_hours: int = 48) -> DataFrame:
    """Per run date: rows, readable rows, distinct and new ids, stale and late rows.

    New ids are those whose first run date is this one and that are not
    stored: each id's first run date comes from one grouping by id, the
    stored ids are removed with an anti-join, and the counts join back by
    date (one row per date on each side).
    """
    run_start = F.col("run_date").cast("timestamp") + F.expr("INTERVAL 8 HOURS")
    next_day = F.date_add("run_date", 1).cast("timestamp")
    stale = F.col("readable") & (C.age_seconds("time", run_start) > stale_hours * 3600)
    per_date = parsed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("readable")).alias("readable"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(stale).alias("stale_rows"),
        F.count_if(F.col("landed_at") >= next_day).alias("late_rows"),
    )
    firsts = (parsed.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min("run_date").alias("run_date"))
              .join(stored.select("id"), "id", "left_anti")
              .groupBy("run_date").agg(F.count(F.lit(1)).alias("new_ids")))
    return per_date.join(firsts, "run_date", "left").select(
        "run_date", "total_rows", "readable", "distinct_ids",
        F.coalesce("new_ids", F.lit(0)).alias("new_ids"), "stale_rows", "late_rows")


def late_landed(stories: DataFrame, stored: DataFrame) -> DataFrame:
    """New ids whose first landing came after their UTC posting date.

    The first row per id is aggregated (partially, map-side) before the
    anti-join with the stored ids, so an id landed very often never moves
    all its rows into one task.
    """
    rows = stories.where(F.col("id").isNotNull() & F.col("posted_at").isNotNull())
    first = (rows.groupBy("id").agg(F.min(_ordered(FIRST_LANDING_ORDER, "posted_at")).alias("f"))
             .join(stored.select("id"), "id", "left_anti"))
    out = first.select("id", C.posted_date("f.posted_at").alias("posted_date"),
                       F.col("f.run_date").alias("first_run_date"))
    return (out.where(F.col("first_run_date") > F.col("posted_date"))
            .withColumn("days_late",
                        F.datediff("first_run_date", "posted_date").cast("int")))


def landing_backlog(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per run date: its candidate ids by when they were first landed.

    ``landed_before`` were first landed under an earlier run date (the same
    stories coming back), ``landed_that_day`` first under this date, and
    ``not_landed_yet`` under a later date or never.  Each id's first landing
    date is one aggregate keyed by id; the join with the candidates is keyed
    by id on both sides.
    """
    firsts = (parsed.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min("run_date").alias("first_landed")))
    j = candidates.select("run_date", "id").join(firsts, "id", "left")
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("first_landed") < F.col("run_date")).alias("landed_before"),
        F.count_if(F.col("first_landed") == F.col("run_date")).alias("landed_that_day"),
        F.count_if(F.col("first_landed").isNull() | (F.col("first_landed") > F.col("run_date")))
        .alias("not_landed_yet"))


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

def _sqls():
    from storylens.operators.transform import TRANSFORMED_LANDING_SQL as t
    from storylens.sources.landing import PARSED_LANDING_SQL as p
    dup = f"""
SELECT run_date, id, count(*) AS cnt FROM ({p}) WHERE id IS NOT NULL
GROUP BY run_date, id HAVING count(*) > 1"""
    incomplete = f"""
SELECT run_date, landed_at, id,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END,
                    CASE WHEN "by" IS NULL THEN 'by' END, CASE WHEN score IS NULL THEN 'score' END,
                    CASE WHEN time IS NULL THEN 'time' END], lambda x: x IS NOT NULL) AS missing
FROM ({p})
WHERE id IS NULL OR title IS NULL OR "by" IS NULL OR score IS NULL OR time IS NULL"""
    disagree = f"""
SELECT * FROM (
  SELECT url, regexp_extract(url, '{C.STRICT_DOMAIN_PATTERN}', 1) AS strict_domain,
         regexp_extract(url, '{C.AUTHORITY_PATTERN}', 1) AS authority_domain, count(*) AS rows
  FROM ({p}) WHERE url IS NOT NULL GROUP BY url)
WHERE strict_domain <> authority_domain"""
    drift = f"""
SELECT a.id, first_run_date, last_run_date, runs, first_score, last_score, s.score AS stored_score
FROM (
  SELECT id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
         count(DISTINCT run_date) AS runs,
         arg_min_null(score, (run_date, landed_at, payload)) AS first_score,
         arg_max_null(score, (run_date, landed_at, payload)) AS last_score
  FROM ({t}) WHERE id IS NOT NULL GROUP BY id) a
LEFT JOIN stored_stories s ON s.id = a.id"""
    coverage = f"""
WITH p AS ({p}),
d AS (
  SELECT run_date, count(*) AS total_rows, count(*) FILTER (WHERE readable) AS readable,
         count(DISTINCT id) AS distinct_ids,
         count(*) FILTER (WHERE readable AND
             epoch(CAST(run_date AS TIMESTAMP) + INTERVAL 8 HOUR) - time > 48 * 3600) AS stale_rows,
         count(*) FILTER (WHERE landed_at >= CAST(run_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
           AS late_rows
  FROM p GROUP BY run_date),
f AS (
  SELECT first_run AS run_date, count(*) AS new_ids FROM (
    SELECT id, min(run_date) AS first_run FROM p WHERE id IS NOT NULL GROUP BY id)
  WHERE id NOT IN (SELECT id FROM stored_stories WHERE id IS NOT NULL) GROUP BY first_run)
SELECT d.run_date, total_rows, readable, distinct_ids, coalesce(new_ids, 0) AS new_ids,
       stale_rows, late_rows
FROM d LEFT JOIN f USING (run_date)"""
    late = f"""
SELECT id, posted_date, first_run_date, CAST(first_run_date - posted_date AS INTEGER) AS days_late
FROM (
  SELECT id, CAST(timezone('UTC', arg_min(posted_at, (run_date, landed_at, payload))) AS DATE)
           AS posted_date,
         min(run_date) AS first_run_date
  FROM ({t})
  WHERE id IS NOT NULL AND posted_at IS NOT NULL
    AND id NOT IN (SELECT id FROM stored_stories WHERE id IS NOT NULL)
  GROUP BY id)
WHERE first_run_date > posted_date"""
    from storylens.operators.ingest import CANDIDATE_IDS_SQL
    backlog = f"""
WITH f AS (SELECT id, min(run_date) AS first_landed FROM ({p}) WHERE id IS NOT NULL GROUP BY id)
SELECT c.run_date, count(*) AS candidates,
       count(*) FILTER (WHERE f.first_landed < c.run_date) AS landed_before,
       count(*) FILTER (WHERE f.first_landed = c.run_date) AS landed_that_day,
       count(*) FILTER (WHERE f.first_landed IS NULL OR f.first_landed > c.run_date)
         AS not_landed_yet
FROM ({CANDIDATE_IDS_SQL}) c LEFT JOIN f ON f.id = c.id
GROUP BY c.run_date"""
    return dup, incomplete, disagree, drift, coverage, late, backlog


(DUPLICATE_IDS_SQL, INCOMPLETE_LANDING_ROWS_SQL, DOMAIN_RULE_DISAGREEMENTS_SQL,
 SCORE_DRIFT_ACROSS_RUNS_SQL, LANDING_COVERAGE_BY_RUN_SQL, LATE_LANDED_STORIES_SQL,
 LANDING_BACKLOG_SQL) = _sqls()
