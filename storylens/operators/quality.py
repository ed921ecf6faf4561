"""Data-quality gates: one Spark aggregate per stage, reported as rows.

Each stage returns a report ``(stage, check, status, observed, threshold)``
with ``status`` in ``PASS``/``WARN``/``FAIL``; every comparison is strict.
All measures of a stage come from a single aggregate over its input (one
scan, partially combined before any shuffle); only the few report rows ever
reach the driver.  :func:`summarize` counts outcomes per stage and
:func:`enforce` raises when any stage has a failed check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from storylens.functions import columns as C
from storylens.schemas import QUALITY_REPORT, REQUIRED_FIELDS

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Default thresholds of the three gates.
RAW_MIN_ROWS = 400
RAW_MAX_INCOMPLETE_SHARE = 0.1
RAW_MAX_SCORE = 10000
RAW_MAX_AGE_HOURS = 48
PROCESSED_MIN_ROWS = 300
PROCESSED_MIN_TYPES = 2
PROCESSED_MAX_NULL_DOMAIN_PERCENT = 30
LOADED_MIN_ROWS = 300
LOADED_DATE_SPREAD_DAYS = 7


class GateFailed(RuntimeError):
    """Raised by :func:`enforce` when a stage has failed checks."""


def _entry(check: str, status: Column, observed: Column, threshold: Column | float | None) -> Column:
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.struct(F.lit(check).alias("check"), status.alias("status"),
                    observed.cast("double").alias("observed"), thr.cast("double").alias("threshold"))


def _report(stage: str, agg_row: DataFrame, entries: Column) -> DataFrame:
    rows = agg_row.select(F.inline(entries))
    return rows.select(F.lit(stage).alias("stage"), "check", "status", "observed", "threshold")


def _status(bad: Column, level: str) -> Column:
    return F.when(bad, F.lit(level)).otherwise(F.lit(PASS))


def check_raw(items: DataFrame, as_of, min_rows: int = RAW_MIN_ROWS,
              max_incomplete_share: float = RAW_MAX_INCOMPLETE_SHARE,
              max_score: int = RAW_MAX_SCORE, max_age_hours: float = RAW_MAX_AGE_HOURS,
              group_by: tuple[str, ...] = ()) -> DataFrame:
    """Raw-stage checks over parsed landing rows (copies included).

    ``as_of`` is a timestamp value or a Column (so a per-date as-of works
    with ``group_by=("run_date",)``).  With no rows only ``raw_exists`` is
    reported, as FAIL.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    keys = list(group_by)
    measures = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("id")).alias("ids"),
        F.count_if(C.is_incomplete(REQUIRED_FIELDS)).alias("incomplete"),
        F.coalesce(F.max(F.when(F.col("score") != 0, F.col("score"))), F.lit(0)).alias("max_score"),
        F.max(F.when(F.col("time") != 0, F.col("time"))).alias("newest"),
    ]
    if keys:
        agg = items.groupBy(*keys).agg(*measures)
        agg = agg.withColumn("_as_of", as_of_col)
    else:
        agg = items.agg(*measures).withColumn("_as_of", as_of_col)
    rows, surplus = F.col("rows"), F.col("rows") - F.col("ids")
    limit = F.col("rows") / F.lit(1.0 / max_incomplete_share)
    age = C.age_hours(F.col("newest"), F.col("_as_of"))
    exists = rows > 0
    full = F.array(
        _entry("raw_exists", _status(~exists, FAIL), exists.cast("int"), 1.0),
        _entry("raw_min_rows", _status(rows < min_rows, FAIL), rows, float(min_rows)),
        _entry("raw_unique_ids", _status(surplus > 0, FAIL), surplus, 0.0),
        _entry("raw_complete", _status(F.col("incomplete") > limit, FAIL),
               F.col("incomplete"), limit),
        _entry("raw_max_score", _status(F.col("max_score") > max_score, WARN),
               F.col("max_score"), float(max_score)),
    )
    fresh = _entry("raw_fresh", _status(age > max_age_hours, WARN), age, float(max_age_hours))
    with_fresh = F.when(F.col("newest").isNotNull(), F.array_append(full, fresh)).otherwise(full)
    only_exists = F.array(_entry("raw_exists", F.lit(FAIL), F.lit(0), 1.0))
    entries = F.when(exists, with_fresh).otherwise(only_exists)
    out = agg.select(*keys, F.inline(entries))
    return out.select(*keys, F.lit("raw").alias("stage"), "check", "status", "observed",
                      "threshold")


def check_processed(processed: DataFrame, exists: bool = True,
                    min_rows: int = PROCESSED_MIN_ROWS, min_types: int = PROCESSED_MIN_TYPES,
                    max_null_domain_percent: float = PROCESSED_MAX_NULL_DOMAIN_PERCENT
                    ) -> DataFrame:
    """Processed-stage checks over one run date's transformed rows.

    ``exists`` says whether the date's processed partition was found; when it
    was not, only ``processed_exists`` is reported, as FAIL.
    """
    spark = processed.sparkSession
    if not exists:
        return spark.createDataFrame(
            [("processed", "processed_exists", FAIL, 0.0, 1.0)], QUALITY_REPORT)
    ts_ok = 1 if isinstance(processed.schema["posted_at"].dataType,
                            (TimestampType, TimestampNTZType)) else 0
    agg = processed.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("id").isNull()) + F.count_if(F.col("title").isNull())
         + F.count_if(F.col("posted_at").isNull())).alias("nulls"),
        F.count_distinct("story_type").alias("types"),
        C.null_percent("domain").alias("null_domain_pct"),
    )
    pct = F.col("null_domain_pct")
    entries = F.array(
        _entry("processed_exists", F.lit(PASS), F.lit(1), 1.0),
        _entry("processed_min_rows", _status(F.col("rows") < min_rows, FAIL), F.col("rows"),
               float(min_rows)),
        _entry("processed_not_null", _status(F.col("nulls") > 0, FAIL), F.col("nulls"), 0.0),
        _entry("processed_timestamp_type", F.lit(PASS if ts_ok else FAIL), F.lit(ts_ok), 1.0),
        _entry("processed_type_variety", _status(F.col("types") < min_types, WARN),
               F.col("types"), float(min_types)),
        _entry("processed_domain_coverage",
               _status(pct.isNotNull() & (pct > max_null_domain_percent), WARN), pct,
               float(max_null_domain_percent)),
    )
    return _report("processed", agg, entries)


def check_loaded(stories: DataFrame, min_rows: int = LOADED_MIN_ROWS,
                 spread_days: int = LOADED_DATE_SPREAD_DAYS) -> DataFrame:
    """Loaded-stage checks over the whole stories table.

    Row count and date spread come from one aggregate; repeated ids need a
    grouping by id (partially combined map-side).  The two single-row
    results are unioned, not joined.
    """
    totals = stories.agg(
        F.count(F.lit(1)).alias("rows"),
        F.least(F.count_distinct(C.posted_date("posted_at")), F.lit(spread_days)).alias("spread"))
    repeated = (stories.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("repeated")))
    first = _report("loaded", totals, F.array(
        _entry("loaded_min_rows", _status(F.col("rows") < min_rows, FAIL), F.col("rows"),
               float(min_rows)),
        _entry("loaded_date_spread", F.lit(PASS), F.col("spread"), None)))
    second = _report("loaded", repeated, F.array(
        _entry("loaded_unique_ids", _status(F.col("repeated") > 0, FAIL), F.col("repeated"),
               0.0)))
    return first.unionByName(second)


def error_report(spark: SparkSession, stage: str, error: BaseException) -> DataFrame:
    """A one-row FAIL report standing for a stage whose checks raised."""
    name = f"{stage}_error:{type(error).__name__}"
    return spark.createDataFrame([(stage, name, FAIL, None, None)], QUALITY_REPORT)


def run_stage(spark: SparkSession, stage: str, build: Callable[[], DataFrame]) -> list:
    """Evaluate one stage's report; an error becomes a single FAIL row."""
    try:
        return build().collect()
    except Exception as exc:  # a broken stage must block, not crash the summary
        return error_report(spark, stage, exc).collect()


def summarize(report: DataFrame) -> DataFrame:
    """Per stage: passed, warned and failed checks and whether the stage blocks."""
    return report.groupBy("stage").agg(
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == WARN).alias("warned"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
    ).withColumn("blocking", F.col("failed") > 0)


def failed_checks(rows) -> list[str]:
    return [f"{r['stage']}.{r['check']}" for r in rows if r["status"] == FAIL]


def enforce(report: DataFrame) -> None:
    """Raise :class:`GateFailed` naming every failed check; warnings never block."""
    failed = report.where(F.col("status") == FAIL).select("stage", "check", "status").collect()
    if failed:
        raise GateFailed("quality gate failed: " + ", ".join(failed_checks(failed)))


def as_of_default(run_date: dt.date | None) -> dt.datetime | None:
    """A run date's default as-of time: 08:00 UTC, when the daily run starts; none without a date."""
    if run_date is None:
        return None
    return dt.datetime(run_date.year, run_date.month, run_date.day, 8, 0, 0,
                       tzinfo=dt.timezone.utc)


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

def _raw_checks_sql(parsed_sql: str, keys: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    as_of = ("epoch(CAST(run_date AS TIMESTAMP) + INTERVAL 8 HOUR)" if keys
             else "epoch(CAST((SELECT max(run_date) FROM landed_items) AS TIMESTAMP) + INTERVAL 8 HOUR)")
    a = f"""
SELECT {key_sel}count(*) AS n,
       count(DISTINCT id) + coalesce(max(CASE WHEN id IS NULL THEN 1 ELSE 0 END), 0) AS ids,
       count(*) FILTER (WHERE id IS NULL OR title IS NULL OR "by" IS NULL OR score IS NULL
                        OR time IS NULL) AS incomplete,
       coalesce(max(score) FILTER (WHERE score <> 0), 0) AS max_score,
       max(time) FILTER (WHERE time <> 0) AS newest,
       {as_of if not keys else 'NULL'} AS as_of_const
FROM ({parsed_sql}) {group}"""
    as_of_expr = as_of if keys else "as_of_const"
    k = f"{keys}, " if keys else ""
    return f"""
WITH a AS ({a})
SELECT {k}'raw' AS stage, 'raw_exists' AS "check", CASE WHEN n > 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS DOUBLE) AS observed, 1.0::DOUBLE AS threshold FROM a
UNION ALL SELECT {k}'raw', 'raw_min_rows', CASE WHEN n < 400 THEN 'FAIL' ELSE 'PASS' END,
       CAST(n AS DOUBLE), 400.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT {k}'raw', 'raw_unique_ids', CASE WHEN n - ids > 0 THEN 'FAIL' ELSE 'PASS' END,
       CAST(n - ids AS DOUBLE), 0.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT {k}'raw', 'raw_complete',
       CASE WHEN incomplete > CAST(n AS DOUBLE) / 10.0 THEN 'FAIL' ELSE 'PASS' END,
       CAST(incomplete AS DOUBLE), CAST(n AS DOUBLE) / 10.0 FROM a WHERE n > 0
UNION ALL SELECT {k}'raw', 'raw_max_score', CASE WHEN max_score > 10000 THEN 'WARN' ELSE 'PASS' END,
       CAST(max_score AS DOUBLE), 10000.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT {k}'raw', 'raw_fresh',
       CASE WHEN ({as_of_expr} - newest) / 3600.0 > 48 THEN 'WARN' ELSE 'PASS' END,
       CAST(({as_of_expr} - newest) / 3600.0 AS DOUBLE), 48.0::DOUBLE
FROM a WHERE n > 0 AND newest IS NOT NULL
"""


def _sqls():
    from storylens.operators.transform import TRANSFORM_LANDING_SQL
    from storylens.sources.landing import PARSED_LANDING_SQL
    latest = f"SELECT * FROM ({PARSED_LANDING_SQL}) WHERE run_date = (SELECT max(run_date) FROM landed_items)"
    raw = _raw_checks_sql(latest, "")
    raw_all = _raw_checks_sql(PARSED_LANDING_SQL, "run_date")
    processed = f"""
WITH t AS ({TRANSFORM_LANDING_SQL}),
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE title IS NULL)
               + count(*) FILTER (WHERE posted_at IS NULL) AS nulls,
             count(DISTINCT story_type) AS types,
             CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE domain IS NULL) AS DOUBLE)
                  * 100.0 / count(*) END AS pct
      FROM t)
SELECT 'processed' AS stage, 'processed_exists' AS "check",
       CASE WHEN n > 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS DOUBLE) AS observed, 1.0::DOUBLE AS threshold FROM a
UNION ALL SELECT 'processed', 'processed_min_rows', CASE WHEN n < 300 THEN 'FAIL' ELSE 'PASS' END,
       CAST(n AS DOUBLE), 300.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT 'processed', 'processed_not_null', CASE WHEN nulls > 0 THEN 'FAIL' ELSE 'PASS' END,
       CAST(nulls AS DOUBLE), 0.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT 'processed', 'processed_timestamp_type', 'PASS', 1.0::DOUBLE, 1.0::DOUBLE
FROM a WHERE n > 0
UNION ALL SELECT 'processed', 'processed_type_variety', CASE WHEN types < 2 THEN 'WARN' ELSE 'PASS' END,
       CAST(types AS DOUBLE), 2.0::DOUBLE FROM a WHERE n > 0
UNION ALL SELECT 'processed', 'processed_domain_coverage',
       CASE WHEN pct > 30 THEN 'WARN' ELSE 'PASS' END, pct, 30.0::DOUBLE FROM a WHERE n > 0
"""
    loaded = """
WITH a AS (SELECT count(*) AS n,
                  least(count(DISTINCT CAST(timezone('UTC', posted_at) AS DATE)), 7) AS spread
           FROM stored_stories),
r AS (SELECT count(*) AS repeated FROM (SELECT id FROM stored_stories GROUP BY id HAVING count(*) > 1))
SELECT 'loaded' AS stage, 'loaded_min_rows' AS "check",
       CASE WHEN n < 300 THEN 'FAIL' ELSE 'PASS' END AS status,
       CAST(n AS DOUBLE) AS observed, 300.0::DOUBLE AS threshold FROM a
UNION ALL SELECT 'loaded', 'loaded_unique_ids', CASE WHEN repeated > 0 THEN 'FAIL' ELSE 'PASS' END,
       CAST(repeated AS DOUBLE), 0.0::DOUBLE FROM r
UNION ALL SELECT 'loaded', 'loaded_date_spread', 'PASS', CAST(spread AS DOUBLE), NULL::DOUBLE FROM a
"""
    summary = f"""
SELECT stage, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'WARN') AS warned,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'FAIL') > 0 AS blocking
FROM (SELECT * FROM ({raw}) UNION ALL SELECT * FROM ({processed})
      UNION ALL SELECT * FROM ({loaded})) GROUP BY stage
"""
    return raw, raw_all, processed, loaded, summary


(CHECK_RAW_LANDING_SQL, RAW_CHECKS_ALL_DATES_SQL, CHECK_PROCESSED_STORIES_SQL,
 CHECK_LOADED_STORIES_SQL, GATE_SUMMARY_SQL) = _sqls()
