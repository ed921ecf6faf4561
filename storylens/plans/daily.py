"""The gated daily run and the set-based backfill.

:func:`daily_run` runs one date end to end: ingest, raw gate, transform,
processed gate, load, loaded gate, roll-up; the first failed gate stops it.
Every write is idempotent (dynamic partition overwrite of the date, append of
ids the table does not hold yet), so running the same date again gives the
same tables.

:func:`plan_backfill` replays every landed run date "in date order" as one
Spark plan.  The outcome of date D depends on earlier dates only through
which ids they inserted and how many rows the table then held, so:

* every gate verdict comes from one aggregate grouped by run date;
* the rows a date inserts are the first landings, over the dates whose gates
  passed, of ids not stored before (an id's first passing date inserts it);
* the table size after each date is a running sum over those inserts;
* the roll-up of date D covers stored rows plus rows inserted up to D.

:func:`backfill_runs` materializes the plan and records each date's outcome,
and only replays dates without a record, or stopped dates whose landing has
changed since.  It resumes a stopped backfill exactly: the rows those dates
loaded before are not part of the starting table, a half-written processed
partition is rewritten whole and appended ids are never appended again.

:func:`run_every_day` puts ingestion before that: it lands every day's stories
in one pass, replays the landings and keeps a record of each day.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, LongType, StringType, StructField,
                               StructType)

from storylens import session
from storylens.functions import columns as C
from storylens.operators import load as load_ops
from storylens.operators import quality, rollup, transform
from storylens.plans import ingest as ingest_plan
from storylens.plans.warehouse import Warehouse
from storylens.schemas import (DAILY_STATS_COLUMNS, PROCESSED, QUALITY_REPORT, RAW_FIELDS,
                               STORY_COLUMNS)
from storylens.session import path_exists
from storylens.sources import landing as landing_src
from storylens.sources import storage
from storylens.tables import read_table

log = logging.getLogger(__name__)

# One record per run date.  Counts of steps that the run did not reach are NULL.
RUN_LOG = StructType([
    StructField("run_date", DateType()),
    StructField("stopped_at", StringType()),
    StructField("failed_checks", ArrayType(StringType())),
    StructField("landed", LongType()),
    StructField("processed", LongType()),
    StructField("rows_before", LongType()),
    StructField("inserted", LongType()),
    StructField("skipped", LongType()),
    StructField("rows_after", LongType()),
    StructField("stats_written", BooleanType()),
    StructField("completed", BooleanType()),
])


@dataclass
class RunResult:
    """Outcome of one daily run: where it stopped, the reports and the load audit."""

    run_date: dt.date
    stopped_at: str | None = None
    reports: list = field(default_factory=list)
    load: load_ops.LoadResult | None = None
    stats_written: bool = False

    @property
    def completed(self) -> bool:
        return self.stopped_at is None

    def _rows_seen(self, stage: str) -> int | None:
        """Rows that a stage's gate counted; none when the run did not reach it."""
        observed = {r["check"]: r["observed"] for r in self.reports if r["stage"] == stage}
        if f"{stage}_exists" not in observed:
            return None
        return int(observed.get(f"{stage}_min_rows") or 0)

    def record(self) -> tuple:
        """This run as a row of the run log."""
        failed = sorted(r["check"] for r in self.reports if r["status"] == quality.FAIL)
        load = self.load
        counts = (load.rows_before, load.inserted, load.skipped, load.rows_after) if load else (None,) * 4
        return (self.run_date, self.stopped_at, failed, self._rows_seen("raw"), self._rows_seen("processed"),
                *counts, self.stats_written, self.completed)


def _stage(spark: SparkSession, name: str, build) -> tuple[list, bool]:
    rows = quality.run_stage(spark, name, build)
    return rows, not any(r["status"] == quality.FAIL for r in rows)


def run_summary(spark: SparkSession, result: RunResult) -> DataFrame:
    """Per-stage pass, warn and fail counts of a run's gate reports."""
    return quality.summarize(spark.createDataFrame(result.reports, QUALITY_REPORT))


def record_runs(spark: SparkSession, wh: Warehouse, records: list[tuple]) -> None:
    """Store one record per run date; a date's new record replaces its earlier one."""
    (spark.createDataFrame(records, RUN_LOG).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(wh.runs_path))


def read_runs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if not path_exists(spark, wh.runs_path):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).parquet(wh.runs_path).select(*RUN_LOG.names)


def require_completed(runs: DataFrame) -> None:
    """Raise :class:`~storylens.operators.quality.GateFailed` naming stopped runs and their failed checks."""
    stopped = runs.where(~F.col("completed")).orderBy("run_date").collect()
    if stopped:
        raise quality.GateFailed("stopped runs: " + "; ".join(
            f"{r['run_date']} at {r['stopped_at']}" + (f" ({', '.join(r['failed_checks'])})" if r["failed_checks"]
                                                       else "") for r in stopped))


def daily_run(spark: SparkSession, wh: Warehouse, pulls: DataFrame, items: DataFrame,
              landed: DataFrame, run_date: dt.date, as_of=None) -> RunResult:
    """Run one date end to end, stopping at the first failed gate."""
    as_of = as_of or quality.as_of_default(run_date)
    result = RunResult(run_date)

    def stop(stage: str) -> RunResult:
        result.stopped_at = stage
        record_runs(spark, wh, [result.record()])
        return result

    ingested = ingest_plan.daily_ingest(spark, pulls, items, landed, wh.landing_root, run_date,
                                        wh.mirror_root, as_of=as_of)
    if ingested.failed:
        return stop("ingest")
    day = ingest_plan.landing_for(spark, landed, wh.landing_root, run_date)
    # The raw gate, the transform and the load all read D's parsed rows: parse
    # them once and keep them for this run (lost blocks are recomputed).
    parsed = landing_src.parse_payloads(day, keep_payload=True).persist()
    try:
        return _gated_steps(spark, wh, run_date, as_of, parsed, result, stop)
    finally:
        parsed.unpersist()


def run_in_place(spark: SparkSession, root: str, base: str, run_date: dt.date | None = None,
                 as_of: dt.datetime | None = None) -> RunResult:
    """Run one date (default: the newest pull date) on the tables kept under ``base``.

    The first run creates them from the stored tables under ``root``; every later one builds on them.
    """
    session.configure(spark)
    pulls, items, landed, stored, stats = [read_table(spark, root, n) for n in (
        "feed_pulls", "item_store", "landed_items", "stored_stories", "daily_stats")]
    wh = Warehouse.under(base, mirror=True)
    # The statistics are created last, so their folder tells that both tables exist.
    if not path_exists(spark, wh.daily_stats_path):
        wh.initialize(stored, stats)
    day = run_date or pulls.agg(F.max(F.to_date("pulled_at"))).first()[0]
    return daily_run(spark, wh, pulls, items, landed, day, as_of)


def _gated_steps(spark: SparkSession, wh: Warehouse, run_date: dt.date, as_of, parsed: DataFrame,
                 result: RunResult, stop) -> RunResult:
    raw_rows = parsed.select("run_date", "landed_at", *[n for n, _ in RAW_FIELDS], "readable")
    rows, ok = _stage(spark, "raw", lambda: quality.check_raw(raw_rows, as_of))
    result.reports += rows
    if not ok:
        return stop("raw")

    batch = transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))
    storage.write_processed(batch.drop("landed_at", "payload"), wh.processed_root, run_date)

    def processed_report() -> DataFrame:
        exists = storage.processed_exists(spark, wh.processed_root, run_date)
        rows_d = (storage.read_processed(spark, wh.processed_root, run_date) if exists
                  else spark.createDataFrame([], PROCESSED))
        return quality.check_processed(rows_d, exists)

    rows, ok = _stage(spark, "processed", processed_report)
    result.reports += rows
    if not ok:
        return stop("processed")

    result.load = load_ops.load_stories(batch, wh.stories_path, run_date, wh.stories_table)
    if not result.load.ok:
        return stop("load")

    rows, ok = _stage(spark, "loaded", lambda: quality.check_loaded(wh.stories(spark)))
    result.reports += rows
    if not ok:
        return stop("loaded")

    stats = rollup.daily_stats(wh.stories(spark), [run_date])
    result.stats_written = bool(_write_stats(spark, wh, stats))
    record_runs(spark, wh, [result.record()])
    return result


def _write_stats(spark: SparkSession, wh: Warehouse, stats: DataFrame) -> set[dt.date]:
    """Upsert daily statistics (one row per date); returns the dates written."""
    stats = stats.persist()
    try:
        storage.upsert_daily_stats(spark, stats, wh.daily_stats_path, wh.daily_stats_table)
        return {r["stat_date"] for r in stats.select("stat_date").collect()}
    finally:
        stats.unpersist()


# --- backfill ----------------------------------------------------------------------------------

@dataclass
class BackfillPlan:
    """The lazily computed outcome of replaying every landed run date."""

    outcomes: DataFrame      # one row per run date: gates, inserted, completed, stopped_at
    batch: DataFrame         # transformed rows of dates that passed the raw gate
    inserted: DataFrame      # rows the replay appends, with load_run_date
    stats_updates: DataFrame  # roll-up rows of the completed dates
    stories: DataFrame       # the final stories table
    daily_stats: DataFrame   # the final daily_stats table


def _gate_measures(parsed: DataFrame) -> DataFrame:
    """Raw, processed and load-validation measures of every run date in one aggregate."""
    titled = F.col("title").isNotNull()
    ts = C.posted_at("time")
    rows = parsed.withColumns({"domain": C.strict_domain("url"), "story_type": C.story_type("title")})
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("id")).alias("ids"),
        F.count_if(C.is_incomplete()).alias("incomplete"),
        F.count_if(titled).alias("p_rows"),
        F.count_if(titled & (F.col("id").isNull() | ts.isNull())).alias("p_nulls"),
        F.count_if(titled & load_ops.violates_limits()).alias("violations"),
    )


def _names(**failed: Column) -> Column:
    """The names of the checks whose condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in failed.items()]).cast("array<string>"))


def plan_backfill(stories: DataFrame, stats: DataFrame, parsed: DataFrame,
                  raw_min_rows: int = quality.RAW_MIN_ROWS,
                  processed_min_rows: int = quality.PROCESSED_MIN_ROWS,
                  loaded_min_rows: int = quality.LOADED_MIN_ROWS) -> BackfillPlan:
    """Outcome of replaying every landed run date in ascending order, as one plan.

    ``stories`` is the starting table (rows before any replayed load);
    ``parsed`` the landing as :func:`~storylens.sources.landing.parse_payloads`
    gives it with the payload kept.  Only the FAIL checks decide: raw rows,
    surplus ids and completeness; processed rows and NULLs (the posted_at
    column is always a timestamp); load validation; loaded rows and repeated
    ids.
    """
    m = _gate_measures(parsed)
    raw_ok = ((F.col("rows") >= raw_min_rows) & (F.col("rows") - F.col("ids") <= 0)
              & (F.col("incomplete") * 10 <= F.col("rows")))
    processed_ok = (F.col("p_rows") > 0) & (F.col("p_rows") >= processed_min_rows) & (
        F.col("p_nulls") == 0)
    load_ok = F.col("violations") == 0
    gates = m.select("run_date", raw_ok.alias("raw_ok"), processed_ok.alias("processed_ok"),
                     load_ok.alias("load_ok"), "rows", "p_rows",
                     _names(raw_complete=F.col("incomplete") * 10 > F.col("rows"),
                            raw_min_rows=F.col("rows") < raw_min_rows,
                            raw_unique_ids=F.col("rows") > F.col("ids")).alias("raw_failed"),
                     F.when(F.col("p_rows") == 0, F.array(F.lit("processed_exists"))).otherwise(
                         _names(processed_min_rows=F.col("p_rows") < processed_min_rows,
                                processed_not_null=F.col("p_nulls") > 0)).alias("processed_failed"))

    batch_all = transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))
    raw_dates = gates.where("raw_ok").select("run_date")
    load_dates = gates.where("raw_ok AND processed_ok AND load_ok").select("run_date")
    # Date sets hold one row per run date (a proven bound): broadcast them so the
    # landing is never shuffled by date, where one date may hold most rows.
    batch = batch_all.join(F.broadcast(raw_dates), "run_date", "left_semi")
    loaded_batch = batch_all.join(F.broadcast(load_dates), "run_date", "left_semi")

    inserted = load_ops.new_rows(loaded_batch, stories).select(
        *[F.col("score").cast("int").alias("score") if c == "score" else F.col(c)
          for c in STORY_COLUMNS], F.col("run_date").alias(storage.LOAD_DATE))

    start_rows = stories.agg(F.count(F.lit(1))).scalar()
    repeated = (stories.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
                .agg(F.count_if(F.col("k") > 1))).scalar()
    per_date = inserted.groupBy(F.col(storage.LOAD_DATE).alias("run_date")).agg(
        F.count(F.lit(1)).alias("inserted"))
    outcomes = (gates.join(per_date, "run_date", "left")
                .withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long")))
    # Running table size over the run dates (one row per date, so one small window).
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    outcomes = outcomes.withColumn("rows_after", start_rows + F.sum("inserted").over(running))
    outcomes = outcomes.withColumn("rep", repeated)
    loaded_ok = (F.col("rows_after") >= loaded_min_rows) & (F.col("rep") == 0)
    stopped = (F.when(~F.col("raw_ok"), F.lit("raw"))
               .when(~F.col("processed_ok"), F.lit("processed"))
               .when(~F.col("load_ok"), F.lit("load"))
               .when(~loaded_ok, F.lit("loaded")))
    loaded_failed = _names(loaded_min_rows=F.col("rows_after") < loaded_min_rows,
                           loaded_unique_ids=F.col("rep") > 0)
    failed = (F.when(~F.col("raw_ok"), F.col("raw_failed"))
              .when(~F.col("processed_ok"), F.col("processed_failed"))
              .when(F.col("load_ok"), loaded_failed).otherwise(_names()))
    reached_load = F.col("raw_ok") & F.col("processed_ok")
    at_load = lambda count: F.when(reached_load, count.cast("long"))
    outcomes = outcomes.select(
        "run_date", stopped.alias("stopped_at"), failed.alias("failed_checks"),
        F.col("rows").alias("landed"), F.when(F.col("raw_ok"), F.col("p_rows")).alias("processed"),
        at_load(F.col("rows_after") - F.col("inserted")).alias("rows_before"),
        at_load(F.col("inserted")).alias("inserted"),
        at_load(F.col("p_rows") - F.col("inserted")).alias("skipped"),
        at_load(F.col("rows_after")).alias("rows_after"), stopped.isNull().alias("completed"))

    completed = outcomes.where("completed").select(F.col("run_date").alias("stat_date"))
    table = (stories.select(*STORY_COLUMNS, F.lit(None).cast("date").alias(storage.LOAD_DATE))
             .unionByName(inserted))
    stats_updates = stats_as_loaded(table, completed)
    final_stats = rollup.replace_by_key(stats.select(*DAILY_STATS_COLUMNS), stats_updates,
                                        "stat_date")
    final_stories = stories.select(*STORY_COLUMNS).unionByName(
        inserted.select(*STORY_COLUMNS))
    return BackfillPlan(outcomes, batch, inserted, stats_updates, final_stories, final_stats)


def stats_as_loaded(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll-up of each date in ``dates`` over the table as it stood after that date's load.

    ``table`` carries the load date of every row (NULL for rows loaded before
    the replay); the state after run date D holds the rows loaded on or
    before D.  Only rows posted on one of ``dates`` are read.
    """
    dated = table.withColumn("stat_date", C.posted_date("posted_at")).join(
        F.broadcast(dates.select("stat_date")), "stat_date", "left_semi")
    dated = dated.where(F.col(storage.LOAD_DATE).isNull()
                        | (F.col(storage.LOAD_DATE) <= F.col("stat_date")))
    return rollup.daily_stats(dated.drop("stat_date"))


def stage_landing(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Parse a landing once into a typed Parquet table and return it.

    The backfill reads the landing several times (gates, processed rows,
    first landings); a written, columnar copy cuts the lineage so the JSON is
    parsed once and each step reads only the columns it needs.
    """
    parsed = landing_src.parse_payloads(landed, keep_payload=True)
    parsed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _unsettled(spark: SparkSession, wh: Warehouse, landed: DataFrame) -> list[dt.date]:
    """Run dates without a record, and stopped ones whose landing has another number of rows by now."""
    runs = {r["run_date"]: r for r in read_runs(spark, wh).collect()}
    # One row per run date, counted without reading a payload.
    sizes = landed.where("run_date IS NOT NULL").groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()
    settled = {d for d, n in sizes if d in runs and (runs[d]["completed"] or runs[d]["landed"] == n)}
    return sorted({d for d, _ in sizes} - settled)


def backfill_runs(spark: SparkSession, wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Replay the landed run dates that are not settled yet; return the record of every run.

    Dates already settled are neither parsed nor written again, so a call with one new run date costs
    what that date costs.  Safe to run again after a stop: the plan starts from the table without the
    rows that the replayed dates loaded, so its result does not depend on how far a previous attempt
    got.  Writes, in order: processed partitions of the replayed dates (whole), appends of inserted rows
    the table lacks, daily_stats rows of the completed dates (computed from the table itself, whose rows
    carry their load date), the run log.
    """
    todo = _unsettled(spark, wh, landed)
    if not todo:
        return read_runs(spark, wh)
    table = wh.stories(spark, with_load_date=True)
    load_date = F.col(storage.LOAD_DATE)
    start = table.where(load_date.isNull() | ~load_date.isin(todo)).select(*STORY_COLUMNS)
    parsed = stage_landing(spark, landing_src.for_run_dates(landed, todo), f"{wh.staging_root}/typed_landing")
    plan = plan_backfill(start, wh.daily_stats(spark), parsed)
    # The per-date outcomes and the append both need the inserted rows: keep
    # them for this run (lost blocks are recomputed from the staged landing).
    inserted = plan.inserted.persist()
    try:
        _materialize_backfill(spark, wh, table, plan, inserted)
    finally:
        inserted.unpersist()
    return read_runs(spark, wh)


def _materialize_backfill(spark: SparkSession, wh: Warehouse, table: DataFrame,
                          plan: BackfillPlan, inserted: DataFrame) -> None:
    outcomes = plan.outcomes.collect()  # one row per run date
    storage.write_processed(plan.batch.drop("landed_at", "payload"), wh.processed_root)
    missing = inserted.join(table.select("id"), "id", "left_anti")
    storage.append_stories(storage.by_partition(missing, storage.LOAD_DATE), wh.stories_path,
                           wh.stories_table)
    finished = [(r["run_date"],) for r in outcomes if r["completed"]]
    written = set()
    if finished:
        dates = spark.createDataFrame(finished, "stat_date date")
        written = _write_stats(spark, wh, stats_as_loaded(wh.stories(spark, with_load_date=True), dates))
    record_runs(spark, wh, [as_record(r, r["run_date"] in written) for r in outcomes])


def as_record(outcome: Row, stats_written: bool) -> tuple:
    """One replayed date's outcome as a row of the run log."""
    return tuple({**outcome.asDict(), "stats_written": stats_written}[name] for name in RUN_LOG.names)


def run_every_day(spark: SparkSession, wh: Warehouse, pulls: DataFrame, items: DataFrame,
                  landed: DataFrame) -> DataFrame:
    """Run every day that has feed pulls or landed rows, in order; return the record of each day.

    The result is that of :func:`daily_run` day by day, on tables kept from one day to the next, but
    ingestion and replay each take one pass over all days.  Days that completed before are left alone.
    """
    days = pulls.select(F.to_date("pulled_at").alias("day")).union(landed.select("run_date")).distinct()
    completed = {r["run_date"] for r in read_runs(spark, wh).where("completed").collect()}
    todo = sorted({r["day"] for r in days.where("day IS NOT NULL").collect()} - completed)
    landing, failed = ingest_plan.land_dates(spark, pulls, items, landed, wh.landing_root, todo,
                                             f"{wh.staging_root}/fetched", wh.mirror_root)
    if failed:
        record_runs(spark, wh, [RunResult(day, "ingest").record() for day in failed])
    return backfill_runs(spark, wh, landing)


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

def _gated_load_sql(parsed: str, transformed: str) -> str:
    """Stories table after loading every run date of a landing whose gates pass.

    The loaded gate never undoes a load, so the final table depends only on
    the raw gate, the processed gate and load validation of each date.
    """
    return f"""
WITH p AS ({parsed}),
t AS ({transformed}),
g AS (SELECT run_date, count(*) AS n,
             count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS ids,
             count(*) FILTER (WHERE id IS NULL OR title IS NULL OR "by" IS NULL
                              OR score IS NULL OR time IS NULL) AS incomplete
      FROM p GROUP BY run_date),
pg AS (SELECT run_date, count(*) AS p_rows,
              count(*) FILTER (WHERE id IS NULL OR posted_at IS NULL) AS p_nulls,
              count(*) FILTER (WHERE id IS NULL OR length("by") > 255 OR length(domain) > 255
                               OR length(story_type) > 50 OR score < -2147483648
                               OR score > 2147483647) AS violations
       FROM t GROUP BY run_date),
ok AS (SELECT g.run_date FROM g JOIN pg USING (run_date)
       WHERE n >= 400 AND n - ids <= 0 AND incomplete * 10 <= n
         AND p_rows >= 300 AND p_nulls = 0 AND violations = 0),
ins AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date, landed_at, payload) AS rn
          FROM t WHERE id IS NOT NULL AND run_date IN (SELECT run_date FROM ok))
        WHERE rn = 1 AND id NOT IN (SELECT id FROM stored_stories))
SELECT id, title, "by", score, posted_at, hour_posted, domain, story_type FROM stored_stories
UNION ALL
SELECT id, title, "by", CAST(score AS INTEGER), posted_at, hour_posted, domain, story_type FROM ins
"""


def _sqls():
    from storylens.operators.ingest import HYDRATE_CANDIDATES_SQL
    from storylens.operators.transform import transformed_sql
    from storylens.sources.landing import LANDING_STATUS_SQL, PARSED_LANDING_SQL
    backfill = _gated_load_sql(PARSED_LANDING_SQL, transformed_sql(PARSED_LANDING_SQL))
    day = "(SELECT max(CAST(timezone('UTC', pulled_at) AS DATE)) FROM feed_pulls)"
    # D's landing: the landed rows when ingestion skips, else the stories it fetched
    # (no landing at all when it fetched fewer than 300).
    landing = f"""
SELECT * FROM (
  SELECT run_date, landed_at, payload, id, type, title, "by", score, time, url, readable
  FROM ({PARSED_LANDING_SQL})
  WHERE run_date = {day}
    AND (SELECT coalesce(bool_or(can_skip), false) FROM ({LANDING_STATUS_SQL})
         WHERE run_date = {day})
  UNION ALL
  SELECT run_date, NULL::TIMESTAMPTZ, NULL::VARCHAR, id, type, title, "by", score, time, url, true
  FROM ({HYDRATE_CANDIDATES_SQL})
  WHERE run_date = {day}
    AND NOT (SELECT coalesce(bool_or(can_skip), false) FROM ({LANDING_STATUS_SQL})
             WHERE run_date = {day})
    AND (SELECT count(*) FROM ({HYDRATE_CANDIDATES_SQL}) WHERE run_date = {day}) >= 300)
"""
    run = _gated_load_sql(landing, transformed_sql(landing))
    every_landing = f"""
SELECT run_date, landed_at, payload, id, title, "by", score, time, url FROM ({PARSED_LANDING_SQL})
WHERE run_date IN (SELECT run_date FROM ({LANDING_STATUS_SQL}) WHERE can_skip)
UNION ALL
SELECT run_date, NULL::TIMESTAMPTZ, NULL::VARCHAR, id, title, "by", score, time, url
FROM ({ingest_plan.INGEST_ALL_DATES_SQL})
"""
    return backfill, run, _run_history_sql(every_landing, transformed_sql("SELECT * FROM p"))


def _run_history_sql(landing: str, transformed: str) -> str:
    """Where each day's run stops and what it loads, for the landings that ingestion leaves."""
    return f"""
WITH p AS MATERIALIZED ({landing}), t AS MATERIALIZED ({transformed}),
days AS (SELECT DISTINCT CAST(timezone('UTC', pulled_at) AS DATE) AS run_date FROM feed_pulls
         UNION SELECT run_date FROM landed_items),
raw AS (SELECT run_date, count(*) AS n, list_filter([
          CASE WHEN count(*) FILTER (WHERE id IS NULL OR title IS NULL OR "by" IS NULL OR score IS NULL
                                     OR time IS NULL) * 10 > count(*) THEN 'raw_complete' END,
          CASE WHEN count(*) < 400 THEN 'raw_min_rows' END,
          CASE WHEN count(*) > count(DISTINCT coalesce(CAST(id AS VARCHAR), '')) THEN 'raw_unique_ids' END],
          lambda x: x IS NOT NULL) AS failed
        FROM p GROUP BY run_date),
processed AS (SELECT run_date, count(*) AS n, list_filter([
          CASE WHEN count(*) < 300 THEN 'processed_min_rows' END,
          CASE WHEN count(*) > count(id) OR count(*) > count(posted_at) THEN 'processed_not_null' END],
          lambda x: x IS NOT NULL) AS failed,
          bool_and(coalesce(length("by") <= 255, true) AND coalesce(length(domain) <= 255, true)
                   AND coalesce(score BETWEEN -2147483648 AND 2147483647, true)) AS fits
        FROM t GROUP BY run_date),
gates AS (SELECT d.run_date, r.n AS landed, r.failed AS raw_failed, coalesce(q.n, 0) AS p_rows,
                 coalesce(q.failed, ['processed_exists']) AS processed_failed, q.fits
          FROM days d LEFT JOIN raw r USING (run_date) LEFT JOIN processed q USING (run_date)
          WHERE d.run_date IS NOT NULL),
ins AS (SELECT id, min(run_date) AS run_date, arg_min(CAST(timezone('UTC', posted_at) AS DATE), run_date) AS posted
        FROM t WHERE run_date IN (SELECT run_date FROM gates
                                  WHERE len(raw_failed) = 0 AND len(processed_failed) = 0 AND fits)
          AND id NOT IN (SELECT id FROM stored_stories WHERE id IS NOT NULL)
        GROUP BY id),
sized AS (SELECT g.*, (SELECT count(*) FROM ins i WHERE i.run_date = g.run_date) AS new_rows,
                 (SELECT count(*) FROM stored_stories)
                   + (SELECT count(*) FROM ins i WHERE i.run_date <= g.run_date) AS total
          FROM gates g),
loaded AS (SELECT *, list_filter([
             CASE WHEN total < 300 THEN 'loaded_min_rows' END,
             CASE WHEN EXISTS (SELECT id FROM stored_stories GROUP BY id HAVING count(*) > 1)
                  THEN 'loaded_unique_ids' END], lambda x: x IS NOT NULL) AS loaded_failed
           FROM sized),
stopped AS (SELECT *, CASE WHEN landed IS NULL THEN 'ingest' WHEN len(raw_failed) > 0 THEN 'raw'
                           WHEN len(processed_failed) > 0 THEN 'processed' WHEN NOT fits THEN 'load'
                           WHEN len(loaded_failed) > 0 THEN 'loaded' END AS stopped_at
            FROM loaded)
SELECT run_date, stopped_at,
       CASE stopped_at WHEN 'raw' THEN raw_failed WHEN 'processed' THEN processed_failed
                       WHEN 'loaded' THEN loaded_failed ELSE [] END AS failed_checks,
       landed, CASE WHEN len(raw_failed) = 0 THEN p_rows END AS processed,
       CASE WHEN at_load THEN total - new_rows END AS rows_before, CASE WHEN at_load THEN new_rows END AS inserted,
       CASE WHEN at_load THEN p_rows - new_rows END AS skipped, CASE WHEN at_load THEN total END AS rows_after,
       stopped_at IS NULL AND (
         EXISTS (SELECT 1 FROM stored_stories s WHERE CAST(timezone('UTC', s.posted_at) AS DATE) = o.run_date)
         OR EXISTS (SELECT 1 FROM ins i WHERE i.posted = o.run_date AND i.run_date <= o.run_date)) AS stats_written
FROM (SELECT *, coalesce(stopped_at NOT IN ('ingest', 'raw', 'processed'), true) AS at_load FROM stopped) o
"""


BACKFILL_RUNS_SQL, DAILY_RUN_SQL, DAILY_RUN_HISTORY_SQL = _sqls()
