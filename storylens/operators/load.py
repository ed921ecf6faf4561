"""Insert-only loading of processed stories into the stories table.

A batch is validated as a whole before anything is written: a NULL id, an
over-long ``by``/``domain``/``story_type`` or a score outside 32 bits aborts
the load.  Then, per id, the batch row of the earliest run date (then the
earliest landing time, then the smallest payload text) is appended when the
id is not stored yet.  Stored rows never change, so a later, higher score
never replaces a stored one, and loading the same batch twice changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from storylens.schemas import INT32_MAX, INT32_MIN, MAX_LENGTHS, STORY_COLUMNS

# Order that decides which batch row of an id is its first landing.
FIRST_LANDING_ORDER = ("run_date", "landed_at", "payload")


def _too_long(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.length(col) > MAX_LENGTHS[col])


def _violations() -> dict[str, F.Column]:
    return {
        "null_ids": F.col("id").isNull(),
        "long_by": _too_long("by"),
        "long_domain": _too_long("domain"),
        "long_story_type": _too_long("story_type"),
        "score_overflow": F.col("score").isNotNull()
        & ((F.col("score") < INT32_MIN) | (F.col("score") > INT32_MAX)),
    }


def violates_limits() -> F.Column:
    """True for a row the stories table cannot hold (NULL id, over-long text, wide score)."""
    cond = F.lit(False)
    for c in _violations().values():
        cond = cond | c
    return cond


def conform_report(batch: DataFrame) -> DataFrame:
    """One row counting each kind of violation that would abort loading ``batch``."""
    checks = _violations()
    agg = batch.agg(F.count(F.lit(1)).alias("batch_rows"),
                    *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    ok = F.lit(True)
    for name in checks:
        ok = ok & (F.col(name) == 0)
    return agg.withColumn("ok", ok)


def first_landings(batch: DataFrame) -> DataFrame:
    """One row per non-NULL id: its first landing in the batch.

    ``row_number() == 1`` per id lets Spark insert a partial group limit
    before the shuffle, so an id repeated across many runs costs one row
    per map partition.
    """
    order = Window.partitionBy("id").orderBy(*[F.asc(c) for c in FIRST_LANDING_ORDER])
    return (batch.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1).drop("_rn"))


def as_story_rows(rows: DataFrame, score_cast: str = "cast") -> DataFrame:
    """Project onto the stories table columns, narrowing score to INT."""
    score = (F.col("score").try_cast("int") if score_cast == "try"
             else F.col("score").cast("int"))
    return rows.select(*[score.alias("score") if c == "score" else F.col(c)
                         for c in STORY_COLUMNS])


def ids_in_range_of(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Stored ids restricted to the batch's id range, as a filter the scan can push down.

    Item ids rise with posting time and the stories table is written in
    load order, so Parquet row-group statistics let the scan skip most of a
    large table.  One small aggregate over the batch gives the bounds.
    """
    lo, hi = batch.agg(F.min("id"), F.max("id")).first()
    ids = existing.select("id")
    if lo is None:
        return ids.where(F.lit(False))
    return ids.where((F.col("id") >= F.lit(lo)) & (F.col("id") <= F.lit(hi)))


def new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """First landing of every batch id that is not stored yet (keeps run_date)."""
    firsts = first_landings(batch)
    return firsts.join(existing.select("id"), "id", "left_anti")


def new_story_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows a load would insert, with their run date and score as INT."""
    rows = new_rows(batch, existing)
    return rows.select("id", "run_date", "title", "by", F.col("score").try_cast("int").alias("score"),
                       "posted_at", "hour_posted", "domain", "story_type")


def load_audit(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """How loading ``batch`` changes the table: rows before, inserted, skipped, after.

    One plan: batch rows and stored ids are unioned and grouped by id once,
    so the new-id count and the validation come from the same shuffle.  If
    the batch does not conform, nothing is inserted.
    """
    checks = _violations()
    b = batch.select("id", F.lit(1).alias("in_batch"), F.lit(0).alias("in_table"),
                     *[F.when(c, 1).otherwise(0).alias(n) for n, c in checks.items()])
    e = existing.select("id", F.lit(0).alias("in_batch"), F.lit(1).alias("in_table"),
                        *[F.lit(0).alias(n) for n in checks])
    per_id = b.unionByName(e).groupBy("id").agg(
        F.sum("in_batch").alias("batch_rows"), F.sum("in_table").alias("table_rows"),
        *[F.sum(n).alias(n) for n in checks])
    totals = per_id.agg(
        F.sum("table_rows").alias("rows_before"),
        F.sum("batch_rows").alias("batch_rows"),
        F.count_if(F.col("id").isNotNull() & (F.col("batch_rows") > 0)
                   & (F.col("table_rows") == 0)).alias("new_ids"),
        *[F.sum(n).alias(n) for n in checks])
    ok = F.lit(True)
    for n in checks:
        ok = ok & (F.coalesce(F.col(n), F.lit(0)) == 0)
    before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    batch_rows = F.coalesce(F.col("batch_rows"), F.lit(0)).cast("long")
    inserted = F.when(ok, F.col("new_ids")).otherwise(F.lit(0)).cast("long")
    return totals.select(before.alias("rows_before"), inserted.alias("inserted"),
                         (batch_rows - inserted).alias("skipped"),
                         (before + inserted).alias("rows_after"))


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one load: validation verdict and audit counts."""

    ok: bool
    rows_before: int
    inserted: int
    skipped: int
    rows_after: int
    violations: dict


def load_stories(batch: DataFrame, table_path: str, load_run_date=None,
                 table_name: str | None = None) -> LoadResult:
    """Validate ``batch``, then append its new ids to the stories table at ``table_path``.

    The table is Parquet with the stories columns, partitioned by ``load_run_date``
    (the run date whose load inserted the row; NULL for rows that predate
    the library).  ``table_name`` is its name in the catalog, if it is registered there.  Validation and the count of stored rows happen before the
    write; the inserted count is observed during the write itself, since a
    lazy anti-join evaluated afterwards would see its own output.
    """
    from storylens.sources import storage

    spark = batch.sparkSession
    # Validation and the append both read the batch: keep it for this load only
    # (lost blocks are recomputed from the lineage).
    batch = batch.persist()
    try:
        report = conform_report(batch).first().asDict()
        violations = {k: report[k] for k in report if k not in ("batch_rows", "ok")}
        existing = storage.read_stories_table(spark, table_path)
        before = existing.count()
        if not report["ok"]:
            return LoadResult(False, before, 0, report["batch_rows"], before, violations)
        existing = ids_in_range_of(batch, existing)
        load_date = (F.lit(load_run_date).cast("date") if load_run_date is not None
                     else F.col("run_date"))
        observation = Observation("load")
        to_write = new_rows(batch, existing).select(
            *[F.col("score").cast("int").alias("score") if c == "score" else F.col(c)
              for c in STORY_COLUMNS],
            load_date.alias("load_run_date"))
        to_write = to_write.observe(observation, F.count(F.lit(1)).alias("inserted"))
        storage.append_stories(to_write, table_path, table_name)
        inserted = int(observation.get.get("inserted", 0) or 0)
        return LoadResult(True, before, inserted, report["batch_rows"] - inserted,
                          before + inserted, violations)
    finally:
        batch.unpersist()


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

def _sqls(batch: str):
    conform = f"""
SELECT count(*) AS batch_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE length("by") > 255) AS long_by,
       count(*) FILTER (WHERE length(domain) > 255) AS long_domain,
       count(*) FILTER (WHERE length(story_type) > 50) AS long_story_type,
       count(*) FILTER (WHERE score < -2147483648 OR score > 2147483647) AS score_overflow
FROM ({batch})"""
    conform_ok = f"""
SELECT *, null_ids = 0 AND long_by = 0 AND long_domain = 0 AND long_story_type = 0
          AND score_overflow = 0 AS ok
FROM ({conform})"""
    firsts = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date, landed_at, payload) AS rn
  FROM ({batch}) WHERE id IS NOT NULL)
WHERE rn = 1 AND id NOT IN (SELECT id FROM stored_stories WHERE id IS NOT NULL)"""
    new_rows = f"""
SELECT id, run_date, title, "by", TRY_CAST(score AS INTEGER) AS score, posted_at, hour_posted,
       domain, story_type
FROM ({firsts})"""
    audit = f"""
WITH c AS ({conform_ok}),
b AS (SELECT count(*) AS before FROM stored_stories),
n AS (SELECT count(*) AS new_ids FROM ({firsts}))
SELECT before AS rows_before,
       CASE WHEN ok THEN new_ids ELSE 0 END AS inserted,
       batch_rows - CASE WHEN ok THEN new_ids ELSE 0 END AS skipped,
       before + CASE WHEN ok THEN new_ids ELSE 0 END AS rows_after
FROM c, b, n"""
    loaded = f"""
SELECT id, title, "by", score, posted_at, hour_posted, domain, story_type FROM stored_stories
UNION ALL
SELECT id, title, "by", CAST(score AS INTEGER), posted_at, hour_posted, domain, story_type
FROM ({firsts}) WHERE (SELECT ok FROM ({conform_ok}))"""
    return conform_ok, new_rows, audit, loaded


def _all_sqls():
    from storylens.operators.transform import TRANSFORMED_LANDING_SQL as t
    newest = f"SELECT * FROM ({t}) WHERE run_date = (SELECT max(run_date) FROM landed_items)"
    conform, new_rows, _, _ = _sqls(t)
    _, _, audit, loaded = _sqls(newest)
    return conform, new_rows, audit, loaded


# conform_report and new_story_rows cover every run date; load_audit and
# load_new_stories cover the newest.
CONFORM_REPORT_SQL, NEW_STORY_ROWS_SQL, LOAD_AUDIT_SQL, LOAD_NEW_STORIES_SQL = _all_sqls()
