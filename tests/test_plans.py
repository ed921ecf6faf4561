"""Physical plan shapes: JVM-only expressions, one scan for the roll-up, top-k without a sort."""

from __future__ import annotations

import pytest

from storylens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.daily_stats_all_dates, jobs.top_stories_all_time, jobs.read_landing,
    jobs.score_drift_across_runs, jobs.landing_coverage_by_run, jobs.candidate_ids,
    jobs.raw_checks_all_dates, jobs.stale_daily_stats, jobs.approx_top_domains,
    jobs.approx_daily_unique_authors])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_stats_reads_the_stories_once(spark, sf001):
    plan = jobs.daily_stats_all_dates(spark, sf001)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("Relation [") == 1


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = _plan(jobs.top_stories_all_time(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_landing_payload_is_parsed_once(spark, sf001):
    df = jobs.late_landed_stories(spark, sf001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.top_domains(spark, sf001))
    assert "ReadSchema: struct<score:int,domain:string>" in plan


@pytest.mark.parametrize("job,marker", [
    (jobs.daily_stats_all_dates, "partial_count"),
    (jobs.new_story_rows, "WindowGroupLimit"),
    (jobs.late_landed_stories, "partial_min"),
    (jobs.newcomers_by_date, "partial_min"),
    (jobs.score_drift_across_runs, "partial_min"),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, sf001, job, marker):
    plan = _plan(job(spark, sf001))
    assert marker in plan
    if marker == "WindowGroupLimit":
        assert "Partial" in plan


def test_date_restricted_rollup_pushes_a_time_range(spark, sf001):
    import datetime as dt

    from storylens.operators import rollup
    from storylens.tables import read_table
    stories = read_table(spark, sf001, "stored_stories")
    plan = _plan(rollup.daily_stats(stories, [dt.date(2025, 1, 5), dt.date(2025, 1, 7)]))
    assert "GreaterThanOrEqual(posted_at" in plan and "LessThan(posted_at" in plan


def test_load_reads_only_the_batch_id_range(spark, tmp_path):
    from storylens.operators import load
    from storylens.sources import storage
    path = str(tmp_path / "t")
    rows = spark.range(100).selectExpr("id", "'t' AS title", "CAST(NULL AS STRING) AS by",
                                       "1 AS score", "CAST(NULL AS TIMESTAMP) AS posted_at",
                                       "0 AS hour_posted", "'' AS domain", "'Article' AS story_type")
    storage.create_stories_table(rows, path)
    batch = spark.range(40, 45).select("id")
    ids = load.ids_in_range_of(batch, storage.read_stories_table(spark, path))
    assert sorted(r[0] for r in ids.collect()) == [40, 41, 42, 43, 44]
    plan = _plan(ids)
    assert "GreaterThanOrEqual(id,40)" in plan and "LessThanOrEqual(id,44)" in plan
