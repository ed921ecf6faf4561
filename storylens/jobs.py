"""Ready-to-run jobs over a warehouse root, one function per report or job.

Each function takes ``(spark, root)``, where ``root`` holds the warehouse
tables (see :mod:`storylens.tables`), applies the UTC session settings, and
returns a DataFrame.  Jobs that need a parameter the caller did not give (a
run date, an as-of time) derive the natural default from the data: the
latest run date that was landed, the latest posting time that was stored.
Jobs that write go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens import session
from storylens.operators import (analytics, approx, feed_spells, forecast, history, ingest, landing_audit,
                                 links, load, polls, quality, rollup, titles, transform)
from storylens.sources import landing as landing_src
from storylens.sources import storage
from storylens.plans import daily as daily_plan
from storylens.plans import dashboard as dashboard_plan
from storylens.plans import ingest as ingest_plan
from storylens.plans import purge as purge_plan
from storylens.plans.warehouse import Warehouse
from storylens.schemas import LANDING, PROCESSED, QUALITY_REPORT, STORY_COLUMNS
from storylens.tables import read_table

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    session.configure(spark)
    return [read_table(spark, root, n) for n in names]


def latest_run_date(landing: DataFrame) -> dt.date | None:
    """The newest run date present in a landing (one small aggregate)."""
    return landing.agg(F.max("run_date")).first()[0]


def latest_posted_at(stories: DataFrame) -> dt.datetime | None:
    """The newest posting time in a stories table."""
    return stories.agg(F.max("posted_at")).first()[0]


def latest_posted_date(stories: DataFrame) -> dt.date | None:
    """The newest UTC posting date in a stories table."""
    return stories.agg(F.max(F.to_date("posted_at"))).first()[0]


# --- dashboard and reports over the stored tables ------------------------------------

def top_stories_all_time(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-scoring stored stories."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.top_stories(stories, 20)


def ranked_top_stories(spark: SparkSession, root: str) -> DataFrame:
    """The twenty highest-scoring stories numbered 1..20."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.ranked_top_stories(stories, 20)


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score per story type, most frequent first."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.type_distribution(stories)


def hour_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score per posting hour, in hour order."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.hour_distribution(stories)


def hours_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Every posting hour with its posts and mean score, best average first."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.hours_by_score(stories)


def best_hour(spark: SparkSession, root: str) -> DataFrame:
    """The posting hour with the highest mean score (earliest hour on ties)."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.best_hour(stories)


def top_domains(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent non-empty domains with counts and mean scores."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.top_domains(stories, 15)


def popular_domains(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent domains, keeping the empty domain as a group."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.popular_domains(stories, 15)


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty authors with most stories, with mean and highest score."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.top_authors(stories, 20)


def overview_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline row: stories, mean score, highest score, distinct authors."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.overview(stories)


def weekday_hour_scores(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean score by weekend flag and UTC posting hour."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.weekday_hour_scores(stories)


def recent_date_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stories per posting date for the seven latest dates with stories."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.recent_date_distribution(stories, 7)


def top_recent_stories(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top ten stories of the week before ``as_of`` (default: the newest stored posting time)."""
    (stories,) = _tables(spark, root, "stored_stories")
    as_of = as_of or latest_posted_at(stories)
    return analytics.top_recent_stories(stories, as_of, days=7, n=10)


def author_activity_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score per author and ISO week."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.author_activity_by_week(stories)


def author_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per posting week: authors and the share posting again within four weeks."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.author_return_rate(stories, 4)


def domain_score_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per domain with 20 or more scored stories: mean score against its posting hours' means."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.domain_score_lift(stories, 20)


def title_length_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score by title length band and story type."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.title_length_scores(stories)


def comment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per story type and posting hour: comment counts against scores, from the item source."""
    (items,) = _tables(spark, root, "item_store")
    return analytics.comment_activity(items)


def dead_and_deleted_share(spark: SparkSession, root: str) -> DataFrame:
    """Per posting date: flagged and deleted stories in the item source and how many were stored."""
    items, stored = _tables(spark, root, "item_store", "stored_stories")
    return analytics.dead_and_deleted_share(items, stored)


def newcomers_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per posting date: stories, first-time authors, their stories, first-time domains."""
    (stories,) = _tables(spark, root, "stored_stories")
    return analytics.newcomers_by_date(stories)


def recent_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """The thirty newest stored daily statistics rows, newest first."""
    (stats,) = _tables(spark, root, "daily_stats")
    return analytics.recent_daily_stats(stats, 30)


def daily_stats_trend(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving averages of story volume and mean score per stored date."""
    (stats,) = _tables(spark, root, "daily_stats")
    return analytics.daily_stats_trend(stats, 7)


def latest_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored daily statistics row, if any."""
    (stats,) = _tables(spark, root, "daily_stats")
    return analytics.latest_daily_stats(stats)


def stats_for_date(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The stored statistics of ``day`` (default: the newest stored posting date)."""
    stats, stories = _tables(spark, root, "daily_stats", "stored_stories")
    day = day or latest_posted_date(stories)
    return analytics.stats_for(stats, day)


# --- daily roll-up --------------------------------------------------------------------

def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stories and rounded mean score per posting date."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_metrics(stories)


def daily_top_domain(spark: SparkSession, root: str) -> DataFrame:
    """The leading non-empty domain of each posting date and its count."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_top_domain(stories)


def daily_top_author(spark: SparkSession, root: str) -> DataFrame:
    """The most active author of each posting date and its count."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_top_author(stories)


def daily_stats_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """The five-column daily roll-up of every posting date, not written anywhere."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_stats(stories)


def daily_stats_upsert(spark: SparkSession, root: str, dates=None, stats_path: str | None = None,
                       table_name: str | None = None) -> DataFrame:
    """Recompute ``dates`` (default: every stored posting date) and upsert them.

    The upsert goes to a daily_stats table registered in the session catalog:
    ``stats_path`` if given, else a copy of the stored table in a fresh
    folder.  The returned rows are the table as its readers see it.
    """
    stories, stats = _tables(spark, root, "stored_stories", "daily_stats")
    path = stats_path or session.new_work_dir(spark, "daily_stats")
    if stats_path is None:
        storage.create_daily_stats_table(stats, path)
    name = table_name or f"daily_stats_{uuid.uuid4().hex[:12]}"
    storage.register_daily_stats(spark, path, name)
    storage.upsert_daily_stats(spark, rollup.daily_stats(stories, dates), path, name)
    return spark.table(name).select(*rollup.DAILY_STATS_COLUMNS)


def replace_stats_by_date(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Stored statistics with recomputed dates replacing theirs (metrics joined with leaders)."""
    stories, stats = _tables(spark, root, "stored_stories", "daily_stats")
    return rollup.replace_stats_by_date(stories, stats, dates)


def daily_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score per posting date and story type."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_type_counts(stories)


def daily_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stories and mean score per posting date and non-empty domain."""
    (stories,) = _tables(spark, root, "stored_stories")
    return rollup.daily_domain_counts(stories)


def stale_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored statistics against a fresh computation, date by date, with a status."""
    stories, stats = _tables(spark, root, "stored_stories", "daily_stats")
    return rollup.stale_daily_stats(stories, stats)


# --- approximate answers for very large tables -----------------------------------------

def approx_unique_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors of the stories table (HLL sketch, ~0.8% error)."""
    (stories,) = _tables(spark, root, "stored_stories")
    return approx.unique_authors(stories)


def approx_daily_unique_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact stories and estimated distinct authors per posting date."""
    (stories,) = _tables(spark, root, "stored_stories")
    return approx.daily_unique_authors(stories)


def approx_top_domains(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most frequent domains from a bounded-memory frequent-items sketch."""
    (stories,) = _tables(spark, root, "stored_stories")
    return approx.top_domains(stories, 15)


# --- raw landings -------------------------------------------------------------------------

def _run_date(landed: DataFrame, run_date) -> dt.date:
    return run_date or latest_run_date(landed)


def _date_rows(landed: DataFrame, run_date) -> DataFrame:
    return landing_src.for_run_dates(landed, run_date)


def landed_stories(landed: DataFrame, run_dates=None) -> DataFrame:
    """Transformed story rows of some run dates, keeping run date, landing time and payload."""
    rows = landing_src.for_run_dates(landed, run_dates)
    parsed = landing_src.parse_payloads(rows, keep_payload=True)
    return transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload"))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row typed with the seven-field schema, flagged when unreadable."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_src.read_landing(landed)


def corrupt_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cannot be read with the fixed schema, with the reason."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_src.corrupt_rows(landed)


def landing_status(spark: SparkSession, root: str) -> DataFrame:
    """Readable and unreadable rows per run date and whether extraction may be skipped."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_src.landing_status(landed, 400)


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids seen on more than one landed row of a run date, with how often."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_audit.duplicate_ids(landing_src.read_landing(landed))


def incomplete_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows lacking a required field, naming the missing fields."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_audit.incomplete_rows(landing_src.read_landing(landed))


def domain_rule_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Landed URLs for which the two domain rules give different domains."""
    (landed,) = _tables(spark, root, "landed_items")
    return landing_audit.domain_rule_disagreements(landing_src.read_landing(landed))


def score_drift_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per landed story: first and last landed score and the stored score."""
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    return landing_audit.score_drift(landed_stories(landed), stored)


def landing_coverage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: rows, readable rows, distinct and new ids, stale and late rows."""
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    return landing_audit.coverage_by_run(landing_src.read_landing(landed), stored)


def landing_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: candidate ids first landed before, on, or after that date."""
    pulls, landed = _tables(spark, root, "feed_pulls", "landed_items")
    return landing_audit.landing_backlog(ingest.candidate_ids(pulls),
                                         landing_src.read_landing(landed))


def late_landed_stories(spark: SparkSession, root: str) -> DataFrame:
    """New stories first landed after their posting date, with how many days late."""
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    return landing_audit.late_landed(landed_stories(landed), stored)


# --- transform and processed partitions ----------------------------------------------------

def transform_landing(spark: SparkSession, root: str, run_date=None,
                      processed_root: str | None = None) -> DataFrame:
    """Transform one run date's landing and write it as that date's processed partition.

    Returns the partition as read back.  ``processed_root`` defaults to a
    fresh folder under the checkpoint root.
    """
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    out = processed_root or session.new_work_dir(spark, "processed")
    rows = landed_stories(landed, day).drop("landed_at", "payload")
    storage.write_processed(rows, out, day)
    if not storage.processed_exists(spark, out, day):
        return spark.createDataFrame([], PROCESSED)
    return storage.read_processed(spark, out, day).drop("run_date")


def transform_landing_wide(spark: SparkSession, root: str, run_date=None,
                           csv_path: str | None = None) -> DataFrame:
    """Export one run date's stories with every raw field and five derived ones as CSV."""
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    wide = transform.transform_stories_wide(landing_src.read_landing_wide(_date_rows(landed, day)))
    storage.export_csv(wide, csv_path or session.new_work_dir(spark, "wide-csv"))
    return wide


def processed_partition_read(spark: SparkSession, root: str, run_date=None,
                             processed_root: str | None = None) -> DataFrame:
    """Write every run date's processed partition, then read back one date.

    Raises ``FileNotFoundError`` naming the date when it was never written.
    """
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    out = processed_root or session.new_work_dir(spark, "processed")
    storage.write_processed(landed_stories(landed).drop("landed_at", "payload"), out)
    return storage.read_processed(spark, out, day)


def type_counts(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rows per story type among one run date's processed rows."""
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    return analytics.type_counts(landed_stories(landed, day))


def null_counts(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """NULL count and share per column of one run date's processed rows."""
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    rows = landed_stories(landed, day).select(*STORY_COLUMNS)
    return analytics.null_counts(rows)


# --- quality gates ------------------------------------------------------------------------

def check_raw_landing(spark: SparkSession, root: str, run_date=None, as_of=None) -> DataFrame:
    """Raw-stage checks of one run date (default the latest), as of 08:00 UTC that day."""
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    parsed = landing_src.read_landing(_date_rows(landed, day))
    return quality.check_raw(parsed, as_of or quality.as_of_default(day))


def raw_checks_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw-stage checks of every landed run date in one aggregate, each as of its 08:00."""
    (landed,) = _tables(spark, root, "landed_items")
    as_of = F.col("run_date").cast("timestamp") + F.expr("INTERVAL 8 HOURS")
    return quality.check_raw(landing_src.read_landing(landed), as_of, group_by=("run_date",))


def check_processed_stories(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Processed-stage checks of one run date's written processed partition."""
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    out = session.new_work_dir(spark, "processed")
    storage.write_processed(landed_stories(landed, day).drop("landed_at", "payload"), out)
    if not storage.processed_exists(spark, out, day):
        return quality.check_processed(spark.createDataFrame([], PROCESSED), False)
    return quality.check_processed(storage.read_processed(spark, out, day))


def check_loaded_stories(spark: SparkSession, root: str) -> DataFrame:
    """Loaded-stage checks over the whole stories table."""
    (stored,) = _tables(spark, root, "stored_stories")
    return quality.check_loaded(stored)


def gate_summary(spark: SparkSession, root: str, run_date=None, enforce: bool = False) -> DataFrame:
    """Pass/warn/fail counts per stage for one run date's three gates.

    With ``enforce``, failed checks raise :class:`~storylens.operators.quality.GateFailed`, which names them.
    """
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    day = _run_date(landed, run_date)
    stages = {
        "raw": lambda: quality.check_raw(landing_src.read_landing(_date_rows(landed, day)),
                                         quality.as_of_default(day)),
        "processed": lambda: check_processed_stories(spark, root, day),
        "loaded": lambda: quality.check_loaded(stored),
    }
    rows = []
    for name, build in stages.items():
        rows.extend(quality.run_stage(spark, name, build))
    report = spark.createDataFrame(rows, QUALITY_REPORT)
    if enforce:
        quality.enforce(report)
    return quality.summarize(report)


# --- load -----------------------------------------------------------------------------------

def conform_report(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Violations that would abort loading the given run dates (default: all)."""
    (landed,) = _tables(spark, root, "landed_items")
    return load.conform_report(landed_stories(landed, run_dates))


def load_audit(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """Audit of loading the given run dates (default: the newest)."""
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    dates = run_dates if run_dates is not None else latest_run_date(landed)
    return load.load_audit(landed_stories(landed, dates), stored)


def new_story_rows(spark: SparkSession, root: str, run_dates=None) -> DataFrame:
    """The rows a load of the given run dates (default: all) would insert."""
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    return load.new_story_rows(landed_stories(landed, run_dates), stored)


def load_new_stories(spark: SparkSession, root: str, run_dates=None,
                     table_path: str | None = None) -> DataFrame:
    """Load the given run dates (default: the newest) into a copy of the stories table.

    A batch that fails validation changes nothing.  The rows before, inserted, skipped and after are
    logged.

    The table starts as ``stored_stories`` in a fresh folder unless
    ``table_path`` names an existing stories table.  Returns the table after
    the load.
    """
    landed, stored = _tables(spark, root, "landed_items", "stored_stories")
    path = table_path or session.new_work_dir(spark, "stories")
    if table_path is None:
        storage.create_stories_table(stored, path)
    dates = run_dates if run_dates is not None else latest_run_date(landed)
    done = load.load_stories(landed_stories(landed, dates), path)
    log.info("stories: %d before, %d inserted, %d skipped, %d after; violations: %s",
             done.rows_before, done.inserted, done.skipped, done.rows_after, done.violations)
    return storage.read_stories_table(spark, path)


# --- feeds and ingestion ---------------------------------------------------------------------

def feed_heads(spark: SparkSession, root: str) -> DataFrame:
    """The leading positions of every successful feed pull."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return ingest.feed_heads(pulls)


def candidate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids named by each date's latest successful pull of each feed."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return ingest.candidate_ids(pulls)


def hydrate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each date's candidate ids that exist in the item source as stories."""
    pulls, items = _tables(spark, root, "feed_pulls", "item_store")
    return ingest.hydrate(ingest.candidate_ids(pulls), items)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pull date: candidate ids, stories fetched, failures and the two stop flags."""
    pulls, items = _tables(spark, root, "feed_pulls", "item_store")
    return ingest.ingest_audit(pulls, items)


def unfetched_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate ids that did not become stories, with the reason."""
    pulls, items = _tables(spark, root, "feed_pulls", "item_store")
    return ingest.unfetched(ingest.candidate_ids(pulls), items)


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, how many candidate ids each combination of feeds contributed."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return ingest.feed_overlap(pulls)


def top_feed_rank_vs_score(spark: SparkSession, root: str) -> DataFrame:
    """Stored stories grouped by the best top-feed position they reached."""
    pulls, stories = _tables(spark, root, "feed_pulls", "stored_stories")
    return ingest.top_feed_rank_vs_score(pulls, stories)


def posting_lag_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: how long after posting items first appear in its head."""
    pulls, items = _tables(spark, root, "feed_pulls", "item_store")
    return ingest.posting_lag_by_feed(pulls, items)


def feed_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and date: ids entering and leaving the head between consecutive pulls."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return ingest.feed_churn(pulls)


def poll_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: its options, their votes and the leading option's share."""
    (items,) = _tables(spark, root, "item_store")
    return polls.poll_participation(items)


def story_peak_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per item in the top feed: best position, first and last seen, pulls listing it."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return ingest.story_peak_rank(pulls)


def top_feed_spells(spark: SparkSession, root: str) -> DataFrame:
    """Per item: each unbroken stay in the top feed's head, with its best position."""
    (pulls,) = _tables(spark, root, "feed_pulls")
    return feed_spells.feed_spells(pulls)


def reposted_links(spark: SparkSession, root: str) -> DataFrame:
    """Links submitted more than once, with their first and their most successful post."""
    (items,) = _tables(spark, root, "item_store")
    return links.reposted_links(items)


def story_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each landed story, with the time for which it held."""
    (landed,) = _tables(spark, root, "landed_items")
    return history.story_history(landing_src.parse_payloads(landed, keep_payload=True))


def final_score_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per story first landed in the last 30 days: its later score as forecast from the first landing."""
    (landed,) = _tables(spark, root, "landed_items")
    parsed = landing_src.parse_payloads(landed, keep_payload=True)
    return forecast.score_forecasts(
        transform.transform_stories(parsed, keep=("run_date", "landed_at", "payload")), days=30)


def trending_title_words(spark: SparkSession, root: str) -> DataFrame:
    """Per week: the twenty title words whose share of stories rose most against the four weeks before."""
    (stories,) = _tables(spark, root, "stored_stories")
    return titles.trending_words(stories, n=20, weeks=4)


def title_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per stored story: whether its title sounds positive, neutral or negative."""
    (stories,) = _tables(spark, root, "stored_stories")
    return titles.title_sentiment(stories)


# --- composed jobs --------------------------------------------------------------------------

def latest_pull_date(pulls: DataFrame) -> dt.date | None:
    """The UTC date of the newest feed pull."""
    return pulls.agg(F.max(F.to_date("pulled_at"))).first()[0]


def _warehouse(spark: SparkSession, stored: DataFrame, stats: DataFrame, name: str,
               mirror: bool = False) -> Warehouse:
    wh = Warehouse.under(session.new_work_dir(spark, name), mirror=mirror)
    wh.initialize(stored, stats)
    return wh


def daily_ingest(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Ingest one run date (default: the newest pull date) into a fresh landing folder.

    Returns the landed story rows; empty when the date is skipped or fails.
    """
    pulls, items, landed = _tables(spark, root, "feed_pulls", "item_store", "landed_items")
    day = run_date or latest_pull_date(pulls)
    base = session.new_work_dir(spark, "ingest")
    result = ingest_plan.daily_ingest(spark, pulls, items, landed, f"{base}/landing", day,
                                      f"{base}/mirror", as_of=quality.as_of_default(day))
    return result.rows


def ingest_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every pull date's landing built in one pass and written as JSON per run date."""
    pulls, items, landed = _tables(spark, root, "feed_pulls", "item_store", "landed_items")
    out = session.new_work_dir(spark, "landing")
    # Looked up once: the landing and the result both read the written rows.
    ingest_plan.ingest_all_dates(pulls, items, landed).write.parquet(f"{out}/fetched")
    rows = spark.read.parquet(f"{out}/fetched")
    landing_src.write_landing_json(rows, f"{out}/json")
    return rows


def mirror_landing(spark: SparkSession, root: str, run_date=None, target: str | None = None,
                   uploaded_at=None) -> DataFrame:
    """Copy one run date's landing to a second location and read the copy back.

    Defaults: the newest run date, a fresh folder, and the time the date's
    landing finished (its newest ``landed_at``) as the upload time.
    """
    (landed,) = _tables(spark, root, "landed_items")
    day = _run_date(landed, run_date)
    rows = _date_rows(landed, day)
    stamp = uploaded_at or rows.agg(F.max("landed_at")).first()[0]
    dest = target or session.new_work_dir(spark, "mirror")
    if not ingest_plan.mirror_landing(rows, dest, stamp):
        return spark.createDataFrame([], "run_date date, landed_at timestamp, payload string, "
                                         "uploaded_at timestamp, stage string")
    return ingest_plan.read_mirror(spark, dest, day)


def daily_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Run one date (default: the newest pull date) end to end on copies of the tables.

    Returns the stories table after the run.
    """
    pulls, items, landed, stored, stats = _tables(
        spark, root, "feed_pulls", "item_store", "landed_items", "stored_stories", "daily_stats")
    day = run_date or latest_pull_date(pulls)
    wh = _warehouse(spark, stored, stats, "daily-run", mirror=True)
    result = daily_plan.daily_run(spark, wh, pulls, items, landed, day)
    for stage in daily_plan.run_summary(spark, result).collect():
        log.info("%s checks: %d passed, %d warned, %d failed", stage["stage"], stage["passed"], stage["warned"],
                 stage["failed"])
    return wh.stories(spark)


def backfill_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay every landed run date on copies of the tables; return the final stories table."""
    landed, stored, stats = _tables(spark, root, "landed_items", "stored_stories", "daily_stats")
    wh = _warehouse(spark, stored, stats, "backfill")
    daily_plan.backfill_runs(spark, wh, landed)
    return wh.stories(spark)


def daily_run_history(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Run every day in order on copies of the tables; return where each stopped and what it loaded.

    With ``enforce``, stopped runs raise :class:`~storylens.operators.quality.GateFailed`, which names them
    and their failed checks.
    """
    pulls, items, landed, stored, stats = _tables(
        spark, root, "feed_pulls", "item_store", "landed_items", "stored_stories", "daily_stats")
    runs = daily_plan.run_every_day(spark, _warehouse(spark, stored, stats, "run-history"), pulls, items, landed)
    if enforce:
        daily_plan.require_completed(runs)
    return runs.drop("completed")


def purge_deleted_items(spark: SparkSession, root: str) -> DataFrame:
    """Remove deleted items from copies of the landing, stories and statistics; return the landing left."""
    items, landed, stored, stats = _tables(spark, root, "item_store", "landed_items", "stored_stories",
                                           "daily_stats")
    wh = _warehouse(spark, stored, stats, "purge")
    path = f"{wh.staging_root}/landed"
    storage.by_partition(landed, "run_date").write.partitionBy("run_date").parquet(path)
    purge_plan.purge_deleted(spark, wh, items, f"{wh.staging_root}/purge", f"{wh.staging_root}/set_aside", path)
    return spark.read.schema(LANDING).parquet(path).select(*LANDING.names)


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the six dashboard datasets; return each dataset's row count."""
    stored, stats = _tables(spark, root, "stored_stories", "daily_stats")
    out = out_dir or session.new_work_dir(spark, "dashboard")
    return dashboard_plan.refresh(spark, stored, stats, out)
