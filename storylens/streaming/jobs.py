"""Streaming forms of the load, the daily roll-up and the raw-landing checks.

Sources are folders of landing (or stories) Parquet files read with a fixed
schema; the file source takes files oldest first, so a landing written in
arrival order streams in arrival order.  Every sink is replay-safe: after a
crash Spark re-runs the last micro-batch from the checkpoint, and

* the story load appends only ids the table lacks (an anti-join per batch),
  so a re-run batch inserts nothing twice and misses nothing;
* set-aside rows and the insert log are written per batch id with overwrite;
* roll-up tables are upserted per key from absolute values.

``trigger(availableNow=True)`` processes everything present and stops, which
is how a scheduled run drains the backlog; without it the same queries run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from storylens.functions import columns as C
from storylens.operators import load, rollup, transform
from storylens.schemas import LANDING, STORY, STORY_COLUMNS
from storylens.session import path_exists
from storylens.sources import landing as landing_src
from storylens.sources import storage

# Rows a story-load micro-batch inserts, with the landing that inserted them.
BATCH_LOG = StructType([*STORY.fields, StructField("landed_at", TimestampType()),
                        StructField("run_date", DateType())])

# Arrival order of landing rows: which row of an id a stream inserts.
ARRIVAL_ORDER = ("landed_at", "run_date", "payload")


def landing_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows ``(run_date, landed_at, payload)`` as a stream, files oldest first."""
    reader = spark.readStream.schema(LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider.

    Deduplication state grows with the number of (run date, id) keys; RocksDB
    keeps it on local disk with changelog checkpoints instead of executor
    memory.  A query restarted from a checkpoint keeps its original provider.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _start(df: DataFrame, name: str, checkpoint: str, handler, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- insert-only story load ------------------------------------------------------------------

def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per id: its earliest-arriving row."""
    order = Window.partitionBy("id").orderBy(*[F.asc(c) for c in ARRIVAL_ORDER])
    return rows.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def load_batch(batch: DataFrame, batch_id: int, stories_path: str, set_aside_dir: str,
               batch_log_dir: str) -> None:
    """Load one micro-batch of landing rows into the stories table (insert-only).

    Unreadable and untitled rows drop out; rows without an id
    are written to
    ``set_aside_dir/batch_id=<n>``.  Of the others, each id's earliest arrival
    that the table does not hold yet is first written to
    ``batch_log_dir/batch_id=<n>`` (a write-ahead log of the batch, reused
    as is when a replayed batch finds it committed), then appended to the
    table minus any ids already there.  A replay after a crash at any point
    therefore inserts exactly the same rows, once.
    """
    spark = batch.sparkSession
    log_path = f"{batch_log_dir.rstrip('/')}/batch_id={batch_id}"
    if not path_exists(spark, f"{log_path}/_SUCCESS"):
        parsed = landing_src.parse_payloads(batch, keep_payload=True)
        # Two writes read the batch's rows; keep them for this batch only.
        rows = transform.transform_stories(parsed, keep=ARRIVAL_ORDER).persist()
        try:
            (rows.where("id IS NULL").write.mode("overwrite")
             .parquet(f"{set_aside_dir.rstrip('/')}/batch_id={batch_id}"))
            candidates = rows.where("id IS NOT NULL")
            existing = load.ids_in_range_of(
                candidates, storage.read_stories_table(spark, stories_path))
            fresh = first_arrivals(candidates).join(existing, "id", "left_anti")
            (fresh.select(*[F.col("score").try_cast("int").alias("score") if c == "score"
                            else F.col(c) for c in STORY_COLUMNS], "landed_at", "run_date")
             .write.mode("overwrite").parquet(log_path))
        finally:
            rows.unpersist()
    logged = spark.read.schema(BATCH_LOG).parquet(log_path)
    table = load.ids_in_range_of(logged, storage.read_stories_table(spark, stories_path))
    to_append = logged.join(table, "id", "left_anti").select(
        *STORY_COLUMNS, F.col("run_date").alias(storage.LOAD_DATE))
    storage.append_stories(storage.by_partition(to_append, storage.LOAD_DATE), stories_path)


def start_story_load(spark: SparkSession, source_dir: str, stories_path: str, checkpoint: str,
                     set_aside_dir: str, batch_log_dir: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Stream landings into the stories table; progress is kept in ``checkpoint``.

    ``batch_log_dir`` receives, per micro-batch, the rows it inserted with
    their landing time (the input of :func:`start_lateness_stats`).
    """
    stream = landing_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, "story_load", checkpoint,
                  lambda df, bid: load_batch(df, bid, stories_path, set_aside_dir,
                                             batch_log_dir), available_now)


# --- continuously maintained daily statistics ------------------------------------------------

def stories_stream(spark: SparkSession, stories_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(storage.stories_table_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stories_path)


def refresh_dates(batch: DataFrame, stories_path: str, stats_path: str) -> None:
    """Recompute the roll-up of the posting dates a batch of new stories touched.

    The dates come from the batch; their statistics come from the whole
    stories table read as a batch (the date filter reaches the scan), so the
    upsert holds absolute values and a replayed batch writes the same rows.
    """
    spark = batch.sparkSession
    dates = [r["d"] for r in batch.where(F.col("posted_at").isNotNull())
             .select(C.posted_date("posted_at").alias("d")).distinct().collect()]
    if not dates:
        return
    table = storage.read_stories_table(spark, stories_path)
    storage.upsert_daily_stats(spark, rollup.daily_stats(table, dates), stats_path)


def start_daily_stats(spark: SparkSession, stories_path: str, stats_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep a daily_stats table current while the stories table grows."""
    stream = stories_stream(spark, stories_path, max_files_per_trigger)
    return _start(stream, "daily_stats", checkpoint,
                  lambda df, bid: refresh_dates(df, stories_path, stats_path), available_now)


# --- on-time daily statistics with a fixed lateness --------------------------------------------

def insert_log_stream(spark: SparkSession, batch_log_dir: str) -> DataFrame:
    """Rows the story load inserted, with the landing time and run date that inserted them."""
    return spark.readStream.schema(BATCH_LOG).parquet(batch_log_dir)


def lateness_counts(inserted: DataFrame, lateness_hours: int = 8) -> DataFrame:
    """Per posting date: on-time stories, their score sum and count, and late stories.

    A story is on time when it landed at most ``lateness_hours`` after the
    end of its UTC posting date; later arrivals are only counted as late.
    """
    rows = inserted.where(F.col("posted_at").isNotNull()).withColumn(
        "stat_date", C.posted_date("posted_at"))
    deadline = (F.date_add("stat_date", 1).cast("timestamp")
                + F.expr(f"INTERVAL {int(lateness_hours)} HOURS"))
    on_time = F.col("landed_at") <= deadline
    return rows.groupBy("stat_date").agg(
        F.count_if(on_time).alias("on_time"),
        F.sum(F.when(on_time, F.col("score").cast("decimal(38,0)"))).alias("score_sum"),
        F.count(F.when(on_time, F.col("score"))).alias("score_n"),
        F.count_if(~on_time).alias("late"))


def lateness_rows(counts: DataFrame) -> DataFrame:
    return counts.select("stat_date", "on_time",
                         C.mean_from_sums("score_sum", "score_n").alias("avg_score"), "late")


def _upsert_by(df: DataFrame, path: str, key: str) -> None:
    (storage.by_partition(df, key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def start_lateness_stats(spark: SparkSession, batch_log_dir: str, out_path: str,
                         checkpoint: str, lateness_hours: int = 8,
                         available_now: bool = True) -> StreamingQuery:
    """Stateful per-date on-time/late counts; each update upserts absolute values."""
    use_disk_backed_state(spark)
    counts = lateness_counts(insert_log_stream(spark, batch_log_dir), lateness_hours)
    return _start(counts, "lateness_stats", checkpoint,
                  lambda df, bid: _upsert_by(lateness_rows(df), out_path, "stat_date"),
                  available_now, output_mode="update")


# --- raw-check measures per run date -------------------------------------------------------------

def monitor_measures(parsed: DataFrame) -> DataFrame:
    """Additive raw-check measures per run date (a streaming aggregation)."""
    return parsed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(C.is_incomplete()).alias("incomplete"),
        F.max(F.when(F.col("score") != 0, F.col("score"))).alias("max_score"),
        F.max(F.when(F.col("time") != 0, F.col("time"))).alias("newest_time"))


def monitor_distinct_ids(parsed: DataFrame) -> DataFrame:
    """Distinct ids per run date, NULL counted as one: streaming dedup, then a count.

    Deduplication state is kept per (run_date, id), spread over all tasks.
    """
    return (parsed.select("run_date", "id").dropDuplicates(["run_date", "id"])
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("distinct_ids")))


def start_landing_monitor(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Two stateful queries over the landing stream; see :func:`read_landing_monitor`."""
    use_disk_backed_state(spark)
    parsed = landing_src.parse_payloads(landing_stream(spark, source_dir, max_files_per_trigger),
                                        keep=("run_date",))
    base = out_dir.rstrip("/")
    measures = _start(monitor_measures(parsed), "monitor_measures", f"{checkpoint}/measures",
                      lambda df, bid: _upsert_by(df, f"{base}/measures", "run_date"),
                      available_now, output_mode="update")
    distinct = _start(monitor_distinct_ids(parsed), "monitor_ids", f"{checkpoint}/ids",
                      lambda df, bid: _upsert_by(df, f"{base}/ids", "run_date"),
                      available_now, output_mode="update")
    return [measures, distinct]


def read_landing_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current raw-check measures per run date from the monitor's two tables."""
    base = out_dir.rstrip("/")
    m = spark.read.parquet(f"{base}/measures")
    d = spark.read.parquet(f"{base}/ids")
    return m.join(d, "run_date").select(
        "run_date", "total_rows", "unreadable",
        (F.col("total_rows") - F.col("distinct_ids")).alias("surplus_ids"), "incomplete",
        F.coalesce("max_score", F.lit(0)).cast("long").alias("max_score"),
        F.col("newest_time").cast("long").alias("newest_time"))
