"""Continuous ingest: land each new story as soon as a feed first names it.

The feed pulls are the stream.  Every micro-batch takes the ids in the heads of its successful pulls, drops
those that a batch has landed before or that the stories table holds, looks the rest up in the item source
and appends the stories found as JSON Lines under the date of the pull that named them.

What was landed is remembered in a log, one folder per micro-batch.  The log is written before the landing:
a batch that Spark runs again after a stop finds its own log and only appends what the stop kept from the
landing.  Ids that the item source does not know yet are not remembered, so a later pull that names them
gets another try.  Log folders carry the stream's own id, so a stream that starts afresh on the same landing
neither mistakes old logs for its own nor lands their stories again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from storylens.operators import ingest
from storylens.schemas import FEED_PULL, ITEM, ITEM_COLUMNS
from storylens.session import path_exists
from storylens.sources import storage

# A landed story: the items as the source has them, with the pull that named them first.
LANDED_STORY = StructType([StructField("run_date", DateType()), StructField("pull_id", LongType()), *ITEM.fields])
BATCH = "batch"


def pulls_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed pulls as a stream, files oldest first."""
    reader = spark.readStream.schema(FEED_PULL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_namings(pulls: DataFrame, limits: dict[str, int] = ingest.FEED_LIMITS) -> DataFrame:
    """``run_date, pull_id, id``: per id in a feed's head, the earliest pull that names it."""
    named = ingest.feed_heads(pulls, limits).where(F.col("id").isNotNull())
    first = named.groupBy("id").agg(F.min(F.struct("pulled_at", "pull_id")).alias("p"))
    return first.select(F.to_date("p.pulled_at").alias("run_date"), F.col("p.pull_id").alias("pull_id"), "id")


def _remembered(spark: SparkSession, log_root: str) -> DataFrame:
    schema = StructType([*LANDED_STORY.fields, StructField(BATCH, StringType())])
    return spark.read.schema(schema).parquet(log_root)


def new_stories(pulls: DataFrame, items: DataFrame, *known: DataFrame) -> DataFrame:
    """The stories that ``pulls`` name and no table of ``known`` ids holds, as they are to be landed.

    Ids rise with posting time, so the range of the named ids is a filter that lets the scans of the large
    tables skip most of their files.
    """
    named = first_namings(pulls)
    low, high = named.agg(F.min("id"), F.max("id")).first()
    in_range = F.col("id").between(low, high) if low is not None else F.lit(False)
    found = named
    for table in known:
        found = found.join(table.select("id").where(in_range), "id", "left_anti")
    stories = items.where(in_range & (F.col("type") == F.lit("story")))
    return found.join(stories, "id").select("run_date", "pull_id", *ITEM_COLUMNS)


def land_batch(pulls: DataFrame, batch: str, items: DataFrame, stories_path: str, landing_root: str,
               log_root: str) -> None:
    """Land the new stories of one micro-batch; running it again lands nothing twice and misses nothing."""
    spark = pulls.sparkSession
    log_path = f"{log_root.rstrip('/')}/{BATCH}={batch}"
    again = path_exists(spark, f"{log_path}/_SUCCESS")
    if not again:
        known = [storage.read_stories_table(spark, stories_path)]
        if path_exists(spark, log_root):
            known.append(_remembered(spark, log_root).where(F.col(BATCH) != batch))
        new_stories(pulls, items, *known).write.mode("overwrite").parquet(log_path)
    rows = spark.read.schema(LANDED_STORY).parquet(log_path)
    if again and path_exists(spark, landing_root):
        # A stop may have come between the log and the landing, or in the middle of the landing.
        days = [r["run_date"] for r in rows.select("run_date").distinct().collect()]
        landed = read_landed(spark, landing_root).where(F.col("run_date").isin(days)).select("id")
        rows = rows.join(landed, "id", "left_anti")
    rows.hint("rebalance", "run_date").write.mode("append").partitionBy("run_date").json(landing_root)


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed stories with their typed item fields, run date and naming pull."""
    return spark.read.schema(LANDED_STORY).json(landing_root).select("run_date", "pull_id", *ITEM_COLUMNS)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a checkpoint for as long as the stream is resumed from it."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_continuous_ingest(spark: SparkSession, source_dir: str, items: DataFrame, stories_path: str,
                            landing_root: str, log_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the pulls under ``source_dir`` and keep ``landing_root`` current.

    Progress is kept in ``checkpoint``; started again from it, the stream goes on where it stopped.  With
    ``available_now`` it ends when all present pulls are done, else it waits for more.
    """
    def handle(pulls: DataFrame, number: int) -> None:
        land_batch(pulls, f"{stream_id(spark, checkpoint)}-{number}", items, stories_path, landing_root, log_root)

    writer = (pulls_stream(spark, source_dir, max_files_per_trigger).writeStream.queryName("continuous_ingest")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

def _sql() -> str:
    columns = ", ".join(f'i."{c}"' for c in ITEM_COLUMNS)
    return f"""
SELECT CAST(timezone('UTC', pulled_at) AS DATE) AS run_date, pull_id, {columns}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at, pull_id) AS rn
      FROM ({ingest.FEED_HEADS_SQL})) h JOIN item_store i ON i.id = h.id
WHERE rn = 1 AND i.type = 'story' AND i.id NOT IN (SELECT id FROM stored_stories WHERE id IS NOT NULL)
"""


CONTINUOUS_INGEST_SQL = _sql()
