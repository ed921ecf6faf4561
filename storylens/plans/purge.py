"""Remove everything kept about items that were deleted at the source.

Landings, their mirror, processed rows and the stories table are all partitioned by date.  A purge finds the
partitions that hold deleted items from their ids alone, and only rewrites those.  Landed rows without a
readable id are set aside, since nobody can tell whose content they hold.  The statistics of posting dates
that lost stories are computed anew.

A stop at any point loses nothing.  First, what stays of the affected partitions is written to a work folder,
and a plan that names the partitions after it.  Only then are the tables changed.  The next purge finds the
plan of one that stopped and finishes it first: replacing a partition again by the same rows changes
nothing.  At the end the plan and the work folder are emptied.  As everywhere, one job at a time may write.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampType

from storylens.functions import columns as C
from storylens.operators import rollup
from storylens.plans.warehouse import Warehouse
from storylens.schemas import LANDING, PROCESSED
from storylens.session import path_exists
from storylens.sources import landing as landing_src
from storylens.sources import storage

_RUN_DATE = StructField("run_date", DateType())
_MIRROR = StructType([*LANDING.fields, StructField("uploaded_at", TimestampType()), StructField("stage", StringType())])
_LINES = StructType([StructField("payload", StringType()), _RUN_DATE])
# Partitions that a purge replaces: of which dataset, and which date (NULL: rows without one).
PLAN = StructType([StructField("purge_id", StringType()), StructField("dataset", StringType()),
                   StructField("day", DateType())])
STATS = "daily_stats"
STORIES = "stories"
# Marks the staged rows that are to be set aside.
ASIDE = "aside"


@dataclass(frozen=True)
class Kept:
    """A dataset with rows about items, in one folder per date.

    Items are told by the column ``id``, or read from the JSON in ``payload`` where there is one.
    """

    name: str
    path: str
    schema: StructType
    partition: str = "run_date"
    fmt: str = "parquet"

    @property
    def raw(self) -> bool:
        return "payload" in self.schema.names

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).format(self.fmt).load(self.path)

    def with_ids(self, spark: SparkSession) -> DataFrame:
        rows = self.read(spark)
        if not self.raw:
            return rows
        others = [c for c in self.schema.names if c != "payload"]
        return landing_src.parse_payloads(rows, keep=others, keep_payload=True).select(*self.schema.names, "id")


def kept_datasets(wh: Warehouse, landed_path: str | None = None) -> list[Kept]:
    """All datasets of a warehouse that hold items, and the landing table at ``landed_path``, if any.

    Rewritten JSON landings count as landed at the time of the purge, since they have no other time than
    that of their files.
    """
    found = [Kept("landed", landed_path, LANDING)] if landed_path else []
    found += [Kept("landing", wh.landing_root, _LINES, fmt="text"),
              Kept("processed", wh.processed_root, StructType([*PROCESSED.fields, _RUN_DATE])),
              Kept(STORIES, wh.stories_path, storage.stories_table_schema(), storage.LOAD_DATE)]
    return found + ([Kept("mirror", wh.mirror_root, _MIRROR)] if wh.mirror_root else [])


def _staged(kept: Kept) -> StructType:
    return StructType([*kept.schema.fields, StructField(ASIDE, BooleanType())])


def _on(column: str, days: list) -> Column:
    """Whether a date is among ``days``, which may hold None; as a filter it prunes partitions."""
    on = F.col(column).isin([d for d in days if d is not None])
    return on | F.col(column).isNull() if None in days else on


def _stage(spark: SparkSession, kept: Kept, deleted: DataFrame, work: str) -> tuple[list, list]:
    """Write the affected partitions without deleted items; return their dates and those that lost stories."""
    rows = kept.with_ids(spark)
    posted = C.posted_date("posted_at") if kept.name == STORIES else F.lit(None).cast("date")
    narrow = rows.select("id", F.col(kept.partition).alias("day"), posted.alias("posted"))
    # What has to go is written first: few narrow rows, with which the rewrite is then joined.
    goes = F.col("deleted") | (F.col("id").isNull() & F.lit(kept.raw))
    gone_path = f"{work}/gone/{kept.name}"
    (narrow.join(deleted.withColumn("deleted", F.lit(True)), "id", "left").where(goes).distinct()
     .write.mode("overwrite").parquet(gone_path))
    gone = spark.read.parquet(gone_path)
    days = [r["day"] for r in gone.select("day").distinct().collect()]
    if not days:
        return [], []
    stays = rows.where(_on(kept.partition, days)).join(
        gone.where("id IS NOT NULL").select("id").distinct(), "id", "left_anti")
    (stays.select(*kept.schema.names, (F.col("id").isNull() & F.lit(kept.raw)).alias(ASIDE))
     .write.mode("overwrite").partitionBy(ASIDE).parquet(f"{work}/rows/{kept.name}"))
    return days, [r["posted"] for r in gone.where("posted IS NOT NULL").select("posted").distinct().collect()]


def _finish(spark: SparkSession, wh: Warehouse, datasets: list[Kept], work: str, set_aside: str) -> None:
    """Carry out the plan in the work folder, if there is one; doing so again changes nothing."""
    plan_path = f"{work}/plan"
    if not path_exists(spark, f"{plan_path}/_SUCCESS"):
        return
    steps = spark.read.schema(PLAN).parquet(plan_path).collect()
    if not steps:
        return
    for kept in datasets:
        days = [s["day"] for s in steps if s["dataset"] == kept.name]
        if not days:
            continue
        rows = spark.read.schema(_staged(kept)).parquet(f"{work}/rows/{kept.name}")
        if kept.raw:
            rows.where(ASIDE).drop(ASIDE).write.mode("overwrite").parquet(
                f"{set_aside}/{kept.name}/purge_id={steps[0]['purge_id']}")
        storage.replace_partitions(rows.where(~F.col(ASIDE)).drop(ASIDE), kept.path, kept.partition, days, kept.fmt)
    days = [s["day"] for s in steps if s["dataset"] == STATS]
    if days:
        stats = rollup.daily_stats(wh.stories(spark), days)
        storage.replace_partitions(stats, wh.daily_stats_path, "stat_date", days)
    storage.show_partitions(spark, wh.stories_path, wh.stories_table)
    storage.show_partitions(spark, wh.daily_stats_path, wh.daily_stats_table)
    # The plan goes first: without it, the rows left in the work folder mean nothing.
    for path, schema in [(plan_path, PLAN)] + [(f"{work}/rows/{k.name}", _staged(k)) for k in datasets]:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def purge_deleted(spark: SparkSession, wh: Warehouse, items: DataFrame, work: str, set_aside: str,
                  landed_path: str | None = None) -> dict[str, int]:
    """Remove all rows about the items that ``items`` marks as deleted; see the module description.

    ``work`` is the purge's own folder and has to be the same each time; ``set_aside`` receives landed rows
    without a readable id.  Returns how many partitions of each dataset were rewritten.
    """
    datasets = [k for k in kept_datasets(wh, landed_path) if path_exists(spark, k.path)]
    _finish(spark, wh, datasets, work, set_aside)
    deleted = items.where(F.col("deleted")).select("id").distinct()
    purge_id, steps = uuid.uuid4().hex, []
    for kept in datasets:
        days, posted = _stage(spark, kept, deleted, work)
        steps += [(purge_id, kept.name, d) for d in days] + [(purge_id, STATS, d) for d in posted]
    spark.createDataFrame(steps, PLAN).coalesce(1).write.mode("overwrite").parquet(f"{work}/plan")
    _finish(spark, wh, datasets, work, set_aside)
    return {name: sum(s[1] == name for s in steps) for name in [*[k.name for k in datasets], STATS]}


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

PURGED_LANDING_SQL = f"""
SELECT run_date, landed_at, payload FROM ({landing_src.PARSED_LANDING_SQL})
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM item_store WHERE deleted)
"""
