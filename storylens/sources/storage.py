"""Stored tables and exports: processed partitions, stories, daily_stats, CSV, SQL databases.

All writes are idempotent per key so a stopped job can simply run again:

* processed partitions and raw landings use dynamic partition overwrite, so
  writing a run date replaces exactly that date, whole;
* the stories table only ever receives appends of ids it does not hold; it is partitioned by the run date
  that loaded a row, so removing rows later rewrites only the loads that held them;
* daily_stats is partitioned by ``stat_date`` and upserted by overwriting
  the partitions of the computed dates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from storylens.schemas import DAILY_STATS, DAILY_STATS_COLUMNS, PROCESSED, STORY, STORY_COLUMNS
from storylens.session import path_exists

LOAD_DATE = "load_run_date"


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution hash rows by the partition
    column and split oversized partitions, so each folder gets a few
    well-sized files, even when one date holds a third of all rows, instead
    of one small file per task and folder.
    """
    return df.hint("rebalance", partition_col)


def _dynamic_overwrite(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                       **options: str) -> None:
    writer = (by_partition(df, partition_col).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def replace_partitions(rows: DataFrame, path: str, partition_col: str, values: list,
                       fmt: str = "parquet") -> None:
    """Make the partitions ``values`` of a dataset hold exactly ``rows``, which may leave some of them empty."""
    _dynamic_overwrite(rows, path, partition_col, fmt)
    filled = {r[0] for r in rows.select(partition_col).distinct().collect()}
    for value in set(values) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        (rows.drop(partition_col).limit(0).write.mode("overwrite").format(fmt)
         .save(f"{path.rstrip('/')}/{partition_col}={folder}"))


# --- processed partitions ---------------------------------------------------------------

def write_processed(rows: DataFrame, root: str, run_date=None) -> None:
    """Write transformed rows (with ``run_date``) as Parquet, replacing only their dates.

    Give ``run_date`` when all rows belong to that date: its old rows then go even if there are no
    new ones.
    """
    if run_date is not None and processed_exists(rows.sparkSession, root, run_date):
        rows.select(*STORY_COLUMNS).write.mode("overwrite").parquet(
            processed_partition_path(root, run_date))
        return
    _dynamic_overwrite(rows.select("run_date", *STORY_COLUMNS), root, "run_date")


def processed_partition_path(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def processed_exists(spark: SparkSession, root: str, run_date) -> bool:
    return path_exists(spark, processed_partition_path(root, run_date))


def read_processed(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Read one run date's processed rows; raise if that date was never written.

    The date filter on the partition column prunes every other folder.
    """
    if not processed_exists(spark, root, run_date):
        raise FileNotFoundError(f"no processed partition for run date {run_date} under {root}")
    df = spark.read.schema(_with_date(PROCESSED, "run_date")).parquet(root)
    return (df.where(F.col("run_date") == F.lit(run_date).cast("date"))
            .select("run_date", *STORY_COLUMNS))


# --- the stories table -----------------------------------------------------------------

def _with_date(schema: StructType, name: str) -> StructType:
    """A copy of ``schema`` with one more DATE column (StructType.add mutates)."""
    return StructType([*schema.fields, StructField(name, DateType())])


def stories_table_schema() -> StructType:
    return _with_date(STORY, LOAD_DATE)


def create_stories_table(stories: DataFrame, path: str) -> None:
    """Start a stories table from existing rows (their load date is unknown, NULL)."""
    (stories.select(*STORY_COLUMNS).withColumn(LOAD_DATE, F.lit(None).cast("date"))
     .write.mode("errorifexists").partitionBy(LOAD_DATE).parquet(path))


def read_stories_table(spark: SparkSession, path: str, with_load_date: bool = False) -> DataFrame:
    df = spark.read.schema(stories_table_schema()).parquet(path)
    return df if with_load_date else df.select(*STORY_COLUMNS)


def append_stories(rows: DataFrame, path: str, table_name: str | None = None) -> None:
    """Append rows (stories columns plus the load date) to the stories table.

    Rows of many load dates are best passed through :func:`by_partition` first.  When the table is
    registered in the catalog, give its name so that its readers see new load dates.
    """
    rows.select(*STORY_COLUMNS, LOAD_DATE).write.mode("append").partitionBy(LOAD_DATE).parquet(path)
    show_partitions(rows.sparkSession, path, table_name)


def show_partitions(spark: SparkSession, path: str, table_name: str | None) -> None:
    """Let readers see partitions written by path: refresh cached listings and the catalog table, if any."""
    spark.catalog.refreshByPath(path)
    if table_name:
        spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)


# --- daily_stats -------------------------------------------------------------------------

def create_daily_stats_table(stats: DataFrame, path: str) -> None:
    (by_partition(stats.select(*DAILY_STATS_COLUMNS), "stat_date").write.mode("errorifexists")
     .partitionBy("stat_date").parquet(path))


def read_daily_stats_table(spark: SparkSession, path: str) -> DataFrame:
    # The schema is given, since a new table holds no file to take it from.
    return spark.read.schema(DAILY_STATS).parquet(path).select(*DAILY_STATS_COLUMNS)


def upsert_daily_stats(spark: SparkSession, updates: DataFrame, path: str,
                       table_name: str | None = None) -> None:
    """Insert or replace the rows of the dates in ``updates``; other dates stay.

    Dynamic partition overwrite replaces only the ``stat_date`` partitions
    present in ``updates`` (an empty update replaces nothing).  Cached file
    listings are refreshed, and when the table is registered in the catalog
    (see :func:`ensure_tables`) its partitions are recovered, so readers see
    the new dates.
    """
    _dynamic_overwrite(updates.select(*DAILY_STATS_COLUMNS), path, "stat_date")
    show_partitions(spark, path, table_name)


def ensure_tables(spark: SparkSession, stories_path: str, daily_stats_path: str,
                  database: str | None = None) -> tuple[str, str]:
    """Register the stories and daily_stats folders as catalog tables if absent.

    Returns the two qualified table names.  Both tables are partitioned;
    partitions written by path become visible when :func:`append_stories` and
    :func:`upsert_daily_stats` are given the table's name.
    """
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stories, stats = f"{prefix}stories", f"{prefix}daily_stats"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {stories}
        (id BIGINT, title STRING, `by` STRING, score INT, posted_at TIMESTAMP,
         hour_posted INT, domain STRING, story_type STRING, {LOAD_DATE} DATE)
        USING parquet PARTITIONED BY ({LOAD_DATE}) LOCATION '{stories_path}'""")
    spark.catalog.recoverPartitions(stories)
    register_daily_stats(spark, daily_stats_path, stats)
    return stories, stats


def register_daily_stats(spark: SparkSession, path: str, table_name: str) -> None:
    """Register a daily_stats folder (partitioned by ``stat_date``) as a catalog table."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table_name}
        (total_stories INT, avg_score DOUBLE, top_domain STRING, most_active_author STRING,
         stat_date DATE)
        USING parquet PARTITIONED BY (stat_date) LOCATION '{path}'""")
    spark.catalog.recoverPartitions(table_name)


# --- exports -----------------------------------------------------------------------------

def export_csv(rows: DataFrame, path: str) -> None:
    """CSV with a header row and no index; fields with commas, quotes or newlines are quoted."""
    (rows.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


# --- external SQL databases --------------------------------------------------------------

def read_jdbc(spark: SparkSession, url: str, table: str, **props: str) -> DataFrame:
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(rows: DataFrame, url: str, table: str, **props: str) -> None:
    rows.write.jdbc(url, table, mode="append", properties=props)
