"""Refreshing the six dashboard datasets in one job.

Each dataset is one aggregate or top list over the columns it needs, written as its own small Parquet
folder for the dashboard to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storylens.operators import analytics

MANIFEST = StructType([StructField("dataset", StringType()), StructField("rows", LongType())])


def datasets(stories: DataFrame, daily_stats: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard datasets, lazily."""
    return {
        "recent_daily_stats": analytics.recent_daily_stats(daily_stats, 30),
        "top_stories": analytics.top_stories(stories, 20),
        "type_distribution": analytics.type_distribution(stories),
        "hour_distribution": analytics.hour_distribution(stories),
        "top_domains": analytics.top_domains(stories, 15),
        "overview": analytics.overview(stories),
    }


def refresh(spark: SparkSession, stories: DataFrame, daily_stats: DataFrame,
            out_dir: str) -> DataFrame:
    """Write the six datasets under ``out_dir/<name>`` and return (dataset, rows)."""
    manifest = []
    for name, df in datasets(stories, daily_stats).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        written = Observation(name)
        (df.observe(written, F.count(F.lit(1)).alias("rows")).coalesce(1)
         .write.mode("overwrite").parquet(path))
        manifest.append((name, int(written.get["rows"])))
    return spark.createDataFrame(manifest, MANIFEST)


# Reference SQL (DuckDB) for the manifest: the row count of each dataset.
DASHBOARD_REFRESH_SQL = """
SELECT 'recent_daily_stats' AS dataset, CAST(least(count(*), 30) AS BIGINT) AS rows FROM daily_stats
UNION ALL SELECT 'top_stories', CAST(least(count(*), 20) AS BIGINT) FROM stored_stories
UNION ALL SELECT 'type_distribution', CAST(count(DISTINCT coalesce(story_type, '<null>')) AS BIGINT)
  FROM stored_stories
UNION ALL SELECT 'hour_distribution', CAST(count(DISTINCT coalesce(hour_posted, -1)) AS BIGINT)
  FROM stored_stories
UNION ALL SELECT 'top_domains', CAST(least(count(DISTINCT domain), 15) AS BIGINT) FROM stored_stories
  WHERE domain IS NOT NULL AND domain <> ''
UNION ALL SELECT 'overview', CAST(1 AS BIGINT)
"""
