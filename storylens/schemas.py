"""Schemas of the datasets the library reads and writes (all times UTC)."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

# The seven item fields every raw landing is read with, in report order.
RAW_FIELDS = (
    ("id", LongType()),
    ("type", StringType()),
    ("title", StringType()),
    ("by", StringType()),
    ("score", LongType()),
    ("time", LongType()),
    ("url", StringType()),
)

# Two more fields the wide export reads.
WIDE_EXTRA_FIELDS = (
    ("text", StringType()),
    ("descendants", LongType()),
)

# Fields that must be present for a raw item to count as complete.
REQUIRED_FIELDS = ("id", "title", "by", "score", "time")

RAW_ITEM = StructType([StructField(n, t) for n, t in RAW_FIELDS])

# The item source: one row per item id, as the item endpoint returns it.
ITEM = StructType([
    StructField("id", LongType()),
    StructField("type", StringType()),
    StructField("by", StringType()),
    StructField("time", LongType()),
    StructField("title", StringType()),
    StructField("url", StringType()),
    StructField("text", StringType()),
    StructField("score", LongType()),
    StructField("descendants", LongType()),
    StructField("kids", ArrayType(LongType())),
    StructField("poll", LongType()),
    StructField("parts", ArrayType(LongType())),
    StructField("dead", BooleanType()),
    StructField("deleted", BooleanType()),
])

ITEM_COLUMNS = tuple(f.name for f in ITEM.fields)

# Raw landing rows: one JSON object per row, under the run (folder) date.
LANDING = StructType([
    StructField("run_date", DateType()),
    StructField("landed_at", TimestampType()),
    StructField("payload", StringType()),
])

FEED_PULL = StructType([
    StructField("pull_id", LongType()),
    StructField("feed", StringType()),
    StructField("pulled_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("ids", ArrayType(LongType())),
])

# Transformed rows of one run date, before the load narrows score to INT.
PROCESSED = StructType([
    StructField("id", LongType()),
    StructField("title", StringType()),
    StructField("by", StringType()),
    StructField("score", LongType()),
    StructField("posted_at", TimestampType()),
    StructField("hour_posted", IntegerType()),
    StructField("domain", StringType()),
    StructField("story_type", StringType()),
])

STORY_COLUMNS = tuple(f.name for f in PROCESSED.fields)

# The stories table: one row per id; a stored row never changes.
STORY = StructType([
    StructField("id", LongType()),
    StructField("title", StringType()),
    StructField("by", StringType()),
    StructField("score", IntegerType()),
    StructField("posted_at", TimestampType()),
    StructField("hour_posted", IntegerType()),
    StructField("domain", StringType()),
    StructField("story_type", StringType()),
])

DAILY_STATS = StructType([
    StructField("stat_date", DateType()),
    StructField("total_stories", IntegerType()),
    StructField("avg_score", DoubleType()),
    StructField("top_domain", StringType()),
    StructField("most_active_author", StringType()),
])

DAILY_STATS_COLUMNS = tuple(f.name for f in DAILY_STATS.fields)

QUALITY_REPORT = StructType([
    StructField("stage", StringType()),
    StructField("check", StringType()),
    StructField("status", StringType()),
    StructField("observed", DoubleType()),
    StructField("threshold", DoubleType()),
])

# Column length limits of the stories table; longer values abort a load.
MAX_LENGTHS = {"by": 255, "domain": 255, "story_type": 50}
INT32_MIN, INT32_MAX = -2147483648, 2147483647
