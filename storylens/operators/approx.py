"""Approximate answers in bounded memory, for tables too large to count exactly.

Distinct counts use the DataSketches HLL aggregate (``hll_sketch_agg``):
each task keeps a fixed-size sketch, sketches merge in the shuffle, and the
per-date sketches could be stored and unioned later without a rescan.  With
``lg_k = 14`` the relative standard error is about 0.8%, and small sets are
counted exactly.  Frequent domains use the frequent-items sketch behind
``approx_top_k``, whose count error is at most about ``3.5 / max_tracked`` of
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.functions import columns as C

# Sketch size: 2**14 buckets, relative standard error ~0.8%.
HLL_LG_K = 14
# Items the frequent-items sketch tracks; count error <= ~3.5 / 16384 of all rows.
TOP_K_TRACKED = 10000


def _author_key(by: Column) -> Column:
    """Author handle made non-empty, since the sketch skips empty strings.

    A constant prefix keeps distinct handles distinct and makes ``''`` count.
    """
    return F.concat(F.lit("@"), by)


def _estimate(by: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(_author_key(by), HLL_LG_K)).cast("double")


def unique_authors(stories: DataFrame) -> DataFrame:
    """One row: estimated distinct non-NULL authors and the exact row count."""
    return stories.agg(_estimate(F.col("by")).alias("unique_authors_est"),
                       F.count(F.lit(1)).alias("total_stories"))


def daily_unique_authors(stories: DataFrame) -> DataFrame:
    """Per UTC posting date: exact rows and estimated distinct authors."""
    rows = stories.where(F.col("posted_at").isNotNull())
    return rows.groupBy(C.posted_date("posted_at").alias("stat_date")).agg(
        F.count(F.lit(1)).alias("stories"), _estimate(F.col("by")).alias("authors_est"))


def top_domains(stories: DataFrame, n: int = 15, max_tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``n`` most frequent non-empty domains with estimated counts."""
    rows = stories.where(F.col("domain").isNotNull() & (F.col("domain") != ""))
    top = rows.agg(F.expr(f"approx_top_k(domain, {int(n)}, {int(max_tracked)})").alias("t"))
    return (top.select(F.inline("t"))
            .select(F.col("item").alias("domain"), F.col("count").cast("long").alias("est_count"))
            .orderBy(F.desc("est_count"), F.asc("domain")))
