"""Links that were submitted more than once, whatever the spelling of their URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_of(url: Column) -> Column:
    """One spelling for all URLs of a page.

    In this order: spaces around it go, one leading ``http://`` or ``https://`` in any case, everything from
    the first ``#``, and all closing slashes; then the host is put in lower case (ASCII letters only).
    """
    link = F.regexp_replace(F.trim(url), "^(?i:https?://)", "")
    link = F.rtrim(F.substring_index(link, "#", 1), F.lit("/"))
    host = F.regexp_extract(link, "^[^/?]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.concat(F.translate(host, capitals, capitals.lower()), F.substr(link, F.length(host) + 1))


def reposted_links(items: DataFrame) -> DataFrame:
    """Per link with two or more stories: posts, authors, the first post and the one with the highest score."""
    posts = items.where((F.col("type") == F.lit("story")) & F.col("url").isNotNull()).select(
        link_of(F.col("url")).alias("link"), "id", "by", "time", "score")
    # Bitwise NOT turns the order of scores around and, unlike a minus sign, holds for every BIGINT.
    best = F.struct(F.col("score").isNull(), F.bitwise_not("score"), "time", "id", "score")
    found = posts.where(F.col("link") != "").groupBy("link").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("by").alias("authors"),
        F.min(F.struct("time", "id", "score")).alias("first"), F.min(best).alias("best"))
    return found.where(F.col("posts") > 1).select(
        "link", "posts", "authors", F.col("first.id").alias("first_id"), F.col("first.score").alias("first_score"),
        F.col("best.id").alias("best_id"), F.col("best.score").alias("best_score"))


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

REPOSTED_LINKS_SQL = r"""
WITH cut AS (
  SELECT *, rtrim(split_part(regexp_replace(trim(url, ' '), '^(?i:https?://)', ''), '#', 1), '/') AS link
  FROM item_store WHERE type = 'story' AND url IS NOT NULL),
linked AS (
  SELECT * REPLACE (translate(regexp_extract(link, '^[^/?]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz')
                    || substr(link, length(regexp_extract(link, '^[^/?]*')) + 1) AS link)
  FROM cut),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY time, id) AS first,
         row_number() OVER (PARTITION BY link ORDER BY score DESC NULLS LAST, time, id) AS best
  FROM linked WHERE link <> '')
SELECT link, count(*) AS posts, count(DISTINCT "by") AS authors,
       max(id) FILTER (WHERE first = 1) AS first_id, max(score) FILTER (WHERE first = 1) AS first_score,
       max(id) FILTER (WHERE best = 1) AS best_id, max(score) FILTER (WHERE best = 1) AS best_score
FROM ranked GROUP BY link HAVING count(*) > 1
"""
