"""Polls of the item source and how their votes are spread over the options."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(38,0)"


def poll_participation(items: DataFrame) -> DataFrame:
    """Per poll: its options with their votes, the total, and the leading option's share.

    A poll's own list names its options; NULLs and repeats in it are left out.  An option that the
    source lacks, or that has no score, has NULL votes; a negative score counts as 0.  The earlier
    option leads on equal votes, and none does without any votes.
    """
    polls = items.where("type = 'poll'").select(
        F.col("id").alias("poll_id"), "title",
        F.coalesce(F.array_distinct(F.filter("parts", lambda p: p.isNotNull())),
                   F.array().cast("array<bigint>")).alias("options"))
    scores = (items.where("type = 'pollopt'").groupBy(F.col("id").alias("option"))
              .agg(F.max(F.when(F.col("score") < 0, 0).otherwise(F.col("score"))).alias("votes")))
    # Equal lists have equal votes, so each list is looked up once.
    counted = (polls.select("options").distinct()
               .select("options", F.posexplode("options").alias("place", "option"))
               .join(scores, "option", "left")
               .groupBy("options").agg(F.sort_array(F.collect_list(F.struct("place", "votes"))).alias("v"))
               .select("options", F.col("v.votes").alias("votes")))
    total = F.aggregate("votes", F.lit(0).cast(TOTAL),
                        lambda so_far, v: (so_far + F.coalesce(v, F.lit(0))).cast(TOTAL))
    most = F.array_max("votes")
    voted = F.col("total_votes") > 0
    return (polls.join(counted, "options", "left")
            .withColumn("votes", F.coalesce("votes", F.array().cast("array<bigint>")))
            .withColumn("total_votes", total)
            .select("poll_id", "title", "options", "votes", "total_votes",
                    F.when(voted, F.get("options", (F.array_position("votes", most) - 1).cast("int")))
                    .alias("leading_option"),
                    F.when(voted, most.cast("double") / F.col("total_votes").cast("double"))
                    .alias("leading_share")))


# Reference SQL (DuckDB), used as a test.
POLL_PARTICIPATION_SQL = """
WITH polls AS (
  SELECT row_number() OVER () AS n, id, title, parts FROM item_store WHERE type = 'poll'),
places AS (
  SELECT n, unnest(parts) AS option, generate_subscripts(parts, 1) AS place FROM polls),
options AS (
  SELECT n, option, min(place) AS place FROM places WHERE option IS NOT NULL GROUP BY n, option),
scores AS (
  SELECT id, max(CASE WHEN score < 0 THEN 0 ELSE score END) AS votes
  FROM item_store WHERE type = 'pollopt' GROUP BY id),
voted AS (
  SELECT n, option, place, votes FROM options LEFT JOIN scores ON id = option),
per_poll AS (
  SELECT n, list(option ORDER BY place) AS options, list(votes ORDER BY place) AS votes,
         CAST(coalesce(sum(votes), 0) AS DECIMAL(38, 0)) AS total
  FROM voted GROUP BY n),
leaders AS (
  SELECT n, option, votes FROM voted WHERE votes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY votes DESC, place) = 1)
SELECT p.id AS poll_id, p.title, coalesce(q.options, []) AS options, coalesce(q.votes, []) AS votes,
       coalesce(q.total, 0)::DECIMAL(38, 0) AS total_votes,
       CASE WHEN q.total > 0 THEN l.option END AS leading_option,
       CASE WHEN q.total > 0 THEN l.votes::DOUBLE / q.total::DOUBLE END AS leading_share
FROM polls p LEFT JOIN per_poll q USING (n) LEFT JOIN leaders l USING (n)
"""
