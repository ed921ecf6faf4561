"""What titles talk about and in which tone: trending words and sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(title: Column) -> Column:
    """The words of a title in lower case, in order."""
    return F.transform(F.regexp_extract_all(title, F.lit(WORD), 0), F.lower)


# --- trending words -------------------------------------------------------------------------

def trending_words(stories: DataFrame, n: int = 20, weeks: int = 4) -> DataFrame:
    """Per week, the ``n`` words whose share of the stories rose most against the ``weeks`` before.

    Weeks start on Monday.  A week counts towards itself and, as an earlier week, towards those that follow:
    its counts are repeated per following week after they are summed, so titles are read once.  Rises are
    compared as integers over the week's common denominator.
    """
    dated = stories.where(F.col("posted_at").isNotNull()).select(
        F.trunc(F.to_date("posted_at"), "week").alias("week"), F.array_distinct(words_of(F.col("title"))).alias("words"))

    def against_earlier(counts: DataFrame, *key: str) -> DataFrame:
        ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("ahead")
        spread = counts.select("week", "n", *key, ahead).withColumn("week_start", F.date_add("week", F.col("ahead") * 7))
        return spread.groupBy("week_start", *key).agg(
            F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).alias("stories"),
            F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)).alias("earlier"))

    totals = against_earlier(dated.groupBy("week").agg(F.count(F.lit(1)).alias("n"))).where(
        "stories > 0 AND earlier > 0").withColumnsRenamed({"stories": "all_stories", "earlier": "all_earlier"})
    counts = dated.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(
        F.count(F.lit(1)).alias("n"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    rise = exact("stories") * exact("all_earlier") - exact("earlier") * exact("all_stories")
    # One row per week: broadcast, so that words are not shuffled by week.
    rising = against_earlier(counts, "word").join(F.broadcast(totals), "week_start").withColumn("rise", rise).where("rise > 0")
    best = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("rise"), "word"))
    return rising.withColumn("rank", best).where(F.col("rank") <= n).select(
        "week_start", "word", "stories", (F.col("stories") / F.col("all_stories")).alias("share"),
        (F.col("earlier") / F.col("all_earlier")).alias("earlier_share"))


# --- sentiment ------------------------------------------------------------------------------

# Words whose tone is known; that of all others is learned from the company they keep.
POSITIVE = ("amazing awesome beautiful best better brilliant delightful easy elegant excellent fast faster free fun "
            "good great happy improved improves love lovely perfect powerful secure simple solved success wins").split()
NEGATIVE = ("abandoned attack awful bad banned breach broken bug bugs crash crashes dangerous dead died fail failed "
            "fails failure fraud hate hacked harmful layoffs leak leaked lawsuit loses scam slow terrible threat "
            "ugly vulnerability worse worst wrong").split()
# These turn the tone of the word that follows, or of the one after it.
TURNING = "aren cannot don isn never no not t without".split()
LABELS = ("negative", "neutral", "positive")


def known_tone(words: Column) -> Column:
    """Sum of the known words' tones, 1 or -1 each, the other way around behind a turning word."""
    positive, negative, turning = (F.array(*map(F.lit, w)) for w in (POSITIVE, NEGATIVE, TURNING))

    def tone(word: Column, at: Column) -> Column:
        said = F.when(F.array_contains(positive, word), 1).when(F.array_contains(negative, word), -1).otherwise(0)
        before = F.slice(words, F.greatest(at - 1, F.lit(1)), F.least(at, F.lit(2)))
        return F.when((said != 0) & F.arrays_overlap(before, turning), -said).otherwise(said)
    return F.aggregate(F.transform(words, tone), F.lit(0), lambda a, b: a + b)


def learn_tones(titled: DataFrame, least: float = 3.0, most: int = 1000) -> DataFrame:
    """``word, tone``: words that keep company with known positive or negative words more than chance allows.

    ``titled`` has ``words`` and ``known``, the known tone.  Of the titles with a known tone that hold a word,
    the share of positive ones is compared with that of all such titles.  A word is learned when it is off by
    ``least`` standard errors; its tone, -1 to 1, is the difference after five more average titles.  At most
    ``most`` words are learned, those furthest off.
    """
    toned = titled.where(F.col("known") != 0).select((F.col("known") > 0).cast("int").alias("up"), "words")
    share = toned.agg(F.avg("up")).first()[0]
    if share is None:
        return titled.sparkSession.createDataFrame([], "word string, tone double")
    seen = toned.select("up", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("up").alias("up"))
    known = [*POSITIVE, *NEGATIVE, *TURNING]
    error = F.sqrt(F.lit(max(share * (1 - share), 0.01)) / F.col("n"))
    off = F.abs(F.col("up") / F.col("n") - share) / error
    tone = (F.col("up") + 5 * share) / (F.col("n") + 5) - share
    return (seen.where(~F.col("word").isin(known)).withColumn("off", off).where(F.col("off") >= least)
            .orderBy(F.desc("off"), "word").limit(most).select("word", tone.alias("tone")))


def title_sentiment(stories: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per story: its title's ``score`` (about -1 to 1 a word with a tone) and ``sentiment``.

    A title is positive or negative when known and learned tones together reach ``threshold``.  Blank titles
    and titles without any toned word are neutral.
    """
    titled = stories.select("id", "title", words_of(F.coalesce("title", F.lit(""))).alias("words")).withColumn(
        "known", known_tone(F.col("words")))
    # The lexicon is small and bounded, so it is one value that every task looks up, and no title is shuffled.
    lexicon = learn_tones(titled).agg(F.map_from_entries(F.collect_list(F.struct("word", "tone"))))
    learned = F.aggregate(F.array_distinct("words"), F.lit(0.0),
                          lambda total, w: total + F.coalesce(F.try_element_at("tones", w), F.lit(0.0)))
    score = F.col("known") + learned
    return titled.withColumn("tones", lexicon.scalar()).select(
        "id", "title", F.round(score, 6).alias("score"),
        F.when(score >= threshold, LABELS[2]).when(score <= -threshold, LABELS[0]).otherwise(LABELS[1]).alias("sentiment"))


# --- Reference SQL (DuckDB), used as tests -----------------------------------------------

TRENDING_TITLE_WORDS_SQL = r"""
WITH s AS (
  SELECT id, CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE) AS week,
         list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM stored_stories WHERE posted_at IS NOT NULL),
weeks AS (
  SELECT w.week, count(*) FILTER (WHERE s.week = w.week) AS t, count(*) FILTER (WHERE s.week < w.week) AS e
  FROM (SELECT DISTINCT week FROM s) w JOIN s ON s.week BETWEEN w.week - 28 AND w.week GROUP BY w.week),
named AS (SELECT week, unnest(words) AS word FROM s),
c AS (
  SELECT w.week, t, e, word, count(*) FILTER (WHERE n.week = w.week) AS own,
         count(*) FILTER (WHERE n.week < w.week) AS earlier
  FROM weeks w JOIN named n ON n.week BETWEEN w.week - 28 AND w.week WHERE e > 0 GROUP BY ALL)
SELECT week AS week_start, word, own AS stories, own / t AS share, earlier / e AS earlier_share
FROM c WHERE own * e > earlier * t
QUALIFY row_number() OVER (PARTITION BY week ORDER BY CAST(own AS HUGEINT) * e - earlier * t DESC, word) <= 20
"""
