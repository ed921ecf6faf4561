"""How scores grow after a story is first landed, learned from the past, and forecasts from that.

Growth is the difference of logarithms between a story's first and last landed score.  It depends above all
on how old the story was when first landed, and on the score it had by then.  For each band of both, the
median growth of past stories is the forecast; bands with few stories take that of their age, or of all.

Only landings before the cut date teach, and a forecast sees nothing of its story but the first row.
Medians come from counts of growth in steps of a hundredth, so they are exact whatever the order of rows, and
only counts are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.operators.load import FIRST_LANDING_ORDER

# Half octaves of the age in hours, and whole steps of the score's logarithm.
AGE_BANDS, SCORE_BANDS = 24, 16
STEP = 0.01


def _log(score: Column | str) -> Column:
    """ln(1 + score), with negative scores as 0."""
    return F.log1p(F.greatest(F.col(score) if isinstance(score, str) else score, F.lit(0)).cast("double"))


def _first_and_last(rows: DataFrame) -> DataFrame:
    """Per id: run dates, score and age of the first landing, and the score of the last."""
    first = F.min(F.struct(*FIRST_LANDING_ORDER, "score", "posted_at"))
    per_id = rows.groupBy("id").agg(first.alias("f"), F.max(F.struct(*FIRST_LANDING_ORDER, "score")).alias("l"))
    age = (F.unix_seconds("f.landed_at") - F.unix_seconds("f.posted_at")) / 3600
    return per_id.select(
        "id", F.col("f.run_date").alias("first_run_date"), F.col("l.run_date").alias("last_run_date"),
        F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
        F.least(F.floor(2 * F.log2(1 + F.greatest(age, F.lit(0.0)))), F.lit(AGE_BANDS - 1)).cast("int").alias("age_band"),
        F.least(F.floor(_log("f.score")), F.lit(SCORE_BANDS - 1)).cast("int").alias("score_band"))


def learn_growth(rows: DataFrame, least: int = 20) -> dict[tuple[int, int], float]:
    """Median growth per age and score band, from stories landed under two or more run dates.

    Bands with fewer than ``least`` stories take the median of their age band, or of all stories.  The driver
    receives the counts: at most one number per band and hundredth of growth.
    """
    grown = _first_and_last(rows).where(F.col("last_run_date") > F.col("first_run_date"))
    step = F.round((_log("last_score") - _log("first_score")) / STEP).cast("int")
    counts: dict = defaultdict(lambda: defaultdict(int))
    for age, score, at, n in grown.groupBy("age_band", "score_band", step.alias("step")).count().collect():
        for band in ((age, score), (age,), ()):
            counts[band][at] += n

    def median(band: tuple) -> float | None:
        total, seen = sum(counts[band].values()), 0
        if total < (least if band else 1):
            return None
        for at in sorted(counts[band]):
            seen += counts[band][at]
            if 2 * seen >= total:
                return at * STEP
        return None

    medians = {band: median(band) for band in list(counts)}
    return {(age, score): next((m for band in ((age, score), (age,), ()) if (m := medians.get(band)) is not None), 0.0)
            for age in range(AGE_BANDS) for score in range(SCORE_BANDS)}


def score_forecasts(stories: DataFrame, days: int = 30) -> DataFrame:
    """Per story first landed in the last ``days`` days: first score, forecast, and the last score landed since.

    ``stories`` are transformed landing rows with ``run_date``, ``landed_at`` and ``payload``.  The cut lies
    ``days`` before the newest run date.  Without stories to learn from, the forecast is the first score.
    """
    rows = stories.where(F.col("id").isNotNull() & F.col("score").isNotNull() & F.col("posted_at").isNotNull())
    newest = rows.agg(F.max("run_date")).first()[0] or dt.date(1970, 1, 1)
    cut = newest - dt.timedelta(days=days)
    growth = learn_growth(rows.where(F.col("landed_at") < F.lit(cut).cast("timestamp")))
    bands = stories.sparkSession.createDataFrame([(a, s, g) for (a, s), g in growth.items()],
                                                 "age_band int, score_band int, growth double")
    fresh = _first_and_last(rows).where(F.col("first_run_date") >= F.lit(cut))
    forecast = F.greatest(F.expm1(_log("first_score") + F.col("growth")), F.lit(0.0))
    return fresh.join(F.broadcast(bands), ["age_band", "score_band"]).select(
        "id", "first_run_date", "last_run_date", "first_score", forecast.alias("predicted_score"), "last_score")
