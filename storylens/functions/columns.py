"""Scalar rules of the data model, written as Spark Column expressions.

Each function takes and returns ``Column`` objects, so it can be used inside
any ``select``/``where``/``agg`` and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens.schemas import REQUIRED_FIELDS

# Title markers that decide the story type; the first that occurs wins.
SHOW_MARKER = "Show HN"
ASK_MARKER = "Ask HN"
DEFAULT_TYPE = "Article"

# Host after the first lower-case http:// or https://, up to the next slash.
STRICT_DOMAIN_PATTERN = r"https?://([^/]+)"
# URL authority: optional scheme, then //, then up to the first / ? or #.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"

NOT_AVAILABLE = "N/A"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest magnitude of Unix seconds a microsecond timestamp can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def posted_at(time: Column | str) -> Column:
    """Unix seconds to a timestamp (exact, no string round trip).

    A time outside the timestamp range gives NULL instead of failing the job.
    """
    t = _c(time)
    return F.when(t.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(t))


def hour_posted(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp in the session time zone (UTC)."""
    return F.hour(_c(ts)).cast("int")


def posted_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC)."""
    return F.to_date(_c(ts))


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; false when the time is NULL.

    ``weekday`` counts Monday as 0, so 5 and 6 are the weekend.
    """
    return F.coalesce(F.weekday(_c(ts)) >= 5, F.lit(False))


def story_type(title: Column | str) -> Column:
    """``Show HN`` / ``Ask HN`` when the title contains the marker, else ``Article``.

    Case-sensitive and anywhere in the title; the first marker checked wins.
    """
    t = _c(title)
    return (F.when(t.contains(SHOW_MARKER), F.lit(SHOW_MARKER))
            .when(t.contains(ASK_MARKER), F.lit(ASK_MARKER))
            .otherwise(F.lit(DEFAULT_TYPE)))


def strict_domain(url: Column | str) -> Column:
    """Domain rule of the scheduled transform.

    The first non-empty run of non-slash characters right after a lower-case
    ``http://`` or ``https://`` anywhere in the URL; ``''`` when there is
    none; NULL for a NULL URL.  Case and ``www.`` are kept.
    """
    return F.regexp_extract(_c(url), STRICT_DOMAIN_PATTERN, 1)


def authority_domain(url: Column | str) -> Column:
    """Domain rule of the wide export: the URL authority.

    The URL must start with an optional scheme and ``//``; the result is the
    text after ``//`` up to the first ``/``, ``?`` or ``#`` (user, password
    and port kept), ``''`` otherwise, NULL for a NULL URL.
    """
    return F.regexp_extract(_c(url), AUTHORITY_PATTERN, 1)


def rounded_mean(score: Column | str) -> Column:
    """Aggregate: mean of non-NULL values, rounded half away from zero to 2 places.

    Computed in exact integer arithmetic: with s = sum and c = count,
    ``round(|s| / c, 2) * 100 = (200 * |s| + c) div (2 * c)``, then the sign
    is put back.  NULL when no value is present.  Decimal division would
    round twice and can miss the half-way case once a group holds 10,000 rows.
    """
    v = _c(score).cast("decimal(38,0)")
    total = F.sum(v)
    n = F.count(_c(score)).cast("decimal(38,0)")
    return _round_from_sums(total, n)


def _round_from_sums(total: Column, n: Column) -> Column:
    """Exact half-away-from-zero mean to 2 places from a sum and a count.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division below
    is exact and no intermediate rounding happens.
    """
    a = F.abs(total) * F.lit(200) + n
    b = n * F.lit(2)
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when(total < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / F.lit(100)).cast("double"))


def mean_from_sums(total: Column | str, n: Column | str) -> Column:
    """Rounded mean from pre-aggregated ``sum`` and ``count`` columns."""
    return _round_from_sums(_c(total).cast("decimal(38,0)"), _c(n).cast("decimal(38,0)"))


def or_na(c: Column | str) -> Column:
    """NULL becomes ``N/A``."""
    return F.coalesce(_c(c), F.lit(NOT_AVAILABLE))


def age_seconds(time: Column | str, as_of: Column) -> Column:
    """Seconds from an epoch time to ``as_of``, as a decimal that holds the age of any BIGINT time."""
    return F.unix_seconds(as_of).cast("decimal(20,0)") - _c(time).cast("decimal(20,0)")


def age_hours(time: Column | str, as_of: Column) -> Column:
    """Fractional hours from an epoch time to ``as_of``; negative when later."""
    return age_seconds(time, as_of).cast("double") / F.lit(3600.0)


def is_incomplete(fields: Iterable[str] = REQUIRED_FIELDS) -> Column:
    """True when any required field is NULL (0 and '' count as present)."""
    cond = F.lit(False)
    for name in fields:
        cond = cond | F.col(name).isNull()
    return cond


def missing_fields(fields: Iterable[str] = REQUIRED_FIELDS) -> Column:
    """Names of the NULL required fields, in field order."""
    names = list(fields)
    tagged = F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names])
    return F.filter(tagged, lambda x: x.isNotNull())


def null_percent(c: Column | str) -> Column:
    """Aggregate: NULLs of a column as a percentage of rows; NULL on no rows."""
    nulls = F.count_if(_c(c).isNull())
    return F.try_divide(nulls * F.lit(100.0), F.count(F.lit(1)))
