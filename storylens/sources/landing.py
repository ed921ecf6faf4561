"""Raw landings: one JSON object per row, stored under its run date.

A landing row is ``(run_date, landed_at, payload)``.  Payloads are read with
a fixed schema, never inferred: the text is parsed once into a Spark
``VARIANT`` (``try_parse_json``) and each named field is checked for its JSON
type before it is extracted.  A row is *readable* when the payload is valid
JSON, its top level is an object and every named field is absent, JSON
``null`` or of the expected JSON type (strings for string fields, integers
that fit in 64 bits for integer fields).  Everything runs JVM-side, so the
parse is split across all partitions of the landing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from storylens.schemas import RAW_FIELDS, WIDE_EXTRA_FIELDS

# Variant type names that an integer or a string field may hold.
_INTEGER_TYPES = ("BIGINT",)
_STRING_TYPES = ("STRING",)
# JSON whitespace, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"

NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"

# Closes the array that a payload is parsed in.
_END_MARK = "end of payload"
# Where that array holds the payload.
_ITEM = "$[0]"


def _field_path(name: str) -> str:
    return f"{_ITEM}['{name}']"


def _field_type(variant: Column, name: str) -> Column:
    """Variant type name of a top-level field, or NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, _field_path(name), "variant"))


def _type_ok(variant: Column, name: str, dtype: DataType) -> Column:
    allowed = _INTEGER_TYPES if isinstance(dtype, LongType) else _STRING_TYPES
    return F.coalesce(_field_type(variant, name), F.lit("VOID")).isin("VOID", *allowed)


def parse_payloads(landing: DataFrame, fields: Sequence[tuple[str, DataType]] = RAW_FIELDS,
                   keep: Sequence[str] = ("run_date", "landed_at"),
                   keep_payload: bool = False) -> DataFrame:
    """Typed fields and flags for every landing row, copies included.

    Adds the ``fields`` as typed columns plus ``readable`` (bool) and
    ``reason`` (NULL, ``not_object`` or ``wrong_type``).  Fields of an
    unreadable row are all NULL.
    """
    out = [*keep, *(["payload"] if keep_payload else [])]
    carried = list(dict.fromkeys([*keep, "payload"]))
    # Generators are optimizer barriers: the variant is built once per row and
    # the readability verdict once, instead of being inlined into every field
    # expression and into filters pushed down from later operators.
    # The parser stops after the first JSON value.  Inside an array that a mark
    # closes, anything after the object breaks the array or moves the mark.  A
    # payload that holds the mark itself gets one with its own digest, which
    # no text can contain.
    mark = F.when(F.col("payload").contains(_END_MARK), F.concat(F.lit(_END_MARK), F.sha2("payload", 256))).otherwise(
        F.lit(_END_MARK))
    stage1 = _materialize(landing, carried, {
        "_v": F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"'), mark, F.lit('"]'))),
        "_mark": mark, "_obj": F.col("payload").rlike(_OBJECT_START)})
    v = F.col("_v")
    whole = ((F.try_variant_get(v, "$[1]", "string") == F.col("_mark"))
             & F.try_variant_get(v, "$[2]", "variant").isNull())
    is_object = F.coalesce(whole & F.col("_obj"), F.lit(False))
    types_ok = F.lit(True)
    for name, dtype in fields:
        types_ok = types_ok & _type_ok(v, name, dtype)
    raw = {f"_{name}": F.try_variant_get(v, _field_path(name), dtype.simpleString())
           for name, dtype in fields}
    stage2 = _materialize(stage1, carried, {**raw, "readable": is_object & types_ok, "_object": is_object})
    values = [F.when(F.col("readable"), F.col(f"_{name}")).alias(name) for name, _ in fields]
    reason = (F.when(~F.col("_object"), F.lit(NOT_OBJECT))
              .when(~F.col("readable"), F.lit(WRONG_TYPE)))
    return stage2.select(*out, *values, "readable", reason.alias("reason"))


def _materialize(df: DataFrame, carried: list[str], cols: dict[str, Column]) -> DataFrame:
    """Compute ``cols`` once per row behind a generator (an optimizer barrier)."""
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*carried, F.inline(F.array(packed)))


def read_landing(landing: DataFrame) -> DataFrame:
    """One typed row per landing row with the seven item fields and ``readable``."""
    parsed = parse_payloads(landing)
    return parsed.select("run_date", "landed_at", *[n for n, _ in RAW_FIELDS], "readable")


def read_landing_wide(landing: DataFrame) -> DataFrame:
    """As :func:`read_landing`, also reading ``text`` and ``descendants``."""
    fields = (*RAW_FIELDS, *WIDE_EXTRA_FIELDS)
    parsed = parse_payloads(landing, fields=fields, keep_payload=True)
    return parsed.select("run_date", "landed_at", "payload", *[n for n, _ in fields], "readable")


def corrupt_rows(landing: DataFrame) -> DataFrame:
    """Landing rows that cannot be read with the fixed schema, with the reason."""
    parsed = parse_payloads(landing, keep=("run_date", "landed_at"), keep_payload=True)
    return (parsed.where(~F.col("readable"))
            .select("run_date", "landed_at", "payload", "reason"))


def landing_status(landing: DataFrame, min_rows: int = 400) -> DataFrame:
    """Per run date: rows, readable and unreadable rows, and whether extraction may be skipped.

    A landing may be skipped when it holds at least ``min_rows`` readable rows
    and no unreadable one.  One aggregate, partially combined before the
    shuffle, so a date holding most rows costs no more than the others.
    """
    parsed = parse_payloads(landing, keep=("run_date",))
    agg = parsed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("readable")).alias("readable"),
    )
    return agg.select(
        "run_date", "total_rows", "readable",
        (F.col("total_rows") - F.col("readable")).alias("unreadable"),
        ((F.col("readable") >= min_rows) & (F.col("total_rows") == F.col("readable")))
        .alias("can_skip"),
    )


def for_run_dates(landing: DataFrame, run_dates) -> DataFrame:
    """Restrict a landing to one date or a collection of dates (partition-prunable)."""
    if run_dates is None:
        return landing
    if isinstance(run_dates, (list, tuple, set, frozenset)):
        dates = sorted(run_dates)
        return landing.where(F.col("run_date").isin([F.lit(d).cast("date") for d in dates]))
    return landing.where(F.col("run_date") == F.lit(run_dates).cast("date"))


# --- JSON Lines landing folders -------------------------------------------------

def write_landing_json(items: DataFrame, root: str, run_date_col: str = "run_date") -> None:
    """Write items as JSON Lines under ``root/run_date=<d>``, replacing only those dates.

    JSON Lines (not one array per file) keeps the landing splittable.  Dynamic
    partition overwrite replaces exactly the dates present in ``items``.
    """
    (items.hint("rebalance", run_date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(run_date_col).json(root))


def read_landing_json(spark: SparkSession, root: str) -> DataFrame:
    """Read a JSON Lines landing folder back as ``(run_date, landed_at, payload)`` rows.

    Each line is kept as raw text (no inference); ``landed_at`` is the file's
    modification time.
    """
    text = spark.read.option("basePath", root).text(root)
    return text.select(
        F.col("run_date").cast("date").alias("run_date"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def read_json_array_files(spark: SparkSession, path: str, run_date) -> DataFrame:
    """Read landing files that hold one JSON array of items each, as landing rows.

    Older landings were written as a single indented array per run date.  A
    multi-line JSON file cannot be split, so each file is one task; the
    array is exploded into one landing row per element, re-serialized with
    ``to_json`` of the element as a variant so that every field keeps its
    JSON type for the readability checks.  New landings are JSON Lines
    (:func:`write_landing_json`), which split freely.
    """
    files = spark.read.text(path, wholetext=True)
    elements = files.select(
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.explode_outer(F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>"))
        .alias("item"))
    return elements.select(F.lit(run_date).cast("date").alias("run_date"), "landed_at",
                           F.to_json("item").alias("payload"))


def items_as_landing(items: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Turn typed item rows (with ``run_date``) into landing rows with JSON payloads."""
    cols = [c for c in items.columns if c != "run_date"]
    ts = landed_at if landed_at is not None else F.current_timestamp()
    return items.select(
        F.col("run_date"), ts.alias("landed_at"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("payload"))


__all__ = [
    "NOT_OBJECT", "WRONG_TYPE", "corrupt_rows", "for_run_dates", "items_as_landing",
    "landing_status", "parse_payloads", "read_landing", "read_landing_json",
    "read_landing_wide", "write_landing_json",
]


# --- Reference SQL (DuckDB) over the landed_items table, used as tests --------------------

def _sql_field_ok(name: str, dtype: DataType) -> str:
    t = f"json_type(payload, '$.{name}')"
    if isinstance(dtype, LongType):
        cast = f"TRY_CAST(json_extract_string(payload, '$.{name}') AS BIGINT)"
        return (f"(coalesce({t}, 'NULL') = 'NULL' OR "
                f"({t} IN ('BIGINT', 'UBIGINT') AND {cast} IS NOT NULL))")
    return f"(coalesce({t}, 'NULL') IN ('NULL', 'VARCHAR'))"


def _sql_field_value(name: str, dtype: DataType) -> str:
    raw = f"json_extract_string(payload, '$.{name}')"
    if isinstance(dtype, LongType):
        return f"CASE WHEN readable THEN TRY_CAST({raw} AS BIGINT) END AS \"{name}\""
    return f"CASE WHEN readable THEN {raw} END AS \"{name}\""


def parsed_landing_sql(fields: Sequence[tuple[str, DataType]] = RAW_FIELDS,
                       source: str = "landed_items") -> str:
    """DuckDB query giving the parsed landing rows, with ``readable`` and ``reason``."""
    checks = " AND ".join(_sql_field_ok(n, t) for n, t in fields)
    values = ",\n       ".join(_sql_field_value(n, t) for n, t in fields)
    return f"""
SELECT run_date, landed_at, payload,
       {values},
       readable,
       CASE WHEN NOT is_obj THEN 'not_object' WHEN NOT readable THEN 'wrong_type' END AS reason
FROM (
  SELECT *, coalesce(CASE WHEN is_obj THEN {checks} END, false) AS readable
  FROM (
    SELECT run_date, landed_at, payload,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END,
                    false) AS is_obj
    FROM {source}))
"""


PARSED_LANDING_SQL = parsed_landing_sql()

READ_LANDING_SQL = f"""
SELECT run_date, landed_at, id, type, title, "by", score, time, url, readable
FROM ({PARSED_LANDING_SQL})
"""

CORRUPT_LANDING_ROWS_SQL = f"""
SELECT run_date, landed_at, payload, reason
FROM ({PARSED_LANDING_SQL}) WHERE NOT readable
"""

LANDING_STATUS_SQL = f"""
SELECT run_date, count(*) AS total_rows, count(*) FILTER (WHERE readable) AS readable,
       count(*) FILTER (WHERE NOT readable) AS unreadable,
       count(*) FILTER (WHERE readable) >= 400 AND count(*) FILTER (WHERE NOT readable) = 0
         AS can_skip
FROM ({PARSED_LANDING_SQL}) GROUP BY run_date
"""
