"""Appending new stories to a table in an external SQL database over JDBC.

The database keeps the stories table's key; this job only sends rows whose
id the table does not hold yet.  Stored ids are read in parallel slices of
the id range (``numPartitions`` range queries), anti-joined with the batch's
first landings, and the new rows are appended in parallel JDBC batches.
One writer per table is assumed: a concurrent writer could insert an id
between the read and the append, which the table's key then rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storylens.operators import load


def stored_ids(spark, url: str, table: str, properties: dict, num_partitions: int = 1,
               id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """The ids already in the database table, read in ``num_partitions`` id ranges."""
    query = f"(SELECT id FROM {table}) stored_ids"
    if num_partitions > 1 and id_bounds:
        return spark.read.jdbc(url, query, column="id", lowerBound=id_bounds[0],
                               upperBound=id_bounds[1], numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, query, properties=properties)


def append_new_stories(batch: DataFrame, url: str, table: str, properties: dict,
                       num_partitions: int = 1,
                       id_bounds: tuple[int, int] | None = None) -> load.LoadResult:
    """Validate ``batch``, then append the first landing of every id the table lacks."""
    spark = batch.sparkSession
    report = load.conform_report(batch).first().asDict()
    violations = {k: report[k] for k in report if k not in ("batch_rows", "ok")}
    existing = stored_ids(spark, url, table, properties, num_partitions, id_bounds)
    before = existing.count()
    if not report["ok"]:
        return load.LoadResult(False, before, 0, report["batch_rows"], before, violations)
    rows = load.as_story_rows(load.new_rows(batch, existing))
    written = Observation("jdbc_append")
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.jdbc(
        url, table, mode="append", properties=properties)
    inserted = int(written.get["n"])
    return load.LoadResult(True, before, inserted, report["batch_rows"] - inserted,
                           before + inserted, violations)
