"""Helpers shared by the corpus operators: words, column handling and cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storylens import session

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_of(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for NULL and blank texts.

    White space becomes plain spaces first: splitting at one character is much faster than at a pattern.
    """
    spaced = text_of(text)
    for c in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def count_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars`` (BIGINT); meant for short texts."""
    found = F.lit(0).cast("long")
    for c in chars:
        found = found + F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))
    return found


def word_count(text: Column) -> Column:
    """The number of words in a text (BIGINT); 0 for NULL."""
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, which cuts its lineage.

    Later plans read the written rows, so a lost executor costs no recomputation of earlier steps.
    """
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_new(docs: DataFrame, row: str, **new: Column) -> DataFrame:
    """The columns held in struct ``row`` plus ``new``; a new column replaces an old one of its name."""
    kept = [F.col(f"{row}.`{c}`").alias(c) for c in docs.schema[row].dataType.names
            if c.lower() not in {n.lower() for n in new}]
    return docs.select(*kept, *[c.alias(n) for n, c in new.items()])


def packed(docs: DataFrame, *but: str) -> Column:
    """All columns of ``docs`` in one struct, so that an operator's own names cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in but])


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> list[Row]:
    """At most ``most`` rows per value of ``label``, evenly hashed by ``key``, for fitting a model on the driver.

    Labels are counted first, so that only about the wanted rows leave the executors.
    """
    spot = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    rate = F.lit(None).cast("double")
    for value, n in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        rate = F.when(F.col(label) == value, 1.2 * most / n * (1 << 30)).otherwise(rate)
    taken: dict = {}
    found = rows.withColumn("_spot", spot).where(F.col("_spot") < rate).collect()
    for row in sorted(found, key=lambda r: (r["_spot"], str(r[key]))):
        taken.setdefault(row[label], []).append(row)
    return [row for label_rows in taken.values() for row in label_rows[:most]]


def sampled_texts(docs: DataFrame, labels: DataFrame, stratum: str, most: int) -> list[Row]:
    """``labels`` with the ``text`` of their documents, for at most ``most`` documents per value of ``stratum``.

    Ids are drawn from the narrow ``labels`` first.  Their number is bounded, so the documents are then found
    by a broadcast of the ids: no text is shuffled, and only the sample's texts leave the executors.
    """
    drawn = bounded_sample(labels, stratum, "doc_id", most)
    if not drawn:
        return []
    ids = docs.sparkSession.createDataFrame(
        [(r["doc_id"], i) for i, r in enumerate(drawn)], "doc_id long, place int")
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").collect()
    return [Row(**{**drawn[r["place"]].asDict(), "text": r["text"]})
            for r in sorted(found, key=lambda r: r["place"])]
