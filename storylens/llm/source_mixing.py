"""Mix sources to target weights with a low-discrepancy schedule of equal-sized word blocks.

The mix is a sequence of slots.  Slot k has a point k/golden ratio (modulo 1), which falls into the
share of exactly one source, so any stretch of the mix is close to the wanted proportions.  The n-th
slot of a source takes the n-th block of that source: its documents in hashed order, laid end to end
and cut every ``block_words`` words.  A source whose target exceeds its size starts again.

Two-level sums and ranks keep every window small: a source that holds most documents, and so most
slots, is split into hashed buckets and slot chunks whose totals are added up first.

Defined results: documents without words (NULL or blank text) are kept with ``taken`` 0; a NULL
source is a source of its own and comes last; repeated rows are separate documents; an empty table
gives no rows.  Columns named like a result column are replaced by it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed, packed, with_new

# The golden-ratio step on a ring of 2**31 points: an odd number near 2**31 / 1.618.
RING = 1 << 31
STEP = 1_327_217_885
# Points are matched to sources by equality on this many bins of the ring.
BINS = 4096
# Slots are ranked within chunks of this many.
CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source from ``(source, source_size)`` rows.

    Sources in code point order (NULL last) get ``weights`` in turn and share ``share`` times all
    words.  No target exceeds ``most`` times its source's size; what it gives up is shared by weight
    among the others.  With caps in order of cap/weight, the level that the uncapped sources reach is
    the highest of (words left) / (weights left), so no repetition is needed.  One row per source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", turn)
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "weight", "target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slots`` slots dealt to sources in proportion to ``target``: ``(source, block, slot)``.

    ``block`` counts a source's slots from 0.
    """
    spark = targets.sparkSession
    order = Window.orderBy(F.col("source").isNull(), "source")
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    upto = F.round(F.sum("target").over(order) / total * RING).cast("long")
    shares = (targets.where("target > 0").withColumn("upto", upto)
              .withColumn("start", F.coalesce(F.lag("upto").over(order), F.lit(0).cast("long")))
              .where("upto > start")
              .withColumn("bin", F.explode(F.sequence(F.expr(f"start div {RING // BINS}"),
                                                      F.expr(f"(upto - 1) div {RING // BINS}"))))
              .select("source", "start", "upto", "bin"))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod(F.pmod("slot", F.lit(RING)) * STEP, F.lit(RING)))
              .withColumn("bin", F.expr(f"point div {RING // BINS}")))
    dealt = (points.join(shares, "bin").where("point >= start AND point < upto")
             .select("source", "slot", F.expr(f"slot div {CHUNK}").alias("chunk")))
    in_chunk = dealt.withColumn(
        "n", F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1)
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (dealt.groupBy("source", "chunk").count()
              .select(F.col("source").alias("s"), F.col("chunk").alias("c"),
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier")))
    return (in_chunk.join(chunks, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
            .select("source", (F.col("n") + F.col("earlier")).alias("block"), "slot"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block_words: int = 256, buckets: int = 1024) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words, not NULL).  Added columns:
    ``source_size`` and ``target`` of its source, ``taken`` (words the mix takes, repeats counted, at
    most ``most`` times ``size``) and ``first_slot`` (where in the mix it first appears).
    """
    order = F.xxhash64("doc_id", "size")
    rows = docs.select(packed(docs).alias("doc"), "source", "size", order.alias("h"), "doc_id")
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(buckets)))
    upto = Window.partitionBy("source", "bucket").orderBy("h", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = checkpointed(rows.withColumn("start", F.coalesce(F.sum("size").over(upto), F.lit(0)))
                        .drop("h", "doc_id"))

    filled = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = filled.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = checkpointed(source_targets(sizes, weights, share, most))
    slots = math.ceil((targets.agg(F.sum("target")).first()[0] or 0) / block_words)
    places = (filled.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "offset", "source_size",
                      "target"))
    placed = (rows.join(places, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
              .withColumn("start", F.col("start") + F.col("offset"))
              .select("doc", "source", "size", "start", "source_size", "target",
                      # Documents without words take no place; negative keys keep them apart.
                      F.when(F.col("size") > 0, F.col("start"))
                      .otherwise(-1 - F.pmod(F.xxhash64("doc.doc_id"), F.lit(1 << 20))).alias("place")))

    passes = F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    pieces = (placed.where("size > 0").select("source", "place", "size", "start", "source_size",
                                              passes.alias("pass"))
              .select("source", "place", begin.alias("a"), (begin + F.col("size")).alias("z"))
              .withColumn("block", F.explode(F.sequence(F.expr(f"a div {block_words}"),
                                                        F.expr(f"(z - 1) div {block_words}"))))
              .withColumn("words", F.least("z", (F.col("block") + 1) * block_words)
                          - F.greatest("a", F.col("block") * block_words)))
    plan = schedule(targets, slots).select(F.col("source").alias("s"), F.col("block").alias("b"), "slot")
    taken = (pieces.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
             .groupBy("source", "place").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
             .select(F.col("source").alias("s"), F.col("place").alias("p"), "taken", "first_slot"))
    mixed = placed.join(taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p")), "left")
    return with_new(mixed, "doc", source_size=F.col("source_size"), target=F.col("target"),
                    taken=F.coalesce("taken", F.lit(0)).cast("long"), first_slot=F.col("first_slot"))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself, from the result of ``mix`` over documents with ``text`` and ``size``.

    Each document appears once per time that it is taken; where the mix ends inside a document, the
    last copy holds only the words taken, with the white space between them as it was.
    """
    word_starts = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
    part = F.col("taken") - F.col("_copy") * F.col("size")
    pieces = F.split("text", word_starts)
    # White space before the first word is a piece of its own.
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (part + lead).cast("int")), "")
    whole = F.col("size") > 0
    copies = F.when(whole, F.expr("(taken + size - 1) div size")).otherwise(0)
    return (docs.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest(copies, F.lit(1)))))
            .withColumn("_copy", F.col("_copy") - 1).where("taken > 0")
            .withColumn("text", F.when(part < F.col("size"), cut).otherwise(F.col("text")))
            .drop("_copy"))
