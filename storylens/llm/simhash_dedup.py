"""Near-duplicate documents by SimHash, found through deletion variants of fingerprint segments.

A fingerprint holds, per bit, the majority over the hashes of a text's word shingles.  Two
fingerprints within ``max_bits`` differing bits, cut into more than ``max_bits / 2`` segments, differ
by at most one bit in some segment.  So every segment is indexed once per bit position with that bit
left out: segments at most one bit apart share such a variant.  An equality join on the variants finds
the candidates and the bit distance decides.

Equal fingerprints are merged before the join, so a group of copies of any size counts once, and each
pair is produced by one variant only.

Defined results: NULL and blank texts have fingerprint 0 and link with each other like any texts;
repeated rows fall into one group; an empty table gives no rows; columns named like a result column are
replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed, packed, with_new
from storylens.llm.components import connected_components

BITS = 64
# Hashes whose bits are added up at a time; bounds the memory for very long texts.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case; shingles are joined by one space and
    hashed with XXH64, seed 42.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    ends = (ends - 1)[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:z], 42) for a, z in zip(starts.tolist(), ends)], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text column as BIGINT."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return of(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(lowest bit, width)`` of the fewest segments of which one differs by at most one bit."""
    count = max_bits // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, z - a) for a, z in zip(edges, edges[1:])]


def _variants(value: Column, parts: list[tuple[int, int]]) -> Column:
    """One struct per bit position: the position, and its segment's value with that bit cleared."""
    made = []
    for low, width in parts:
        segment = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))
        made += [F.struct(F.lit(low + i).alias("bit"),
                          segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << i))).alias("rest"))
                 for i in range(width)]
    return F.array(*made)


def _first_variant(differing: Column, parts: list[tuple[int, int]]) -> Column:
    """The lowest bit position at which two fingerprints, given their differing bits, share a variant."""
    first = F.lit(None).cast("int")
    for low, width in reversed(parts):
        segment = F.shiftrightunsigned(differing, low).bitwiseAND(F.lit((1 << width) - 1))
        # A single differing bit is the only one whose removal makes the segments equal.
        place = low + F.when(segment == 0, 0).otherwise(F.bit_count(segment - 1))
        first = F.when(F.bit_count(segment) <= 1, place).otherwise(first)
    return first


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Every pair of different fingerprints at most ``max_bits`` apart: ``(a, b)`` with a < b, once each.

    ``prints`` has one BIGINT column ``fp`` without repeats.
    """
    parts = segments(max_bits)
    index = prints.select("fp", F.explode(_variants(F.col("fp"), parts)).alias("v")).select(
        F.col("v.bit").alias("bit"), F.col("v.rest").alias("rest"), "fp")
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = ((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
            & (_first_variant(differing, parts) == F.col("bit")))
    return left.join(right, ["bit", "rest"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, max_bits: int = 4) -> DataFrame:
    """``docs`` with its near-duplicate groups: linked fingerprints and everything reachable through them.

    ``docs`` needs ``doc_id`` and ``fp``, its ``fingerprint``; it is read twice, so checkpoint narrow
    input first.  Added: ``fingerprint`` (16 hex digits), ``group_id`` (BIGINT, equal within a group) and
    ``component_id`` (the group's smallest ``doc_id``).
    """
    known = checkpointed(docs.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    roots = connected_components(near_links(known.select("fp"), max_bits)).toDF("fp", "root")
    # Only fingerprints that more than one document stands behind need looking up.
    shared = known.join(roots, "fp", "left").where("root IS NOT NULL OR copies > 1").select(
        "fp", F.coalesce("root", "fp").alias("root"), "least")
    groups = shared.groupBy("root").agg(F.min("least").alias("component"))
    lookup = shared.join(groups, "root").select(F.col("fp").alias("shared_fp"), "root", "component")
    rows = docs.select(packed(docs, "fp").alias("doc"), "doc_id", "fp")
    found = rows.join(lookup, F.col("fp") == F.col("shared_fp"), "left")
    return with_new(found, "doc", fingerprint=F.lower(F.lpad(F.hex("fp"), 16, "0")),
                    group_id=F.coalesce("root", "fp"), component_id=F.when(
                        F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``."""
    marked = docs.select(packed(docs).alias("kept"), "doc_id",
                         fingerprint(F.col("text"), shingle).alias("fp"))
    first = near_duplicates(marked, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Repeated rows and NULL ids can leave several; the group's key settles it.
    return first.select("group_id", "kept").dropDuplicates(["group_id"]).select("kept.*")
