"""Draw the documents that resemble a target corpus, by importance resampling over hashed word features.

A text is read as UTF-8 bytes: one table of 256 entries puts A-Z in lower case and blanks everything that is
neither a letter, a digit nor part of a non-ASCII character, and splitting gives the words.  The checksum of
a word seeds that of the next, which extends runs of words without joining them.  Counters reduce each
batch to counts per bucket, so only one row per task and bucket is shuffled.

A bucket's gain says how much more frequent its features are in the target than in the documents.  A
document's weight is the sum over its features.  Adding Gumbel noise and taking the highest scores draws
without replacement with probabilities that follow the weights.

Defined results: NULL and blank texts have no features and weight 0; repeated rows get equal scores and may
both be drawn; an empty target makes the rarer buckets gain; an empty table gives no rows; columns named like
a result column are replaced.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed, packed, with_new

BUCKETS = 10_000


def _kept(byte: int) -> int:
    """What a byte becomes: capitals turn small; digits, letters and non-ASCII bytes stay; the rest is blank."""
    char = chr(byte)
    if byte < 128 and not char.isalnum():
        return ord(" ")
    return ord(char.lower()) if byte < 128 else byte


BYTES = bytes(map(_kept, range(256)))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(BYTES).split()


def features(words: list[bytes], longest: int = 1) -> list[int]:
    """Checksums of all runs of 1 to ``longest`` consecutive words, joined by one space."""
    runs = found = list(map(crc32, words))
    following = [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):
        runs = list(map(crc32, following[n:], runs))
        found = found + runs
    return found


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; at most ``buckets`` numbers reach the driver."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                seen.update(features(words_of(text), longest))
            hashes = np.fromiter(seen.keys(), np.int64, len(seen)) % buckets
            np.add.at(totals, hashes, np.fromiter(seen.values(), np.int64, len(seen)))
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "n": totals[held]})

    out = np.zeros(buckets, dtype=np.int64)
    found = docs.select("text").mapInPandas(counted, "bucket int, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the log of its share of the target over its share of the source, rounded down."""
    all_source, all_target = (float(c.sum() + len(c)) for c in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.astype(float), target.astype(float))], dtype=np.int64)


def noise(doc_id: str, seed: str) -> int:
    """Gumbel noise of a document, in thousandths, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def weigh(docs: DataFrame, gain: np.ndarray, seed: str, longest: int = 1) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    columns = ["n_words", "n_features", "weight", "score"]

    @F.pandas_udf(", ".join(f"{c} long" for c in columns))
    def weighed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = np.zeros((len(ids), 4), dtype=np.int64)
            for i, (doc_id, text) in enumerate(zip(ids, texts)):
                words = words_of(text)
                found = features(words, longest)
                weight = gain[np.fromiter(found, np.int64, len(found)) % len(gain)].sum()
                rows[i] = len(words), len(found), weight, weight + noise(doc_id, seed)
            yield pd.DataFrame(rows, columns=columns)

    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(packed(docs).alias("doc"), weighed(doc_id, "text").alias("w"))
    return with_new(rows, "doc", **{c: F.col(f"w.{c}") for c in columns})


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``weighed`` with ``rank``: 1, 2, 3... for the drawn rows, highest score first, NULL for the others.

    ``percent`` of the rows with ``least_words`` or more are drawn.  They are sorted in ranges, each written
    by a task of its own; a row's rank is its place in its range plus the sizes of the ranges before.
    """
    rows = weighed.select(packed(weighed).alias("doc"), "n_words", "score", "doc_id")
    long_enough = F.col("n_words") >= least_words
    order = [F.desc("score"), F.asc("doc_id")]
    ordered = checkpointed(rows.where(long_enough).repartitionByRange(*order).sortWithinPartitions(*order)
                           .select("doc", F.monotonically_increasing_id().alias("place")))
    # The upper bits of a place number the range, the lower 33 the row in it.
    sizes = ordered.groupBy(F.shiftright("place", 33).alias("range")).count().orderBy("range").collect()
    wanted = sum(n for _, n in sizes) * percent // 100
    before, start = {}, 0
    for number, n in sizes:
        before[number], start = start, start + n
    starts = weighed.sparkSession.createDataFrame(list(before.items()), "range long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.withColumn("range", F.shiftright("place", 33)).join(F.broadcast(starts), "range")
    drawn = ranked.select("doc", F.when(rank <= wanted, rank).alias("rank"))
    others = rows.where(~F.coalesce(long_enough, F.lit(False))).select("doc", F.lit(None).cast("long").alias("rank"))
    return with_new(drawn.unionByName(others), "doc", rank=F.col("rank"))


def resample(docs: DataFrame, target: DataFrame, seed: str = "2024", percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Rank the documents drawn to resemble the texts of ``target``.

    ``docs`` needs ``doc_id`` and ``text``; the result has its other columns, those of ``weigh``, and ``rank``.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = weigh(docs, gain, seed, longest)
    return draw(checkpointed(weighed.drop("text")), percent, least_words)
