"""Pack tokenised documents into training sequences by fitted patterns.

A pattern is a few document lengths that fill a sequence exactly.  Non-negative least squares chooses
how often to use each pattern so that together they consume the histogram of lengths; the rounded
counts are applied and what remains is packed best-fit, longest first.  All of this happens on the
histogram, which has one entry per length up to the sequence size however many documents there are.
Then each document looks up its sequence from its length and its rank among documents of that length.

Defined results: NULL text is an empty text, which is the end token alone; repeated rows are packed
separately; an empty table gives no rows; columns of the input named like a result column are replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storylens import session
from storylens.llm.common import checkpointed, packed, with_new

END = 0
# Words whose token ids a worker remembers before it starts afresh.
REMEMBERED = 400_000
# Documents whose token ids a worker holds at a time.
GROUP = 128


class Encoder:
    """Token ids of a text by a ``tokenizers`` file, as little-endian unsigned 32-bit numbers.

    The tokenizer splits at white space first, so each word is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for words that need neither be normalised nor split, which is most of the work.
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.words = re.compile(r"[^ \t-\r]+").findall

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        # The tokenizer ignores case; only these two could come out otherwise.
        if "\u03a3" not in text and "<|" not in text:
            text = text.lower()
        # Python also splits at four control characters that are part of a word for the tokenizer.
        words = self.words(text) if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                self.learn(set(words))
            else:
                self.learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.known.__getitem__, words)
        return b"".join(found)

    def learn(self, words: set[str]) -> None:
        """Encode new words; a full stop or comma after a letter is a token of its own."""
        # In lower case, as the tokenizer sees them: a capital can turn into a letter and a mark.
        ended = {w for w in words if w[-1] in ".," and w.lower()[-2:-1].isalpha()}
        plain = {w for w in words - ended | {w[:-1] for w in ended} | {".", ","} if w not in self.known}
        letters = {w for w in plain if w.isalpha() and w.islower() and is_normalized("NFC", w)}
        for tokenizer, part in ((self.bare, list(letters)), (self.tokenizer, list(plain - letters))):
            for word, encoding in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("I", encoding.ids).tobytes()
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """The worker's encoder; the words it has learned serve all tasks that the worker runs."""
    return Encoder(path)


def narrowed(ids: bytes) -> bytes:
    """The same token ids as 16-bit numbers when all of them fit, which halves what is written and moved."""
    wide = np.frombuffer(ids, dtype="<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def tokenize(docs: DataFrame, tokenizer: str, size: int = 2048, narrow: bool = False) -> DataFrame:
    """The token pieces of each document: ``docs`` without ``text``, plus ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids, the last piece ending with token 0.  Only
    documents longer than ``size`` tokens are cut.  ``tokenizer`` is a file readable by all executors.
    With ``narrow``, pieces whose ids all fit hold 16-bit numbers instead.
    """
    shape = T.ArrayType(T.StructType([
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]))
    end = np.array([END], dtype="<u4").tobytes()

    @F.pandas_udf(shape)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(tokenizer)
        for texts in batches:
            for first in range(0, len(texts), GROUP):
                cut = []
                for text in texts.iloc[first:first + GROUP]:
                    ids = encoder.encode(text) + end
                    cut.append([{"piece": n, "start": n * size, "length": len(part) // 4,
                                 "ids": narrowed(part) if narrow else part}
                                for n, part in enumerate(ids[a:a + 4 * size] for a in range(0, len(ids), 4 * size))])
                yield pd.Series(cut)

    rows = docs.select(packed(docs, "text").alias("doc"), F.explode(pieces("text")).alias("p"))
    return with_new(rows, "doc", piece=F.col("p.piece"), start=F.col("p.start"), length=F.col("p.length"),
                    ids=F.col("p.ids"))


def candidate_patterns(counts: np.ndarray, size: int, most: int) -> np.ndarray:
    """Length triples (0: none) that fill ``size`` exactly, made of lengths that occur.

    All pairs, then triples whose two smaller parts come from an even spread over the occurring lengths.
    """
    present = np.flatnonzero(counts)
    has = counts > 0
    pairs = [(a, size - a, 0) for a in present if a <= size - a and size - a > 0 and has[size - a]]
    spread = present[np.unique(np.linspace(0, len(present) - 1, most).astype(int))] if len(present) else present
    triples = [(a, b, size - a - b) for a in spread for b in spread
               if a <= b <= size - a - b and has[size - a - b]]
    whole = [(size, 0, 0)] if has[size] else []
    return np.array(whole + pairs + triples, dtype=np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram of lengths.

    Accelerated projected gradient; rows of ``patterns`` are the non-zero entries of the matrix.
    """
    used = (patterns > 0).astype(float)
    size = len(counts)
    target = counts.astype(float)
    target[0] = 0

    def consumed(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), minlength=size)

    # The largest column sum times the largest row sum bounds the curvature.
    rate = 1.0 / (3.0 * max(consumed(np.ones(len(patterns))).max(), 1.0))
    x = y = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        off = consumed(y) - target
        moved = np.maximum(0.0, y - rate * (off[patterns] * used).sum(axis=1))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        y = moved + (pace - 1) / faster * (moved - x)
        x, pace = moved, faster
    return x


def plan(counts: np.ndarray, size: int, most: int = 120) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: sequences that hold exactly the documents of the histogram ``counts``."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    made: list[tuple[tuple[int, ...], int]] = []
    patterns = candidate_patterns(left, size, most)
    if len(patterns):
        wanted = np.floor(fit_counts(patterns, left) + 1e-6).astype(np.int64)
        for at in np.argsort(-wanted, kind="stable"):
            if wanted[at] < 1:
                break
            lengths, need = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            times = int(min(wanted[at], (left[lengths] // need).min()))
            if times > 0:
                left[lengths] -= need * times
                made.append((tuple(int(x) for x in patterns[at] if x), times))
    return made + best_fit(left, size)


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: equal sequences are handled together, however many."""
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        todo = int(left[length])
        space = length
        while todo and space <= size:
            if not room[space]:
                space += 1
                continue
            held, times = room[space].pop()
            used = min(times, todo)
            if times > used:
                room[space].append((held, times - used))
            room[space - length].append((held + (length,), used))
            todo -= used
            # What was just filled may take another of this length.
            space = max(length, min(space, space - length))
        each = size // length
        if todo // each:
            room[size - each * length].append(((length,) * each, todo // each))
        if todo % each:
            room[size - todo % each * length].append(((length,) * (todo % each), 1))
    return [group for groups in room for group in groups]


def _places(sequences: list[tuple[tuple[int, ...], int]]) -> list[tuple]:
    """Rows ``(length, first, until, each, sequence, offsets)`` that tell a document its place.

    Documents of ``length`` with ranks from ``first`` to ``until`` go ``each`` to a sequence, from number
    ``sequence`` on, at ``offsets``.
    """
    rows, ranks, number = [], {}, 0
    for lengths, times in sequences:
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).tolist()
        for length in sorted(set(lengths)):
            offsets = [int(o) for o, n in zip(starts, lengths) if n == length]
            first = ranks.get(length, 0)
            ranks[length] = first + times * len(offsets)
            rows.append((length, first, ranks[length], len(offsets), number, offsets))
        number += times
    return rows


def pack(pieces: DataFrame, size: int = 2048, spread: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in about as few sequences of ``size`` as possible.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``size``); it is read twice, so pass it checkpointed.
    """
    # One length may hold most documents, so ranks are counted within parts and then added up.
    rows = pieces.select(packed(pieces).alias("doc"), F.col("length").cast("long").alias("length"),
                         F.xxhash64("doc_id", "piece").alias("h")).withColumn("part", F.pmod("h", F.lit(spread)))
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("length", "part").orderBy("h")) - 1)
    parts = rows.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    places = pieces.sparkSession.createDataFrame(
        _places(plan(histogram, size)), "l long, first long, until long, each int, base long, offsets array<long>")
    rank = F.col("n") + F.col("earlier")
    nth = F.col("rank") - F.col("first")
    placed = (ranked.join(offsets.drop("count"), ["length", "part"]).withColumn("rank", rank)
              .join(F.broadcast(places), (F.col("length") == F.col("l")) & (F.col("rank") >= F.col("first"))
                    & (F.col("rank") < F.col("until"))))
    return with_new(placed, "doc", sequence_id=F.col("base") + F.expr("(rank - first) div each"),
                    offset=F.get("offsets", F.pmod(nth, F.col("each")).cast("int")))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Where each piece of a document goes: ``docs`` without ``text``, plus the columns of ``tokenize`` and
    ``pack``, with the checksum ``ids_crc32`` in place of the ids.

    This is the plan alone; ``training_sequences`` gives the sequences themselves.
    """
    pieces = tokenize(docs, tokenizer, size)
    return pack(checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), size)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _joined(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The ids of a sequence from those of its pieces and their lengths, which tell how wide an id is."""
    for ids, lengths in batches:
        for first in range(0, len(ids), GROUP):
            part = slice(first, first + GROUP)
            yield pd.Series([np.concatenate([np.frombuffer(b, f"<u{len(b) // n}").astype(np.int32)
                                             for b, n in zip(*row)])
                             for row in zip(ids.iloc[part], lengths.iloc[part])])


def training_sequences(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """The packed sequences of ``docs`` (``doc_id``, ``text``), one per row.

    ``ids`` holds the token ids, at most ``size``, and ``pieces`` says in order which part of which document
    lies at which ``offset``.  The pieces are written once to the shared checkpoint folder, so that counting
    their lengths does not read the ids.
    """
    path = session.new_work_dir(docs.sparkSession, "pieces")
    tokenize(docs.select("doc_id", "text"), tokenizer, size, narrow=True).write.option(
        "compression", "zstd").parquet(path)
    placed = pack(docs.sparkSession.read.parquet(path), size)
    about = ["offset", "length", "doc_id", "piece", "start"]
    held = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*about, "ids"))).alias("p"))
    return held.select("sequence_id", _joined("p.ids", "p.length").alias("ids"),
                       F.transform("p", lambda p: F.struct(*[p[c].alias(c) for c in about])).alias("pieces"))
