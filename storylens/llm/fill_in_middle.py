"""Rearrange documents for training a model to fill in the middle of a text.

A document is a piece table: descriptors ``(buffer, start, end)`` over two buffers that never change, its
text and the marks.  Cutting the document splits a descriptor, an arrangement permutes descriptors, and the
inverse permutation restores the text.  Digests read the descriptors one after the other, so no
rearranged copy of a text is built for them.

Where to cut, and whether to rearrange, depends on a document's id and a seed alone: reruns agree.

Defined results: NULL text is an empty text; empty texts and texts that hold a mark stay plain; repeated
rows come out alike; a NULL id is cut like an empty one; an empty table gives no rows; columns named like a
result column are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storylens.llm.common import packed, with_new

# What stands before the prefix, the middle and the suffix of a document.
MARKS = ("<P>", "<M>", "<S>")
# The order in which a form puts prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
# The two buffers that a descriptor can point into.
TEXT, SIGNS = 0, 1


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


class PieceTable:
    """A document as pieces of its text and of the marks."""

    def __init__(self, text: str, pieces: list[Piece] | None = None):
        self.buffers = (text, "".join(MARKS))
        self.pieces = [Piece(TEXT, 0, len(text))] if pieces is None else pieces

    def cut(self, *places: int) -> PieceTable:
        """Split at ascending places in the document; a piece may become empty."""
        pieces, at = [], 0
        places = iter([*places, None])
        place = next(places)
        for buffer, start, end in self.pieces:
            while place is not None and place <= at + end - start:
                middle = start + place - at
                pieces.append(Piece(buffer, start, middle))
                start, at, place = middle, place, next(places)
            pieces.append(Piece(buffer, start, end))
            at += end - start
        return PieceTable(self.buffers[TEXT], pieces)

    def arranged(self, form: str) -> PieceTable:
        """The three parts in the order of ``form``, each behind its mark."""
        pieces, at = [], np.cumsum([0, *map(len, MARKS)]).tolist()
        for part in FORMS[form]:
            pieces += [Piece(SIGNS, at[part], at[part + 1]), self.pieces[part]]
        return PieceTable(self.buffers[TEXT], pieces)

    def restored(self, form: str) -> PieceTable:
        """The inverse of ``arranged``: the parts in their first order, without marks."""
        parts = self.pieces[1::2]
        return PieceTable(self.buffers[TEXT], [parts[FORMS[form].index(part)] for part in range(len(MARKS))])

    def strings(self) -> Iterator[str]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.strings():
            digest.update(part.encode())
        return digest.hexdigest()


def read_arranged(output: str, form: str) -> PieceTable:
    """The piece table of an arranged text, whose marks tell where its parts begin."""
    places, at = [], 0
    for part in FORMS[form]:
        at = output.index(MARKS[part], at)
        places += [at, at + len(MARKS[part])]
        at = places[-1]
    # The first mark begins the text, so the first cut leaves nothing before it.
    table = PieceTable(output).cut(*places)
    return PieceTable(output, table.pieces[1:])


def unit_starts(text: str) -> np.ndarray:
    """Where the units of a text begin: a run of the letters A-Z is one unit, so is any other character."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letter = (codes | 32) - np.uint32(ord("a")) < 26
    return np.flatnonzero(~letter | ~np.concatenate(([False], letter[:-1])))


def chosen(doc_id: str, seed: str) -> list[int]:
    """Four evenly spread 32-bit numbers that belong to a document."""
    spread = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(spread[i:i + 8], 16) for i in range(0, 32, 8)]


def arrange(doc_id: str, text: str, seed: str, percent: int, spm_percent: int) -> tuple[PieceTable, dict]:
    """A document's piece table as it should be trained on, with its measures."""
    table, starts = PieceTable(text), unit_starts(text)
    n = len(starts)
    first, second, rearranged, suffix_first = chosen(doc_id, seed)
    about = {"n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None}
    if not text or any(mark in text for mark in MARKS) or rearranged % 100 >= percent:
        return table, about
    low, high = (int(starts[k]) if k < n else len(text) for k in sorted((first % (n + 1), second % (n + 1))))
    about |= {"form": "spm" if suffix_first % 100 < spm_percent else "psm", "prefix_chars": low,
              "middle_chars": high - low}
    return table.cut(low, high).arranged(about["form"]), about


def rearrange(docs: DataFrame, seed: str = "1", percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the text to train on in ``output`` and its ``output_sha256``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of those with the suffix first.  ``n`` is the
    number of units of the text, ``form`` how it was arranged (``plain``, ``psm`` or ``spm``), and
    ``prefix_chars`` and ``middle_chars`` where it was cut (NULL if plain).
    """
    shape = ("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")

    @F.pandas_udf(shape)
    def arranged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts):
                table, about = arrange(doc_id, text, seed, percent, spm_percent)
                rows.append(about | {"output": "".join(table.strings()), "output_sha256": table.sha256()})
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
            yield found.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce("text", F.lit(""))
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(packed(docs).alias("doc"), arranged(doc_id, text).alias("a"))
    return with_new(rows, "doc", **{c: F.col(f"a.{c}") for c in (
        "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256")})


@F.pandas_udf(StringType())
def restored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Column function: the original text from ``output`` and ``form``, nothing else."""
    for outputs, forms in batches:
        yield pd.Series([o if f == PLAIN else "".join(read_arranged(o, f).restored(f).strings())
                         for o, f in zip(outputs, forms)], dtype="object")
