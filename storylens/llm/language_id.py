"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed with every dictionary in turn and
belongs to the language whose dictionary makes it smallest; when the runner-up is nearly as small the
answer is withheld.  Texts are compressed in pieces, so that a long text cannot become its own
dictionary and every part of it counts.

Defined results: NULL texts and texts without letters are ``und`` with score 0; repeated rows get equal
answers; an empty table gives no rows; columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import bounded_sample, packed, with_new

UNKNOWN = "und"
PIECE = 4000
# Only letters, in lower case, tell languages apart.
OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    return OTHERS.sub(" ", text.lower())


def excerpt(text: Column, characters: int, parts: int = 5) -> Column:
    """A whole text, or of a longer one ``parts`` pieces spread evenly from its first to its last character."""
    size = characters // parts
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substr(
        text, (1 + F.floor(i * (F.length(text) - size) / (parts - 1))).cast("int"), F.lit(size)))
    return F.when(F.length(text) > characters, F.array_join(pieces, " ")).otherwise(text)


def fit(labelled: DataFrame, documents: int = 200, characters: int = 1500) -> dict[str, bytes]:
    """Dictionaries from ``(doc_id, text, lang)`` rows: up to ``documents`` texts a language, up to
    ``characters`` of each, from all parts of it."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "lang", excerpt(F.col("text"), characters).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in bounded_sample(rows, "lang", "doc_id", documents):
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    # Some of the text carries the label of another language by mistake; more samples outweigh it.
    return {lang: "\n".join(found).encode("utf-8", "replace") for lang, found in sorted(texts.items())
            if any(c.isalpha() for t in found for c in t)}


class Identifier:
    """Compressors per language; ``sizes`` of a text are comparable between them."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.languages = list(dictionaries)
        self.compressors = []
        for sample in dictionaries.values():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(
                level=level, dict_data=known, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        data = letters(text).encode("utf-8", "replace")
        pieces = [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
        return [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The closest language and by how much smaller it is than the next, 0 to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        order = sorted(zip(self.sizes(text), self.languages))
        margin = 1.0 if len(order) == 1 else 1.0 - order[0][0] / order[1][0]
        return order[0][1], margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``language``, ``closest`` and ``score``.

    ``score`` is the margin between the best two languages; below ``min_margin`` the ``language`` is
    ``und`` while ``closest`` still names the best guess.
    """
    @F.pandas_udf("closest string, score double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Identifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([model.identify(t) for t in texts], columns=["closest", "score"])

    rows = docs.select(packed(docs).alias("doc"), found("text").alias("f"))
    sure = F.when(F.col("f.score") >= min_margin, F.col("f.closest")).otherwise(UNKNOWN)
    return with_new(rows, "doc", language=sure, closest=F.col("f.closest"), score=F.col("f.score"))
