"""Toxicity by a chain of classifiers.

Categories are predicted one after the other by linear models over the words of a text.  Each model
also sees the probabilities that the earlier ones gave.  When fitting, those come from models that have
not seen the document (out-of-fold), so that a later model does not trust them more than it should.

Labelled data often says only whether a document is toxic.  Finer categories are then found in the toxic
documents of each language: the terms that tell them from others fall into two kinds by the documents that
they share, and a toxic document is of a kind when it holds one of its terms.

Defined results: NULL and blank texts are scored as texts without words; repeated rows get equal scores;
an empty table gives no rows; columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import packed, sampled_texts, with_new

KINDS = ["kind_1", "kind_2"]
CHAIN = [*KINDS, "toxic"]
WORDS = re.compile(r"[^\W\d_]+").findall
# Abuse is compounded and inflected, so the first letters of a longer word count as well.
STEM = 5


def terms(text: str | None) -> set[str]:
    """The words of a text in lower case, and the beginnings of longer ones, marked with a star."""
    words = set(WORDS((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _linear(x: np.ndarray, y: np.ndarray, decay: float = 3e-4, steps: int = 400) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 1 / (0.25 * (x ** 2).sum() / len(x) + decay)
    w = v = np.zeros(x.shape[1])
    for t in range(steps):
        new = v + rate * (x.T @ (y - _logistic(x @ v)) / len(x) - decay * v)
        w, v = new, new + t / (t + 3) * (new - w)
    return w


@dataclass
class Chain:
    """``places`` of known words, and per category the weights of words, earlier answers and bias."""
    places: dict[str, int]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def features(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.places)))
        for i, text in enumerate(texts):
            for word in self.places.keys() & terms(text):
                found[i, self.places[word]] = 1.0
        return found

    def predict(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """The probability of every category, in the order of the chain."""
        seen, out = self.features(texts), {}
        for category, w in self.weights.items():
            out[category] = _logistic(seen @ w[:-1] + w[-1])
            seen = np.column_stack([seen, out[category]])
        return out


def vocabulary(texts: list[str | None], toxic: np.ndarray, words: int, least: int = 3) -> list[str]:
    """The words whose presence tells toxic documents and others apart best, for their frequency."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        counts[int(label)].update(terms(text))
    sizes = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    def apart(w: str) -> float:
        p, q = counts[1][w] / sizes[1], counts[0][w] / sizes[0]
        return (p - q) ** 2 / (p + q)
    known = [w for w in counts[0].keys() | counts[1].keys() if counts[0][w] + counts[1][w] >= least]
    return sorted(known, key=lambda w: (-apart(w), w))[:words]


def kinds(held: list[set[str]], toxic: np.ndarray, most: int = 60, least: int = 3) -> np.ndarray:
    """Which of the two kinds each document of one language is of, from its terms: a row per document.

    The most telling term stands for the first kind, a telling one that shares few documents with it for the
    second; every other telling term joins the nearer.
    """
    out = np.zeros((len(held), len(KINDS)))
    bad = np.flatnonzero(toxic)
    counts = Counter(w for i in bad for w in held[i])
    clean = Counter(w for i in np.flatnonzero(toxic == 0) for w in held[i] & counts.keys())
    share = lambda w: (counts[w] / len(bad), clean[w] / max(1, len(held) - len(bad)))
    telling = {w: p - q for w, n in counts.items() if n >= least for p, q in [share(w)] if p > 5 * q}
    chosen = sorted(telling, key=lambda w: (-telling[w], w))[:most]
    if not chosen:
        return out
    has = np.array([[w in held[i] for w in chosen] for i in bad], dtype=float)
    both = has.T @ has
    near = both / (both.diagonal()[:, None] + both.diagonal() - both)
    other = np.argmax(np.array([telling[w] for w in chosen]) * (1 - near[0]))
    second = near[:, other] > near[:, 0]
    out[bad, 0], out[bad, 1] = has[:, ~second].any(axis=1), has[:, second].any(axis=1)
    return out


def fit(texts: list[str | None], labels: dict[str, np.ndarray], languages: list[str], words: int = 200,
        folds: int = 5) -> Chain:
    """Fit the chain in the order of ``labels``; the last category picks ``words`` words per language."""
    toxic, chosen = list(labels.values())[-1], set()
    for language in set(languages):
        at = [i for i, own in enumerate(languages) if own == language]
        chosen.update(vocabulary([texts[i] for i in at], toxic[at], words))
    chain = Chain({w: i for i, w in enumerate(sorted(chosen))})
    x = chain.features(texts)
    fold = np.arange(len(texts)) % folds
    for category, y in labels.items():
        chain.weights[category] = _linear(x, y)
        unseen = np.zeros(len(texts))
        for k in range(folds):
            w = _linear(x[fold != k], y[fold != k])
            unseen[fold == k] = _logistic(x[fold == k] @ w[:-1] + w[-1])
        x = np.column_stack([x, unseen])
    return chain


def fit_sample(docs: DataFrame, labels: DataFrame, documents: int = 400) -> Chain | None:
    """Fit on up to ``documents`` texts of ``docs`` per language and value of ``toxic`` in ``labels``.

    A column ``lang`` of ``docs`` tells the languages apart, so that small ones count as well; without it all
    documents are of one.  None without labels.
    """
    labelled = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    labelled = docs.select("doc_id", lang.alias("lang")).join(labelled, "doc_id").withColumn(
        "stratum", F.concat_ws(" ", F.col("toxic").cast("string"), "lang"))
    rows = sampled_texts(docs, labelled, "stratum", documents)
    if not rows:
        return None
    rows.sort(key=lambda r: r["_spot"])
    texts, toxic = [r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=float)
    held = [terms(t) for t in texts]
    found = np.zeros((len(rows), len(KINDS)))
    for language in {r["lang"] for r in rows}:
        at = [i for i, r in enumerate(rows) if r["lang"] == language]
        found[at] = kinds([held[i] for i in at], toxic[at])
    return fit(texts, dict(zip(KINDS, found.T)) | {"toxic": toxic}, [r["lang"] for r in rows])


def classify(docs: DataFrame, chain: Chain | None, threshold: float = 0.3) -> DataFrame:
    """``docs`` with a probability per category of ``CHAIN`` and ``is_toxic``; 0 without a model."""
    @F.pandas_udf(", ".join(f"{c} double" for c in CHAIN))
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield (pd.DataFrame(chain.predict(list(texts)))[CHAIN] if chain
                   else pd.DataFrame(0.0, index=range(len(texts)), columns=CHAIN))
    rows = docs.select(packed(docs).alias("doc"), scored("text").alias("s"))
    return with_new(rows, "doc", **{c: F.col(f"s.{c}") for c in CHAIN},
                    is_toxic=F.col("s.toxic") >= threshold)
