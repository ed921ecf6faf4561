"""Document quality from line labels: a linear-chain conditional random field.

Every line gets simple measures of its words and characters, together with those of the lines before
and after it.  The field learns, from documents labelled good or bad, how likely a line is good given its
measures and its neighbours' labels.  Forward-backward gives each line's probability, and the mean over
lines, weighted by length, is the document's; a logistic curve fitted on the same documents puts the
even chance at 0.5.

Defined results: NULL and blank texts count as one empty line and get a score; repeated rows get equal
scores; an empty table gives no rows; columns named like a result column are replaced.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import packed, sampled_texts, with_new

SYMBOLS = "#*$%&|<>"
# Lines of a training document that form one sequence.
SEQUENCE = 64


def measures(line: str) -> list[float]:
    """What a line looks like: length, capitals, symbols, exclamations, digits, repeats, word length."""
    words = line.split()
    n = len(words)
    if not n:
        return [1.0] + [0.0] * 8
    size = len(line)
    return [0.0, log1p(n) / 5, sum(map(str.isupper, words)) / n, sum(map(line.count, SYMBOLS)) / n,
            line.count("!") / n, sum(map(line.count, "0123456789")) / size,
            sum(map(operator.eq, words, words[1:])) / n, len(set(words)) / n, min(size / n, 30) / 10]


def described(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The measures of each line with its neighbours', and the lines' lengths; blank lines are left out."""
    lines = [x for x in (text or "").split("\n") if x.strip()] or [""]
    own = np.array([measures(x) for x in lines])
    around = np.zeros((len(own) + 2, own.shape[1]))
    around[1:-1] = own
    return np.hstack([np.ones((len(own), 1)), own, around[:-2], around[2:]]), np.array([len(x) + 1 for x in lines])


@dataclass
class Model:
    """``weights`` of a line's measures for "good", ``moves`` between labels, and the final curve."""
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """The probability that each line is good (forward-backward over two labels)."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        ahead, bad, good = [], 1.0, odds[0]
        ahead.append(good / (bad + good))
        for o in odds[1:]:
            g = ahead[-1]
            bad, good = (1 - g) * bb + g * gb, ((1 - g) * bg + g * gg) * o
            ahead.append(good / (bad + good))
        out, back = [0.0] * len(odds), 0.5
        for t in range(len(odds) - 1, -1, -1):
            g = ahead[t] * back
            out[t] = g / (g + (1 - ahead[t]) * (1 - back))
            good, bad = back * odds[t], 1 - back
            to_good, to_bad = gb * bad + gg * good, bb * bad + bg * good
            back = to_good / (to_good + to_bad)
        return np.array(out)

    def share(self, text: str | None) -> float:
        features, lengths = described(text)
        return float(self.good_lines(features) @ lengths / lengths.sum())

    def score(self, text: str | None) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * self.share(text) + self.shift))))


def fit(texts: list[str | None], labels: list[int], steps: int = 250, decay: float = 1e-3) -> Model:
    """Fit on whole documents; every line takes its document's label."""
    parts, wanted = [], []
    for text, label in zip(texts, labels):
        features, _ = described(text)
        for at in range(0, len(features), SEQUENCE):
            parts.append(features[at:at + SEQUENCE])
            wanted.append(label)
    longest, width = max(map(len, parts)), parts[0].shape[1]
    x = np.zeros((len(parts), longest, width))
    here = np.zeros((len(parts), longest), dtype=bool)
    for i, part in enumerate(parts):
        x[i, :len(part)], here[i, :len(part)] = part, True
    y = np.array(wanted, dtype=float)
    # Both kinds of document weigh the same; a long document does not outweigh many short ones.
    each = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) / here.sum(axis=1)
    weights, moves = np.zeros(width), np.zeros((2, 2))
    means = [np.zeros(width + 4), np.zeros(width + 4)]
    for step in range(1, steps + 1):
        lines, pairs = _expected(x @ weights, moves, here)
        grad = np.einsum("ntf,nt,n->f", x, np.where(here, y[:, None] - lines, 0), each) - decay * weights
        seen = here[:, 1:].sum(axis=1)
        true = np.zeros((len(y), 2, 2))
        true[np.arange(len(y)), y.astype(int), y.astype(int)] = seen
        turn = np.einsum("nij,n->ij", true - pairs, each) - decay * moves
        slope = np.concatenate([grad, turn.ravel()])
        means = [0.9 * means[0] + 0.1 * slope, 0.99 * means[1] + 0.01 * slope ** 2]
        move = 0.1 * means[0] / (1 - 0.9 ** step) / (np.sqrt(means[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, moves = weights + move[:width], moves + move[width:].reshape(2, 2)
    model = Model(weights, moves)
    shares = np.array([model.share(t) for t in texts])
    model.slope, model.shift = _curve(shares, np.array(labels, dtype=float))
    return model


def _expected(lean: np.ndarray, moves: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected label of every line, and expected label changes per sequence, for all sequences at once."""
    n, length = lean.shape
    emit = np.stack([np.ones_like(lean), np.exp(np.clip(lean, -30, 30))], axis=2)
    step = np.exp(moves)
    ahead, back = np.zeros((n, length, 2)), np.full((n, length, 2), 0.5)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = ahead[:, t - 1] @ step * emit[:, t]
        ahead[:, t] = np.where(here[:, t, None], now / now.sum(axis=1, keepdims=True), ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        now = (back[:, t + 1] * emit[:, t + 1]) @ step.T
        back[:, t] = np.where(here[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 0.5)
    both = ahead * back
    lines = both[:, :, 1] / both.sum(axis=2)
    joint = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return lines, (joint * here[:, 1:, None, None]).sum(axis=1)


def _curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one number, by Newton steps with a little decay."""
    x = np.column_stack([shares, np.ones_like(shares)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                             x.T @ (labels - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_sample(docs: DataFrame, labels: DataFrame, documents: int = 1500) -> Model | None:
    """Fit on up to ``documents`` texts of ``docs`` per value of ``quality`` in ``labels``; None without labels."""
    rows = sampled_texts(docs, labels.select("doc_id", "quality"), "quality", documents)
    return fit([r["text"] for r in rows], [r["quality"] for r in rows]) if rows else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is good; 0.5 without a model."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) if model else 0.5 for t in texts], dtype="float64")
    rows = docs.select(packed(docs).alias("doc"), scored("text").alias("s"))
    return with_new(rows, "doc", score=F.col("s"))
