"""Document quality by pairwise ranking (Bradley-Terry).

Every pair of a better and a worse labelled document says that the first
should score higher.  The chance of that is the logistic function of the
difference of their scores, which are linear in features of the text; the
weights minimise the mean logistic loss of all such pairs of all labelled
documents.  A quantile of their scores is the threshold, and scores are reported so
that the threshold lies at 0.7.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfold.llm.labelled import labelled_blocks, sum_blocks
from webfold.llm.words import fold

#: The score at the threshold.
ACCEPT = 0.7
#: Bins that scores are counted in while fitting, and their width.
BINS, WIDTH = 256, 1 / 8

_UPPER = bytes(range(65, 91))
_DIGIT = bytes(range(48, 58))
_SPACE = b" \t\n\v\f\r"
_MARKS = b".,;:?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)
_BARS = b"|#*=_~<>"


def text_features(text: str | None) -> list[float]:
    """Shares of characters and words that tell running text from lists, markup, shouting and repetition."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size, n = max(1, len(raw)), max(1, len(words))
    share = lambda kind: (len(raw) - len(raw.translate(None, kind))) / size
    distinct = len(set(words))
    ends = sum(w[-1] in _SYMBOLS for w in words) / n
    shares = [share(_UPPER), share(_DIGIT), share(_SPACE), share(_MARKS), share(_SYMBOLS), share(_BARS),
              ends, sum(map(eq, words, words[1:])) / n, sum(len(w) == 1 for w in words) / n,
              1 - len(set(lines)) / max(1, len(lines)), share(b".") * size / n]
    sizes = [np.log1p(len(words)), np.log1p(distinct), np.log1p(len(raw) / n), np.log1p(n / max(1, len(lines))),
             distinct / n]
    return shares + [s ** 0.5 for s in shares] + sizes


@dataclass
class Ranking:
    """Weights of a fitted ranking: score = logistic(features @ weights + offset)."""

    weights: np.ndarray
    offset: float

    def scores(self, texts) -> np.ndarray:
        x = np.array([text_features(t) for t in texts], float).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.offset, -500, 500)))


def _products(x: np.ndarray) -> np.ndarray:
    """Sums over documents of the products of all features and a constant: their number, sums and squares in one matrix."""
    x = np.column_stack([np.ones(len(x)), x])
    return x.T @ x


def _binned(x: np.ndarray, better: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """:func:`_products` of the documents of each class in each bin of scores."""
    bins = np.clip(np.rint(x @ weights / WIDTH) + BINS // 2, 0, BINS - 1).astype(int) + BINS * better.astype(int)
    order = np.argsort(bins, kind="stable")
    out = np.zeros((2 * BINS, x.shape[1] + 1, x.shape[1] + 1))
    used, first = np.unique(bins[order], return_index=True)
    for k, rows in zip(used, np.split(order, first[1:])):
        out[k] = _products(x[rows])
    return out.reshape(2, BINS, *out.shape[1:])


def fit_ranking(features: np.ndarray, better: np.ndarray) -> Ranking:
    """:func:`fit_total` for documents in memory."""
    return fit_total(lambda part: part(features, better))


def fit_total(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray | int],
              ridge: float = 0.02) -> Ranking:
    """Fit the pairwise ranking by Newton steps on the mean logistic loss of all pairs.

    ``total(part)`` adds up ``part(features, better)`` over all documents, wherever they are.  A pair's loss depends on
    the difference of two scores only, so each step needs no pairs: it counts documents in narrow bins of
    their scores and combines the bins.  With only one class there are no pairs: every document then scores as its class says.
    """
    both = total(lambda x, y: np.stack([_products(x[y == k]) for k in (0, 1)]))
    if np.ndim(both) == 0:
        return Ranking(np.zeros(len(text_features(""))), 2.0)
    size = both[:, 0, 0]
    if not size.all():
        return Ranking(np.zeros(both.shape[-1] - 1), -2.0 if size[0] else 2.0)
    mean = both.sum(0)[0, 1:] / size.sum()
    scale = np.sqrt(np.maximum(np.diag(both.sum(0))[1:] / size.sum() - mean ** 2, 0)) + 1e-6
    centres = (np.arange(BINS) - BINS // 2) * WIDTH
    chance = 1 / (1 + np.exp(centres - centres[:, None]))  # of a better document in one bin to win over a worse one in another
    curve_of, w = chance * (1 - chance), np.zeros(len(mean))
    for _ in range(25):
        bad, good = total(lambda x, y: _binned((x - mean) / scale, y, w)) / size[:, None, None, None]
        slope = (chance - 1) @ bad[:, 0, 0] @ good[:, 0, 1:] - good[:, 0, 0] @ (chance - 1) @ bad[:, 0, 1:] + ridge * w
        across = good[:, 0, 1:].T @ curve_of @ bad[:, 0, 1:]
        curve = np.tensordot(curve_of @ bad[:, 0, 0], good[:, 1:, 1:], 1) \
            + np.tensordot(good[:, 0, 0] @ curve_of, bad[:, 1:, 1:], 1) - across - across.T + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step
        if np.abs(step).max() < 1e-3:
            break
    # as many documents are rejected as are worse; the threshold lies in the middle between two scores
    low, high = -64.0, 64.0
    for _ in range(3):
        edges = np.linspace(low, high, 1 << 14)
        below = total(lambda x, y: np.searchsorted(np.sort((x - mean) / scale @ w), edges))
        if (fits := edges[below == size[0]]).size:
            low, high = fits[0], fits[-1]
            break
        at = int(np.clip(np.searchsorted(below, size[0]), 1, len(edges) - 1))
        low, high = edges[at - 1], edges[at]
    return Ranking(w / scale, float(np.log(ACCEPT / (1 - ACCEPT)) - (low + high) / 2 - mean / scale @ w))


def train_quality(docs: DataFrame, labels: DataFrame, keep: Column) -> Ranking:
    """Fit on all labelled documents (``labels.quality``) whose id meets ``keep``; without any, all are accepted."""
    blocks = labelled_blocks(docs, labels, "quality", keep, text_features)
    return fit_total(lambda part: sum_blocks(blocks, part))


def quality_score(model: Ranking, text: Column) -> Column:
    """Score of a text between 0 and 1; higher is better, accepted from :data:`ACCEPT`."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def rate_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Documents in fold ``held`` never take part in fitting.  Null and empty
    texts are scored by the same features; repeated rows each get their
    score; without any labels all documents are accepted.  Only ``doc_id``
    and ``text`` are read.
    """
    model = train_quality(docs, labels, fold("doc_id", folds) != held)
    return docs.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
