"""Document quality from line labels by a linear-chain conditional random field.

Junk comes in lines: menus, repeated words, shouting, symbol noise. A line is easier
to judge beside its neighbours, so the model labels all lines of a document together:
each line has features of itself and of the lines before and after it, and adjacent
labels influence each other. Forward and backward passes give every line's chance of
being good; their mean, weighted by line length, is mapped to the document's score.

Documents carry the labels, lines do not. Training starts with every line labelled as
its document, then lets lines of bad documents that clearly look good change sides.
The model is fitted on a bounded sample (``most_documents`` documents of at most
``most_characters`` characters); scoring reads every document whole.

Defined cases: a text without any line that is not blank gets the share of good
documents in training; missing text is empty; without labels of both kinds every score
is that share, or 0.5 without any label; other columns are kept and never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import add_from_text
from shopledger.llm.words import split_words

_CLASSES = np.zeros((5, 256), dtype=bool)
_CLASSES[0, [*range(65, 91), *range(97, 123), 0xC3]] = True  # letters; 0xC3 leads accented ones
_CLASSES[1, range(65, 91)] = True  # capitals
_CLASSES[2, range(48, 58)] = True  # digits
_CLASSES[3, [ord(c) for c in "#$%&*|!<>{}[]=+~^_\\@/"]] = True  # symbols
_CLASSES[4, [*range(0x80, 0xC0)]] = True  # later bytes of a character
_OWN = 10


def line_features(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, length, features) of all lines that are not blank, for runs of texts.
    Features: a constant, then ten shares and sizes of the line and of both neighbours."""
    for w in split_words(texts):
        cuts = np.union1d(np.flatnonzero(w.raw == 10), w.begins[1:] - 1)
        line = np.searchsorted(cuts, w.start)
        n = len(cuts)
        words = np.bincount(line, minlength=n).astype(float)
        sums = [np.diff(np.concatenate([[0], np.cumsum(c[w.raw], dtype=np.int64)[cuts]])) for c in _CLASSES]
        letters, capitals, digits, symbols, later = (s.astype(float) for s in sums)
        length = np.diff(np.concatenate([[-1], cuts])) - 1.0 - later

        def share(flag: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.bincount(of, weights=flag, minlength=n) / np.maximum(words, 1)

        def repeats(lag: int) -> np.ndarray:
            return share((w.name[lag:] == w.name[:-lag]) & (line[lag:] == line[:-lag]), line[lag:]) if len(line) > lag else np.zeros(n)

        own = np.stack([
            capitals / np.maximum(letters, 1), symbols / np.maximum(length, 1), digits / np.maximum(length, 1),
            repeats(1), repeats(2), share(_CLASSES[3][w.raw[w.start]], line), share(_CLASSES[3][w.raw[w.end - 1]], line),
            length / np.maximum(words, 1) / 10, np.log1p(length) / 8, 1 / np.maximum(words, 1),
        ], axis=1)
        used = words > 0
        own, length = own[used], length[used]
        text = np.searchsorted(w.begins[1:] - 1, cuts)[used]
        around = np.zeros((len(own), 2 * _OWN))
        same = text[1:] == text[:-1]
        around[1:, :_OWN][same] = own[:-1][same]
        around[:-1, _OWN:][same] = own[1:][same]
        yield text + w.first, length, np.hstack([np.ones((len(own), 1)), own, around])


def _chains(text: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the first lines of all texts, of all second lines, and so on."""
    if not len(text):
        return []
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    order = np.argsort(place, kind="stable")
    return np.split(order, np.cumsum(np.bincount(place))[:-1])


def _through(x: np.ndarray, one: tuple, zero: tuple) -> np.ndarray:
    """Log-odds that a neighbour's log-odds x imply through the transition scores."""
    return np.logaddexp(x + one[0], one[1]) - np.logaddexp(x + zero[0], zero[1])


def marginals(scores: np.ndarray, steps: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(forward, backward) log-odds of every line being good; their sum gives the
    marginal. ``steps[i, j]`` scores a line labelled j after one labelled i."""
    forward, backward = scores.copy(), np.zeros_like(scores)
    places = _chains(text)
    for rows in places[1:]:
        forward[rows] += _through(forward[rows - 1], (steps[1, 1], steps[0, 1]), (steps[1, 0], steps[0, 0]))
    for rows in places[:0:-1]:
        after = scores[rows] + backward[rows]
        backward[rows - 1] = _through(after, (steps[1, 1], steps[1, 0]), (steps[0, 1], steps[0, 0]))
    return forward, backward


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit_chain(x, y, text, rounds):
    """Weights and transition scores by gradient ascent on the conditional likelihood,
    with step sizes adapted per parameter."""
    joint = np.flatnonzero(text[1:] == text[:-1])
    seen = np.array([[np.sum((y[joint] == i) & (y[joint + 1] == j)) for j in (0, 1)] for i in (0, 1)], dtype=float)
    w, size = np.zeros(x.shape[1] + 4), len(y)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, rounds + 1):
        steps = w[-4:].reshape(2, 2)
        scores = x @ w[:-4]
        forward, backward = marginals(scores, steps, text)
        after = (scores + backward)[joint + 1]
        pair = np.stack([steps[i, j] + i * forward[joint] + j * after for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0))
        pair = (pair / pair.sum(axis=0)).sum(axis=1)
        slope = np.concatenate([x.T @ (y - _sigmoid(forward + backward)), seen.ravel() - pair]) / size - 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w + 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return w[:-4], w[-4:].reshape(2, 2)


@dataclass
class QualityModel:
    """A fitted chain, the map from mean line quality to score, and the score of texts
    without lines."""

    weights: np.ndarray | None
    steps: np.ndarray | None
    scale: tuple[float, float]
    prior: float

    def line_quality(self, texts: list) -> np.ndarray:
        """Length-weighted mean chance of the lines of each text; NaN without lines."""
        top, weight = np.zeros(len(texts)), np.zeros(len(texts))
        for text, length, x in line_features(texts):
            forward, backward = marginals(x @ self.weights, self.steps, text)
            top += np.bincount(text, weights=length * _sigmoid(forward + backward), minlength=len(texts))
            weight += np.bincount(text, weights=length, minlength=len(texts))
        with np.errstate(invalid="ignore", divide="ignore"):
            return top / weight

    def score(self, texts: list) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.prior)
        mean = self.line_quality(texts)
        return np.where(np.isnan(mean), self.prior, _sigmoid(self.scale[0] * mean + self.scale[1]))


def fit_quality(texts: list, labels: np.ndarray, rounds: int = 150) -> QualityModel:
    """Fit on texts labelled 1 (good) or 0 (bad)."""
    labels = np.asarray(labels, dtype=float)
    prior = float(labels.mean()) if len(labels) else 0.5
    parts = list(line_features(texts))
    if prior in (0.0, 1.0) or not parts or not sum(len(p[0]) for p in parts):
        return QualityModel(None, None, (0.0, 0.0), prior)
    text, _, x = (np.concatenate([p[i] for p in parts]) for i in range(3))
    y = labels[text]
    weights, steps = _fit_chain(x, y, text, rounds)
    looks_good = _sigmoid(np.sum(marginals(x @ weights, steps, text), axis=0)) > 0.8
    weights, steps = _fit_chain(x, np.where(looks_good, 1.0, y), text, rounds)
    model = QualityModel(weights, steps, (1.0, 0.0), prior)
    mean = model.line_quality(texts)
    known = ~np.isnan(mean)
    a, b = 4.0, -2.0
    for _ in range(60):  # Newton steps of a logistic fit, held back a little
        p = _sigmoid(a * mean[known] + b)
        z = np.stack([mean[known], np.ones(known.sum())])
        slope = z @ (labels[known] - p) - 0.05 * np.array([a - 4, b + 2])
        a, b = np.array([a, b]) + np.linalg.solve((z * p * (1 - p)) @ z.T + 0.05 * np.eye(2), slope)
    model.scale = (float(a), float(b))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 3000, most_characters: int = 20_000) -> QualityModel:
    """Fit on a sample of labelled documents: the first ``most_documents`` in an order
    by a hash of doc_id. ``labels`` has doc_id and quality (1 good, 0 bad)."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    short = docs.select("doc_id", "text").where(F.length("text") <= most_characters)
    ids = short.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    rows = short.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toPandas()  # bounded by both parameters
    return fit_quality(rows["text"].tolist(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, from 0 to 1: the chance that the document is good."""
    return add_from_text(docs, {name: "double"}, lambda texts: (model.score(texts),))
