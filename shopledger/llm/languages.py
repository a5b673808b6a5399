"""The language of a text, by a small convolutional network over its bytes.

A text is cut into windows of 256 bytes. Filters over two, three and four bytes slide
along each window; the strongest answer of each filter goes into a softmax over the
languages. A text's language is the one with the highest chance on average over all its
windows, each counted by its letters. The network is trained here, in numpy, by gradient
descent on windows of labelled texts, some of them shortened so that short texts work too.

Training reads a bounded sample: ``per_language`` documents of each language, of at most
``most_characters`` characters. Prediction reads every text whole.

Defined cases: a text that is missing or has no letter is ``und`` with score 0, and so is
every text if no labelled text has a letter; with a single language, that one has score 1.
Only ``doc_id`` and ``text`` are read; rows of equal ids are judged apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import add_from_text
from shopledger.llm.words import LOWER

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
UNKNOWN = "und"
_INSIDE = WINDOW - max(WIDTHS) + 1  # places where every filter lies within the window
_AT_ONCE = 48  # windows that are worked on together
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0x100)]] = True


def cut_windows(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """(windows, text): every text's bytes in rows of ``WINDOW``, zeros behind its end."""
    raws = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    sizes = [-(-len(r) // WINDOW) for r in raws]
    data = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raws, sizes))
    return LOWER[np.frombuffer(data, dtype=np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), sizes)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``filters``: for each width, the answer of every filter to every byte at every
    place of it; ``out`` maps the strongest answers, and a constant, to the languages."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers of all filters to the first two bytes, and of the wider ones to the next
        two, in tables by both bytes: two look-ups for each place in all."""
        first = [f[0][:, None] + f[1][None] for f in self.filters]
        then = [f[2][:, None] + (f[3][None] if len(f) > 3 else np.zeros((256, 1), np.float32)) for f in self.filters[1:]]
        return tuple(np.concatenate(t, axis=2).reshape(1 << 16, -1) for t in (first, then))

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """The chance of each language for each window."""
        (first, then), out = self._pairs, []
        for i in range(0, len(windows), _AT_ONCE):
            w = windows[i : i + _AT_ONCE].T.astype(np.intp)  # places first: numpy then compares whole rows
            two = w[:-1] << 8 | w[1:]
            answers = first.take(two[:_INSIDE], axis=0)
            answers[..., FILTERS:] += then.take(two[2 : 2 + _INSIDE], axis=0)
            strongest = np.maximum(answers.max(axis=0), 0)
            out.append(_softmax(self.out[0] + strongest @ self.out[1:]))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text."""
        total = np.zeros((len(texts), len(self.languages)))
        weight = np.zeros(len(texts))
        step = 64
        for i in range(0, len(texts), step):
            windows, text = cut_windows(texts[i : i + step])
            letters = _LETTER[windows].sum(axis=1) + 1e-3
            for k, p in enumerate(self.chances(windows).T):
                total[i : i + step, k] = np.bincount(text, weights=p * letters, minlength=len(texts[i : i + step]))
            weight[i : i + step] = np.bincount(text, weights=letters, minlength=len(texts[i : i + step]))
        share = total / np.maximum(weight, 1e-9)[:, None]
        best = share.argmax(axis=1)
        return [self.languages[k] for k in best], np.clip(share[np.arange(len(best)), best], 0, 1)


def fit_languages(texts: list, labels: list[str], steps: int = 700, batch: int = 64) -> LanguageModel:
    """Fit by gradient descent with step sizes adapted per parameter."""
    languages = sorted(set(labels))
    windows, text = cut_windows(texts)
    rnd = np.random.RandomState(5)
    filters = [rnd.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = rnd.normal(0, 0.1, (1 + FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    model = LanguageModel(languages, filters, out)
    if len(languages) < 2 or not len(windows):
        return model
    label = np.searchsorted(languages, labels)[text]
    members = [np.flatnonzero(label == k) for k in range(len(languages))]
    members = [m for m in members if len(m)]
    weights = [*filters, out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = np.array([rnd.choice(members[rnd.randint(len(members))]) for _ in range(batch)])  # every language alike
        w = windows[rows].copy()
        cut = np.where(rnd.rand(batch) < 0.5, WINDOW, rnd.randint(6, WINDOW, batch))
        w[np.arange(WINDOW) >= cut[:, None]] = 0
        answers = [sum(f[k].take(w[:, k : k + _INSIDE], axis=0) for k in range(len(f))) for f in filters]
        at = [a.argmax(axis=1) for a in answers]
        strongest = np.hstack([np.ones((batch, 1), np.float32), *[np.maximum(a.max(axis=1), 0) for a in answers]])
        error = _softmax(strongest @ out)
        error[np.arange(batch), label[rows]] -= 1
        back = (error @ out.T * (strongest > 0))[:, 1:] / batch
        slopes = []
        for i, f in enumerate(filters):
            slope = np.zeros_like(f)
            for k in range(len(f)):
                np.add.at(slope[k], (w[np.arange(batch)[:, None], at[i] + k], np.arange(FILTERS)[None]), back[:, i * FILTERS : (i + 1) * FILTERS])
            slopes.append(slope)
        slopes.append(strongest.T @ error / batch + 1e-4 * out)
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for p, m, s, g in zip(weights, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def train_languages(docs: DataFrame, per_language: int = 500, most_characters: int = 20_000) -> LanguageModel | None:
    """Fit on the rows of ``docs`` (doc_id, text, lang) that have a language and a letter:
    for each language, the first ``per_language`` ids in an order by a hash of doc_id."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = known.where(F.length("text") <= most_characters)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    ids = ids.select("doc_id", "lang").distinct()
    rows = known.join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "text").toPandas()  # bounded by both parameters
    rows = rows.sort_values(["lang", "text"])
    return fit_languages(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", "text")
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = add_from_text(texts, {"lang_pred": "string", "score": "double"}, model.predict)
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.select(
        "doc_id", F.when(written, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(written, F.col("score")).otherwise(0.0).alias("score"),
    )
