"""Benchmark passages inside training documents, exact or edited.

A document can only hold a copy of a benchmark item if some run of three of its words
is also in the item. Runs of frequent words meet by chance, so items are looked for by
their rare runs: rare by how frequent their words are over all documents, not by how
often the run occurs, or a passage copied a thousand times would hide itself. Where such
a seed meets a document, Smith-Waterman alignment compares the item with the words around it: one
point for each equal word, one off for each changed, missing or added word. The best
local score as a share of the item's words measures the copy: 1 is exact.

Items travel to every task, in blocks of at most ``BLOCK_CHARACTERS``; a larger
benchmark takes several passes over the documents. Documents are not shuffled.

Defined cases: missing texts are empty; items of fewer than three words are not looked
for; repeated items and documents each give rows of their own; texts are read whole;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.words import split_words

SEED_WORDS = 3
BLOCK_CHARACTERS = 16_000_000
CELLS = 1 << 21
CHANCE = 1e-7


class Items:
    """Benchmark items as arrays of word names, and where each of their seeds stands."""

    def __init__(self, ids: list, texts: list):
        self.ids, self.words = [], []
        seeds, item, place = [], [], []
        for w in split_words(texts):
            o = w.offsets()
            for i in range(w.count):
                words = w.name[o[i] : o[i + 1]]
                if len(words) >= SEED_WORDS:
                    self.ids.append(ids[w.first + i])
                    self.words.append(words)
            names, text = w.shingles(SEED_WORDS)
            seeds.append(names)
            item.append(text)
            first = np.searchsorted(text, text)
            place.append(np.arange(len(text)) - first)
        self.seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(self.seeds, kind="stable")
        texts_with_seeds, of = np.unique(np.concatenate([*item, np.zeros(0, np.int64)]), return_inverse=True)
        self.seeds, self.item, self.place = self.seeds[order], of[order], np.concatenate([*place, np.zeros(0, np.int64)])[order]
        self.size = np.array([len(x) for x in self.words], dtype=np.int64)

    def keep_rare(self, frequency: dict[int, float]) -> None:
        """Keep seeds that chance puts together less than ``CHANCE`` times a word, given how
        frequent their words are, and at least the rarer half of each item's seeds."""
        chance = np.zeros(len(self.seeds))
        for k, (i, p) in enumerate(zip(self.item, self.place)):
            chance[k] = np.prod([frequency.get(int(x), 0.0) for x in self.words[i][p : p + SEED_WORDS].view(np.int64)])
        middle = pd.Series(chance).groupby(self.item).transform("median").to_numpy() if len(chance) else chance
        rare = (chance <= middle) | (chance < CHANCE)
        self.seeds, self.item, self.place = self.seeds[rare], self.item[rare], self.place[rare]


def _word_frequencies(docs: DataFrame, items: Items) -> dict[int, float]:
    """The share of all words of ``docs`` that each word of the items makes up; no more
    rows than the items have words."""
    wanted = np.unique(np.concatenate([*items.words, np.zeros(0, np.uint64)]))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, total = np.zeros(len(wanted), dtype=np.int64), 0
        for b in batches:
            for w in split_words(b["text"].tolist()):
                at = np.minimum(np.searchsorted(wanted, w.name), len(wanted) - 1)
                found += np.bincount(at[wanted[at] == w.name], minlength=len(wanted))
                total += len(w.name)
        yield pd.DataFrame({"word": [*wanted.view(np.int64), None], "n": [*found, total]}).astype({"word": "Int64"})

    if not len(wanted):
        return {}
    counts = docs.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist()))
    total = n.pop(None, 0) or 1
    return {word: k / total for word, k in n.items()}


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its window, all pairs at once."""
    a = np.zeros((len(items), max(map(len, items))), np.uint64)
    b = np.ones((len(items), max(map(len, windows))), np.uint64)
    for i, (x, y) in enumerate(zip(items, windows)):
        a[i, : len(x)], b[i, : len(y)] = x, y
    row, best = np.zeros((len(items), b.shape[1] + 1)), np.zeros(len(items))
    steps = np.arange(b.shape[1])
    for j in range(a.shape[1]):
        now = np.maximum(np.where(a[:, j : j + 1] == b, 1.0, -1.0) + row[:, :-1], row[:, 1:] - 1)
        # a gap along the row costs one per step: a running maximum finds the best start
        row[:, 1:] = np.maximum.accumulate(np.maximum(now, 0) + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best


def _copies(w, items: Items, least_share: float) -> pd.DataFrame:
    """(text, item, share) of all copies in a run of texts."""
    name, shingle_text = w.shingles(SEED_WORDS)
    low, high = np.searchsorted(items.seeds, name), np.searchsorted(items.seeds, name, side="right")
    hit = np.flatnonzero(high > low)
    n = (high - low)[hit]
    slot = np.repeat(low[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text, item = np.repeat(shingle_text[hit], n), items.item[slot]
    offsets = w.offsets()
    first = np.searchsorted(shingle_text, text)
    begin = np.repeat(hit, n) - first - items.place[slot]  # where the item would begin in the text
    size = items.size[item]
    found = pd.DataFrame({"text": text, "item": item, "part": begin // size}).drop_duplicates().sort_values(["item", "text", "part"])
    text, item, part = (found[c].to_numpy() for c in ("text", "item", "part"))
    size = items.size[item]
    share, k = np.zeros(len(found)), 0
    order = np.argsort(size, kind="stable")
    while k < len(order):  # pairs of similar size together, within a bounded table
        ahead = size[order[k:]]
        m = max(1, int(np.sum(ahead * 3 * np.arange(1, len(ahead) + 1) <= CELLS)))
        rows = order[k : k + m]
        windows = []
        for t, p, s in zip(text[rows] - w.first, part[rows], size[rows]):
            low, high = offsets[t] + p * s - s // 4 - 1, offsets[t] + (p + 2) * s + s // 4 + 1
            windows.append(w.name[max(low, offsets[t]) : min(high, offsets[t + 1])])
        share[rows] = align([items.words[i] for i in item[rows]], windows) / size[rows]
        k += m
    found["share"] = share
    return found[found["share"] >= least_share].groupby(["text", "item"], as_index=False)["share"].max()


def find_copies(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share) for every document of ``docs`` (doc_id, text) that holds
    at least ``least_share`` of an item of ``benchmark`` (item_id, text)."""
    bench = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = bench.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, [_find_block(docs, bench.where(block == k), least_share) for k in range(blocks)])


def _find_block(docs: DataFrame, bench: DataFrame, least_share: float) -> DataFrame:
    rows = bench.orderBy("item_id", "text").collect()  # at most about BLOCK_CHARACTERS
    items = Items([r.item_id for r in rows], [r.text for r in rows])
    items.keep_rare(_word_frequencies(docs, items))

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for w in split_words(b["text"].tolist()):
                found = _copies(w, items, least_share)
                yield pd.DataFrame({
                    "doc_id": b["doc_id"].iloc[found["text"]].to_numpy(),
                    "item_id": pd.array([items.ids[i] for i in found["item"]], dtype="Int64"), "share": found["share"].to_numpy(),
                })

    # ids travel as text: pandas would round large numbers beside a missing one
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(copies, "doc_id string, item_id long, share double")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "item_id", "share")
