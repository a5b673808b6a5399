"""How likely a text is under a model of words and their pieces.

A word is scored by all ways to cut it into pieces of an existing vocabulary, not just
by the best one: a forward pass in log space over the lattice of pieces sums the
probabilities of all cuts. Words seen in training also have an edge of their own that
spans the whole word, weighted by their count. A text's probability is the product
over its words and one end token.

Piece probabilities start from the vocabulary's own scores and are then estimated from
the training texts: a forward and a backward pass give the expected count of each piece.
Word counts stay distributed. Only the most frequent words travel to every task, at most
``COMMON`` of them at any size; the others meet their counts in a join.

Defined cases: a missing or empty text is just the end token; rows repeated as a whole
are scored one by one; texts are read whole; with no training texts, words are scored by
the vocabulary alone; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.columns import small_batches
from shopledger.llm.words import LOWER, Words, mix, prefix_hash, split_words
from shopledger.session import checkpoint_dir

COMMON = 1 << 17
CHUNK = 4 << 20
END_SHARE = 0.01


def vocabulary_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece model, a blank standing for the start of a word, and
    their log probabilities. Models with ranks for scores give them by Zipf's law."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {}
    for i in range(sp.get_piece_size()):
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
            piece = sp.id_to_piece(i).replace("▁", " ").lower().encode()
            if b" " not in piece[1:]:
                found[piece] = max(found.get(piece, -np.inf), sp.get_score(i))
    score = np.array(list(found.values()))
    if len(score) and score.min() < -1000:
        score = -np.log(2.7 - score)
    return list(found), score - np.logaddexp.reduce(score)


class Lattice:
    """All cuts of words into pieces; any single byte is a piece too."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        known = set(pieces)
        extra = [bytes([b]) for b in range(256) if bytes([b]) not in known]
        self.pieces = [*pieces, *extra]
        self.log_p = np.concatenate([log_p, np.full(len(extra), np.log(1e-7))]).astype(np.float32)
        sizes = np.array([len(p) for p in self.pieces])
        ends = np.cumsum(sizes)
        total, down = prefix_hash(np.frombuffer(b"".join(self.pieces), np.uint8))
        names = mix((total[ends] - total[ends - sizes]) * down[ends - sizes] + sizes.astype(np.uint64))
        self.lengths = np.unique(sizes)
        self.tables, left = [], np.arange(len(names))
        while len(left):  # pieces that share a slot go to the next, much emptier table
            slots = (names[left] >> np.uint64(44)).astype(np.int64) if not self.tables else (names[left] % np.uint64(65521)).astype(np.int64)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << 20 if not self.tables else 65521, -1, dtype=np.int32)
            table[slots[first]] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)
        self.names = names

    def _find(self, name: np.ndarray) -> np.ndarray:
        out = np.full(len(name), -1, dtype=np.int32)
        for k, table in enumerate(self.tables):
            at = table[(name >> np.uint64(44)).astype(np.int64) if k == 0 else (name % np.uint64(65521)).astype(np.int64)]
            out = np.where((at >= 0) & (self.names[at] == name), at, out)
        return out

    def _edges(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length, the piece that begins at each byte (-1: none)."""
        total, down = prefix_hash(data)
        room = np.repeat(start + size, size) - np.arange(len(data))
        edges = {}
        for n in self.lengths[self.lengths <= (size.max() if len(size) else 0)]:
            at = np.flatnonzero(room >= n)
            found = np.full(len(data), -1, dtype=np.int32)
            found[at] = self._find(mix((total[at + n] - total[at]) * down[at] + np.uint64(n)))
            edges[int(n)] = found
        return edges

    def word_scores(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, counts: np.ndarray | None = None):
        """Log probability of each word ``data[start:start + size]``, longest words first.
        With ``counts``, also the expected count of each piece over all words."""
        edges = self._edges(data, start, size)
        place = start + np.arange(len(start))  # words have one more node than bytes
        forward = np.full(len(data) + len(start), -np.inf)
        forward[place] = 0.0
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(longest + 1), side="right")  # words of at least so many bytes
        for end in range(1, longest + 1):
            k = active[end]
            best = np.full(k, -np.inf)
            for n, piece in edges.items():
                if n <= end:
                    p = piece[start[:k] + end - n]
                    hit = np.flatnonzero(p >= 0)
                    best[hit] = np.logaddexp(best[hit], forward[place[hit] + end - n] + self.log_p[p[hit]])
            forward[place[:k] + end] = best
        score = forward[place + size]
        if counts is None:
            return score
        backward = np.full(len(forward), -np.inf)
        backward[place + size] = 0.0
        expected = np.zeros(len(self.pieces))
        for begin in range(longest - 1, -1, -1):
            k = active[begin + 1]
            best = backward[place[:k] + begin]
            for n, piece in edges.items():
                m = active[begin + n] if begin + n <= longest else 0
                p = piece[start[:m] + begin]
                hit = np.flatnonzero(p >= 0)
                through = self.log_p[p[hit]] + backward[place[hit] + begin + n]
                best[hit] = np.logaddexp(best[hit], through)
                share = np.exp(forward[place[hit] + begin] + through - score[hit]) * counts[hit]
                expected += np.bincount(p[hit], weights=share, minlength=len(expected))
            backward[place[:k] + begin] = best
        return score, expected

    def reestimated(self, expected: np.ndarray) -> Lattice:
        """The same pieces with probabilities from their expected counts, each piece with
        a small share of its old one."""
        p = expected + np.exp(self.log_p) * max(1.0, 0.001 * expected.sum())
        out = Lattice.__new__(Lattice)
        out.__dict__.update(self.__dict__)
        out.log_p = np.log(p / p.sum()).astype(np.float32)
        return out


def _spelled(w: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words by number, longest first, each with a blank before it, end to end:
    (order, data, start, size)."""
    size = w.end[at] - w.start[at] + 1
    order = np.argsort(-size, kind="stable")
    size, begin = size[order], w.start[at][order] - 1
    start = np.cumsum(size) - size
    data = LOWER[w.raw[np.repeat(begin - start, size) + np.arange(size.sum())]]
    data[start] = 32
    return order, data, start, size


@dataclass
class TextModel:
    counts: DataFrame  # name, n: words of the training texts
    tokens: int
    distinct: int
    texts: int
    unseen: float  # weight of the vocabulary's own word probabilities, in tokens
    common: tuple[np.ndarray, np.ndarray]  # names, counts
    lattice: Lattice


def _count_words(docs: DataFrame) -> DataFrame:
    """(name, word, n): how often each word occurs in all texts, and its bytes behind a
    blank. The number of texts comes in a row without a word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, columns = 0, ["name", "word", "n"]
        for b in small_batches(batches):
            texts += b.num_rows
            for w in split_words(b.column(0).to_pylist(), CHUNK):
                name, at, n = np.unique(w.name, return_index=True, return_counts=True)
                order, data, _, size = _spelled(w, at)
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                word = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)[order]), word, pa.array(n[order])], names=columns)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([None], pa.binary()), pa.array([texts])], names=columns)

    words = docs.select("text").mapInArrow(counted, "name long, word binary, n long")
    return words.groupBy("name", "word").agg(F.sum("n").alias("n"))


def _expected_pieces(words: DataFrame, lattice: Lattice) -> DataFrame:
    """(name, n): the expected count of each piece over ``words`` (word), each taken once
    however frequent: pieces are for words that training lacks."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(lattice.pieces))
        for b in batches:
            spelled = sorted(b.column(0).to_pylist(), key=len, reverse=True)
            size = np.array([len(x) for x in spelled], dtype=np.int64)
            data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
            expected += lattice.word_scores(data, np.cumsum(size) - size, size, np.ones(len(size)))[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(expected))), pa.array(expected)], names=["name", "n"])

    return words.select("word").mapInArrow(counted, "name long, n double").groupBy("name").agg(F.sum("n").alias("n"))


def train_text_model(docs: DataFrame, model_file: str) -> TextModel:
    """Learn from all of ``docs`` (text) with the vocabulary in ``model_file``."""
    checkpoint_dir(docs.sparkSession)
    lattice = Lattice(*vocabulary_pieces(model_file))
    gathered = _count_words(docs).checkpoint()
    counts = gathered.where("word IS NOT NULL").select("name", "word", "n")
    pieces = _expected_pieces(counts, lattice).toArrow()  # one row per piece of the vocabulary
    expected = np.zeros(len(lattice.pieces))
    expected[pieces["name"].to_numpy()] = pieces["n"].to_numpy()
    counts = counts.select("name", "n")
    texts = int(gathered.where("word IS NULL").agg(F.sum("n")).first()[0] or 0)
    # how many words there are by magnitude of their count: a few hundred rows
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    least, held = None, 0
    for r in sizes:
        held += r["words"]
        if held > COMMON:
            break
        least = r["least"]
    common = counts.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
    names, n = common["name"].to_numpy().astype(np.int64), common["n"].to_numpy()
    order = np.argsort(names)
    once = next((r["words"] for r in sizes if r["least"] == 1), 0)
    return TextModel(
        counts, sum(r["tokens"] for r in sizes) + texts, sum(r["words"] for r in sizes) + (texts > 0), texts,
        float(max(once, 1)), (names[order], n[order]), lattice.reestimated(expected) if texts else lattice,
    )


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """(doc_id, text_print, n_tokens, n_known, base_score, score) for every row of
    ``docs`` (doc_id, text). Scores are log10 probabilities; base_score is that of word
    counts with one added to each."""
    names, seen = model.common
    lattice, unseen, texts = model.lattice, model.unseen, model.texts
    base_total, total = float(model.tokens + model.distinct + 1), model.tokens + unseen

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, words = b["doc_id"], b["text"].tolist()
            prints = np.array([xxhash.xxh3_64_intdigest((t or "").encode("utf-8", "surrogatepass")) for t in words], np.uint64).view(np.int64)
            for w in split_words(words, CHUNK):
                every, at, which = np.unique(w.name, return_index=True, return_inverse=True)
                key = every.view(np.int64)
                slot = np.minimum(np.searchsorted(names, key), max(len(names) - 1, 0))
                c = np.where(names[slot] == key, seen[slot], 0) if len(names) else np.zeros(len(key), np.int64)
                order, data, start, size = _spelled(w, at)
                spelled = np.empty(len(at))
                spelled[order] = lattice.word_scores(data, start, size)
                spelled = spelled / np.log(10) + np.log10(unseen * (1 - END_SHARE))
                base, score = np.log10((c + 1) / base_total), np.log10(c + 10.0**spelled) - np.log10(total)
                where, settled = w.text - w.first, (c > 0)[which]
                add = lambda x: np.bincount(where[settled], weights=x[which[settled]], minlength=w.count)
                here = np.arange(w.first, w.first + w.count)
                yield pd.DataFrame({
                    "doc_id": ids.iloc[here].to_numpy(), "text_print": prints[here], "name": prints[here], "own": 1,
                    "n": np.bincount(where, minlength=w.count) + 1, "known": add(np.ones(len(key))) + (texts > 0), "spelled": 0.0,
                    "base": add(base) + np.log10((texts + 1) / base_total),
                    "score": add(score) + np.log10((texts + unseen * END_SHARE) / total),
                })
                pair, n = np.unique(np.stack([where[~settled], which[~settled]]), axis=1, return_counts=True) if (~settled).any() else (np.zeros((2, 0), int), np.zeros(0, int))
                yield pd.DataFrame({
                    "doc_id": ids.iloc[pair[0] + w.first].to_numpy(), "text_print": prints[pair[0] + w.first], "name": key[pair[1]], "own": 0,
                    "n": n, "known": 0.0, "spelled": spelled[pair[1]], "base": 0.0, "score": 0.0,
                })

    schema = "doc_id string, text_print long, name long, own int, n long, known double, spelled double, base double, score double"
    # ids travel as text: pandas would round large numbers beside a missing one
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(parts, schema)
    c = F.coalesce("count", F.lit(0))
    rare = F.when(F.col("own") == 0, F.col("n"))
    # log10(c + 10^spelled), where a very long word's 10^spelled may be 0
    word = F.when(c > 0, F.log10(c + F.pow(F.lit(10.0), "spelled"))).otherwise(F.col("spelled")) - float(np.log10(total))
    summed = rows.join(model.counts.select("name", F.col("n").alias("count")), "name", "left").groupBy("doc_id", "text_print").agg(
        F.sum("own").alias("rows"), F.sum(F.when(F.col("own") == 1, F.col("n"))).alias("n_tokens"),
        F.sum(F.col("known") + F.coalesce(F.when(c > 0, rare), F.lit(0))).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(rare * F.log10((c + 1) / base_total), F.lit(0.0))).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(rare * word, F.lit(0.0))).alias("score"),
    )
    each = lambda name, kind: (F.col(name) / F.col("rows")).cast(kind).alias(name)
    return summed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text_print", each("n_tokens", "long"), each("n_known", "long"), each("base_score", "double"), each("score", "double")
    )
