"""Ranked search for the documents that share the most telling terms with a query.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
lower-cased. With N documents that have terms, L terms in them, df documents holding a
term, n terms in a document and tf of them equal to the term, all in whole numbers:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    impact = 10**9 * tf // (1000 * tf + 8 * m),  m = 25 + 75 * n * N // L

A document's score is the sum of weight * impact over the query's terms, repeats included.

The index holds one small sketch per document. Every term is hashed to a cell in each of
three rows, and a cell keeps the largest tf of its terms, which also has the largest
impact. The least of a term's three cells is never below its true tf, so sums over a sketch
bound the document's score from above. A search rates all sketches, scores the documents
with the highest bounds exactly, and so gets a threshold: the k-th best score so far. Then
it scores every other document whose bound reaches the threshold. Nothing else can be among
the best k, so the result is exact.

Queries are a stated set: they are read in blocks of ``block`` queries, each against all documents.

Defined cases: missing texts have no terms; documents and queries without terms are never
listed; equal scores go by doc_id, a missing one last; repeated rows are listed each;
queries of one item_id are one query with the terms of all its different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import add_from_text, small_batches
from shopledger.llm.words import mix, split_words
from shopledger.sources.tables import stage

ROWS = 3
CELLS_PER_TERM = 4
_MOST = 255  # a cell's largest count; it stands for any above
_BEST_IMPACT = 10**6
_PARTS = np.ones(256, dtype=bool)
_PARTS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BROADCAST_ROWS = 100_000


def term_counts(texts: list) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first, count, text, term, tf) of runs of texts: how often each text has each of its terms."""
    for w in split_words(texts, separator=_PARTS):
        order = np.lexsort((w.name, w.text))
        text, term = w.text[order], w.name[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
        at = np.flatnonzero(new)
        yield w.first, w.count, text[at], term[at], np.diff(np.append(at, len(text)))


def _cells(terms: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each term in every row of a sketch of ``width`` cells a row."""
    out = []
    for _ in range(ROWS):
        out.append((terms >> np.uint64(20)).astype(np.int64) & (width - 1))
        terms = mix(terms + np.uint64(1))
    return out


def sketch_texts(texts: list) -> tuple[list[int], list[bytes]]:
    """(number of terms, sketch) of each text. A row has the power of two of cells that is
    at least ``CELLS_PER_TERM`` times the different terms."""
    size, sketches = [], []
    for first, count, text, term, tf in term_counts(texts):
        ends = np.searchsorted(text, np.arange(first, first + count + 1))
        for a, b in zip(ends, ends[1:]):
            width = 1 << int(CELLS_PER_TERM * (b - a) - 1).bit_length() if b > a else 0
            sketch = np.zeros((ROWS, width), dtype=np.uint8)
            if width:
                order = np.argsort(tf[a:b], kind="stable")  # of terms in one cell the largest is written last
                for row, cell in zip(sketch, _cells(term[a:b][order], width)):
                    row[cell] = np.minimum(tf[a:b][order], _MOST)
            size.append(int(tf[a:b].sum()))
            sketches.append(sketch.tobytes())
    return size, sketches


def build_index(docs: DataFrame) -> DataFrame:
    """The sketches of all documents (doc_id, text) that have terms: (doc_id, digest of the
    text, number of terms, sketch). Written once."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    made = add_from_text(texts, {"terms": "bigint", "sketch": "binary"}, sketch_texts)
    return stage(made.where("terms > 0").drop("text"), "sketches")


class _Queries:
    """A block of queries with the collection's figures: terms, weights, and for each query
    the places of its terms."""

    def __init__(self, texts: list[str]):
        runs = list(split_words(texts, separator=_PARTS))
        term = np.concatenate([w.name for w in runs]) if runs else np.zeros(0, np.uint64)
        self.of = np.concatenate([w.text for w in runs]) if runs else np.zeros(0, np.int64)
        self.terms, self.at = np.unique(term, return_inverse=True)
        self.asked, self.starts = np.unique(self.of, return_index=True)

    def weigh(self, documents: int, all_terms: int, held: dict[int, int]) -> None:
        df = np.array([held.get(i, 0) for i in range(len(self.terms))], dtype=np.float64)
        self.weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)[self.at]
        self.documents, self.all_terms = documents, all_terms

    def find(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, place): which of ``term`` the queries have, and where."""
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        rows = np.flatnonzero(self.terms[place] == term)
        return rows, place[rows]

    def impact(self, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
        m = 25 + 75 * size * self.documents // self.all_terms
        return 1_000_000_000 * tf // (1000 * tf + 8 * m)

    def totals(self, impacts: np.ndarray) -> np.ndarray:
        """Score of each document (row) for each query in ``asked``, from the impact of each term (column)."""
        return np.add.reduceat(impacts[:, self.at] * self.weight, self.starts, axis=1)


def _held(docs: DataFrame, q: _Queries) -> dict[int, int]:
    """How many documents hold each term of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(q.terms), dtype=np.int64)
        for b in small_batches(batches):
            for *_, term, _ in term_counts(b.column(0).to_pylist()):
                n += np.bincount(q.find(term)[1], minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["place", "n"])

    parts = docs.select("text").mapInArrow(count, "place bigint, n bigint")
    return {r.place: r.n for r in parts.groupBy("place").agg(F.sum("n").alias("n")).collect()}  # a row for each query term at most


_CANDIDATES = "doc_id {id}, digest bigint, query bigint, bound bigint"


def _bounds(index: DataFrame, q: _Queries, least: np.ndarray, most: int | None) -> DataFrame:
    """Documents whose bound for a query reaches that of ``least``; with ``most``, only so
    many from each part of the index, those with the highest bounds."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list[np.ndarray]] = {}
        highest = np.zeros((most or 0, len(q.asked)), dtype=np.int64)
        for part in small_batches(batches, 128):
            size = part.column(2).to_numpy()
            impacts = q.impact(np.arange(_MOST + 1), size[:, None])
            impacts[:, _MOST] = _BEST_IMPACT
            seen = np.empty((len(size), len(q.terms)), dtype=np.int64)
            for row, sketch in enumerate(part.column(3)):
                cells = np.frombuffer(sketch.as_buffer(), dtype=np.uint8).reshape(ROWS, -1)
                width = cells.shape[1]
                if width not in known:
                    known[width] = _cells(q.terms, width)
                seen[row] = impacts[row][reduce(np.minimum, [c[k] for c, k in zip(cells, known[width])])]
            bound = q.totals(seen)
            if most:  # what the highest so far leave open
                highest = np.partition(np.concatenate([highest, bound]), len(bound), axis=0)[len(bound) :]
            doc, query = np.nonzero(bound >= (np.maximum(least, highest.min(axis=0)) if most else least))
            ids = [part.column(k).take(pa.array(doc)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(query), pa.array(bound[doc, query])], names=["doc_id", "digest", "query", "bound"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "digest", "terms", "sketch").mapInArrow(rate, _CANDIDATES.format(id=kind))


def _best(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The k highest rows of each query, numbered from 1."""
    order = Window.partitionBy("query").orderBy(F.col(by).desc(), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact(docs: DataFrame, candidates: DataFrame, q: _Queries) -> DataFrame:
    """(query, doc_id, score) of the candidates, from their whole texts."""
    wanted = stage(candidates.groupBy("doc_id", "digest").agg(F.collect_set("query").alias("queries")), "candidates")
    small = wanted.count() <= _BROADCAST_ROWS
    wanted = wanted.select(F.col("doc_id").alias("id"), F.col("digest").alias("same"), "queries")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    found = texts.join(F.broadcast(wanted) if small else wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            queries = b.column(2).to_pylist()
            for first, count, text, term, tf in term_counts(b.column(1).to_pylist()):
                size = np.bincount(text - first, weights=tf, minlength=count).astype(np.int64)
                rows, place = q.find(term)
                for i in range(0, count, 128):
                    here = rows[(text[rows] - first >= i) & (text[rows] - first < i + 128)]
                    impacts = np.zeros((min(128, count - i), len(q.terms)), dtype=np.int64)
                    doc = text[here] - first
                    impacts[doc - i, place[np.searchsorted(rows, here)]] = q.impact(tf[here], size[doc])
                    totals = q.totals(impacts)
                    at = np.array([(d, x) for d in range(len(totals)) for x in queries[first + i + d]], dtype=np.int64).reshape(-1, 2)
                    ids = b.column(0).take(pa.array(at[:, 0] + first + i))
                    yield pa.RecordBatch.from_arrays([pa.array(at[:, 1]), ids, pa.array(totals[at[:, 0], at[:, 1]])], names=["query", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "queries").mapInArrow(score, f"query bigint, doc_id {kind}, score bigint").where("score > 0")


def search(docs: DataFrame, index: DataFrame, queries: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of each query
    (item_id, text). ``index`` is that of :func:`build_index` over the same ``docs``."""
    spark = docs.sparkSession
    documents, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("terms"), F.lit(0))).first()
    texts = F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")
    asked = stage(queries.groupBy("item_id").agg(texts).orderBy("item_id"), "queries")
    item = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint"
    out, rows = [], []
    for r in asked.toLocalIterator():
        rows.append(r)
        if len(rows) == block:
            out.append(_search_block(docs, index, rows, documents, all_terms, k, item))
            rows = []
    if rows:
        out.append(_search_block(docs, index, rows, documents, all_terms, k, item))
    out = [x for x in out if x is not None]
    return reduce(DataFrame.unionByName, out) if out else spark.createDataFrame([], schema)


def _search_block(docs: DataFrame, index: DataFrame, rows: list, documents: int, all_terms: int, k: int, item: str) -> DataFrame | None:
    q = _Queries([r.text for r in rows])
    if not len(q.terms) or not documents:
        return None
    q.weigh(documents, all_terms, _held(docs, q))
    least = np.ones(len(q.asked), dtype=np.int64)
    highest = _best(_bounds(index, q, least, 3 * k), "bound", 3 * k)
    reached = _best(_exact(docs, highest, q), "score", k).where(F.col("rank") == k)
    for r in reached.select("query", "score").collect():  # one row for each query of the block at most
        least[r["query"]] = r.score
    best = _best(_exact(docs, _bounds(index, q, least, None), q), "score", k)
    names = docs.sparkSession.createDataFrame([(i, rows[n].item_id) for i, n in enumerate(q.asked.tolist())], f"query bigint, item_id {item}")
    return best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
