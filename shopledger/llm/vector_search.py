"""Exact top-k search by inner product over an index of pivots and distances.

Every vector is filed under its nearest pivot, sorted by its distance to it, and packed
into blocks: rings around the pivots. For a query q and a ring whose vectors lie between
``low`` and ``high`` from pivot p, the triangle inequality bounds how near any of them can
be to q. Nearness settles the inner product once all vectors have one length, which an
extra coordinate gives them. Queries first search the rings of their own pivot; the k-th
score found there then rules out all other rings whose bound lies below it, and only the
rest are searched. The result is exact.

Pivots are a bounded sample; every vector is indexed. Scores are whole numbers, exact up
to 2**63. Rings hold at most ``RING`` vectors, so equal vectors, however many, spread over
many tasks. Queries travel in blocks, not one by one.

Defined cases: vectors that are missing, empty or hold missing or non-finite values take no
part, nor do rows without an id; only vectors of equal length are compared; rows with the
query's id are the query's own; ties go to the smaller id; with fewer than k candidates
all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir

PIVOTS = 64
RING = 512
QUERY_BLOCK = 256


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); rows that take no part are left out."""
    x = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(sound).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _pivot_distances(v: np.ndarray, pivots: np.ndarray, top: float, query: bool) -> np.ndarray:
    """Distances to the pivots. One more coordinate gives indexed vectors the squared
    length ``top``; a query's is 0, so its inner products stay as they are."""
    v, p = v.astype(float), pivots.astype(float)
    lengths = (v * v).sum(axis=1)
    extra = np.zeros(len(v)) if query else np.sqrt(np.maximum(top - lengths, 0))
    of_pivots = np.sqrt(np.maximum(top - (p * p).sum(axis=1), 0))
    squares = (lengths if query else np.full(len(v), top))[:, None] + top - 2 * (v @ p.T + np.outer(extra, of_pivots))
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame) -> dict:
    """Per vector length: up to ``PIVOTS`` distinct vectors, drawn by a hash, and the
    largest squared norm."""
    norm = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    tops = vectors.groupBy(F.size("v").alias("dim")).agg(F.max(norm).alias("top")).collect()
    out = {}
    for r in tops:
        drawn = vectors.where(F.size("v") == r.dim).groupBy(F.xxhash64("v").alias("h")).agg(F.min("v").alias("v")).orderBy("h").limit(PIVOTS)
        out[r.dim] = (np.array([x.v for x in drawn.collect()], dtype=np.int64), r.top)
    return out


def pack_rings(vectors: DataFrame, pivots: dict, most: int, query: bool = False) -> DataFrame:
    """Blocks (dim, cell, low, high, ids, data, least) of at most ``most`` vectors that share
    their nearest pivot, in order of distance. ``vectors`` has vec_id, v and least."""

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for dim, part in b.groupby(b["v"].map(len)):
                d = _pivot_distances(_matrix(part["v"]), *pivots[dim], query)
                cell = d.argmin(axis=1)
                yield part.assign(dim=dim, cell=cell, distance=d[np.arange(len(d)), cell])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ring = b.groupby(["dim", "cell"]).cumcount() // most
            for (dim, cell, _), part in b.groupby(["dim", "cell", ring]):
                yield pd.DataFrame({
                    "dim": [dim], "cell": [cell], "low": [part["distance"].min()], "high": [part["distance"].max()],
                    "ids": [part["vec_id"].to_numpy().tobytes()], "data": [_matrix(part["v"]).tobytes()],
                    "least": [part["least"].to_numpy(dtype=float).tobytes()],
                })

    order = ["dim", "cell", "distance", "vec_id"]
    files = vectors.mapInPandas(filed, "vec_id long, v array<long>, least double, dim int, cell int, distance double")
    return files.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        packed, "dim int, cell int, low double, high double, ids binary, data binary, least binary")


def _search(queries: DataFrame, rings: DataFrame, pivots: dict, k: int, own: bool) -> DataFrame:
    """(query_id, vec_id, score): the best k of each query in every ring of its own pivot,
    or in every ring of the other pivots that the bound does not rule out."""
    cells = F.array("cell") if own else F.array_except(F.sequence(F.lit(0), F.lit(PIVOTS - 1)), F.array("cell"))
    asked = queries.select("dim", F.explode(cells).alias("cell"), F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.col("least").alias("q_least"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                points, top = pivots[r.dim]
                kind = float if top < 2**52 else np.int64  # both exact; floats are faster
                q, x = (np.frombuffer(d, np.int64).reshape(-1, r.dim) for d in (r.q_data, r.data))
                d = _pivot_distances(q, points[r.cell : r.cell + 1], top, True)[:, 0]
                apart = np.maximum(np.maximum(d - r.high, r.low - d) * (1 - 1e-9) - 1e-6, 0)
                bound = ((q.astype(float) ** 2).sum(axis=1) + top - apart**2) / 2
                open_rows = np.flatnonzero(bound * (1 + 1e-9) + 1 >= np.frombuffer(r.q_least))
                if len(open_rows):
                    scores = (q[open_rows].astype(kind) @ x.T.astype(kind)).astype(np.int64)
                    yield _top(np.frombuffer(r.q_ids, np.int64)[open_rows], scores, np.frombuffer(r.ids, np.int64), k)

    # Spark judges the queries' size before they are repeated per cell, so it would broadcast far too much
    return asked.hint("merge").join(rings.drop("least"), ["dim", "cell"]).mapInPandas(scored, "query_id long, vec_id long, score long")


def _top(ids: np.ndarray, scores: np.ndarray, others: np.ndarray, k: int) -> pd.DataFrame:
    parts = []
    for i, s in zip(ids, scores):
        use = np.flatnonzero(others != i)
        if len(use) > k:
            use = use[s[use] >= np.partition(s[use], -k)[-k]]
        use = use[np.lexsort((others[use], -s[use]))[:k]]
        parts.append((np.full(len(use), i), others[use], s[use]))
    return pd.DataFrame({c: np.concatenate([p[j] for p in parts]) for j, c in enumerate(("query_id", "vec_id", "score"))})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with
    ``vectors``. Both have vec_id and v, as ``whole_vectors`` gives them."""
    checkpoint_dir(vectors.sparkSession)
    pivots = choose_pivots(vectors)
    rings = pack_rings(vectors.withColumn("least", F.lit(None).cast("double")), pivots, RING).checkpoint()
    queries = queries.where(F.size("v").isin(list(pivots)))
    blocks = pack_rings(queries.withColumn("least", F.lit(float("-inf"))), pivots, QUERY_BLOCK, True)
    first = _best(_search(blocks, rings, pivots, k, own=True), k).checkpoint()
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounded = queries.join(least, "vec_id", "left").select("vec_id", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    rest = _search(pack_rings(bounded, pivots, QUERY_BLOCK, True), rings, pivots, k, own=False)
    return _best(first.drop("rank").union(rest), k).select("query_id", "rank", "vec_id", "score")
