"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopledger.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, df = sum(n for *_, n in counts), Counter(t for _, c, _ in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
    out = {}
    for item, text in queries:
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * len(counts) // total
            s = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text))
            if s > 0:
                scores.append((-s, i is None, i or 0))
        out[item] = [(None if missing else i, -s) for s, missing, i in sorted(scores)[:k]]
    return out


@pytest.fixture(scope="module")
def data():
    rnd = random.Random(6)
    words = ["".join(rnd.choice("aeklÉé9") for _ in range(rnd.randrange(1, 7))) for _ in range(900)]
    text = lambda n: rnd.choice([" ", ", ", "_"]).join(rnd.choice(words[: rnd.choice([9, 900])]) for _ in range(n))
    docs = [(2**62 + i, text(rnd.choice([1, 5, 40, 300]))) for i in range(700)]
    queries = [(i, text(rnd.randrange(1, 30))) for i in range(25)]
    docs += [(5, queries[3][1].upper() + " MORE"), (5, queries[3][1]), (None, queries[4][1]), (None, None), (7, ""), (8, "?!"), (9, "ké " * 9000)]
    docs += [(20 + i, queries[5][1]) for i in range(15)] + [(40, queries[5][1])] * 2
    return docs, [*queries, (90, None), (91, "..."), (92, "unheard")]


@pytest.mark.parametrize("block", [1000, 10])
def test_search_matches_scoring_all(spark, data, block):
    docs, queries = data
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    q = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = {}
    for r in rs.search(d, rs.build_index(d), q, k=10, block=block).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == {i: x for i, x in _expected(docs, queries, 10).items() if x}


def test_sketches_never_underrate(data):
    texts = [t for _, t in data[0]]
    sizes, sketches = rs.sketch_texts(texts)
    assert sizes == [len(_terms(t)) for t in texts]
    for first, _, text, term, tf in rs.term_counts(texts):
        for i in np.unique(text):
            cells = np.frombuffer(sketches[i], np.uint8).reshape(rs.ROWS, -1)
            least = np.min([c[k] for c, k in zip(cells, rs._cells(term[text == i], cells.shape[1]))], axis=0)
            assert (least >= np.minimum(tf[text == i], 255)).all()


def test_empty_tables(spark, data):
    d = spark.createDataFrame(data[0], "doc_id long, text string")
    q = spark.createDataFrame(data[1], "item_id long, text string")
    assert rs.search(d.limit(0), rs.build_index(d.limit(0)), q).collect() == []
    assert rs.search(d, rs.build_index(d), q.limit(0)).collect() == []
