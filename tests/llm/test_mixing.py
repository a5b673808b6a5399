"""Source mixing against a plain computation. All rows are made up for the test."""

import random
import re
from collections import defaultdict

import pytest

from shopledger.llm.mixing import mix_sources


def _targets(sizes, weights, most=3):
    """Share out all words by weight, again and again, capping what is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, sum(sizes.values()), set(names)
    while left:
        share = free / sum(w[s] for s in left)
        above = {s for s in left if w[s] * share > most * sizes[s]}
        if not above:
            return target | {s: w[s] * share for s in left}
        target |= {s: most * sizes[s] for s in above}
        free -= sum(most * sizes[s] for s in above)
        left -= above
    return target


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["big"] * 8 + ["b", "ü", "c", None]), "w " * int(rnd.paretovariate(1.2) * 9)) for i in range(3000)]
    return rows + [(3000, "tiny", "one word"), (3001, "tiny", None), (3002, "tiny", ""), (3003, "none", None)]


def test_targets_copies_and_totals(spark, docs):
    df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, source string, text string, target string")
    got = mix_sources(df).collect()
    assert len(got) == len(docs)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in docs}
    by = defaultdict(int)
    for i, s, _ in docs:
        by[s] += size[i]
    want, taken, largest = _targets(by, (5, 2, 1)), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == by[r.source]
        assert r.target == pytest.approx(want[r.source])
        rate = want[r.source] / by[r.source] if by[r.source] else 0
        assert int(rate - 1e-9) <= r.copies <= min(3, int(rate + 1))
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    for s, t in want.items():
        assert abs(taken[s] - t) <= max(0.02 * t, largest[s])
    again = {r.doc_id: r.copies for r in mix_sources(df.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in got}


def test_chances_are_kept(spark):
    """Over many seeds each document of a source is taken as often as its chance says."""
    df = spark.createDataFrame([(i, s, i % 5 + 1) for i in range(20) for s in "ab"], "doc_id long, source string, size long")
    hits = defaultdict(int)
    for seed in range(12):
        for r in mix_sources(df, weights=(3, 2), seed=seed).where("source = 'a'").collect():
            hits[r["size"]] += r.copies
    assert all(0.9 <= hits[z] / (12 * 4) <= 1.5 for z in range(1, 6))


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a", "x y z")] * 5 + [(None, None, None), (None, "b", "q")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(got) == 7 and len({r.copies for r in got if r.doc_id == 1}) == 1
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
