"""Benchmark copies against plain Smith-Waterman alignment. All texts are made up."""

import random

import numpy as np

from shopledger.llm.decontamination import align, find_copies


def _score(a, b):
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(0, row[j] + (1 if x == y else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_matches_the_plain_recurrence():
    rnd = np.random.RandomState(3)
    pairs = [(rnd.randint(2, 6, rnd.randint(1, 9)), rnd.randint(2, 6, rnd.randint(1, 14))) for _ in range(200)]
    got = align([p[0].astype(np.uint64) for p in pairs], [p[1].astype(np.uint64) for p in pairs])
    assert got.tolist() == [_score(a.tolist(), b.tolist()) for a, b in pairs]


def test_exact_and_edited_copies(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(30) for i in range(40)}
    docs, want = [(0, None), (1, ""), (2, "two words")], {}
    for d in range(10, 130):
        body, i = text(rnd.randrange(0, 400)), d % 40
        copy = list(items[i])
        if d % 3 == 1:  # every seventh word changed, one dropped
            copy = [word() if k % 7 == 3 else w for k, w in enumerate(copy) if k != 12]
        if d % 3 < 2:
            at = rnd.randrange(len(body) + 1)
            body[at:at] = copy
            share = _score(items[i], body) / 30
            want[d, i] = share
        docs.append((d, "\n ".join(body).upper()))
    docs += [(500, " ".join(items[7]) + " x" * 30_000 + " " + " ".join(items[8]))] * 2
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "too short")]
    got = find_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.share for r in got if r.doc_id < 500} == want
    assert sorted((r.item_id, r.share) for r in got if r.doc_id == 500) == [(7, 1.0), (7, 1.0), (8, 1.0), (8, 1.0)]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert find_copies(docs, bench).collect() == find_copies(docs, some).collect() == []
    assert find_copies(some.toDF("doc_id", "text"), bench).collect() == []
