"""The line model against enumeration, and held-out accuracy on made-up documents."""

import itertools
import random

import numpy as np
import pytest

from shopledger.llm.quality import fit_quality, line_features, marginals, score_quality, train_quality


def test_marginals_match_enumeration():
    rnd = np.random.RandomState(1)
    text = np.array([0, 0, 0, 0, 2, 3, 3])
    scores, steps = rnd.normal(size=7), rnd.normal(size=(2, 2))
    got = 1 / (1 + np.exp(-sum(marginals(scores, steps, text))))
    for t in (0, 2, 3):
        rows = np.flatnonzero(text == t)
        total, good = 0.0, np.zeros(len(rows))
        for y in itertools.product((0, 1), repeat=len(rows)):
            p = np.exp(sum(s * v for s, v in zip(scores[rows], y)) + sum(steps[a, b] for a, b in zip(y, y[1:])))
            total, good = total + p, good + p * np.array(y)
        assert np.allclose(got[rows], good / total)


def test_features_see_lines_not_chunks():
    texts = ["One line\n\n  \nSECOND!! LINE!!", None, "", "x\ny"]
    text, length, x = next(line_features(texts))
    assert text.tolist() == [0, 0, 3, 3] and length.tolist() == [8, 15, 1, 1] and x.shape == (4, 31)
    assert np.allclose(x[0, 21:], x[1, 1:11]) and np.allclose(x[1, 11:21], x[0, 1:11]) and not x[2, 11:21].any()


def _made_up(rnd, good):
    words = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9))) for _ in range(40)]
    line = lambda: " ".join(rnd.choice(words) for _ in range(12)).capitalize() + "."
    noise = rnd.choice([lambda: " | ".join(words[:9]), lambda: (rnd.choice(words) + " ") * 15, lambda: line().upper().replace(" ", "!! ")])
    return "\n".join([line()] + [(line if good else noise)() for _ in range(rnd.randrange(3, 12))])


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(8)
    rows = [(i, _made_up(rnd, i % 4 > 0), i % 4 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(900, None, 0.0), (901, " \n ", 0.0), (None, "Some text.", 0.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows if i % 5] + [(900, None), (None, 1)], "doc_id long, quality int")
    return docs, labels


def test_held_out_accuracy_and_missing_text(spark, data):
    docs, labels = data
    model = train_quality(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held = [i for i in range(600) if i % 5 == 0]
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in held]) > 0.97
    assert got[900] == got[901] == model.prior and len(got) == 603


def test_without_labels(spark, data):
    docs, labels = data
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert fit_quality(["a b"], [1]).score(["c"]).tolist() == [1.0]
    assert score_quality(docs.limit(0), fit_quality([], [])).collect() == []
