"""The byte network on made-up languages: its parts, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from shopledger.llm import languages as lang

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ré"], "bb": ["sch", "en", "ung", "ber", "ö"], "cc": ["th", "ing", "ea", "on", "w"]}


def _text(rnd, code, words):
    return " ".join("".join(rnd.choice(SYLLABLES[code]) for _ in range(rnd.randrange(1, 5))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(3)
    rows = [(2**62 + i, _text(rnd, code, rnd.choice([3, 20, 400])), code) for i, code in enumerate(rnd.choices("aa bb cc".split(), [6, 2, 1], k=500))]
    odd = [(1, None, "aa"), (2, "", "bb"), (3, "12 + 3 = 15!", "aa"), (None, "lomi tuka", None), (4, _text(rnd, "bb", 60_000), None), (4, "Thing onea.", None)]
    return rows, spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")


def test_network_matches_plain_convolution():
    model = lang.fit_languages(["abab cd", "zxzx éé"], ["p", "q"], steps=3)
    windows, text = lang.cut_windows([None, "Abc é", "", "x" * 300])
    assert text.tolist() == [1, 3, 3] and bytes(windows[0][:6]) == "abc é".encode() and windows[0][6:].sum() == 0
    for w, got in zip(windows, model.chances(windows)):
        strongest = [1.0]
        for f in model.filters:
            answers = [sum(f[k][w[t + k]] for k in range(len(f))) for t in range(lang.WINDOW - 3)]
            strongest += np.maximum(np.max(answers, axis=0), 0).tolist()
        e = np.exp(np.array(strongest) @ model.out)
        assert np.allclose(got, e / e.sum(), atol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark, data):
    rows, docs = data
    model = lang.train_languages(docs.where("doc_id % 3 <> 1"), per_language=60)
    got = [(r.doc_id, r.lang_pred, r.score) for r in lang.identify_languages(docs, model).collect()]
    assert len(got) == len(rows) + 6 and all(0 <= s <= 1 for _, _, s in got)
    found = {i: p for i, p, _ in got}
    held = [(i, code) for i, _, code in rows if i % 3 == 1]
    assert np.mean([found[i] == code for i, code in held]) > 0.97
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[None] == "aa"
    assert sorted(p for i, p, _ in got if i == 4) == ["bb", "cc"]


def test_without_labels_or_rows(spark, data):
    _, docs = data
    assert lang.train_languages(docs.where("lang IS NULL")) is None
    assert {(r.lang_pred, r.score) for r in lang.identify_languages(docs, None).collect()} == {("und", 0.0)}
    one = lang.train_languages(docs.where("lang = 'bb'"))
    assert {r.lang_pred for r in lang.identify_languages(docs, one).collect()} == {"bb", "und"}
    assert lang.identify_languages(docs.limit(0), one).collect() == []
