"""Text likelihood against enumeration of all cuts and against plain word counts."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from shopledger.llm.subwords import Lattice, _spelled, score_texts, train_text_model
from shopledger.llm.words import split_words

TRAIN = ["The cat sat on THE mat", "the  dog\tsat", None, "", "é the cat cat", "x" * 3000 + " the"]
NEW = ["the cat", None, "", "unseen words here", "ÀÉ the\x0bcat\x1fdog", "x" * 3000, "the cat", "𝄞 " * 500]


def test_word_scores_sum_over_all_cuts():
    pieces = [b" a", b" ab", b"b", b"bc", b"c", b"abc", b" "]
    p = np.log(np.array([0.2, 0.1, 0.2, 0.15, 0.2, 0.05, 0.1]))
    lattice = Lattice(pieces, p)
    known = dict(zip(lattice.pieces, np.exp(lattice.log_p.astype(float))))

    def total(word):
        return 1.0 if not word else sum(known.get(word[:i], 0) * total(word[i:]) for i in range(1, len(word) + 1))

    w = next(split_words(["abc a q abcbc", "bc"]))
    order, data, start, size = _spelled(w, np.arange(5))
    score, expected = lattice.word_scores(data, start, size, np.ones(5))
    want = [total(b" " + t) for t in (b"abc", b"a", b"q", b"abcbc", b"bc")]
    assert np.allclose(score, np.log(np.array(want)[order]), rtol=1e-5)
    lengths = np.array([len(x) for x in lattice.pieces])
    assert math.isclose((expected * lengths).sum(), size.sum(), rel_tol=1e-4)  # every cut covers every byte


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TRAIN)], "doc_id long, text string")
    return train_text_model(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_and_base_score(spark, model):
    c = Counter(t for text in TRAIN for t in _tokens(text))
    total = sum(c.values())
    rows = [(i, t) for i, t in enumerate(NEW)] + [(0, NEW[0]), (None, "the")]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert model.tokens == total and model.distinct == len(c) and len(got) == len(rows)
    text_of = dict(rows)
    for r in got:
        tokens = _tokens(text_of[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in c for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((c[t] + 1) / (total + len(c) + 1)) for t in tokens))
        assert math.isfinite(r.score) and r.score < 0
    score = {r.doc_id: r.score for r in got}
    assert score[0] == score[6] > score[3]


def test_counts_met_in_the_join_give_the_same_scores(spark, model):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(NEW)], "doc_id long, text string")
    want = {r.doc_id: r.score for r in score_texts(rows, model).collect()}
    without = type(model)(**{**model.__dict__, "common": (np.zeros(0, np.int64), np.zeros(0, np.int64))})
    got = {r.doc_id: r.score for r in score_texts(rows, without).collect()}
    assert got == pytest.approx(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train_text_model(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert score_texts(none, model).collect() == []
    one = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert math.isfinite(one.score) and one.n_known == 0


def test_scores_do_not_depend_on_how_texts_are_stored(spark):
    rows = [(2**62 + i, f"the cat {'sat on' if i % 3 else 'ate'} mat number{i % 7} thecat{i}") for i in range(120)] + [(None, "the dog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for files in (1, 40):
        model = train_text_model(docs.repartition(files), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        scores.append({r.doc_id: r.score for r in score_texts(docs.repartition(files), model).collect()})
    assert set(scores[0]) == {i for i, _ in rows} and scores[0] == pytest.approx(scores[1], rel=1e-6)
