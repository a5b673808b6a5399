"""Removal of repeated passages against a dictionary of all strings. Made-up texts."""

import hashlib
import random

import pandas as pd
import pytest

from shopledger.llm import substrings
from shopledger.llm.substrings import LENGTH, remove_repeats


def _expected(rows):
    first, out = {}, []
    for d, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        raw = (t or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            first.setdefault(raw[i : i + LENGTH], d)
    for d, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if d is not None and first[raw[i : i + LENGTH]] < d:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("edges", [100_000, 3])
def test_matches_a_dictionary_of_all_strings(spark, monkeypatch, edges):
    monkeypatch.setattr(substrings, "EDGES", edges)
    # small batches, so that names go on from one batch to the next
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if edges > 3 else 20)
    rnd = random.Random(12)
    words = ["é", "the", "of", "übung", "tion", "re"] + ["".join(rnd.choice("abcde") for _ in range(4)) for _ in range(60)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passages = [text(rnd.randrange(8, 40)) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 49), (5, "x" * 50), (6, "x" * 400), (7, "x" * 50 + "y"), (None, passages[0])]
    rows += [(8, "ab " * 900), (9, "ba " * 500 + "c"), (10, "z" * 150_000), (11, "y" + "z" * 80_000)]
    for d in range(20, 220):
        parts = [rnd.choice([text(rnd.randrange(1, 60)), rnd.choice(passages)]) for _ in range(rnd.randrange(1, 6))]
        t = "\n".join(parts)
        if rnd.random() < 0.3:  # an edited copy of an earlier document
            t = list(rnd.choice(rows[12:] or rows)[1] or "q")
            for _ in range(rnd.randrange(4)):
                t[rnd.randrange(len(t))] = "#"
            t = "".join(t)
        rows.append((d, t))
    rows.append(rows[-1])
    rnd.shuffle(rows)
    got = remove_repeats(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(5)).drop("text").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=str) == _expected(rows)


def test_an_id_with_several_texts(spark):
    rnd = random.Random(3)
    text = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    passages = [text(90) for _ in range(4)]
    rows = [(1, "".join(passages)), (2, text(700) + passages[0] + text(30)), (2, passages[1] + text(20)), (2, "short"), (2, None),
            (3, passages[2][:70] + text(9)), (3, text(300) + passages[2][10:] + text(5)), (3, text(300) + passages[2][10:])]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).drop("text").collect()
    assert sorted((tuple(r) for r in got), key=str) == _expected(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_settled_a_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 1000)
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("abcdefgh ") for _ in range(500)) for _ in range(200)]
    found = list(substrings._settled_runs(iter([pd.DataFrame({"doc_id": range(200), "version": 0, "text": texts})])))
    assert set(pd.concat(found)["doc_id"]) == set(range(200))
    assert max(f["doc_id"].nunique() for f in found) == 2 * substrings.SETTLED
