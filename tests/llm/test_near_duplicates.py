"""Near-duplicate groups against all pairs. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopledger.llm import near_duplicates
from shopledger.llm.near_duplicates import near_duplicate_groups


def _groups(rows, words, percent):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[find(i)] = find(j)
    low = {}
    for i, (d, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), d), d)
    return sorted((d, len(sets[i]), low[find(i)]) for i, (d, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(4))
    out = [(1, None), (2, ""), (3, "one"), (4, "One"), (5, "one two"), (6, "a b c"), (7, " ".join(["x"] * 40_000))]
    for g in range(12):
        base = [word() for _ in range(rnd.choice([8, 30, 120, 400]))]
        for _ in range(rnd.choice([2, 5, 40])):
            copy = [word() if rnd.random() < rnd.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            out.append((0, rnd.choice(["\n", " \t"]).join(copy)))
    out += [(0, " ".join(word() for _ in range(60))) for _ in range(100)]
    return [(i + 1, t) for i, (_, t) in enumerate(out)]


@pytest.mark.parametrize("slice_size", [2_000_000, 1500])
@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, rows, monkeypatch, slice_size, words, percent):
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", slice_size)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    assert sorted(tuple(r) for r in near_duplicate_groups(df, words, percent).collect()) == _groups(rows, words, percent)


def test_tasks_stay_small_where_many_texts_share_a_template(spark, monkeypatch):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(5))
    template = [word() for _ in range(300)]
    rows = []
    for d in range(1, 121):  # about 0.7 alike, so that nearly all share a band and few are linked
        at = rnd.randrange(300)
        rows.append((d, " ".join((template[at:] + template[:at])[:250] + [word() for _ in range(20)])))
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 5000)
    link, largest = near_duplicates._link, []

    def watched(members, percent):
        held = members.groupBy("area", "slice").agg(F.sum(F.length("shingles") / 8).alias("n"))
        largest.append(held.agg(F.max("n")).first()[0] or 0)
        return link(members, percent)

    monkeypatch.setattr(near_duplicates, "_link", watched)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicate_groups(df, 3, 85).collect()) == _groups(rows, 3, 85)
    assert len(largest) == 3 and max(largest) < 3.5 * 5000, largest


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_pairs_at_the_threshold_share_a_band(percent):
    length = near_duplicates.band_length(percent)
    assert (1 - (percent / 100) ** length) ** (near_duplicates.REGISTERS // length) <= 5e-6


def test_missing_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, None), (None, "only here")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == [
        ("5", 2, "5"), ("5", 2, "5"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "5")]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
