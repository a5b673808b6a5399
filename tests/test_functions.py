"""Skew-safe running totals, dense sequential ids and connected components
against plain Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from shopledger.functions.ids import sequential_ids
from shopledger.functions.components import connected_components


def test_sequential_ids_are_dense_and_ordered(spark):
    rows = [(i * 7 % 101, f"x{i}") for i in range(101)]
    df = spark.createDataFrame(rows, "a long, b string")
    got = sorted((r.a, r.id) for r in sequential_ids(df, ["a"], "id", start=10, partitions=5).collect())
    assert [i for _, i in got] == list(range(10, 111))


def test_sequential_ids_stay_dense_where_ranges_are_sampled(spark):
    rows = spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 3).alias("other"))
    ids = sequential_ids(rows, ["k"], "n", partitions=16)
    low, high, different = ids.select("n", "other").agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert (low, high, different) == (1, 400_000, 400_000)
    ahead = ids.select("k", "n").alias("a").join(ids.select(F.col("k").alias("l"), (F.col("n") + 1).alias("n")), "n")
    assert ahead.where("l > k").isEmpty()


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(60)}", f"n{rnd.randrange(60)}") for _ in range(50)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(20)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), set()).add(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = {r.node: r.comp for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == want


def test_long_chains_and_stars_are_one_component(spark):
    rnd = random.Random(5)
    order = list(range(1000))
    rnd.shuffle(order)
    edges = list(zip(order, order[1:])) + [(2000, i) for i in range(2001, 2300)] + [(5000, 5000), (None, 7)]
    got = {r.node: r.comp for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(1000)} == {0}
    assert {got[i] for i in range(2000, 2300)} == {2000}
    assert got[5000] == 5000 and len(got) == 1301
