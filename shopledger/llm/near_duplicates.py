"""Groups of near-duplicate documents by SetSketch registers and exact checks.

A document is the set of its word shingles. Its sketch has 256 registers; each keeps the
smallest of many random values drawn from the shingles, rounded down on an exponential
scale. Registers of two sets agree about as often as the sets overlap, and those of a
union are the larger ones, so sketches merge.

1. Equal sets become one node, so exact copies, however many, cost nothing further.
2. A few registers at a time make a band. Nodes that share a band lie in one area: a
   connected component of candidates. Bands are as long as the threshold allows: two sets
   that just reach it share none with a chance of at most five in a million.
3. Within an area, counts of larger, smaller and equal registers give the likelihood of
   each overlap; pairs that may reach the threshold are checked on their full sets. Pairs
   already connected need no check. Nothing is written per pair but confirmed links.
4. Large areas are cut into slices that fit a task. First one member per connected group
   and slice meets all others, which joins most groups; then what is left outside the
   area's largest group does. A task compares two slices at a time, however large the area
   and however few of its members are alike, and no pair across slices is left out.

Shingle and set names have 64 bits. Defined cases: a text without words has an empty set
and no links; with fewer words than a shingle the whole text is one; rows that repeat or
lack a doc_id are grouped by text like all others, a missing id counting as largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.components import connected_components
from shopledger.llm.words import mix, sequence_names, split_words
from shopledger.session import checkpoint_dir

REGISTERS = 256
MISSED = 5e-6
REACH = 16.0  # values drawn per register and set, on average; e**-16 of registers stay empty
SCALE = np.log(1.001)
SLICE_SHINGLES = 2_000_000
CHUNK = 1 << 20


def shingle_sets(texts: list, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingle, text), distinct and in order of text and shingle, for runs of texts."""
    for w in split_words(texts, CHUNK):
        name, text = w.shingles(words)
        o = w.offsets()
        short = np.flatnonzero((np.diff(o) > 0) & (np.diff(o) < words))
        whole = [sequence_names(w.name[o[i] : o[i + 1]], o[i + 1] - o[i])[0] for i in short]
        name, text = np.concatenate([name, np.array(whole, np.uint64)]), np.concatenate([text, short + w.first])
        order = np.lexsort((name, text))
        name, text = name[order], text[order]
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
        yield name[new], text[new]


def sketch(shingles: np.ndarray, which: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Registers of several sets at once; ``which`` numbers the set of each shingle. Every
    shingle sends out values at random times to random registers, until times are too
    late to be the first anywhere."""
    least = np.full(len(sizes) * REGISTERS, np.inf)
    until = (REACH / np.maximum(sizes, 1))[which]
    time, seed, base = np.zeros(len(which)), shingles, which * REGISTERS
    while len(time):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / REGISTERS
        early = time < until
        time, seed, base, until = time[early], seed[early], base[early], until[early]
        np.minimum.at(least, base + (mix(seed) & np.uint64(REGISTERS - 1)).astype(np.int64), time)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(5000 - np.log(least) / SCALE), 0, 65535).astype(np.uint16).reshape(-1, REGISTERS)


def band_length(percent: int) -> int:
    """The most registers to a band with which a pair at the threshold is hardly ever missed."""
    missed = lambda k: (1 - (percent / 100) ** k) ** (REGISTERS // k)
    return max((k for k in range(1, REGISTERS + 1) if missed(k) <= MISSED), default=1)


def _bands(registers: np.ndarray, length: int) -> np.ndarray:
    n = REGISTERS // length
    parts = registers[:, : n * length].astype(np.uint64).reshape(len(registers), n, length)
    h = np.broadcast_to(np.arange(n, dtype=np.uint64), parts.shape[:2])
    for k in range(length):
        h = mix(h * np.uint64(3) + np.uint64(1)) + parts[:, :, k]
    return mix(h).view(np.int64)


def _names(shingles: np.ndarray, which: np.ndarray, count: int) -> np.ndarray:
    """One name per set: a sum over its shingles, so that order does not matter."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)])
    ends = np.searchsorted(which, np.arange(count + 1))
    return mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64))


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, node, size, bands); sets too small to resemble another one have no bands."""
    length = band_length(percent)
    smallest = percent // (100 - percent) + (percent % (100 - percent) > 0)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for w in _runs(b["text"].tolist(), words):
                name, text, first, count = w
                size = np.bincount(text - first, minlength=count)
                node = _names(name, text - first, count)
                _, once = np.unique(node, return_index=True)
                use = np.zeros(count, bool)
                use[once] = True
                use &= size >= smallest
                number = np.cumsum(use) - 1
                taken = use[text - first]
                bands = _bands(sketch(name[taken], number[text[taken] - first], size[use]), length)
                lists = [[]] * count
                for i, j in enumerate(np.flatnonzero(use)):
                    lists[j] = bands[i]
                yield pd.DataFrame({"doc_id": b["doc_id"].iloc[first : first + count].to_numpy(), "node": node.view(np.int64),
                                    "size": size, "bands": lists})

    # ids travel as text: pandas would round large numbers beside a missing one
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(described, "doc_id string, node long, size long, bands array<long>")
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def _runs(texts: list, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Shingle sets with the first text and the number of texts of each run."""
    held, size, first = [], 0, 0
    for i, t in enumerate([*texts, None]):
        if i == len(texts) or (held and size + len(t or "") > CHUNK):
            if held:
                parts = list(shingle_sets(held, words))
                name = np.concatenate([p[0] for p in parts])
                yield name, np.concatenate([p[1] for p in parts]) + first, first, len(held)
            held, size, first = [], 0, i
        held.append(t)
        size += len(t or "")


def _may_link(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely overlap of a set with others is at least ``least``, from their
    registers and sizes: the likelihood still rises there."""
    u = size / (size + sizes)
    up, down, same = (others < one).sum(axis=1), (others > one).sum(axis=1), (others == one).sum(axis=1)
    mine, theirs = u - (1 - u) * least, (1 - u) - u * least
    ok = (mine > 0) & (theirs > 0)
    slope = same / least - (1 - u) * up / np.where(ok, mine, 1) - u * down / np.where(ok, theirs, 1)
    return ok & (slope >= 0)


def link_sets(sets: list[np.ndarray], group: np.ndarray, visitor: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect everything the visitors are connected to among the other ``sets``,
    or among themselves if there are no others. ``group`` numbers what is connected already.
    Members most typical of all go first, as they have most links; a pair is looked at once
    and only while its two groups are apart."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    registers = sketch(np.concatenate(sets), np.repeat(np.arange(n), sizes), sizes)
    middle = np.sort(registers, axis=0)[n // 2]
    typical = (np.abs(registers.astype(np.int32) - middle) < 50).sum(axis=1)
    group, done, links = group.copy(), visitor & ~visitor.all(), []
    least = max(percent / 100 - 0.12, 0.01)
    for v in np.lexsort((-typical, ~visitor))[: visitor.sum()]:
        others = np.flatnonzero(~done & (group != group[v]) & (100 * np.minimum(sizes, sizes[v]) >= percent * np.maximum(sizes, sizes[v])))
        done[v] = True
        others = others[_may_link(registers[v], registers[others], sizes[v], sizes[others], least)]
        others = others[np.argsort(-(registers[others] == registers[v]).sum(axis=1), kind="stable")]
        while len(others):
            some, others = others[:64], others[64:]
            joined = np.concatenate([sets[i] for i in some])
            at = np.minimum(np.searchsorted(sets[v], joined), sizes[v] - 1)
            common = np.add.reduceat((sets[v][at] == joined).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for i in some[100 * common >= percent * (sizes[some] + sizes[v] - common)]:
                if group[i] != group[v]:
                    links.append((int(v), int(i)))
                    group[group == group[i]] = group[v]
            others = others[group[others] != group[v]]
    return links


def _link(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among members (area, slice, node, comp, visitor, shingles) of each slice."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = [], None
        for b in batches:
            for r in b.itertuples(index=False):
                if (r.area, r.slice) != key:
                    yield from linked(held)
                    held, key = [], (r.area, r.slice)
                held.append(r)
        yield from linked(held)

    def linked(rows: list) -> Iterator[pd.DataFrame]:
        rows = list({r.node: r for r in rows}.values())
        if len(rows) > 1:
            group = np.unique([r.comp for r in rows], return_inverse=True)[1]
            sets = [np.frombuffer(r.shingles, np.uint64) for r in rows]
            found = link_sets(sets, group, np.array([r.visitor for r in rows]), percent)
            if found:
                yield pd.DataFrame({"a": [rows[i].node for i, _ in found], "b": [rows[j].node for _, j in found]})

    columns = ["area", "slice", "node", "comp", "visitor", "shingles"]
    return members.select(*columns).repartition("area", "slice").sortWithinPartitions("area", "slice").mapInPandas(blocks, "a long, b long")


def _with_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    comps = connected_components(links).select("node", F.col("comp").alias("now"))
    return members.drop("comp").join(comps, "node", "left").withColumn("comp", F.coalesce("now", "node")).drop("now")


def _pairs_of_slices(members: DataFrame) -> DataFrame:
    """Members (area, node, comp, visitor, shingles) dealt into slices of visitors and slices
    of others, with a row for each pair of slices they take part in. Every visitor meets all
    members of its area; ``slice`` numbers the pair, and its first slice visits the second."""
    load = F.length("shingles") / 8 + REGISTERS
    count = lambda which: (F.sum(F.when(which, load)) / SLICE_SHINGLES + 1).cast("int")
    counts = members.groupBy("area").agg(
        count(F.col("visitor")).alias("visiting"), F.coalesce(count(~F.col("visitor")), F.lit(0)).alias("resting"))
    place = F.xxhash64("node", F.lit("pairs"))
    own = F.when(F.col("visitor"), F.pmod(place, "visiting")).otherwise(F.col("visiting") + F.pmod(place, "resting"))
    every = F.col("visiting") + F.col("resting")
    dealt = members.join(counts.where("visiting > 0"), "area").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.when(F.col("visitor"), every).otherwise(F.col("visiting")) - 1)))
    low = F.least("own", "other")
    return dealt.select("area", (low * every + F.greatest("own", "other")).alias("slice"), "node", "comp",
                        (F.col("own") == low).alias("visitor"), "shingles")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text): documents
    whose sets share ``percent`` of their union are linked, and component_id is the smallest
    doc_id of all that are connected."""
    checkpoint_dir(docs.sparkSession)
    rows = _describe(docs, words, percent).checkpoint()
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.max("size").alias("size"))
    bands = rows.where(F.size("bands") > 0).select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    near = bands.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    areas = connected_components(near).select("node", F.col("comp").alias("area")).join(nodes, "node")
    slices = areas.groupBy("area").agg((F.sum(F.col("size") + REGISTERS) / SLICE_SHINGLES + 1).cast("int").alias("slices"))
    areas = areas.join(slices, "area").withColumn("slice", F.pmod(F.xxhash64("node"), "slices").cast("int")).drop("size").checkpoint()

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, text, first, count in _runs(b["text"].tolist(), words):
                ends = np.searchsorted(text - first, np.arange(count + 1))
                part = b.iloc[first : first + count]
                part = part.assign(shingles=[name[i:j].tobytes() for i, j in zip(ends, ends[1:])])
                yield part[_names(name, text - first, count).view(np.int64) == part["node"].to_numpy()].drop(columns="text")

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(areas, F.col("doc_id").eqNullSafe(F.col("first"))).drop("doc_id", "first")
    members = texts.select("text", "node", "area", "slices", "slice").mapInPandas(
        with_sets, "node long, area long, slices int, slice int, shingles binary")
    members = members.withColumn("comp", F.col("node")).checkpoint()
    links = _link(members.withColumn("visitor", F.lit(True)), percent).checkpoint()
    split = members.where("slices > 1")
    if not split.isEmpty():
        one = Window.partitionBy("area", "slice", "comp").orderBy("node")
        grouped = _with_groups(split, links).withColumn("visitor", F.row_number().over(one) == 1).checkpoint()
        links = links.union(_link(_pairs_of_slices(grouped), percent)).checkpoint()
        # the visitors have met everyone
        rest = _with_groups(grouped.where("NOT visitor"), links).checkpoint()
        sizes = rest.groupBy("area", "comp").count()
        largest = sizes.groupBy("area").agg(F.max_by("comp", F.struct("count", "comp")).alias("largest"))
        rest = rest.join(largest, "area").withColumn("visitor", F.col("comp") != F.col("largest"))
        links = links.union(_link(_pairs_of_slices(rest), percent)).checkpoint()
    comps = connected_components(links)
    grouped = nodes.join(comps, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
    firsts = grouped.groupBy("comp").agg(F.min("first").alias("component_id"))
    of_node = grouped.join(firsts, "comp").select("node", "component_id")
    return rows.select("doc_id", "size", F.when(F.col("size") > 0, F.col("node")).otherwise(F.xxhash64("doc_id")).alias("node")).join(
        of_node, "node", "left").select("doc_id", F.col("size").alias("n_shingles"),
                                        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
