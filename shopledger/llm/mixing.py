"""Mixing sources to target weights by whole copies of documents.

Each source gets a share of all words by its weight, but no more than
``max_copies`` times what it has; the excess goes to the others by weight. A source
whose target is 1.4 times its size needs every document once and 40% of them twice.
Which ones is settled by pivotal rounding: two documents with fractional chances
meet, one passes chance to the other at random until one of the two is decided
(0 or 1), and the other goes on to meet the next. Every document keeps its chance,
but the total hardly varies.

Rounding runs as a tree. Documents of one source and similar size meet in small
groups, each group leaves at most one undecided document, and these meet again in
the next level, down to one per source. So a source with a third of all documents
is spread over as many tasks as it needs. Random choices derive from document ids
and a seed, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ids import sequential_ids
from shopledger.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP_BITS = 7
BROADCAST_SOURCES = 10_000


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_copies: float) -> DataFrame:
    """(source, source_size, target) from rows with source and size. Weights go to the
    sources in order of their names, missing names last, and repeat."""
    checkpoint_dir(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    ranked = sequential_ids(totals, ["unnamed", "source"], "place", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies)).checkpoint()
    # the level is the words per unit of weight: it rises until no source is above its most
    level = -1.0
    full = F.lit(False)
    while True:
        free, weight_left = ranked.agg(
            F.sum("source_size") - F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)),
        ).first()
        now = free / weight_left if weight_left else level
        if now <= level or not weight_left:
            break
        level = now
        full = F.col("weight") * level >= F.col("most")
    target = F.least(F.col("weight") * max(level, 0.0), F.col("most"))
    return ranked.select("source", "source_size", target.alias("target"))


def _chance(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def _meet(seed: int):
    """One step of pivotal rounding: the waiting document meets the next."""

    def step(acc: Column, new: Column) -> Column:
        old, done = acc["waiting"], acc["done"]
        total = old["p"] + new["p"]
        draw = _chance(seed, old["key"], new["key"])
        low = total < 1.0
        # below 1 one of the two is out; from 1 on one of the two is in
        old_waits = F.when(low, draw * total < old["p"]).otherwise(draw * (2.0 - total) < 1.0 - old["p"])
        rest = F.when(low, total).otherwise(total - 1.0)
        settled = F.when(low, 0).otherwise(1)

        def waiting(d: Column) -> Column:
            return F.struct(d["rank"].alias("rank"), d["key"].alias("key"), rest.alias("p"))

        def decided(d: Column) -> Column:
            return F.array(F.struct(d["key"].alias("key"), settled.alias("extra")))

        return F.when(old["key"].isNull(), F.struct(new.alias("waiting"), done.alias("done"))).otherwise(
            F.struct(
                F.when(old_waits, waiting(old)).otherwise(waiting(new)).alias("waiting"),
                F.concat(done, F.when(old_waits, decided(new)).otherwise(decided(old))).alias("done"),
            )
        )

    return step


def pivotal_rounding(units: DataFrame, seed: int) -> DataFrame:
    """Round chances to 0 or 1: units (source, key struct, size, p with 0 < p < 1)
    become (key, extra). Sums of p per source are kept to within one."""
    checkpoint_dir(units.sparkSession)
    kind = "struct<waiting:struct<rank:bigint,key:{k},p:double>,done:array<struct<key:{k},extra:int>>>".format(
        k=units.schema["key"].dataType.simpleString()
    )
    empty = F.from_json(F.lit('{"done": []}'), kind)
    n = units.count()
    bits = max(0, math.ceil(math.log2(max(n, 1) / (1 << GROUP_BITS))))
    waiting = units.select(
        "source", F.floor(F.log2(F.col("size") + 1.0) * 8).alias("class"), F.xxhash64("key").alias("slot"),
        F.struct((-F.col("size")).alias("rank"), "key", "p").alias("unit"),
    )
    out = []
    while True:
        last = bits < 0
        group = ["source"] if last else ["source", "class", F.expr(f"shiftrightunsigned(slot, {64 - bits})" if bits else "0L").alias("branch")]
        folded = waiting.groupBy(*group).agg(F.array_sort(F.collect_list("unit")).alias("units"), F.min("slot").alias("slot"))
        folded = folded.withColumn("r", F.aggregate("units", empty, _meet(seed))).drop("units").checkpoint()
        out.append(folded.select(F.explode("r.done").alias("d")).select("d.key", "d.extra"))
        waiting = folded.select("source", *([] if last else ["class"]), "slot", F.col("r.waiting").alias("unit"))
        if last:
            break
        bits = max(0, bits - GROUP_BITS) if bits else -1
    final = F.when(_chance(seed, F.col("unit.key")) < F.col("unit.p"), 1).otherwise(0)
    result = waiting.select("unit.key", final.alias("extra"))
    for part in out:
        result = result.union(part)
    return result


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3, seed: int = 1
) -> DataFrame:
    """The columns of ``docs`` (doc_id, source, text or size, ...) with size (words),
    source_size, target (words of the source in the mix) and copies (0 or more).

    Defined cases: a missing text has size 0; a missing source is a source of its own;
    rows that repeat doc_id, source and size share one decision; an empty table gives
    an empty mix. Existing columns of the added names are replaced.
    """
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long") if "text" in docs.columns else F.col("size")
    docs = docs.drop("source_size", "target", "copies").withColumn("size", count)
    key = F.struct("doc_id", "source", "size")
    units = docs.select(key.alias("key")).distinct().checkpoint()
    targets = source_targets(docs.select("source", "size"), weights, max_copies).checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    rated = units.join(targets, F.col("key.source").eqNullSafe(F.col("of")))
    open_units = rated.select("key.source", "key", "key.size", (F.col("rate") - F.floor("rate")).alias("p")).where("p > 0")
    extra = pivotal_rounding(open_units, seed).select(
        F.col("key.doc_id").alias("d"), F.col("key.source").alias("s"), F.col("key.size").alias("z"), "extra"
    )
    same = docs["doc_id"].eqNullSafe(F.col("d")) & docs["source"].eqNullSafe(F.col("s")) & (docs["size"] == F.col("z"))
    return (
        docs.join(extra, same, "left")
        .join(targets, docs["source"].eqNullSafe(F.col("of")))
        .withColumn("copies", (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int"))
        .drop("d", "s", "z", "extra", "of", "rate")
    )
