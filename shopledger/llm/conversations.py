"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn. Turns are edited until that holds, at the least total cost:

* Keep costs 0, Delete 3, Rerole (to user or assistant) 2, Insert (an empty user or
  assistant turn) 2;
* blank turns and turns that repeat an earlier one of the conversation must go;
* a turn that stays although it is cut off (no closing ``.``, ``!`` or ``?``) adds 1.

The audit is the first letter of every edit in order. Of several cheapest audits the
smallest in ASCII order is taken.

Method: the turns are aligned with the alternating string of each feasible length
(Wagner-Fischer). The cheapest cost found so far bounds the cells worth looking at
(Ukkonen's band) and rules out lengths. Equal costs are settled by their audits. A stretch
of turns is aligned once for each way it can begin and end, so stretches are worked on
apart, wherever they lie, and then joined: no task holds a whole conversation, however long.

Defined cases: a missing text or role counts as empty; a role without characters is
neither system, user nor assistant; turns without a number come first; turns of one number
go by role and text; rows without ``conv_id`` are one conversation; other columns are not
read. Roles are told apart by their first letter.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ids import sequential_ids
from shopledger.sources.tables import stage

SPACE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1
SOUND, TRUNCATED, DUPLICATE, BLANK = "0", "1", "2", "3"
BLOCK_TURNS = 4096  # turns that one task works on together
_STRETCH = 16  # turns aligned in one table
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role so far
_INFINITE = 1 << 40


def _indels(surplus: int) -> int:
    """Least cost of turns that are ``surplus`` more than the roles they must fill."""
    return DELETE * surplus if surplus > 0 else -INSERT * surplus


def _align(turns: tuple[str, ...], target: str, most: int) -> tuple[int, str] | None:
    """Cheapest (cost, audit) that turns ``turns`` into ``target``, unless it costs over ``most``.

    ``cost[i][j]`` is that of the turns from i on for the roles from j on, so that walking
    forward through it and taking the smallest letter each time gives the smallest audit."""
    n, m = len(turns), len(target)
    cost = [[_INFINITE] * (m + 1) for _ in range(n + 1)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if _indels(i - j) + _indels(n - i - m + j) <= most:
                cost[i][j] = min((c + cost[a][b] for _, c, a, b in _steps(turns, target, i, j)), default=cost[i][j])
    if cost[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        letter, i, j = min((x, a, b) for x, c, a, b in _steps(turns, target, i, j) if c + cost[a][b] == cost[i][j])
        audit.append(letter)
    return cost[0][0], "".join(audit)


def _steps(turns: tuple[str, ...], target: str, i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, next i, next j) of the edits possible at turn i and role j."""
    if i < len(turns):
        yield "D", DELETE, i + 1, j
    if j < len(target) and target[j] != "s":
        yield "I", INSERT, i, j + 1
    if i < len(turns) and j < len(target) and turns[i][-1] in (SOUND, TRUNCATED):
        extra = CUT_OFF if turns[i][-1] == TRUNCATED else 0
        if turns[i][:-1] == target[j]:
            yield "K", extra, i + 1, j + 1
        elif target[j] != "s":
            yield "R", REROLE + extra, i + 1, j + 1


@lru_cache(maxsize=1 << 15)
def align_stretch(turns: tuple[str, ...]) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest (cost, audit) for every (last role before, last role after) these turns.

    A turn is its role's first letter and a digit for its fault."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    live = [t for t in turns if t[-1] in (SOUND, TRUNCATED)]
    for before, head, pair in ((_NONE, "", "ua"), (_NONE, "s", "ua"), (_SYSTEM, "", "ua"), (_USER, "", "au")):
        for m in sorted(range(2 * len(turns) + 4), key=lambda m: (abs(m - len(live)), m)):
            target = head + (pair * (m // 2 + 1))[:m]
            after = {"": before, "s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[target[-1:]]
            known = best.get((before, after))
            most = known[0] if known else DELETE * len(turns) + INSERT * len(target)
            if _indels(len(turns) - len(target)) <= most and (found := _align(turns, target, most)):
                best[before, after] = min(found, known or found)
    for (before, after), found in list(best.items()):
        if before == _SYSTEM:  # what may follow is the same after an assistant
            best[_ASSISTANT, _ASSISTANT if after == _SYSTEM else after] = min(
                found, best.get((_ASSISTANT, _ASSISTANT if after == _SYSTEM else after), found))
    return best


def _join(ways: dict[int, tuple[int, str]], edges: dict) -> dict[int, tuple[int, str]]:
    """The cheapest ways to each last role after one more stretch."""
    out: dict[int, tuple[int, str]] = {}
    for (before, after), (cost, audit) in edges.items():
        if before in ways:
            way = (ways[before][0] + cost, ways[before][1] + audit)
            out[after] = min(way, out.get(after, way))
    return out


def _legal(pair: str) -> bool:
    return pair in ("su", "ua", "au")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of sorted batches by their first ``keys`` columns, a piece of a group at a time;
    (None, []) ends the last one."""
    for b in batches:
        rows = list(zip(*[c.to_pylist() for c in b.columns]))
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][:keys] != rows[start][:keys]:
                yield rows[start][:keys], rows[start:i]
                start = i
    yield None, []


def _align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of a conversation, from its turns in order."""
    key, turns, out = None, [], []
    for k, rows in _groups(batches, 2):
        if k != key and turns:
            ends = {a: {a: (0, "")} for a in range(4)}
            codes = [t for _, _, _, t in turns]
            for i in range(0, len(codes), _STRETCH):
                edges = align_stretch(tuple(codes[i : i + _STRETCH]))
                ends = {a: _join(ways, edges) for a, ways in ends.items()}
            roles = [t[:-1] for t in codes]
            illegal = sum(not _legal(a + b) for a, b in zip(roles, roles[1:]))
            edges = [{"a": a, "b": b, "cost": c, "audit": x} for a, ways in ends.items() for b, (c, x) in ways.items()]
            out.append((*key, turns[0][2], roles[0], roles[-1], illegal, edges))
            turns = []
        key = k
        turns += rows
        if len(out) >= 1000 or k is None and out:
            yield _batch(out, _BLOCK_SCHEMA)
            out = []


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its blocks in order."""
    key, out, started = None, [], False
    for k, rows in _groups(batches, 1):
        if k != key and started:
            cost, audit = min(ways[a] for a in (_NONE, _ASSISTANT) if a in ways)
            out.append((*key, first, illegal, cost, "".join(settled) + audit))
            started = False
        for _, _, place, head, tail, wrong, edges in rows:
            if not started:
                ways, settled, first, illegal, last, started = {_NONE: (0, "")}, [], place, 0, None, True
            illegal += wrong + (last is not None and not _legal(last + head))
            last = tail
            ways = _join(ways, {(e["a"], e["b"]): (e["cost"], e["audit"]) for e in edges})
            same = os.path.commonprefix([audit for _, audit in ways.values()])
            settled.append(same)  # all ways agree so far
            ways = {a: (c, audit[len(same) :]) for a, (c, audit) in ways.items()}
        key = k
        if len(out) >= 1000 or k is None and out:
            yield _batch(out, _CONVERSATION_SCHEMA)
            out = []


_BLOCK_SCHEMA = "conv_id bigint, block bigint, first_place bigint, head string, tail string, illegal bigint, edges array<struct<a:int,b:int,cost:bigint,audit:string>>"
_CONVERSATION_SCHEMA = "conv_id bigint, first_place bigint, illegal bigint, cost bigint, audit string"
_EDIT_SCHEMA = "conv_id bigint, position bigint, place bigint, new_role string"
_EDGE = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "array<struct<a:int": pa.list_(_EDGE)}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t.split(",")[0]]) for c, (_, t) in zip(columns, fields)], names=[f for f, _ in fields])


def mark_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, their number in the order of conversations and turns, and
    ``fault``: blank, duplicate, truncated or sound, whichever applies first. Written once."""
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.withColumn("same", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # the start of a text is enough to order by: equal turns meet by their digest
    order = ["conv_id", "turn", *[F.left(c, F.lit(100)) for c in ("role", "text")], "same"]
    said = sequential_ids(plain, order, "place")
    # only what was said more than once is looked up, and it is written first so that Spark can split a frequent one
    often = said.groupBy("conv_id", "same").agg(F.min("place").alias("first_said"), F.count("*").alias("n")).where("n > 1")
    often = stage(often.select(F.col("conv_id").alias("c"), F.col("same").alias("s"), "first_said"), "said_again")
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", BLANK).when(F.col("place") > F.col("first_said"), DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    marked = said.join(often, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")), "left")
    return stage(marked.select("conv_id", "turn", "place", "role", "text", fault.alias("fault")), "marked_turns")


def audit_conversations(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`mark_turns`: gaps in the turn numbers, blank,
    duplicate and truncated turns, illegal neighbours, and the cost and audit of its repair.
    ``first_place`` is the place of its first turn."""
    n = {k: F.count_if(F.col("fault") == v).alias(k) for k, v in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    counts = marked.groupBy(F.col("conv_id").alias("id")).agg(gaps, *n.values())
    code = F.concat(F.left("role", F.lit(1)), "fault")
    blocks = marked.select("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), "place", code.alias("code"))
    blocks = blocks.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").mapInArrow(_align_blocks, _BLOCK_SCHEMA)
    whole = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, _CONVERSATION_SCHEMA)
    return counts.join(whole, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "first_place", "gaps", *n, "illegal", "cost", "audit")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that an audit leaves: where it stands, the place of the turn
    it was (none if inserted) and its role if that is new."""
    for b in batches:
        for conv, first, audit in zip(*[c.to_pylist() for c in b.columns]):
            letters = np.frombuffer(audit.encode(), dtype="S1")
            stay = np.flatnonzero(letters != b"D")
            place = first - 1 + np.cumsum(letters != b"I")
            turn = len(stay) % 2  # an odd number of turns starts with the system's
            for i in range(0, len(stay), 50_000):
                rows = [
                    (conv, i + n, None if letters[k] == b"I" else int(place[k]), None if letters[k] == b"K" else ("user", "assistant")[(i + n - turn) % 2])
                    for n, k in enumerate(stay[i : i + 50_000])
                ]
                yield _batch(rows, _EDIT_SCHEMA)


def repair_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: (conv_id, position from 0, role, text)."""
    edits = audits.select("conv_id", "first_place", "audit").mapInArrow(_edits, _EDIT_SCHEMA)
    kept = edits.where("place IS NOT NULL").join(marked.select("place", "role", "text"), "place")
    new = edits.where("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(new)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, out, digest = None, [], None
    for k, rows in _groups(batches, 1):
        if k != key and digest:
            out.append((*key, digest.hexdigest()))
            digest = None
        for _, _, role, text in rows:
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if digest:
                digest.update(b"\n" + line)
            else:
                digest = hashlib.sha256(line)
        key = k
        if len(out) >= 1000 or k is None and out:
            yield _batch(out, "conv_id bigint, sha256 string")
            out = []


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation written as ``role:text`` lines. A digest is
    taken in order, so a conversation streams through one task, which holds one batch of it."""
    ordered = repaired.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_digests, "conv_id bigint, sha256 string")
