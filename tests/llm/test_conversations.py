"""Conversation repair against trying every edit. All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from shopledger.llm import conversations as c

SOUND = re.compile("(s?(ua)+)?")
WHOLE = {"s": "system", "u": "user", "a": "assistant"}


def _cheapest(turns, inserts):
    """(cost, audit) over every sequence of edits with at most ``inserts`` inserted turns."""
    best = [(10**6, "")]

    def go(i, roles, cost, audit, left):
        if cost > best[0][0]:
            return
        if i == len(turns):
            if SOUND.fullmatch(roles):
                best[0] = min(best[0], (cost, audit))
        else:
            role, fault = turns[i][:-1], turns[i][-1]
            go(i + 1, roles, cost + 3, audit + "D", left)
            if fault in "01":
                extra = fault == "1"
                if role in ("s", "u", "a"):
                    go(i + 1, roles + role, cost + extra, audit + "K", left)
                for r in "ua":
                    go(i + 1, roles + r, cost + 2 + extra, audit + "R", left)
        if left:
            for r in "ua":
                go(i, roles + r, cost + 2, audit + "I", left - 1)

    go(0, "", 0, "", inserts)
    return best[0]


def _aligned(turns, stretch):
    ways = {0: (0, "")}
    for i in range(0, len(turns), stretch):
        ways = c._join(ways, c.align_stretch(tuple(turns[i : i + stretch])))
    return min(ways[a] for a in (0, 3) if a in ways)


def test_alignment_matches_trying_all_edits():
    rnd = random.Random(4)
    for _ in range(250):
        turns = [rnd.choice(["s", "u", "a", "u", "a", "x", ""]) + rnd.choice("000123") for _ in range(rnd.randrange(6))]
        want = _cheapest(turns, 3)
        assert _aligned(turns, 16) == want, turns
        assert _aligned(turns, 2) == want and _aligned(turns, 1) == want, turns


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    out = [(0, 1, "system", "Be kind."), (0, 2, "user", "Hi."), (0, 3, "assistant", "Hello"), (0, 3, "assistant", "Hello"),
           (1, None, "user", None), (1, 5, None, "What?"), (2, None, None, None), (None, 1, "user", "Lost."), (None, 4, "assistant", "Found.")]
    for conv in range(3, 60):
        out += [(conv, rnd.randrange(9), rnd.choice(["user", "assistant", "system", "tool"]), rnd.choice(["Yes.", "No\n", " ", "Why?", "é."])) for _ in range(rnd.randrange(1, 7))]
    out += [(99, t, ("user", "assistant")[t % 2] if t % 17 else "user", f"Turn {t}." if t % 31 else "") for t in range(9000)]
    return out


def _expected(turns):
    turns = sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    codes, said = [], set()
    for _, _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        codes.append(role[:1] + ("3" if not bare else "2" if (role, text) in said else "0" if bare[-1] in ".!?" else "1"))
        said.add((role, text))
    cost, audit = _aligned(codes, 7)
    keep, lines, i = audit.replace("D", ""), [], 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else (turns[i][2], turns[i][3])
        i += letter != "I"
        if letter != "D":
            lines.append((role if letter == "K" else ("user", "assistant")[(len(lines) - len(keep) % 2) % 2], text))
    numbers = {t for _, t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:-1] + b[:-1] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    faults = [sum(x[-1] == f for x in codes) for f in "321"]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest() if lines else None
    return (gaps, *faults, illegal, cost, audit), digest, lines


def test_conversations_are_repaired_whole(spark, rows, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_TURNS", 64)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    marked = c.mark_turns(turns.selectExpr("*", "1 AS place", "2 AS fault"))
    audits = c.audit_conversations(marked)
    repaired = c.repair_turns(marked, audits)
    digests = {r.conv_id: r.sha256 for r in c.digest_turns(repaired).collect()}
    got = {r.conv_id: tuple(r)[2:] for r in audits.collect()}
    lines = {}
    for r in repaired.orderBy("position").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        want, digest, turns = _expected([r for r in rows if r[0] == conv])
        assert got[conv] == want, conv
        assert digests.get(conv) == digest and lines.get(conv, []) == turns, conv
        assert SOUND.fullmatch("".join(r[0] for r, _ in turns))


def test_empty_table(spark):
    marked = c.mark_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    audits = c.audit_conversations(marked)
    assert audits.collect() == [] and c.digest_turns(c.repair_turns(marked, audits)).collect() == []
