"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the plain cases; their valid matches always count. Looser
patterns propose more (``name [at] host [dot] org``, national phone numbers, 15-digit
cards, IPv6). Nobody labels these by hand. Instead labelers vote on every candidate:
its format, a gazetteer of known endings and prefixes, cue words before it, and its
edges. Expectation-maximisation estimates from agreement alone how reliable each
labeler is and how likely each candidate is personal data, and a logistic classifier
learned from these likelihoods decides on the loose candidates.

Everything on the data is built-in Spark functions. The driver sees only how often
each combination of votes occurs, at most a few hundred rows at any size.

Defined cases: missing text is empty; positions count code points; matches are
leftmost, not overlapping and taken from the whole text; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Possessive repeats and the look-behind keep the search linear in long runs of letters
# or digits; \G lets a match begin where the last one ended.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9+.-])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9.-])",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
# what a text must contain for any match of the kind
NEEDS = {"email": r"@|[\[(]at[\])]", "ip": "[0-9][.]|:[0-9A-Fa-f]", "card": "[0-9]", "phone": "[0-9]"}
# known endings of mail hosts, public address ranges, card issuers, and dialling codes
GAZETTEER = {
    "email": r"(?i)[.\])\x20](?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])|\(?[2-9])",
}
CUES = {
    "email": r"(?i)(?:mail|contact|write to|reach|from|to|address)\W*$",
    "ip": r"(?i)(?:\bip|address|host|server|from|login)\W*$",
    "card": r"(?i)(?:card|visa|master|amex|credit|debit|payment)\W*(?:no|number)?\W*$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|cell|contact)\W*$",
}
AGAINST = r"(?i)(?:version|release|section|chapter|isbn|issn|doi|order|invoice|id|serial|ticket|\bv|no\.)\W*$"
VOTERS = ("format", "gazetteer", "context", "edges")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right doubled."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    figures = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d: d.cast("int"))
    values = F.transform(figures, lambda d, i: F.when(i % 2 == 1, F.element_at(doubled, d + 1)).otherwise(d))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as array<struct<s, e, value>>, s and e in code points."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v, i: F.struct(
        F.length(F.get(gaps, i)).alias("gap"), F.length(v).alias("n"), v.alias("value")))
    start = F.from_json(F.lit('{"at": 0, "out": []}'), "at int, out array<struct<s:int,e:int,value:string>>")
    return F.aggregate(found, start, lambda acc, m: F.struct(
        (acc["at"] + m["gap"] + m["n"]).alias("at"),
        F.concat(acc["out"], F.array(F.struct(
            (acc["at"] + m["gap"]).alias("s"), (acc["at"] + m["gap"] + m["n"]).alias("e"), m["value"].alias("value")
        ))).alias("out"),
    ))["out"]


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _candidates(text: Column, kind: str, loose: bool) -> Column:
    """Candidates with the labelers' votes: 1 for, 0 against, -1 no opinion."""

    def judged(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["s"] - 23, F.lit(1)), F.least(m["s"], F.lit(24)))
        around = F.concat(F.substring(text, m["s"], F.when(m["s"] > 0, 1).otherwise(0)), F.lit(" "), F.substring(text, m["e"] + 1, F.lit(1)))
        good = F.lit(False) if loose else _valid(kind, m["value"])
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), m["s"].alias("s"), m["e"].alias("e"), good.alias("strict"),
            (F.lit(-1) if loose else _vote(good, ~good)).alias("format"),
            _vote(m["value"].rlike(GAZETTEER[kind]), F.lit(True)).alias("gazetteer"),
            _vote(before.rlike(CUES[kind]), before.rlike(AGAINST)).alias("context"),
            _vote(~around.rlike(r"[\p{L}\p{N}=_/]"), F.lit(True)).alias("edges"),
        )

    found = F.transform(_matches(text, (LOOSE if loose else STRICT)[kind]), judged)
    return F.when(text.rlike(NEEDS[kind]), found).otherwise(F.lit([]).cast(_CANDIDATES))


_CANDIDATES = (
    "array<struct<kind:int,s:int,e:int,strict:boolean,format:int,gazetteer:int,context:int,edges:int>>"
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``candidates``: strict matches, valid or not, and loose
    matches that touch no valid strict match of any kind."""
    text = F.coalesce("text", F.lit(""))
    strict = docs.withColumn("candidates", F.concat(*[_candidates(text, k, False) for k in KINDS]))
    loose = strict.withColumn("loose", F.concat(*[_candidates(text, k, True) for k in KINDS]))
    free = F.filter("loose", lambda x: ~F.exists(
        "candidates", lambda y: y["strict"] & (y["s"] < x["e"]) & (x["s"] < y["e"])))
    return loose.withColumn("candidates", F.concat("candidates", free)).drop("loose")


def estimate_reliabilities(counts: list[tuple], rounds: int = 50) -> dict[tuple, float]:
    """Expectation-maximisation over vote combinations (kind, votes..., count): the
    likelihood that a candidate with these votes is personal data. Each labeler has,
    per kind, a chance of voting yes on real cases and on others; both start as those
    of a labeler that is usually right."""
    out = {}
    for kind in {c[0] for c in counts}:
        rows = [(c[1:-1], c[-1]) for c in counts if c[0] == kind]
        share, right, wrong = 0.5, [0.9, 0.7, 0.8, 0.8], [0.1, 0.4, 0.2, 0.4]
        for _ in range(rounds):
            like = {}
            for votes, _n in rows:
                a, b = share, 1 - share
                for v, r, w in zip(votes, right, wrong):
                    if v >= 0:
                        a, b = a * (r if v else 1 - r), b * (w if v else 1 - w)
                like[votes] = a / (a + b)
            total = sum(n for _, n in rows)
            share = (sum(n * like[v] for v, n in rows) + 1) / (total + 2)
            for j in range(len(right)):
                cast = [(v, n) for v, n in rows if v[j] >= 0]
                yes = [(v, n) for v, n in cast if v[j] == 1]
                # two made-up votes keep each chance near its start while there is little data
                right[j] = (sum(n * like[v] for v, n in yes) + 1.8) / (sum(n * like[v] for v, n in cast) + 2)
                wrong[j] = (sum(n * (1 - like[v]) for v, n in yes) + 0.4) / (sum(n * (1 - like[v]) for v, n in cast) + 2)
        out |= {(kind, *v): p for v, p in like.items()}
    return out


def _features(kind, votes) -> list:
    """1 and each vote as -1, 0 or 1; the format labeler has no say on loose candidates."""
    return [1.0, *[{1: 1.0, 0: -1.0, -1: 0.0}[v] for v in votes[1:]]]


def train_classifier(counts: list[tuple], likelihood: dict[tuple, float], steps: int = 400) -> dict[int, list[float]]:
    """Logistic regression per kind from soft labels, by gradient descent over the
    combinations of votes, each weighted by its share of the kind's candidates."""
    weights = {}
    for kind in range(len(KINDS)):
        rows = [(_features(kind, c[1:-1]), likelihood[c[:-1]], c[-1]) for c in counts if c[0] == kind]
        total, w = sum(r[2] for r in rows) or 1, [0.0, 0.5, 0.5, 0.5]
        for _ in range(steps):
            step = [0.002 * (a - b) for a, b in zip(w, [0.0, 0.5, 0.5, 0.5])]
            for x, p, n in rows:
                error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - p
                step = [s + error * v * n / total for s, v in zip(step, x)]
            w = [a - s for a, s in zip(w, step)]
        weights[kind] = w
    return weights


def find_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``private``: array<struct<kind, s, e, strict>> in order of kind and
    start. ``strict`` marks valid matches of the strict patterns."""
    found = find_candidates(docs)
    votes = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", *[f"c.{v}" for v in VOTERS]).count()
    counts = sorted(tuple(r) for r in votes.collect())
    weights = train_classifier(counts, estimate_reliabilities(counts))

    def accepted(c: Column) -> Column:
        logit = F.lit(0.0)
        for kind, w in weights.items():
            value = F.lit(w[0])
            for v, a in zip(VOTERS[1:], w[1:]):
                value = value + F.when(c[v] == 1, a).when(c[v] == 0, -a).otherwise(0.0)
            logit = F.when(c["kind"] == kind, value).otherwise(logit)
        return c["strict"] | ((c["format"] == -1) & (logit >= 0))

    kept = F.transform(F.filter("candidates", accepted), lambda c: F.struct(
        c["kind"].alias("kind"), c["s"].alias("s"), c["e"].alias("e"), c["strict"].alias("strict")))
    return found.withColumn("private", F.array_sort(kept)).drop("candidates")


def span_list(spans: Column) -> Column:
    """kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["s"], p["e"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of ``private`` in ``text`` by the name of its kind in angle
    brackets. Overlapping spans are replaced as one, named after the first to start."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    by_start = F.array_sort(F.transform("private", lambda p: F.struct(p["s"].alias("s"), p["e"].alias("e"), p["kind"].alias("kind"))))
    start = F.from_json(F.lit('{"at": 0, "out": []}'), "at int, out array<string>")
    folded = F.aggregate(by_start, start, lambda acc, p: F.when(p["s"] < acc["at"], F.struct(
        F.greatest(acc["at"], p["e"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
        p["e"].alias("at"),
        F.concat(acc["out"], F.array(F.substring("text", acc["at"] + 1, p["s"] - acc["at"]), F.get(names, p["kind"]))).alias("out"),
    )))
    docs = docs.withColumn("folded", folded)
    rest = F.substring(F.col("text"), F.col("folded.at") + 1, F.length("text"))
    clean = F.when(F.size("private") > 0, F.concat(F.array_join("folded.out", ""), rest)).otherwise(F.col("text"))
    return docs.withColumn("text", clean).drop("folded", "private")
