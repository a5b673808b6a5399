"""Personal-data spans against Python's re. All names, numbers and addresses are made up."""

import hashlib
import random
import re

import pytest

from shopledger.llm.private_data import KINDS, find_private_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(d):
    return sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 * (int(c) > 4)) for i, c in enumerate(reversed(d))) % 10 == 0


def _strict(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            d = re.sub(r"[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                  "card": 16 <= len(d) <= 19 and _luhn(d or "1"), "phone": 8 <= len(d) <= 15}[kind]
            if ok:
                out.append((k, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    out = [None, "", "é𝄞 a.b@c-d.example.org, x@y", "4111 1111 1111 1111 und 4111-1111-1111-1112", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1",
           "+1 (212) 555-0123 +49 30 1", "call (212) 555-0188 or mail jo [at] host [dot] org", "7" * 40_000, "x" * 100_000, "a" * 50_000 + "@b.de"]
    for _ in range(400):
        out.append("".join(rnd.choice("aZ@@..+1234567890  -()_%é\n") for _ in range(rnd.randrange(90))))
    for _ in range(60):
        out.append(" ".join(rnd.choice(["word", "4539578763621486", "+1 (555) 555-0100", "k.l@m.example.com", "10.20.30.40"]) for _ in range(30)))
    return out


def test_strict_spans_match_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_private_data(df).collect():
        assert [(p.kind, p.s, p.e) for p in r.private if p.strict] == _strict(r.text), r.doc_id


def test_loose_spans_and_redaction(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(find_private_data(df)).collect()}
    assert clean[0] is None and clean[1] == ""
    assert clean[2] == "é𝄞 <EMAIL>, x@y"
    assert clean[7] == "call <PHONE> or mail <EMAIL>"
    assert clean[8] == "7" * 40_000
    assert hashlib.md5(clean[9].encode()).hexdigest() == hashlib.md5(("x" * 100_000).encode()).hexdigest()


def test_overlapping_spans_leave_nothing_readable(spark):
    texts = ["at 10.0.0.0 4111 1111 1111 1111 end", "10.0.0.1.john@corp.com, 10.0.0.2"]  # made up for the test
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(find_private_data(df)).collect()}
    assert clean[0] == "at <IP> end"
    assert clean[1] in ("<EMAIL>, <IP>", "<IP>, <IP>")


def test_empty_table(spark):
    assert find_private_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
