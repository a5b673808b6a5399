"""The page archive against hashlib, byte for byte. All pages are made up for the test."""

import base64
import hashlib

from shopledger.llm.archive import archive_report, parse_records, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string"
ROWS = [
    (1, "http://a.example/1", "<p>same</p>", "x"),
    (2, "http://a.example/2", "<p>same</p>", "x"),
    (9, "http://a.example/9", "<p>same</p>", "x"),
    (3, "http://b.example/\r\nWARC-Type: metadata", "é\r\n\r\nÜ  \n", "x"),
    (4, None, None, None),
    (5, "http://c.example", "", None),
    (6, "http://d.example", "long " * 50_000, None),
    (6, "http://d.example", "long " * 50_000, None),
    (None, "http://e.example", "<p>no id</p>", None),
]


def _expected(rows):
    by_payload, out = {}, []
    rows = list(dict.fromkeys(rows))
    for i, _, html, _ in rows:
        by_payload.setdefault(html or "", []).append(i)
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        first = max(by_payload[html or ""], key=lambda x: (x is not None, x or 0))
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        out.append((i, len(raw), digest, *(("response", None) if i == first else ("revisit", first))))
    return sorted(out, key=str)


def test_report_matches_hashlib(spark, tmp_path):
    path = write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    assert sorted((tuple(r) for r in archive_report(spark, path).collect()), key=str) == _expected(ROWS)


def test_records_come_back_whole_and_payloads_are_stored_once(spark, tmp_path):
    path = write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    assert spark.read.parquet(f"{path}/payloads").count() == len({r[2] or "" for r in ROWS})
    records = {bytes(r.record) for r in read_archive(spark, path).collect()}
    bodies = set()
    for r in records:
        head, _, rest = r.partition(b"\r\n\r\n")
        fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1") and rest.endswith(b"\r\n\r\n")
        assert int(fields[b"Content-Length"]) == len(rest) - 4
        if fields[b"WARC-Type"] == b"response":
            bodies.add(rest[:-4].partition(b"\r\n\r\n")[2].decode())
    assert bodies == {r[2] or "" for r in ROWS}


def test_small_payloads_stay_responses(spark, tmp_path):
    path = write_archive(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/a", "2025-01-01T00:00:00Z", min_revisit_bytes=100)
    assert parse_records(read_archive(spark, path)).where("record_type <> 'response'").count() == 0


def test_empty_table(spark, tmp_path):
    path = write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    assert archive_report(spark, path).collect() == []
