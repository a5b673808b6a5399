"""A content-addressed WARC archive: every payload stored once.

The archive is two Parquet tables. ``payloads`` holds each distinct payload once,
under its SHA-256 digest; ``records`` holds the exact header bytes of every WARC
record and the digest it refers to. Whole records come back through a join.
Payloads count as equal when SHA-256, SHA-1 and length all agree, and reading
checks each payload against its digest again.

Of records with equal payloads of at least ``min_revisit_bytes``, the one with the
largest page_id is a ``response`` and the others are ``revisit`` records that name
it. Defined cases: a missing html is an empty payload; a missing url leaves out
WARC-Target-URI; a missing page_id counts as smallest; a row that is repeated as a
whole gives one record; other columns of the input are ignored; an empty table
gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_of_hex(digest: Column) -> Column:
    """Base32 of a digest of 160 bits given as 40 hexadecimal digits."""
    out = []
    for i in range(0, 40, 5):
        twenty_bits = F.conv(F.substring(digest, i + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            digit = F.shiftright(twenty_bits, shift).bitwiseAND(F.lit(31))
            out.append(F.substring(F.lit(BASE32), digit + 1, F.lit(1)))
    return F.concat(*out)


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing if the value is missing. Line ends inside the
    value are percent-encoded, so that no value can add a line of its own."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> str:
    """Archive pages (page_id, url, html) under ``path``; ``date`` is the WARC-Date."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    held = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    held.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{path}/payloads"
    )
    facts = held.select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")
    )
    hexes = F.md5(F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), "digest", "url"))
    uuid = F.regexp_replace(hexes, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    facts = facts.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))).distinct()
    same = ["digest", "sha1", "bytes"]
    order = F.struct(F.col("page_id").isNotNull(), "page_id", "record_id")
    first = facts.where(F.col("bytes") >= min_revisit_bytes).groupBy(*same).agg(
        F.max(order).alias("first"), F.count("*").alias("copies")
    )
    # only payloads held by several records need a join, and those are few
    first = first.where("copies > 1").select(*same, F.col("first.record_id").alias("first_id"))
    records = facts.join(first, same, "left")
    revisit = F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(END + END),
    )
    block = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))
    warc = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("Page-Id", F.col("page_id")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
        _field("WARC-Refers-To", F.when(revisit, F.col("first_id"))),
        _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", block),
        F.lit(END),
    )
    records.withColumn("http", http).select(
        "record_id", F.encode(F.concat(warc, "http"), "UTF-8").alias("head"),
        F.when(~revisit, F.col("digest")).alias("digest"),
    ).write.option("compression", "zstd").parquet(f"{path}/records")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every whole WARC record, byte for byte: (record_id, record). Fails if a stored
    payload no longer matches its digest."""
    records, payloads = (spark.read.parquet(f"{path}/{t}") for t in ("records", "payloads"))
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary")
    )
    end = F.encode(F.lit(END + END), "UTF-8")
    whole = records.where("digest IS NOT NULL").join(payloads.select("digest", sound.alias("payload")), "digest")
    return whole.select("record_id", F.concat("head", "payload", end).alias("record")).union(
        records.where("digest IS NULL").select("record_id", F.concat("head", end).alias("record"))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Fields of WARC records: record_id, page_id, url, record_type, refers_to (a
    record_id), payload_bytes and payload_digest. The payload's length and SHA-1 are
    computed from the record's own bytes; revisit records have neither."""
    head = F.substring_index(F.col("record").cast("string"), END + END, 1)
    parts = records.select("record", head.alias("head"))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))

    block = F.substring(F.col("record"), F.octet_length("head") + 5, field("Content-Length").cast("int"))
    parts = parts.withColumn("block", block)
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), END + END, 1))
    payload = F.when(field("WARC-Type") == "response", F.substring(F.col("block"), http + 5, F.octet_length("block")))
    return parts.withColumn("payload", payload).select(
        field("WARC-Record-ID").alias("record_id"), field("Page-Id").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_of_hex(F.sha1("payload")).alias("payload_digest"),
    )


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: page_id, the length and SHA-1 of its full payload
    (a revisit's are those of the response it names), record type, and the page_id of
    that response."""
    parsed = parse_records(read_archive(spark, path))
    revisits = parsed.where("record_type = 'revisit'").select("page_id", "refers_to")
    named = parsed.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("to_page"), "payload_bytes", "payload_digest"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return parsed.where("record_type = 'response'").select(*columns[:4], F.lit(None).cast("long").alias("refers_to")).union(
        revisits.join(named, "refers_to").select(
            "page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), F.col("to_page").alias("refers_to")
        )
    )
