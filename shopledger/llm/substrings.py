"""Removing long repeated passages: every 50-byte string that an earlier document has.

Prefix doubling ranks strings by pairs: the rank of 2h bytes follows from the ranks of
the first and the last h of them. Here 64-bit names stand for ranks, since only equality
matters, so strings of 1, 2, 4, 8 and 16 bytes get their names inside each task. Sorting
them between tasks takes three rounds, and what is unique leaves after each:

1. Each 50-byte string belongs to its smallest 16-byte name. Neighbouring strings mostly
   share it, so a run of them is one row: about one row for 18 bytes of text.
2. Rows are sorted by that name, then by the name of the run's whole content. A name with
   one content is done: the first document that has it keeps it, later ones lose it.
3. What is left are the edges of repeated passages. They are sent once more, with their
   bytes, and sorted by name and document; their 50-byte strings get names of their own and
   are compared one by one. A name with very many edges is dealt over several tasks, each
   of which looks after a part of its strings.

Copies within a few MB of text are settled there, before anything is sent.
Documents are ordered by doc_id. Defined cases: missing text is empty; a document without
an id stays whole and covers nothing; rows that repeat an id are versions of one document,
which do not cover each other, and each loses what earlier documents have; texts are read
whole, and matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopledger.llm.words import byte_names, mix, prefix_hash
from shopledger.session import checkpoint_dir, scratch_path

LENGTH = 50
NAMED = 16
CHUNK = 1 << 18
SETTLED = 16  # chunks, so 4 MB of text
EDGES = 100_000
LONGEST = (1 << 16) - 1
BROADCAST_IDS = 1_000_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _chunks(texts: list) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        raw = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
        if held and size + len(raw) > CHUNK:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def _smallest_names(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string, the smallest name of the 16-byte strings in it."""
    x = byte_names(data)
    for h in (1, 2, 4, 8):  # a name of 2h bytes from the names of its halves
        x = mix(x[:-h]) + x[h:]
    x = mix(x)
    for h in (1, 2, 4, 8, 16, LENGTH - NAMED + 1 - 32):
        x = np.minimum(x[:-h], x[h:])
    return x


def _runs(raws: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, start in text, strings, smallest name, content name) of each run."""
    data = np.frombuffer(b"".join(raws), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    ends = np.cumsum([len(r) for r in raws])
    begins = ends - [len(r) for r in raws]
    name = _smallest_names(data)
    text = np.repeat(np.arange(len(raws)), ends - begins)[: len(name)]
    inside = np.arange(len(name)) + LENGTH <= ends[text]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    stop = np.minimum(np.append(np.flatnonzero(new), len(name))[np.searchsorted(np.flatnonzero(new), start) + 1], ends[text[start]] - LENGTH + 1)
    pieces = (stop - start + LONGEST - 1) // LONGEST
    order = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, stop = np.repeat(start, pieces) + order * LONGEST, np.repeat(stop, pieces)
    stop = np.minimum(stop, start + LONGEST)
    total, down = prefix_hash(data)
    content = mix((total[stop + LENGTH - 1] - total[start]) * down[start] + (stop - start).astype(np.uint64))
    return text[start], start - begins[text[start]], stop - start, name[start], content


def _with_versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``version``: a digest of the text where an id has several texts, and 0
    elsewhere, which takes hardly any room when sent."""
    checkpoint_dir(docs.sparkSession)
    digest = F.xxhash64("text")
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    several = texts.where("low < high").select(F.col("doc_id").alias("repeated")).checkpoint()
    n = several.count()
    if not n:
        return docs.withColumn("version", F.lit(0).cast("long"))
    several = F.broadcast(several) if n <= BROADCAST_IDS else several
    version = F.when(F.col("repeated").isNotNull(), digest).otherwise(F.lit(0).cast("long"))
    return docs.join(several, F.col("doc_id") == F.col("repeated"), "left").withColumn("version", version).drop("repeated")


def _settled_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of (doc_id, version, text) rows, as :func:`_find_runs` describes them. A few MB
    of text are settled at a time, since the runs of a text take several times its room."""
    for b in batches:
        ids, versions, chunks = b["doc_id"].to_numpy(), b["version"].to_numpy(), _chunks(b["text"].tolist())
        while some := list(islice(chunks, SETTLED)):
            parts = []
            for first, raws in some:
                text, start, n, name, content = _runs(raws)
                parts.append((ids[text + first], versions[text + first], start, n, name, content))
            doc, version, start, n, name, content = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((doc, content, name))
            doc, version, start, n, name, content = (c[order] for c in (doc, version, start, n, name, content))
            new = np.ones(len(doc), bool)
            new[1:] = (name[1:] != name[:-1]) | (content[1:] != content[:-1])
            early = doc > doc[new][np.cumsum(new) - 1] if len(doc) else np.zeros(0, bool)
            # settled rows go anywhere, so that a frequent passage sends one row for each few MB
            name = np.where(early, mix(content + doc.astype(np.uint64)), name)
            yield pd.DataFrame({"name": name.view(np.int64), "content": (content & ~np.uint64(LONGEST) | n.astype(np.uint64)).view(np.int64),
                                "doc_id": doc, "version": version, "place": 2 * start + early})


def _find_runs(docs: DataFrame) -> DataFrame:
    """(name, content, doc_id, version, place) of all runs. ``content`` has 48 bits of the content's
    name and 16 bits of the number of strings; ``place`` is twice the start, plus 1 if the
    texts settled with it hold an earlier copy. This table is the largest to be sent, so it is narrow."""
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        _settled_runs, "name long, content long, doc_id long, version long, place long")


def _edge_bytes(edges: DataFrame) -> DataFrame:
    """One row (name, parts, doc_id, version, start, bytes) per run of (doc_id, version, text, runs)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, version, t, runs in zip(b["doc_id"], b["version"], b["text"], b["runs"]):
                raw = t.encode("utf-8", "surrogatepass")
                out += [(r["name"], r["parts"], doc, version, r["start"], raw[r["start"] : r["start"] + r["n"] + LENGTH - 1]) for r in runs]
            yield pd.DataFrame(out, columns=["name", "parts", "doc_id", "version", "start", "bytes"])

    return edges.mapInPandas(cut, "name long, parts int, doc_id long, version long, start int, bytes binary")


def _later_strings(edges: DataFrame) -> DataFrame:
    """(doc_id, version, start, n): strings that an earlier document has, as runs."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # strings of the name at hand that earlier batches have shown, and their first document
        at_hand, shown, since = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for b in batches:
            size = b["bytes"].map(len).to_numpy()
            n = size - LENGTH + 1
            data = np.frombuffer(b"".join(b["bytes"]), np.uint8)
            row = np.repeat(np.arange(len(b)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = (np.cumsum(size) - size)[row] + within
            total, down = prefix_hash(data)
            own = mix((total[at + LENGTH] - total[at]) * down[at])
            mine = own % b["parts"].to_numpy(np.uint64)[row] == b["part"].to_numpy(np.uint64)[row]
            row, within, own = row[mine], within[mine], own[mine]
            group = b[["name", "part"]].apply(tuple, axis=1)
            names, doc = b["name"].to_numpy()[row], b["doc_id"].to_numpy()[row]
            if group.iloc[0] == at_hand:
                own, doc = np.concatenate([shown, own]), np.concatenate([since, doc])
                names = np.concatenate([np.full(len(shown), at_hand[0]), names])
                old = len(shown)
            else:
                old = 0
            _, first, which = np.unique(mix(names.view(np.uint64)) ^ own, return_index=True, return_inverse=True)
            later = (doc > doc[first][which])[old:]
            at_hand = group.iloc[-1]
            last = first[names[first] == at_hand[0]]
            shown, since = own[last], doc[last]
            start = b["start"].to_numpy()[row[later]] + within[later]
            of, version = doc[old:][later], b["version"].to_numpy()[row[later]]
            new = np.ones(len(start), bool)
            new[1:] = (np.diff(start) != 1) | (of[1:] != of[:-1]) | (version[1:] != version[:-1])
            begins = np.flatnonzero(new)
            yield pd.DataFrame({"doc_id": of[begins], "version": version[begins], "start": start[begins], "n": np.diff(np.append(begins, len(start)))})

    dealt = edges.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    order = ["name", "part", "doc_id", "version"]
    return dealt.repartition("name", "part").sortWithinPartitions(*order).mapInPandas(compared, "doc_id long, version long, start int, n int")


def _write_runs(runs: DataFrame, path: str) -> DataFrame:
    """``runs`` as a written table. Their shuffle is the largest of all, and nothing needs it
    once they are written, so Spark is asked to delete its files then."""
    spark = runs.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        runs.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans, kept_sha256) of each row of ``docs``
    (doc_id, text): ``text`` without the bytes that lie in a 50-byte string which also
    starts in a document with a smaller id. Where a cut splits a character, what is left of
    it reads as a replacement character; the digest is that of the exact bytes."""
    spark = docs.sparkSession
    docs = _with_versions(docs.select(F.col("doc_id").cast("long"), "text"))
    by_name = Window.partitionBy("name")
    runs = _find_runs(docs).withColumn("first", F.min("doc_id").over(Window.partitionBy("name", "content")))
    runs = runs.withColumn("low", F.min("content").over(by_name)).withColumn("high", F.max("content").over(by_name))
    runs = runs.withColumn("parts", (F.count("*").over(by_name) / EDGES + 1).cast("int"))
    runs = runs.withColumn("start", F.shiftright("place", 1).cast("int")).withColumn("n", F.col("content").bitwiseAND(LONGEST).cast("int"))
    covered = (F.col("place") % 2 == 1) | (F.col("first") < F.col("doc_id"))
    runs = runs.where(covered | (F.col("low") < F.col("high"))).select(
        "doc_id", "version", "start", "n", covered.alias("covered"),
        F.when(~covered, F.col("name")).alias("name"), "parts")
    runs = _write_runs(runs, scratch_path(spark, "passage_runs"))
    texts, row = docs.where("doc_id IS NOT NULL"), ["doc_id", "version"]
    open_runs = runs.where("NOT covered").groupBy(*row).agg(F.collect_set(F.struct("start", "n", "name", "parts")).alias("runs"))
    repeated = _later_strings(_edge_bytes(texts.join(open_runs, row).select(*row, "text", "runs")))
    spans = runs.where("covered").select(*row, "start", "n").union(repeated).groupBy(*row).agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for t, spans in zip(b["text"], b["runs"]):
                raw = t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b""
                gone = np.zeros(len(raw), bool)
                if spans is not None and len(raw):
                    turns = np.zeros(len(raw) + 1, np.int64)
                    start, n = (np.array([s[c] for s in spans], np.int64) for c in ("start", "n"))
                    np.add.at(turns, start, 1)
                    np.add.at(turns, start + n + LENGTH - 1, -1)
                    gone = np.cumsum(turns)[:-1] > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                text = t if not gone.any() else kept.decode("utf-8", "replace")
                out.append((text, len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
            columns = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pd.DataFrame(out, columns=columns).assign(doc_id=b["doc_id"].to_numpy()).astype({"doc_id": "Int64"})

    schema = "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    no_spans = F.lit(None).cast("array<struct<start:int,n:int>>").alias("runs")
    return texts.join(spans, row, "left").mapInPandas(cut, schema).union(
        docs.where("doc_id IS NULL").select("doc_id", "text", no_spans).mapInPandas(cut, schema))
