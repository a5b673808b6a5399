"""Pipeline stages on rows whose ids are missing or repeated. All texts are made up."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

COPY = "a copied text with quite a few words that says the same thing every time"
OTHER = "something else entirely that nobody has written down before today in any document"
ITEM = "which river runs through the old town and under the seven stone bridges"
ROWS = [(7, COPY), (7, COPY), (None, COPY), (3, COPY), (3, OTHER), (None, "only here once"), (None, None), (5, ITEM), (5, "no leak at all"), (None, ITEM)]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    want = [(3, COPY), (3, OTHER), (None, "only here once"), (None, None), (5, ITEM), (5, "no leak at all")]
    assert _sorted(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted(want, key=str)


def test_only_rows_with_benchmark_items_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    want = [r for r in ROWS if r[1] != ITEM]
    assert _sorted(corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))) == sorted(want, key=str)


CLASHING = ["row_key", "score", "candidates", "private", "loose", "folded", "extra", "of", "d", "s", "z", "row", "at"]


def _folder(spark, path):
    """Documents, labels and a benchmark with ids near 2**62, one missing id and extra columns
    named like those that the stages use inside. Personal data are made up."""
    rnd = random.Random(2)
    words = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9))) for _ in range(3000)]
    line = lambda: " ".join(rnd.choice(words) for _ in range(14)).capitalize() + "."
    good = lambda: "\n".join(line() for _ in range(5))
    junk = lambda: "\n".join((rnd.choice(words) + " ") * 15 for _ in range(5))
    rows = [(2**62 + 2 * i + 1, good() if i % 4 else junk(), "ab"[i % 2], i % 4 > 0) for i in range(240)]
    special = [(None, good() + " Mail jo@corp.example now.", "a"), (2**62 + 4001, rows[1][1], "b"), (2**62 + 4003, good() + "\n" + ITEM, "a"), (2**62 + 4005, None, None)]
    docs = spark.createDataFrame([r[:3] for r in rows] + special, "doc_id long, text string, source string")
    for c in CLASHING:
        docs = docs.withColumn(c, F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))))
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[3])) for r in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return {r[0]: r for r in rows}, special


def test_run_keeps_ids_and_other_columns(spark, tmp_path):
    rows, special = _folder(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_junk(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {i for i, r in rows.items() if r[3]} | {None}
    assert not {r.doc_id for r in kept.collect()} & {i for i, r in rows.items() if not r[3]}
    clean = corpus_pipeline.hide_private_data(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    mail = clean.where("doc_id IS NULL").first()
    assert mail.text == special[0][1].replace("jo@corp.example", "<EMAIL>") and mail.n_chars == len(mail.text)

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mixed and all(r.copies > 0 and r.size > 0 for r in mixed)
    for r in mixed:
        assert r.doc_id is None or rows[r.doc_id][3], "junk, later copies and benchmark items are gone"
        assert all(r[c] == c + ("-" if r.doc_id is None else str(r.doc_id)) for c in CLASHING)
