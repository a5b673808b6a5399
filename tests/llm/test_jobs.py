"""The ready-made runs over whole tables. Personal data and names are made up."""

import hashlib

from shopledger.llm import jobs


def test_private_data_counts_each_kind(spark, tmp_path):
    text = "Mail a.b@corp.example or c@corp.example, host 10.0.0.7."
    rows = [(2**62 + 1, text), (None, None), (3, "call +44 20 7946 0000 or 4111 1111 1111 1111")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.private_data(spark, str(tmp_path)).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in got.items()}
    assert counts == {2**62 + 1: (2, 1, 0, 0), None: (0, 0, 0, 0), 3: (0, 0, 1, 1)}
    spans = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in [("email", "a.b@corp.example"), ("email", "c@corp.example"), ("ip", "10.0.0.7")])
    assert got[2**62 + 1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and got[2**62 + 1].spans == spans


def test_learned_runs_keep_rows_and_folds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    for run in (jobs.document_quality, jobs.document_languages, jobs.text_likelihood):
        rows = run(spark, folder).collect()
        assert {r.doc_id for r in rows} == ids and len(rows) == len(ids) and {r.held_out for r in rows} == {True, False}


def test_searches_return_ranks_without_gaps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for run, query, most in ((jobs.nearest_vectors, "query_id", 5), (jobs.benchmark_search, "item_id", 10)):
        ranks = {}
        for r in run(spark, folder).collect():
            ranks.setdefault(r[query], []).append((r["rank"], -r.score))
        assert ranks and all(sorted(x) == [(i, s) for i, (_, s) in enumerate(sorted(x), start=1)] and len(x) <= most for x in ranks.values())
        assert all([s for _, s in sorted(x)] == sorted(s for _, s in x) for x in ranks.values())
