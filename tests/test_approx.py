"""The approximate reports against exact answers computed with pandas: the
distinct-customer estimate within 5%, and quantiles within 1% of rank."""

import math

import pandas as pd
import pytest

from shopledger import jobs


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_distinct_customer_estimate_within_five_percent(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    orders = pd.read_parquet(f"{folder}/store_orders.parquet")
    stores = set(pd.read_parquet(f"{folder}/stores.parquet")["store_id"])
    recent = orders[(orders["order_date"] >= pd.Timestamp("2023-12-31").date()) & orders["customer_id"].notna()]
    recent = recent[recent["store_id"].isin(stores)]
    exact = recent.groupby("store_id")["customer_id"].nunique().to_dict()
    got = {r.store_id: r.active_customers for r in jobs.approx_active_customers_by_store(spark, folder).collect()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n, (store, got[store], n)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    orders = pd.read_parquet(f"{folder}/store_orders.parquet")
    stores = set(pd.read_parquet(f"{folder}/stores.parquet")["store_id"])
    totals = orders[orders["total_amount"].notna() & orders["store_id"].isin(stores)]
    by_store = {s: sorted(g["total_amount"]) for s, g in totals.groupby("store_id")}
    got = {r.store_id: r for r in jobs.approx_order_total_quantiles(spark, folder).collect()}
    assert set(got) == set(by_store)
    for store, values in by_store.items():
        n = len(values)
        assert got[store].order_count == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in [(0.5, got[store].p50), (0.9, got[store].p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (store, q, value)
            assert min(abs(r - target) for r in ranks) <= slack, (store, q, value)
