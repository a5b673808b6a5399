"""Duplicate customers against joining sets one by one. All people are made up for the test."""

import re

import pytest

from shopledger.operators.linkage import customer_masters
from shopledger.plans import customer_jobs
from shopledger.sources.tables import read_table


def _keys(email, phone):
    if email and email.strip():
        yield "email", email.strip().lower()
    digits = re.sub("[^0-9]", "", re.split("ext", phone or "", flags=re.I)[0])
    if len(digits) >= 10:
        yield "phone", digits[-10:]


def _masters(customers):
    lead = {c.customer_id: c.customer_id for c in customers}

    def find(i):
        while lead[i] != i:
            i = lead[i]
        return i

    first = {}
    for c in customers:
        for key in _keys(c.email, c.phone):
            a, b = find(c.customer_id), find(first.setdefault(key, c.customer_id))
            lead[max(a, b)] = min(a, b)
    return {i: find(i) for i in lead}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_merge_moves_every_order_to_the_master(spark, data_dir, sub, tmp_path):
    folder = f"{data_dir}/{sub}"
    got = {r.customer_id: (r.master_id, r.moved_orders) for r in customer_jobs.merge_duplicate_customers(spark, folder, str(tmp_path)).collect()}
    customers, orders = (read_table(spark, folder, t).collect() for t in ("customers", "store_orders"))
    masters = _masters(customers)
    moved = {i: sum(o.customer_id == i for o in orders) if i != m else 0 for i, m in masters.items()}
    assert got == {i: (m, moved[i]) for i, m in masters.items()}
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/customers").collect())) == sorted(tuple(c) for c in customers if masters[c.customer_id] == c.customer_id)
    new = {o.order_id: o.customer_id for o in spark.read.parquet(f"{tmp_path}/store_orders").collect()}
    assert new == {o.order_id: masters.get(o.customer_id, o.customer_id) for o in orders}


def test_chains_and_one_very_common_phone(spark):
    people = [(i, f" P{i // 2}@x.org\t", f"+1 (555) 01{(i + 1) // 2:05d}9 ext 4") for i in range(100, 160)]  # one long chain
    people += [(i, None, "555-010-9999 EXT 1") for i in range(1000, 1400)] + [(5, "", "123"), (6, " ", "ext 5550109999"), (7, None, None)]
    rows = spark.createDataFrame(people, "customer_id long, email string, phone string")
    got = {r.customer_id: r.master_id for r in customer_masters(rows).collect()}
    assert got == _masters(rows.collect())
    assert set(got.values()) == {5, 6, 7, 100, 1000}
