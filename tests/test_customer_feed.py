"""The customer change feed against a plain sequential replay of the same
requests over the same tables (small and odd)."""

import pandas as pd
import pytest

from shopledger.plans import customer_jobs

FIELDS = ["name", "email", "phone", "city"]
LIMITS = {"name": 255, "email": 255, "phone": 20, "city": 255}


def _v(x):
    return None if x is None or (isinstance(x, float) and x != x) else x


def replay(folder, actions):
    customers = pd.read_parquet(f"{folder}/customers.parquet")
    requests = pd.read_parquet(f"{folder}/admin_requests.parquet")
    ordered = set(pd.read_parquet(f"{folder}/store_orders.parquet")["customer_id"].dropna().astype(int))
    state = {int(r.customer_id): {f: _v(getattr(r, f)) for f in FIELDS} for r in customers.itertuples()}
    top = max(state) if state else 0
    feed = requests[(requests["entity"] == "customer") & requests["action"].isin(actions)].sort_values("request_id")
    adds = 0
    accepted_adds = []
    for r in feed.itertuples():
        vals = {f: _v(getattr(r, f)) for f in FIELDS}
        if r.action == "add":
            adds += 1
            cid = top + adds
        else:
            cid = None if _v(r.customer_id) is None else int(r.customer_id)
        if r.action == "delete":
            if cid in state and cid not in ordered:
                del state[cid]
            continue
        if r.action == "update" and cid not in state:
            continue
        if any(vals[f] is None or len(vals[f]) > LIMITS[f] for f in FIELDS):
            continue
        if any(c != cid and (v["email"] == vals["email"] or v["phone"] == vals["phone"]) for c, v in state.items()):
            continue
        state[cid] = vals
        if r.action == "add":
            accepted_adds.append((cid, int(r.request_id), *[vals[f] for f in FIELDS]))
    return state, accepted_adds


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_full_feed_matches_replay(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    state, _ = replay(folder, ["add", "update", "delete"])
    want = sorted((c, *[v[f] for f in FIELDS]) for c, v in state.items())
    assert rows(customer_jobs.apply_customer_requests(spark, folder)) == want


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_updates_match_replay(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    state, _ = replay(folder, ["update"])
    want = sorted((c, *[v[f] for f in FIELDS]) for c, v in state.items())
    assert rows(customer_jobs.update_customers(spark, folder)) == want


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_adds_match_replay(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    _, accepted = replay(folder, ["add"])
    assert rows(customer_jobs.add_customers(spark, folder)) == sorted(accepted)
