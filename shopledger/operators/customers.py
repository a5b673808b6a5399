"""The customer change feed: add, update and delete requests, one at a time.

Each request succeeds or changes nothing, and whether it succeeds depends on
the customers as earlier requests left them: an email or phone may not equal
another current customer's, and a delete is refused for a customer with orders.
Applying requests strictly in order on one machine would not scale, but two
requests can only influence each other through a shared customer or through an
email or phone value that one of them writes. So the feed is split into
independent groups:

1. The nodes are customers and the email and phone values that add or update
   requests carry; a customer is linked to such a value when it holds it, and a
   request's target customer to the values it writes.
2. Connected components of that graph (``functions.components``) separate the
   requests that can influence each other; a chain of any length stays whole.
3. Each component (its requests plus the customers it touches) is replayed in
   request_id order by a small pandas function. Values no request carries can
   never cause a clash, so customers holding only such values stay untouched
   and never enter a group.
4. A component with more rows than a task should hold is decided in rounds across
   tasks instead (``operators.customer_rounds``), with the same outcomes.

An insert is an add under the id that the request itself names.
Add requests get customer_id = largest id present before the job + their rank
among all add requests, assigned before the split with distributed ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger import schema
from shopledger.functions.components import connected_components
from shopledger.functions.ids import sequential_ids
from shopledger.operators.customer_rounds import settle_in_rounds
from shopledger.session import checkpoint_dir

FIELDS = ["name", "email", "phone", "city"]
CUSTOMER_COLUMNS = ["customer_id", *FIELDS]
# declared length limits of the customer fields, in code points
LIMITS = {f: schema.table("customers").column(f).max_length for f in FIELDS}
FEED_ACTIONS = ("add", "update", "delete")
MAX_COMPONENT_ROWS = 500_000  # a larger component does not go into one task
NEVER = 2**63 - 1


def feed_requests(
    customers: DataFrame, requests: DataFrame, actions: tuple[str, ...], first_add_id: int | None = None
) -> DataFrame:
    """Requests of the feed with their target id; adds get their new id,
    ``first_add_id`` onwards (default: largest existing id + 1)."""
    feed = requests.filter((F.col("entity") == "customer") & F.col("action").isin(*actions)).select(
        "request_id", "action", "customer_id", *FIELDS
    )
    adds = feed.filter(F.col("action") == "add")
    others = feed.filter(F.col("action") != "add")
    if first_add_id is None:
        first_add_id = int(customers.agg(F.max("customer_id").alias("m")).first()["m"] or 0) + 1
    adds = sequential_ids(adds.drop("customer_id"), ["request_id"], "customer_id", start=first_add_id)
    return others.unionByName(adds.select(*others.columns))


_ROW_COLUMNS = ["_kind", "request_id", "action", "customer_id", *FIELDS, "comp"]
_OUT_COLUMNS = ["_kind", "request_id", "action", "outcome", "customer_id", *FIELDS]


def _present(v):
    """None for a missing value (Arrow hands NULLs of number columns as NaN)."""
    return None if v is None or (isinstance(v, float) and v != v) else v


def _replay_component(recs: list[tuple]) -> list[tuple]:
    """Replay one component's requests in request_id order over its customers.

    ``recs`` are rows in ``_ROW_COLUMNS`` order; returns rows in
    ``_OUT_COLUMNS`` order: the component's customers afterwards and one
    outcome per request."""
    state, ordered_until, reqs = {}, {}, []
    for kind, rid, action, cid, name, email, phone, city, _ in recs:
        if kind == "customer":
            state[int(cid)] = {"name": name, "email": email, "phone": phone, "city": city}
        elif kind == "ordered":
            ordered_until[int(cid)] = int(rid)
        else:
            vals = {"name": _present(name), "email": _present(email), "phone": _present(phone), "city": _present(city)}
            reqs.append((int(rid), action, int(cid), vals))
    reqs.sort(key=lambda r: r[0])
    # who holds each email and phone now; given data can hold one value twice
    holders = {f: {} for f in ("email", "phone")}

    def hold(cid, vals):
        for f, by_value in holders.items():
            by_value.setdefault(vals[f], set()).add(cid)

    def release(cid):
        for f, by_value in holders.items():
            if cid in state:
                by_value[state[cid][f]].discard(cid)

    def held(field, value, other_than):
        now = holders[field].get(value, ())
        return len(now) > (other_than in now)

    for cid, vals in state.items():
        hold(cid, vals)

    outcomes = []
    for rid, action, cid, vals in reqs:
        if action == "delete":
            if cid not in state:
                outcome = "unknown"
            elif rid < ordered_until.get(cid, rid):
                outcome = "refused:has_orders"
            else:
                release(cid)
                del state[cid]
                outcome = "applied"
            outcomes.append((rid, action, cid, outcome))
            continue
        if action == "update" and cid not in state:
            outcomes.append((rid, action, cid, "unknown"))
            continue
        if action == "insert" and cid in state:
            outcomes.append((rid, action, cid, "refused:taken:customer_id"))
            continue
        reason = None
        for f in FIELDS:
            if vals[f] is None:
                reason = f"not_null:{f}"
                break
            if len(vals[f]) > LIMITS[f]:
                reason = f"too_long:{f}"
                break
        if reason is None:
            for f in ["email", "phone"]:
                if held(f, vals[f], cid):
                    reason = f"unique:{f}"
                    break
        if reason is None:
            release(cid)
            state[cid] = vals
            hold(cid, vals)
            outcomes.append((rid, action, cid, "applied"))
        else:
            outcomes.append((rid, action, cid, f"refused:{reason}"))
    out = [("customer", 0, None, None, cid, *(v[f] for f in FIELDS)) for cid, v in state.items()]
    out += [("outcome", rid, act, oc, cid, None, None, None, None) for rid, act, cid, oc in outcomes]
    return out


def _replay_partitions(batches):
    """Rows sorted by component within the partition: replay each component
    as soon as its last row has been read, carrying a component that spans
    two Arrow batches over to the next one."""
    group, current = [], None
    for pdf in batches:
        out = []
        for rec in zip(*(pdf[c].tolist() for c in _ROW_COLUMNS)):
            if rec[-1] != current and group:
                out.extend(_replay_component(group))
                group = []
            current = rec[-1]
            group.append(rec)
        if out:
            yield pd.DataFrame(out, columns=_OUT_COLUMNS)
    if group:
        yield pd.DataFrame(_replay_component(group), columns=_OUT_COLUMNS)


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("_kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in FIELDS],
    ]
)


def apply_feed(
    customers: DataFrame, feed: DataFrame, orders: DataFrame, max_component_rows: int = MAX_COMPONENT_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Apply prepared feed rows (request_id, action, customer_id, fields) in
    request_id order. Returns (customers afterwards, outcome per request).

    ``orders`` may have a column ``deleted_by``: the request that deletes the order, after
    which it no longer keeps its customer. A request without a customer_id changes nothing."""
    customers = customers.select(*CUSTOMER_COLUMNS)
    if "deleted_by" not in orders.columns:
        orders = orders.withColumn("deleted_by", F.lit(None).cast("long"))
    writes = feed.filter(F.col("action") != "delete")
    values = writes.select(F.concat(F.lit("e:"), "email").alias("v")).unionByName(
        writes.select(F.concat(F.lit("p:"), "phone").alias("v"))
    ).filter(F.col("v").isNotNull()).distinct()
    cust_values = customers.select(
        F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("a"), F.concat(F.lit("e:"), "email").alias("b")
    ).unionByName(
        customers.select(
            F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("a"), F.concat(F.lit("p:"), "phone").alias("b")
        )
    ).join(values.withColumnRenamed("v", "b"), "b", "left_semi")
    req_values = writes.select(
        F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("a"), F.concat(F.lit("e:"), "email").alias("b")
    ).unionByName(
        writes.select(
            F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("a"), F.concat(F.lit("p:"), "phone").alias("b")
        )
    ).filter(F.col("b").isNotNull())
    targets = feed.select(F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("a")).distinct()
    edges = cust_values.unionByName(req_values).unionByName(targets.withColumn("b", F.col("a")))
    comps = connected_components(edges)
    cust_nodes = comps.filter(F.col("node").startswith("c:")).select(
        F.substring("node", 3, 40).cast("long").alias("customer_id"), "comp"
    )
    touched = customers.join(cust_nodes, "customer_id", "inner")
    ordered = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.coalesce("deleted_by", F.lit(NEVER))).alias("request_id"))
        .join(feed.filter(F.col("action") == "delete").select("customer_id").distinct(), "customer_id", "left_semi")
        .join(cust_nodes, "customer_id", "inner")
    )
    reqs = feed.join(cust_nodes, "customer_id", "inner")
    blank = [F.lit(None).cast("string").alias(f) for f in FIELDS]
    rows = (
        touched.select(F.lit("customer").alias("_kind"), F.lit(0).cast("long").alias("request_id"),
                       F.lit(None).cast("string").alias("action"), "customer_id", *FIELDS, "comp")
        .unionByName(reqs.select(F.lit("request").alias("_kind"), "request_id", "action", "customer_id", *FIELDS, "comp"))
        .unionByName(ordered.select(F.lit("ordered").alias("_kind"), "request_id",
                                    F.lit(None).cast("string").alias("action"), "customer_id", *blank, "comp"))
    )
    rows = rows.select(*_ROW_COLUMNS).checkpoint()
    large = rows.groupBy("comp").count().where(F.col("count") > max_component_rows).select("comp")
    split = not large.isEmpty()
    replayed = (
        (rows.join(large, "comp", "left_anti").select(*_ROW_COLUMNS) if split else rows)
        .repartition("comp")
        .sortWithinPartitions("comp")
        .mapInPandas(_replay_partitions, REPLAY_SCHEMA)
        .checkpoint()
    )
    after = replayed.filter(F.col("_kind") == "customer").select(*CUSTOMER_COLUMNS)
    outcomes = replayed.filter(F.col("_kind") == "outcome").select("request_id", "action", "customer_id", "outcome")
    if split:
        rest = rows.join(large, "comp", "left_semi")
        settled, decided = settle_in_rounds(
            rest.filter(F.col("_kind") == "customer").select(*CUSTOMER_COLUMNS),
            rest.filter(F.col("_kind") == "request").select("request_id", "action", *CUSTOMER_COLUMNS),
            rest.filter(F.col("_kind") == "ordered").select("customer_id", F.col("request_id").alias("ordered_until")),
        )
        after, outcomes = after.unionByName(settled), outcomes.unionByName(decided)
    nobody = F.when(F.col("action") == "insert", F.lit("refused:not_null:customer_id")).otherwise(F.lit("unknown"))
    outcomes = outcomes.unionByName(
        feed.filter(F.col("customer_id").isNull()).select("request_id", "action", "customer_id", nobody.alias("outcome")))
    return customers.join(touched.select("customer_id"), "customer_id", "left_anti").unionByName(after), outcomes


def customer_feed(
    customers: DataFrame, requests: DataFrame, orders: DataFrame, actions: tuple[str, ...] = FEED_ACTIONS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers afterwards, outcomes, prepared feed) for the given actions."""
    checkpoint_dir(customers.sparkSession)
    feed = feed_requests(customers, requests, actions).checkpoint()
    new_customers, outcomes = apply_feed(customers, feed, orders)
    return new_customers, outcomes, feed


def accepted_adds(outcomes: DataFrame, feed: DataFrame) -> DataFrame:
    """Accepted add requests with their new ids and values as given."""
    ok = outcomes.filter((F.col("action") == "add") & (F.col("outcome") == "applied")).select("request_id")
    return feed.join(ok, "request_id", "left_semi").select("customer_id", "request_id", *FIELDS)

