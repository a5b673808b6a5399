"""The back-office request queue: every kind of request, applied in request_id order.

Requests of different kinds rarely meet, so each kind is settled on its own and in parallel:

* An order goes with its first delete request; later ones find nothing.
* Customer requests are settled by the customer feed. The one thing they need from outside is
  when a customer's last order goes, which the order deletes above say.
* An employee goes with the first delete request. Until then the first date given fills a
  missing hire date.
* Stock adjustments are settled per product by the stock rules.

Outcomes are 'applied' (even if nothing changes), 'unknown' (the row named does not exist at
that moment) or 'refused', with the rule as the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.ids import sequential_ids
from shopledger.operators import customers as feed
from shopledger.operators import maintenance as m
from shopledger.operators import stock
from shopledger.sources.tables import stage

CUSTOMER_ACTIONS = ("add", "insert", "update", "delete")


def _first_deletes(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """(key, deleted_by): the request that deletes each row of ``table`` named in ``requests``."""
    first = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("request_id").alias("deleted_by"))
    return first.join(table.select(key), key, "left_semi")


def _decided(requests: DataFrame, outcome: Column, reason: Column | None = None) -> DataFrame:
    return requests.select("request_id", outcome.alias("outcome"), (F.lit(None).cast("string") if reason is None else reason).alias("reason"))


def _found(requests: DataFrame, condition: Column) -> DataFrame:
    return _decided(requests, F.when(condition, F.lit("applied")).otherwise(F.lit("unknown")))


def settle_orders(orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deleted orders as order_id and deleted_by, outcomes) of order deletes."""
    gone = stage(_first_deletes(orders, requests, "order_id"), "deleted_orders")
    return gone, _found(requests.join(gone, "order_id", "left"), F.col("request_id") == F.col("deleted_by"))


def settle_customers(customers: DataFrame, orders: DataFrame, gone: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers afterwards, outcomes) of customer requests. Added customers get ids above all
    that customers, orders or requests hold."""
    tops = [df.agg(F.max("customer_id")).first()[0] or 0 for df in (customers, orders, requests)]
    prepared = stage(feed.feed_requests(customers, requests, CUSTOMER_ACTIONS, first_add_id=max(tops) + 1), "customer_requests")
    leaving = orders.select("order_id", "customer_id").join(gone, "order_id", "left")
    after, outcomes = feed.apply_feed(customers, prepared, leaving)
    parts = F.split("outcome", ":", 2)
    return after, _decided(outcomes, parts[0], F.get(parts, F.lit(1)))


def settle_employees(employees: DataFrame, requests: DataFrame, deleted_at: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(employees afterwards, audit rows, outcomes) of hire dates and employee deletes. The
    audit log shows each employee at the moment of deletion, in that order."""
    deletes, dates = (m.requests_of(requests, "employee", a) for a in ("delete", "set_hire_date"))
    gone = stage(_first_deletes(employees, deletes, "employee_id"), "deleted_employees")
    known = employees.select("employee_id", F.lit(True).alias("known")).join(gone, "employee_id", "left")
    dates = dates.join(known, "employee_id", "left").withColumn(
        "in_time", F.col("known") & (F.col("deleted_by").isNull() | (F.col("request_id") < F.col("deleted_by"))))
    outcomes = _found(deletes.join(gone, "employee_id", "left"), F.col("request_id") == F.col("deleted_by")).unionByName(
        _found(dates, F.col("in_time")))

    first_date = dates.where("in_time AND hire_date IS NOT NULL").groupBy("employee_id").agg(F.min_by("hire_date", "request_id").alias("_new_hire_date"))
    after = m.backfill_hire_dates(m.delete_employees(employees, gone), first_date)

    managers = gone.select(F.col("employee_id").alias("manager_id"), F.col("deleted_by").alias("manager_deleted_by"))
    doomed = employees.join(gone, "employee_id").join(managers, "manager_id", "left").withColumn(
        "manager_id", F.when(F.col("manager_deleted_by") < F.col("deleted_by"), F.lit(None)).otherwise(F.col("manager_id")))
    audit = sequential_ids(doomed, ["deleted_by"], "audit_id").withColumn("deleted_at", F.lit(deleted_at).cast("timestamp_ntz"))
    return after, audit.select(*schema.table("employee_audit").column_names), outcomes


def settle_products(products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products afterwards, outcomes) of stock adjustments."""
    after, decisions = stock.adjust_stock(products, requests)
    return after, _decided(
        decisions,
        F.when(F.col("outcome") == "unknown_product", F.lit("unknown"))
        .when(F.col("outcome") == "negative_stock", F.lit("refused"))
        .otherwise(F.lit("applied")),
        F.when(F.col("outcome") == "negative_stock", F.col("outcome")),
    )


def settle_queue(db: dict[str, DataFrame], requests: DataFrame, deleted_at: dt.datetime) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all ``requests`` to the tables in ``db``: customers, employees, products,
    store_orders, order_lines and payments. Returns (request_id, outcome, reason) per request,
    and these tables as the last request leaves them, with the new ``employee_audit`` rows."""
    of = lambda entity, *actions: (F.col("entity") == entity) & F.col("action").isin(*actions)
    after = {}
    gone, orders_done = settle_orders(db["store_orders"], requests.where(of("order", "delete")))
    after["customers"], customers_done = settle_customers(
        db["customers"], db["store_orders"], gone, requests.where(F.col("entity") == "customer"))
    after["employees"], after["employee_audit"], employees_done = settle_employees(db["employees"], requests, deleted_at)
    after["products"], products_done = settle_products(db["products"], requests.where(of("product", "adjust_stock")))
    known = of("order", "delete") | of("customer", *CUSTOMER_ACTIONS) | of("employee", "delete", "set_hire_date") | of("product", "adjust_stock")
    others = _decided(requests.where(~F.coalesce(known, F.lit(False))), F.lit("refused"), F.lit("no_such_action"))
    outcomes = orders_done.unionByName(customers_done).unionByName(employees_done).unionByName(products_done).unionByName(others)
    kept = m.delete_orders(db, gone)[1]
    after |= {t: kept.get(t, db[t]) for t in ("store_orders", "order_lines", "payments")}
    return outcomes, after
