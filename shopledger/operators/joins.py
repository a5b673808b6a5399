"""Customer-order joins, peer pairs and membership tests.

The walk-in customer carries a large share of all orders, so the join key is
skewed. An inner join lets adaptive execution split the hot partition on either
side, but an outer join can only be split on its preserved side. The outer
joins are therefore written as an inner join plus the unmatched rows of each
side, found with anti joins against the *distinct* keys of the other side
(partial aggregation collapses the hot key before the shuffle). Orders with a
NULL customer can never match, so they skip the join entirely instead of piling
into one hash partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.columns import as_date

PAIR_COLUMNS = ["customer_id", "customer_name", "order_id", "order_date", "total_amount"]


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("name").alias("customer_name"))


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("customer_id").alias("_ocid"), "order_id", "order_date", "total_amount")


def _matched(customers: DataFrame, orders: DataFrame) -> DataFrame:
    c = _customer_side(customers)
    o = _order_side(orders).filter(F.col("_ocid").isNotNull())
    return c.join(o, c["customer_id"] == o["_ocid"], "inner").select(*PAIR_COLUMNS)


def _customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    ordered = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return _customer_side(customers).join(ordered, "customer_id", "left_anti").select(
        "customer_id",
        "customer_name",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"),
    )


def _orders_without_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    o = _order_side(orders)
    unmatched = o.filter(F.col("_ocid").isNotNull()).join(
        customers.select(F.col("customer_id").alias("_ocid")), "_ocid", "left_anti"
    )
    orphans = unmatched.unionByName(o.filter(F.col("_ocid").isNull()))
    return orphans.select(
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("string").alias("customer_name"),
        "order_id",
        "order_date",
        "total_amount",
    )


def customer_orders_inner(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with their orders, ordered by customer id."""
    return _matched(customers, orders).orderBy("customer_id", "order_id")


def customer_orders_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Also keeps customers without orders (order columns NULL)."""
    return (
        _matched(customers, orders)
        .unionByName(_customers_without_orders(customers, orders))
        .orderBy(F.col("customer_id").asc(), F.col("order_id").asc_nulls_last())
    )


def customer_orders_right(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order; customer columns NULL when its customer is missing."""
    return (
        _matched(customers, orders)
        .unionByName(_orders_without_customer(customers, orders))
        .orderBy(F.col("order_id").asc())
    )


def customer_orders_full(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched pairs plus unmatched rows from both sides."""
    return (
        _matched(customers, orders)
        .unionByName(_customers_without_orders(customers, orders))
        .unionByName(_orders_without_customer(customers, orders))
        .orderBy(F.col("customer_id").asc_nulls_last(), F.col("order_id").asc_nulls_last())
    )


def employee_peers(employees: DataFrame) -> DataFrame:
    """Ordered pairs of different employees sharing a non-NULL manager.

    The result itself has k(k-1) rows for a manager with k reports; the join
    is an equi-join on manager_id with a residual inequality."""
    e = employees.filter(F.col("manager_id").isNotNull()).select("employee_id", "name", "manager_id")
    a = e.select(F.col("employee_id").alias("emp1_id"), F.col("name").alias("emp1_name"), "manager_id")
    b = e.select(
        F.col("employee_id").alias("emp2_id"), F.col("name").alias("emp2_name"), F.col("manager_id").alias("_m")
    )
    return (
        a.join(b, (a["manager_id"] == b["_m"]) & (a["emp1_id"] != b["emp2_id"]), "inner")
        .select("emp1_id", "emp1_name", "emp2_id", "emp2_name", "manager_id")
        .orderBy("manager_id", "emp1_id", "emp2_id")
    )


def _recent_customer_ids(orders: DataFrame, cutoff) -> DataFrame:
    return (
        orders.filter((F.col("order_date") >= F.lit(as_date(cutoff))) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def inactive_customers(customers: DataFrame, orders: DataFrame, cutoff: dt.date | str = "2023-12-31") -> DataFrame:
    """Customers with no order on or after the cutoff, never-ordered ones included."""
    return customers.select("customer_id", "name").join(_recent_customer_ids(orders, cutoff), "customer_id", "left_anti")


def inactive_customers_strict(
    customers: DataFrame, orders: DataFrame, cutoff: dt.date | str = "2023-12-31"
) -> DataFrame:
    """The literal ``customer_id NOT IN (recent order customer ids)`` test.

    Under three-valued logic a single recent order with a NULL customer makes
    the predicate unknown for everyone, so the result is empty. That one fact is
    settled with a bounded probe (at most one row) before the anti join, which
    avoids the null-aware nested-loop plan ``NOT IN`` would otherwise get."""
    recent_null = orders.filter(
        (F.col("order_date") >= F.lit(as_date(cutoff))) & F.col("customer_id").isNull()
    ).limit(1)
    if recent_null.count() > 0:
        return customers.select("customer_id", "name").limit(0)
    return inactive_customers(customers, orders, cutoff)


def customers_with_orders(customers: DataFrame, orders: DataFrame, open_only: bool = False) -> DataFrame:
    """Customers with at least one order (``open_only``: one not completed).

    A NULL status never counts as open."""
    o = orders.filter(F.col("customer_id").isNotNull())
    if open_only:
        o = o.filter(F.col("order_status").isNotNull() & (F.col("order_status") != F.lit("completed")))
    ids = o.select("customer_id").distinct()
    return customers.select("customer_id", "name").join(ids, "customer_id", "left_semi")
