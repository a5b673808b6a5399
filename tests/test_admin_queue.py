"""The back-office queue against a plain loop over its requests, table by table."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.plans import admin_jobs

FIELDS = ["name", "email", "phone", "city"]
LIMITS = {"name": 255, "email": 255, "phone": 20, "city": 255}


def dicts(df):
    return [r.asDict() for r in df.collect()]


def loop(db):
    """Outcomes and tables after the requests, one at a time."""
    customers = {r["customer_id"]: r for r in db["customers"]}
    employees = {r["employee_id"]: dict(r) for r in db["employees"]}
    stock = {r["product_id"]: r["stock"] for r in db["products"]}
    orders = {r["order_id"]: r["customer_id"] for r in db["store_orders"]}
    holds = pd.Series(list(orders.values())).value_counts().to_dict()
    requests = sorted(db["admin_requests"], key=lambda r: r["request_id"])
    new_id = max(i or 0 for rows in (customers, orders.values(), [r["customer_id"] for r in requests]) for i in rows)
    audit, outcomes = [], {}

    def write(who, r):
        new = {f: r[f] for f in FIELDS}
        bad = any(v is None or len(v) > LIMITS[f] for f, v in new.items())
        if bad or any(c != who and (o["email"] == r["email"] or o["phone"] == r["phone"]) for c, o in customers.items()):
            return "refused"
        customers[who] = {"customer_id": who, **new}
        return "applied"

    for r in requests:
        done, kind = "applied", (r["entity"], r["action"])
        c, e, p, o = (r[k] for k in ("customer_id", "employee_id", "product_id", "order_id"))
        if kind == ("customer", "add"):
            new_id += 1
            done = write(new_id, r)
        elif kind == ("customer", "insert"):
            done = "refused" if c is None or c in customers else write(c, r)
        elif kind == ("customer", "update"):
            done = write(c, r) if c in customers else "unknown"
        elif kind == ("customer", "delete"):
            done = "unknown" if c not in customers else "refused" if holds.get(c) else "applied"
            if done == "applied":
                del customers[c]
        elif kind == ("employee", "set_hire_date"):
            if e not in employees:
                done = "unknown"
            elif employees[e]["hire_date"] is None:
                employees[e]["hire_date"] = r["hire_date"]
        elif kind == ("employee", "delete"):
            if e not in employees:
                done = "unknown"
            else:
                audit.append((len(audit) + 1, e, employees[e]["manager_id"]))
                del employees[e]
                for other in employees.values():
                    if other["manager_id"] == e:
                        other["manager_id"] = None
        elif kind == ("product", "adjust_stock"):
            if p not in stock:
                done = "unknown"
            elif stock[p] is not None and r["quantity_delta"] is not None:
                if stock[p] + r["quantity_delta"] < 0:
                    done = "refused"
                else:
                    stock[p] += r["quantity_delta"]
        elif kind == ("order", "delete"):
            done = "applied" if o in orders else "unknown"
            if o in orders:
                holds[orders.pop(o)] -= 1
        else:
            done = "refused"
        outcomes[r["request_id"]] = done
    return outcomes, customers, employees, stock, orders, audit


def check(spark, folder, out):
    names = ["customers", "employees", "products", "store_orders", "admin_requests"]
    db = {n: dicts(spark.read.parquet(f"{folder}/{n}.parquet")) for n in names}
    outcomes, customers, employees, stock, orders, audit = loop(db)
    got = admin_jobs.apply_admin_requests(spark, folder, out).collect()
    assert len(got) == len(db["admin_requests"]) and dict(got) == outcomes
    after = lambda name: spark.read.parquet(f"{out}/{name}")
    by_id = lambda rows, key: sorted(rows, key=lambda r: r[key])
    assert by_id(dicts(after("customers")), "customer_id") == by_id(customers.values(), "customer_id")
    assert by_id(dicts(after("employees")), "employee_id") == by_id(employees.values(), "employee_id")
    assert dict(after("products").select("product_id", "stock").collect()) == stock
    assert {r.order_id for r in after("store_orders").select("order_id").collect()} == set(orders)
    assert sorted(map(tuple, after("employee_audit").select("audit_id", "employee_id", "manager_id").collect())) == audit
    gone = {r["order_id"] for r in db["store_orders"]} - set(orders)
    for table in ("order_lines", "payments"):
        given = spark.read.parquet(f"{folder}/{table}.parquet")
        assert after(table).count() == given.where(~F.coalesce(F.col("order_id").isin(list(gone)), F.lit(False))).count()
    refused = after("refused_requests")
    assert refused.count() == list(outcomes.values()).count("refused") and refused.where("reason IS NULL").isEmpty()
    return outcomes


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_queue_equals_a_loop(spark, data_dir, tmp_path, sub):
    check(spark, f"{data_dir}/{sub}", str(tmp_path / "out"))


def test_requests_see_what_other_kinds_changed(spark, tmp_path):
    """Rows made up for the test."""
    day = dt.date(2024, 5, 1)
    rows = {
        "customers": [(1, "a", "e1", "p1", "c"), (2, "b", "e2", "p2", "c")],
        "employees": [(1, "x", "Manager", 1, None, None, None), (2, "y", "Cashier", 1, None, 1, None), (3, "z", "Cashier", 1, None, 3, day)],
        "products": [(1, "p", "Toys", None, 5, 1), (2, "q", "Toys", None, None, 1)],
        "store_orders": [(10, 1, 1, day, None, "open"), (11, 1, 1, day, None, None), (12, 9, 1, day, None, None)],
        "order_lines": [(1000, 10, 1, 1, None), (1200, 12, 1, 1, None)],
        "payments": [(1, 11, None, "card", day)],
    }
    blank = dict.fromkeys(["customer_id", "employee_id", "product_id", "order_id", *FIELDS, "hire_date", "quantity_delta"])
    wanted = [
        ("customer", "delete", {"customer_id": 1}, "refused"),
        ("order", "delete", {"order_id": 10}, "applied"),
        ("customer", "delete", {"customer_id": 1}, "refused"),
        ("order", "delete", {"order_id": 11}, "applied"),
        ("order", "delete", {"order_id": 11}, "unknown"),
        ("order", "delete", {}, "unknown"),
        ("customer", "delete", {"customer_id": 1}, "applied"),
        ("customer", "insert", {"customer_id": 1, "name": "n", "email": "e1", "phone": "p1", "city": "c"}, "applied"),
        ("customer", "insert", {"customer_id": 1, "name": "n", "email": "e7", "phone": "p7", "city": "c"}, "refused"),
        ("customer", "insert", {"name": "n", "email": "e8", "phone": "p8", "city": "c"}, "refused"),
        ("customer", "update", {"name": "n", "email": "e8", "phone": "p8", "city": "c"}, "unknown"),
        ("customer", "insert", {"customer_id": 9, "name": "n", "email": "e9", "phone": "p9", "city": "c"}, "applied"),
        ("customer", "delete", {"customer_id": 9}, "refused"),
        ("customer", "add", {"name": "n", "email": "e10", "phone": "p10", "city": "c"}, "applied"),
        ("customer", "archive", {"customer_id": 2}, "refused"),
        ("employee", "delete", {"employee_id": 1}, "applied"),
        ("employee", "set_hire_date", {"employee_id": 2}, "applied"),
        ("employee", "set_hire_date", {"employee_id": 2, "hire_date": day}, "applied"),
        ("employee", "delete", {"employee_id": 2}, "applied"),
        ("employee", "set_hire_date", {"employee_id": 2, "hire_date": day}, "unknown"),
        ("employee", "delete", {"employee_id": 3}, "applied"),
        ("product", "adjust_stock", {"product_id": 1, "quantity_delta": -6}, "refused"),
        ("product", "adjust_stock", {"product_id": 1, "quantity_delta": -5}, "applied"),
        ("product", "adjust_stock", {"product_id": 2, "quantity_delta": -5}, "applied"),
        ("product", "adjust_stock", {"quantity_delta": 5}, "unknown"),
        ("supplier", "delete", {}, "refused"),
    ]
    for name, data in rows.items():
        spark.createDataFrame(data, schema.table(name).struct).write.parquet(f"{tmp_path}/{name}.parquet")
    first = 2**60  # ids that a float cannot hold
    requests = [{"request_id": first + i, "entity": e, "action": a, **blank, **given} for i, (e, a, given, _) in enumerate(wanted)]
    types = ("request_id long, entity string, action string, customer_id long, employee_id long, product_id long, order_id long, "
             "name string, email string, phone string, city string, hire_date date, quantity_delta int")
    spark.createDataFrame(requests, types).write.parquet(f"{tmp_path}/admin_requests.parquet")
    assert check(spark, str(tmp_path), str(tmp_path / "out")) == {first + i: w[-1] for i, w in enumerate(wanted)}
