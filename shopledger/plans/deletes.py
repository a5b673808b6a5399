"""Deletion jobs: purges, requested deletes, cascades, set-NULL and the audit log.

Each job computes the doomed keys once, derives every affected table from them
with semi and anti joins, writes the surviving tables to new folders (never the
folder being read) and returns a report of what was removed or refused.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.operators import joins
from shopledger.operators import maintenance as m
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load

ACTIVITY_CUTOFF = dt.date(2023, 12, 31)
DELETED_AT = dt.datetime(2025, 12, 31, 0, 0, 0)
CASCADE_ORDER = ["customers", "suppliers", "store_orders", "products", "order_lines", "payments"]


def _write_survivors(survivors: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    return {t: write_version(df, out, t) for t, df in survivors.items()}


def purge_inactive_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Customers without an order since the cutoff, cascading to their orders,
    order lines and payments. Returns (table_name, row_id) per removed row."""
    out = output_dir(spark, "purge_inactive_customers", out_dir)
    db = load(spark, folder, "customers", "store_orders", "order_lines", "payments")
    doomed = joins.inactive_customers(db["customers"], db["store_orders"], ACTIVITY_CUTOFF).select("customer_id")
    removed, survivors = m.cascade_delete(db, "customers", doomed)
    _write_survivors(survivors, out)
    return m.removed_rows(removed, CASCADE_ORDER)


def _requested_order_ids(requests: DataFrame) -> DataFrame:
    return m.requests_of(requests, "order", "delete").filter(F.col("order_id").isNotNull()).select("order_id")


def delete_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Requested orders with their lines and payments; stock is not restored."""
    out = output_dir(spark, "delete_orders", out_dir)
    db = load(spark, folder, "store_orders", "order_lines", "payments", "admin_requests")
    removed, survivors = m.delete_orders(db, _requested_order_ids(db["admin_requests"]))
    _write_survivors(survivors, out)
    return m.removed_rows(removed, CASCADE_ORDER)


def purge_inactive_and_cleanup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Purge inactive customers, delete requested orders, empty the audit log,
    and report row counts before and after for the four affected tables."""
    out = output_dir(spark, "purge_inactive_and_cleanup", out_dir)
    names = ["customers", "store_orders", "order_lines", "payments"]
    db = load(spark, folder, *names, "admin_requests")
    doomed = joins.inactive_customers(db["customers"], db["store_orders"], ACTIVITY_CUTOFF).select("customer_id")
    _, step1 = m.cascade_delete(db, "customers", doomed)
    stage1 = _write_survivors(step1, f"{out}/after_purge")
    db2 = {**db, **stage1}
    _, step2 = m.delete_orders(db2, _requested_order_ids(db["admin_requests"]))
    final = {**db2, **_write_survivors(step2, f"{out}/after_order_deletes")}
    m_empty = spark.createDataFrame([], schema.table("employee_audit").struct)
    m_empty.write.mode("overwrite").parquet(f"{out}/employee_audit")
    counts = None
    for n in names:
        part = (
            db[n].select(F.lit(n).alias("table_name"), F.lit(1).alias("_before"), F.lit(0).alias("_after"))
            .unionByName(final[n].select(F.lit(n).alias("table_name"), F.lit(0).alias("_before"), F.lit(1).alias("_after")))
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("table_name").agg(
        F.sum("_before").cast("long").alias("rows_before"), F.sum("_after").cast("long").alias("rows_after")
    )


def _customer_delete_ids(requests: DataFrame) -> DataFrame:
    return m.requests_of(requests, "customer", "delete").select("customer_id")


def delete_customers_without_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Requested customer deletes allowed only for customers with no order."""
    out = output_dir(spark, "delete_customers_without_orders", out_dir)
    db = load(spark, folder, "customers", "store_orders", "admin_requests")
    outcomes = write_version(
        m.customer_delete_outcomes(
            db["customers"], db["store_orders"], _customer_delete_ids(db["admin_requests"]), open_only=False
        ),
        out,
        "outcomes",
    )
    doomed = outcomes.filter(F.col("outcome") == "deleted").select("customer_id")
    write_version(db["customers"].join(doomed, "customer_id", "left_anti"), out, "customers")
    return outcomes


def delete_customers_without_open_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Requested customer deletes refused only by an order not completed; the
    customer's completed orders go with it, with their lines and payments."""
    out = output_dir(spark, "delete_customers_without_open_orders", out_dir)
    db = load(spark, folder, "customers", "store_orders", "order_lines", "payments", "admin_requests")
    outcomes = write_version(
        m.customer_delete_outcomes(
            db["customers"], db["store_orders"], _customer_delete_ids(db["admin_requests"]), open_only=True
        ),
        out,
        "outcomes",
    )
    doomed = outcomes.filter(F.col("outcome") == "deleted").select("customer_id")
    removed, survivors = m.cascade_delete(db, "customers", doomed)
    _write_survivors(survivors, out)
    per_customer = (
        db["store_orders"]
        .join(doomed, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("long").alias("deleted_orders"))
    )
    return outcomes.join(per_customer, "customer_id", "left").select(
        "customer_id", "outcome", F.coalesce("deleted_orders", F.lit(0).cast("long")).alias("deleted_orders")
    )


def _suppliers_without_contact(suppliers: DataFrame) -> DataFrame:
    return suppliers.filter(F.col("contact_person").isNull()).select("supplier_id")


def delete_supplier_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Everything deleting the suppliers without a contact person removes:
    the suppliers, their products and those products' order lines."""
    db = load(spark, folder, "suppliers", "products", "order_lines")
    removed, _ = m.cascade_delete(db, "suppliers", _suppliers_without_contact(db["suppliers"]))
    return m.removed_rows(removed, ["suppliers", "products", "order_lines"])


STORES_TO_DELETE = [17, 41]


def delete_store_set_null(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete stores 17 and 41; their employees and orders keep their rows with
    store_id cleared. Writes the three changed tables."""
    out = output_dir(spark, "delete_store_set_null", out_dir)
    db = load(spark, folder, "stores", "employees", "store_orders")
    ids = spark.createDataFrame([(i,) for i in STORES_TO_DELETE], "key long")
    doomed = db["stores"].join(ids.withColumnRenamed("key", "store_id"), "store_id", "left_semi").select(
        F.col("store_id").alias("key")
    )
    write_version(db["stores"].join(doomed.withColumnRenamed("key", "store_id"), "store_id", "left_anti"), out, "stores")
    write_version(m.set_null(db["employees"], "store_id", doomed), out, "employees")
    write_version(m.set_null(db["store_orders"], "store_id", doomed), out, "store_orders")
    hit = ids.select(F.col("key").alias("store_id"))
    return (
        doomed.select(F.lit("stores").alias("table_name"), F.col("key").alias("row_id"), F.lit("deleted").alias("action"))
        .unionByName(
            db["employees"].join(hit, "store_id", "left_semi").select(
                F.lit("employees").alias("table_name"), F.col("employee_id").alias("row_id"), F.lit("set_null").alias("action")
            )
        )
        .unionByName(
            db["store_orders"].join(hit, "store_id", "left_semi").select(
                F.lit("store_orders").alias("table_name"), F.col("order_id").alias("row_id"), F.lit("set_null").alias("action")
            )
        )
    )


def delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows forbidding the deletion of stores 17 and 41 and of the suppliers
    without a contact person (whose products cascade): monthly sales rows of a
    doomed store and shipments of a doomed product."""
    db = load(spark, folder, "stores", "suppliers", "products", "shipments", "monthly_sales")
    removed, _ = m.cascade_delete(db, "suppliers", _suppliers_without_contact(db["suppliers"]))
    ids = spark.createDataFrame([(i,) for i in STORES_TO_DELETE], "store_id long")
    doomed_stores = db["stores"].join(ids, "store_id", "left_semi").select(F.col("store_id").alias("key"))
    return m.delete_blockers(db, {"stores": doomed_stores, "products": removed["products"]})


def _employee_delete_ids(employees: DataFrame, requests: DataFrame) -> DataFrame:
    ids = m.requests_of(requests, "employee", "delete").filter(F.col("employee_id").isNotNull()).select("employee_id")
    return employees.join(ids, "employee_id", "left_semi").select("employee_id")


def delete_employees_with_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete requested employees, log each original record, clear their
    reports' manager. Appends to the audit log and writes new employees."""
    out = output_dir(spark, "delete_employees_with_audit", out_dir)
    db = load(spark, folder, "employees", "admin_requests")
    ids = _employee_delete_ids(db["employees"], db["admin_requests"])
    audit_path = f"{out}/employee_audit"
    m.employee_audit_rows(db["employees"], ids, DELETED_AT, first_audit_id=1).write.mode("append").parquet(audit_path)
    write_version(m.delete_employees(db["employees"], ids), out, "employees")
    return spark.read.parquet(audit_path)


def truncate_employee_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Empty the audit log written by the employee deletions, keeping its columns."""
    out = output_dir(spark, "truncate_employee_audit", out_dir)
    delete_employees_with_audit(spark, folder, out)
    audit_path = f"{out}/employee_audit"
    spark.createDataFrame([], schema.table("employee_audit").struct).write.mode("overwrite").parquet(audit_path)
    return spark.read.parquet(audit_path)


def delete_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clear out closed stores, suppliers without a contact, products that ran out and are not
    restocked, and what requests ask to delete: seven deletions, each on the tables the
    earlier ones left. Writes every table as the last one leaves it, if changed."""
    out = output_dir(spark, "delete_rows", out_dir)
    db = load(spark, folder, *[t for t in schema.TABLE_ORDER if t != "employee_audit"], "admin_requests")
    requests, changed, effects = db.pop("admin_requests"), set(), []

    def asked(entity: str) -> DataFrame:
        return m.requests_of(requests, entity, "delete").select(f"{entity}_id")

    deletions = [
        ("stores", lambda: db["stores"].where("store_id IN (17, 41)")),
        ("stores", lambda: db["stores"].where("store_id = 64")),
        ("suppliers", lambda: db["suppliers"].where("contact_person IS NULL")),
        ("products", lambda: db["products"].where("stock < 10").join(db["shipments"], "product_id", "left_anti")),
        ("customers", lambda: asked("customer")),
        ("employees", lambda: asked("employee")),
        ("store_orders", lambda: asked("order")),
    ]
    for number, (table, ids) in enumerate(deletions, start=1):
        done, after = m.delete_rows(db, table, ids())
        effects.append(done.select(F.lit(number).alias("deletion"), "table_name", "row_id", "effect"))
        db |= after
        changed |= set(after)
    for t in sorted(changed):
        write_version(db[t], out, t)
    return reduce(DataFrame.unionByName, effects)
