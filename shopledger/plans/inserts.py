"""Bulk inserts: defaults, insert-if-absent and all-or-nothing batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import maintenance as m
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load

AS_OF = dt.date(2025, 12, 31)
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "city"]


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Complete two insert batches that omit defaulted columns: orders without
    order_date, and shipments carrying only their ids."""
    db = load(spark, folder, "store_orders", "shipments")
    orders = m.apply_defaults(db["store_orders"].drop("order_date"), "store_orders", AS_OF)
    ships = m.apply_defaults(db["shipments"].select("shipment_id", "product_id"), "shipments", AS_OF)
    return orders.select(
        F.lit("store_orders").alias("table_name"),
        F.col("order_id").alias("row_id"),
        F.col("order_date").alias("filled_date"),
        F.lit(None).cast("int").alias("quantity"),
    ).unionByName(
        ships.select(
            F.lit("shipments").alias("table_name"),
            F.col("shipment_id").alias("row_id"),
            F.col("shipment_date").alias("filled_date"),
            F.col("quantity").cast("int").alias("quantity"),
        )
    )


def customer_insert_batch(requests: DataFrame) -> DataFrame:
    return m.requests_of(requests, "customer", "insert").select("request_id", *CUSTOMER_COLUMNS)


def customer_batch_violations(customers: DataFrame, batch: DataFrame, keep_existing_ids: bool) -> DataFrame:
    """(request_id, rule, column_name) for a customer insert batch.

    ``keep_existing_ids`` checks a batch that was already reduced to new ids."""
    text = m.text_violations(batch, "customers", ["customer_id", "name", "email", "phone", "city"], "request_id")
    clashes = m.clash_violations(batch, customers, ["email", "phone"], "request_id")
    out = text.unionByName(clashes)
    if not keep_existing_ids:
        ids = (
            batch.select(F.col("customer_id").alias("_v"), F.lit(1).alias("_nb"), F.lit(0).alias("_nt"))
            .unionByName(customers.select(F.col("customer_id").alias("_v"), F.lit(0).alias("_nb"), F.lit(1).alias("_nt")))
            .filter(F.col("_v").isNotNull())
            .groupBy("_v")
            .agg(F.sum("_nb").alias("_nb"), F.sum("_nt").alias("_nt"))
            .filter((F.col("_nt") > 0) | (F.col("_nb") > 1))
        )
        out = out.unionByName(
            batch.join(ids, batch["customer_id"] == ids["_v"], "inner").select(
                "request_id", F.lit("primary_key").alias("rule"), F.lit("customer_id").alias("column_name")
            )
        )
    return out


def append_customer_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Insert the proposed customers as one batch; any violation rejects it.
    Returns the violations; appends to customers only when there are none."""
    out = output_dir(spark, "append_customer_batch", out_dir)
    db = load(spark, folder, "customers", "admin_requests")
    batch = customer_insert_batch(db["admin_requests"])
    violations = write_version(customer_batch_violations(db["customers"], batch, False), out, "violations")
    if violations.isEmpty():
        write_version(db["customers"].unionByName(batch.select(*CUSTOMER_COLUMNS)), out, "customers")
    return violations


def seed_customers_if_absent(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Insert proposed customers whose id is new (first proposal per id wins),
    all or nothing over the kept proposals. Returns the customers afterwards."""
    out = output_dir(spark, "seed_customers_if_absent", out_dir)
    db = load(spark, folder, "customers", "admin_requests")
    customers = db["customers"]
    batch = customer_insert_batch(db["admin_requests"]).filter(F.col("customer_id").isNotNull())
    kept = (
        batch.join(customers.select("customer_id"), "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(F.min_by(F.struct(*[c for c in ["request_id", "name", "email", "phone", "city"]]), F.col("request_id")).alias("_k"))
        .select("customer_id", "_k.*")
    )
    kept = kept.checkpoint()
    text = m.text_violations(kept, "customers", ["name", "email", "phone", "city"], "request_id")
    violations = write_version(
        text.unionByName(m.clash_violations(kept, customers, ["email", "phone"], "request_id")), out, "refused_proposals"
    )
    result = customers.select(*CUSTOMER_COLUMNS)
    if violations.isEmpty():
        result = result.unionByName(kept.select(*CUSTOMER_COLUMNS))
    return write_version(result, out, "customers")
