"""The back-office queue as one job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import admin_queue
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load

DELETED_AT = dt.datetime(2025, 12, 31)


def apply_admin_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply every back-office request in order; write all changed tables, the audit log of
    deleted employees and the refused requests. Returns the outcome of each request."""
    out = output_dir(spark, "apply_admin_requests", out_dir)
    db = load(spark, folder, "customers", "employees", "products", "store_orders", "order_lines", "payments", "admin_requests")
    outcomes, after = admin_queue.settle_queue(db, db.pop("admin_requests"), DELETED_AT)
    outcomes = write_version(outcomes, out, "outcomes")
    write_version(outcomes.where("outcome = 'refused'"), out, "refused_requests")
    for table, rows in after.items():
        write_version(rows, out, table)
    return outcomes.select("request_id", "outcome")
