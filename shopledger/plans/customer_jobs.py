"""Customer change-feed jobs: adds, updates and the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import customers as feed_ops
from shopledger.operators import linkage
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load


def _run(spark: SparkSession, folder: str, out: str, actions: tuple[str, ...]):
    db = load(spark, folder, "customers", "store_orders", "admin_requests")
    new_customers, outcomes, feed = feed_ops.customer_feed(
        db["customers"], db["admin_requests"], db["store_orders"], actions
    )
    outcomes = write_version(outcomes, out, "outcomes")
    write_version(outcomes.filter(F.col("outcome") != "applied"), out, "refused_requests")
    written = write_version(new_customers, out, "customers")
    return written, outcomes, feed


def add_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Insert customers from add requests under generated ids; returns the
    accepted requests with their new ids."""
    out = output_dir(spark, "add_customers", out_dir)
    _, outcomes, feed = _run(spark, folder, out, ("add",))
    return feed_ops.accepted_adds(outcomes, feed)


def update_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite customer details from update requests; returns the customers."""
    out = output_dir(spark, "update_customers", out_dir)
    written, _, _ = _run(spark, folder, out, ("update",))
    return written


def apply_customer_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply adds, updates and deletes one at a time; returns the customers."""
    out = output_dir(spark, "apply_customer_requests", out_dir)
    written, _, _ = _run(spark, folder, out, ("add", "update", "delete"))
    return written


def merge_duplicate_customers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers that share an email or phone; write customers with one row per person
    and orders under the customer that stays. Returns every customer's master."""
    out = output_dir(spark, "merge_duplicate_customers", out_dir)
    db = load(spark, folder, "customers", "store_orders")
    masters = write_version(linkage.customer_masters(db["customers"]), out, "masters")
    gone = masters.where("customer_id <> master_id").select("customer_id")
    write_version(db["customers"].join(gone, "customer_id", "left_anti").select(*db["customers"].columns), out, "customers")
    write_version(linkage.move_orders(db["store_orders"], masters), out, "store_orders")
    return linkage.moved_orders(db["store_orders"], masters)
