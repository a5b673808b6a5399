"""Stock jobs: the batch guard, per-line allocation, adjustments, oversold list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import maintenance as m
from shopledger.operators import returns, stock
from shopledger.operators.reports import distinct_lines
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load


def place_order_items(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check all order lines as one transaction. When no line fails, write the
    lines and the products with reduced stock; otherwise write nothing."""
    out = output_dir(spark, "place_order_items", out_dir)
    db = load(spark, folder, "order_lines", "products")
    failures = write_version(stock.place_order_items(db["order_lines"], db["products"]), out, "failures")
    if failures.isEmpty():
        write_version(distinct_lines(db["order_lines"]), out, "order_lines")
        write_version(stock.stock_after_batch(db["order_lines"], db["products"]), out, "products")
    return failures


def allocate_stock(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Allocate stock line by line; write products with the remaining stock and
    the accepted lines."""
    out = output_dir(spark, "allocate_stock", out_dir)
    db = load(spark, folder, "order_lines", "products")
    allocation = write_version(stock.allocate_stock(db["order_lines"], db["products"]), out, "allocation")
    write_version(stock.stock_after_allocation(db["products"], allocation, db["order_lines"]), out, "products")
    write_version(
        distinct_lines(db["order_lines"]).join(allocation.filter("accepted").select("order_item_id"), "order_item_id", "left_semi"),
        out,
        "accepted_lines",
    )
    return allocation


def add_product_stock(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply stock adjustment requests one by one; write new products and the
    refused adjustments."""
    out = output_dir(spark, "add_product_stock", out_dir)
    db = load(spark, folder, "products", "admin_requests")
    adjustments = m.requests_of(db["admin_requests"], "product", "adjust_stock")
    new_products, decisions = stock.adjust_stock(db["products"], adjustments)
    written = write_version(new_products, out, "products")
    write_version(decisions.filter(F.col("outcome") != "applied"), out, "refused_adjustments")
    return written.select("product_id", "stock")


def oversold_products(spark: SparkSession, folder: str) -> DataFrame:
    db = load(spark, folder, "products", "order_lines")
    return stock.oversold_products(db["products"], db["order_lines"])


def book_returns(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decide returns one by one; write products with accepted units back in stock, and the
    refused returns with the reason."""
    out = output_dir(spark, "book_returns", out_dir)
    db = load(spark, folder, "order_returns", "order_lines", "products")
    decisions = write_version(returns.decide_returns(db["order_returns"], db["order_lines"]), out, "decisions")
    write_version(returns.stock_after_returns(db["products"], decisions), out, "products")
    write_version(decisions.where("NOT accepted").select("return_id", "product_id", "reason"), out, "refused_returns")
    return decisions.select("return_id", "product_id", "accepted", "refund")
