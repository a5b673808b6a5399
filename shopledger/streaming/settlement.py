"""When orders are paid in full, kept current while orders and payments arrive.

Both arrive as files in landing folders, in any order. A micro-batch adds up its own payments
for each order and day and writes these sums and its orders as one more part of a log. Nothing
is ever dropped as late, so a payment may come long before its order or after it. A batch needs
no memory of earlier ones: a late batch costs what an early one does, and a batch repeated
after a restart replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.columns import MONEY, MONEY_SUM
from shopledger.streaming import versions
from shopledger.streaming.revenue import order_stream, run_stream


def stream_order_settlement(spark: SparkSession, orders: str, payments: str, work: str, available_now: bool = True) -> DataFrame | None:
    """Follow the landing folders ``orders`` and ``payments``; progress and results go to
    ``work``. Returns :func:`order_settlement` once all that has arrived is counted."""
    none = lambda kind: F.lit(None).cast(kind)
    asked = order_stream(spark, orders).select("order_id", none("date").alias("day"), none(MONEY).alias("amount"), "total_amount", F.lit(True).alias("ordered"))
    paid = spark.readStream.schema(schema.table("payments").struct).parquet(payments)
    paid = paid.where("order_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL").select(
        "order_id", F.col("payment_date").alias("day"), "amount", none(MONEY).alias("total_amount"), none("boolean").alias("ordered"))
    log = asked.unionByName(paid).writeStream.foreachBatch(lambda batch, number: versions.write(sums_by_day(batch), f"{work}/log", number))
    run_stream(log, f"{work}/progress", available_now)
    return order_settlement(spark, work)


def sums_by_day(arrived: DataFrame) -> DataFrame:
    """What arrived for each order: one row per day with payments, and one without a day for
    the order itself. However often an order is paid or sent, it takes few rows of the log."""
    return arrived.groupBy("order_id", "day").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.max("total_amount").alias("total_amount"), F.max("ordered").alias("ordered"))


def order_settlement(spark: SparkSession, work: str) -> DataFrame:
    """One row per order so far: its total, what was paid, and the first day by which the
    payments dated up to then reach the total."""
    sums = versions.read_all(spark, f"{work}/log")
    if sums is None:
        return spark.createDataFrame([], "order_id long, total_amount decimal(10,2), paid_total decimal(20,2), settled_on date")
    # RANGE takes a day's sums from all parts of the log together
    so_far = F.expr("sum(amount) OVER (PARTITION BY order_id ORDER BY day RANGE UNBOUNDED PRECEDING)")
    total = F.expr("max(total_amount) OVER (PARTITION BY order_id)")
    days = sums.select("order_id", "day", "amount", "total_amount", "ordered", so_far.alias("so_far"), total.alias("total"))
    reached = F.min(F.when(F.col("so_far") >= F.col("total"), F.col("day")))
    return days.groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_total"),
        reached.alias("settled_on"), F.max("ordered").alias("ordered"),
    ).where("ordered").drop("ordered")
