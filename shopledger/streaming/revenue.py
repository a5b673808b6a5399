"""Store revenue kept current from a stream of orders.

Orders arrive as Parquet files in a landing folder. Running sums live in
Structured Streaming's state store (one row per store, or per store and day),
checkpointed with the query, so a restart resumes from the last committed
offsets and state and counts every order exactly once. No watermark is set:
a back-dated order is never dropped, it updates its own day. Each micro-batch
publishes the current result as a new table version (see
:mod:`shopledger.streaming.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.columns import MONEY_SUM
from shopledger.streaming import versions


def order_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema.table("store_orders").struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_stream(query_writer, checkpoint: str, available_now: bool):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def stream_store_revenue(
    spark: SparkSession,
    landing: str,
    stores: DataFrame,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame | None:
    """Maintain all-time revenue per store; returns the latest published result."""
    sums = (
        order_stream(spark, landing, files_per_batch)
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    table = f"{work}/result"
    store_side = stores.select("store_id", F.col("name").alias("store_name"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = store_side.join(batch, "store_id", "left").select(
            "store_id",
            "store_name",
            F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        )
        versions.write(current, table, batch_id)

    run_stream(sums.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint", available_now)
    return current_store_revenue(spark, work, stores)


def current_store_revenue(spark: SparkSession, work: str, stores: DataFrame) -> DataFrame:
    """The newest published store revenue, or all stores at 0 before any order."""
    latest = versions.read_latest(spark, f"{work}/result")
    if latest is None:
        latest = stores.select(
            "store_id", F.col("name").alias("store_name"), F.lit(0).cast(MONEY_SUM).alias("total_revenue")
        )
    return latest.orderBy(F.col("total_revenue").desc(), F.col("store_id").asc())


def stream_daily_store_revenue(
    spark: SparkSession,
    landing: str,
    stores: DataFrame,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Maintain order count and revenue per (store, order day).

    Update mode emits only the days a batch touched; they replace their old rows
    in the published table, so a late order rewrites its own day only."""
    daily = (
        order_stream(spark, landing, files_per_batch)
        .join(stores.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id", "order_date")
        .agg(F.count(F.lit(1)).cast("long").alias("order_count"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )
    table = f"{work}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = versions.read_latest(spark, table, before=batch_id)
        merged = batch if previous is None else previous.join(
            batch.select("store_id", "order_date"), ["store_id", "order_date"], "left_anti"
        ).unionByName(batch)
        versions.write(merged, table, batch_id)

    run_stream(daily.writeStream.outputMode("update").foreachBatch(publish), f"{work}/checkpoint", available_now)
    latest = versions.read_latest(spark, table)
    if latest is None:
        return spark.createDataFrame([], "store_id long, order_date date, order_count long, revenue decimal(20,2)")
    return latest
