"""Dense sequential ids (1, 2, 3, ...) in a given order, without one big task.

``row_number() over (order by ...)`` moves every row into a single partition.
Here rows are range-partitioned on the ordering columns, sorted and written with
their position inside their partition. Ids are that position plus the rows of all
earlier partitions. Rows are written before they are counted, since Spark draws the
ranges anew, and elsewhere, each time it plans the same repartitioning. The offset
table has one row per partition, a proven size bound, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.sources.tables import stage

_PARTITION_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def sequential_ids(df: DataFrame, order_by: list, out: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order_by`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    rows = stage(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _PARTITION_BITS)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_at") - F.shiftleft(part, _PARTITION_BITS)
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_part", "_at", "_offset")
    )
