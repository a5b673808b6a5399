"""Dealing large tables over tasks of bounded size.

Nearly every key of a fact table is its own. Looking for copies inside each input split
before sending rows then only fills memory with a table of all keys, and a fixed number of
tasks grows with the data. Here the number of tasks grows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def deal(df: DataFrame, key: str, like: DataFrame | None = None) -> DataFrame:
    """``df`` with the rows of each ``key`` in one task, about ``ROWS_PER_TASK`` rows in each.
    The rows are counted first, which for a stored table reads no column. With ``like`` there
    are as many tasks as for that table, so that both can be joined as they lie."""
    tasks = -(-(like or df).count() // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key)


def one_copy(df: DataFrame, *keys: str) -> DataFrame:
    """One row of ``df`` for each value of ``keys``. Rows are sorted, so memory doesn't grow
    with the number of values, and a task can spill."""
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*keys))
    return deal(df, keys[0]).withColumn("_earlier", earlier).where("_earlier IS NULL").drop("_earlier")
