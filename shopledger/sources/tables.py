"""Reading and writing the retail tables as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.session import scratch_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table. Nothing is read until an action runs, and Catalyst prunes
    columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def load(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Scan several tables into a name -> DataFrame mapping."""
    return {n: read_table(spark, folder, n) for n in names}


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, for results
    that several later steps use. Spark knows the size of what it reads back, so it
    broadcasts small results and can split the hot keys of joins with large ones."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
