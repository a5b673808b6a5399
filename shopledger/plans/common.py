"""Helpers shared by the multi-step plans: output folders and table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.session import scratch_path


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a plan writes to: the caller's, or a new one under the
    session's shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, job)


def write_version(df: DataFrame, out: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Write a new version of ``table`` under ``out`` and return it read back."""
    path = f"{out}/{table}"
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
