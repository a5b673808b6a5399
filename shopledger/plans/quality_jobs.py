"""Data-quality jobs: rule checks, whole-table validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import quality
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load

VALIDATED_TABLES = [
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_lines",
    "payments",
    "shipments",
    "monthly_sales",
]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(load(spark, folder, *quality.NOT_NULL_TABLES))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(load(spark, folder, *quality.KEY_TABLES))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(load(spark, folder, "customers", "suppliers"))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_ranges(load(spark, folder, *quality.RANGE_TABLES))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(load(spark, folder, *VALIDATED_TABLES))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conform_types(load(spark, folder, *quality.LENGTH_TABLES))


def dedupe_order_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Collapse order lines sent twice; writes the deduplicated table."""
    out = output_dir(spark, "dedupe_order_lines", out_dir)
    lines = load(spark, folder, "order_lines")["order_lines"]
    return write_version(quality.dedupe_order_lines(lines), out, "order_lines")


def validate_and_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split every table into valid rows and a quarantine of rows breaking any
    rule (with every rule broken); returns counts per table.

    The values that break a rule between rows or tables are listed once for each table; the
    valid rows and the quarantine are both written by looking their rows up in these lists,
    and the counts come from the written files."""
    out = output_dir(spark, "validate_and_quarantine", out_dir)
    db = load(spark, folder, *VALIDATED_TABLES)
    results = []
    for name in VALIDATED_TABLES:
        valid, quarantined = quality.split_valid(name, db[name], db)
        v = write_version(valid, f"{out}/valid", name)
        q = write_version(quarantined, f"{out}/quarantine", name)
        counts = (
            db[name].select(F.lit(1).alias("_i"), F.lit(0).alias("_v"), F.lit(0).alias("_q"))
            .unionByName(v.select(F.lit(0).alias("_i"), F.lit(1).alias("_v"), F.lit(0).alias("_q")))
            .unionByName(q.select(F.lit(0).alias("_i"), F.lit(0).alias("_v"), F.lit(1).alias("_q")))
            .agg(
                F.sum("_i").cast("long").alias("input_rows"),
                F.sum("_v").cast("long").alias("valid_rows"),
                F.sum("_q").cast("long").alias("quarantined_rows"),
            )
            .select(F.lit(name).alias("table_name"), "input_rows", "valid_rows", "quarantined_rows")
        )
        results.append(counts)
    result = results[0]
    for r in results[1:]:
        result = result.unionByName(r)
    return result
