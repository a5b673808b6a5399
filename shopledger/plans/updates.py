"""Catalogue and payroll updates, each writing the new table version."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import maintenance as m
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load

AS_OF = dt.date(2025, 12, 31)


def reprice_category(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Electronics prices up 10%, rounded half up; writes the new products table."""
    out = output_dir(spark, "reprice_category", out_dir)
    products = load(spark, folder, "products")["products"]
    new = write_version(m.reprice_category(products, "Electronics", "1.10"), out, "products")
    return new.select("product_id", "price")


def backfill_hire_dates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Missing hire dates from the earliest request; writes the new employees table."""
    out = output_dir(spark, "backfill_hire_dates", out_dir)
    db = load(spark, folder, "employees", "admin_requests")
    new = m.backfill_hire_dates(db["employees"], m.hire_date_changes(db["admin_requests"]))
    return write_version(new, out, "employees").select("employee_id", "hire_date")


def raise_tenured_salaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """5% raise for hires before 2020-12-31; writes the new employees table."""
    out = output_dir(spark, "raise_tenured_salaries", out_dir)
    employees = load(spark, folder, "employees")["employees"]
    new = write_version(m.raise_tenured_salaries(employees, AS_OF, 5, "1.05"), out, "employees")
    return new.select("employee_id", "salary")


def restock_from_shipments(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stock plus shipped quantities; writes the new products table."""
    out = output_dir(spark, "restock_from_shipments", out_dir)
    db = load(spark, folder, "products", "shipments")
    new = write_version(m.restock_from_shipments(db["products"], db["shipments"]), out, "products")
    return new.select("product_id", "stock")


def changed_cells(old: DataFrame, new: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """(table_name, row_id, column_name, old_value, new_value) for every cell
    whose value differs (NULL-safe); values rendered as text."""
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in columns])
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in columns])
    j = o.join(n, key, "inner")
    parts = []
    for c in columns:
        parts.append(
            j.filter(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("row_id"),
                F.lit(c).alias("column_name"),
                F.col(f"_o_{c}").cast("string").alias("old_value"),
                F.col(f"_n_{c}").cast("string").alias("new_value"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def catalog_and_payroll_updates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The update round: reprice Electronics, backfill hire dates, raise tenured
    salaries, restock from shipments. Writes products and employees and returns
    every changed cell."""
    out = output_dir(spark, "catalog_and_payroll_updates", out_dir)
    db = load(spark, folder, "products", "employees", "shipments", "admin_requests")
    products = m.restock_from_shipments(m.reprice_category(db["products"], "Electronics", "1.10"), db["shipments"])
    employees = m.raise_tenured_salaries(
        m.backfill_hire_dates(db["employees"], m.hire_date_changes(db["admin_requests"])), AS_OF, 5, "1.05"
    )
    new_products = write_version(products, out, "products")
    new_employees = write_version(employees, out, "employees")
    return changed_cells(db["products"], new_products, "products", "product_id", ["price", "stock"]).unionByName(
        changed_cells(db["employees"], new_employees, "employees", "employee_id", ["hire_date", "salary"])
    )
