"""Clustered rewrites: every row kept, rows sorted inside each file and the
key ranges of different files disjoint, checked file by file."""

import glob
import tempfile

import pyarrow.parquet as pq
import pytest

from shopledger.plans import catalog


def file_ranges(folder, key):
    ranges = []
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        values = pq.read_table(path, columns=[key]).column(key).to_pylist()
        if not values:
            continue
        assert values == sorted(values), path
        ranges.append((values[0], values[-1]))
    return sorted(ranges)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_products_clustered_by_name(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    got = catalog.cluster_products_by_name(spark, folder, out)
    original = spark.read.parquet(f"{folder}/products.parquet")
    assert got.exceptAll(original).count() == 0 and original.exceptAll(got).count() == 0
    ranges = file_ranges(f"{out}/products", "name")
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_bootstrap_adds_hire_date_and_missing_tables(spark, data_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    employees = spark.read.parquet(f"{data_dir}/sf0.001/employees.parquet").drop("hire_date")
    employees.write.parquet(f"{work}/in/employees.parquet")
    columns = catalog.bootstrap_retail_tables(spark, f"{work}/in", f"{work}/out").collect()
    assert len({r.table_name for r in columns}) == 11
    assert ("employees", "hire_date", "date") in {(r.table_name, r.column_name, r.data_type) for r in columns}
    written = spark.read.parquet(f"{work}/out/employees.parquet")
    assert written.count() == employees.count() and written.where("hire_date IS NOT NULL").isEmpty()
    assert spark.read.parquet(f"{work}/out/products.parquet").isEmpty()
