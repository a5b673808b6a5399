"""Catalog jobs: table bootstrap, published report views, sheet refresh, layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.operators import reports
from shopledger.operators.maintenance import add_column
from shopledger.operators.layout import grid_layout
from shopledger.plans.common import output_dir, write_version
from shopledger.sources.tables import load, table_path

BOOTSTRAP_TABLES = [
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_lines",
    "payments",
    "employee_audit",
    "monthly_sales",
    "shipments",
]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def bootstrap_retail_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Declare the eleven tables, creating only the missing ones (empty, in the
    output folder), writing employees with a hire_date column if it has none, and report the
    resulting catalog: one row per column with its type and whether required."""
    out = output_dir(spark, "bootstrap_retail_tables", out_dir)
    rows = []
    for name in BOOTSTRAP_TABLES:
        t = schema.table(name)
        src = table_path(folder, name)
        created = f"{out}/{name}.parquet"
        if _exists(spark, src):
            fields = spark.read.parquet(src).schema.fields
        elif _exists(spark, created):
            fields = spark.read.parquet(created).schema.fields
        else:
            spark.createDataFrame([], t.struct).write.parquet(created)
            fields = spark.read.parquet(created).schema.fields
        names = [f.name for f in fields]
        if name == "employees" and "hire_date" not in names:
            employees = add_column(spark.read.parquet(src), "hire_date", "date")
            if not _exists(spark, created):
                employees.write.parquet(created)
            fields = employees.schema.fields
        declared_required = {c.name for c in t.columns if c.required}
        for i, f in enumerate(fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), f.name in declared_required))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, required boolean"
    )


def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register top_selling_products and store_revenue as temporary views,
    replacing older ones. A view is a plan over the table scans, so reading it
    reflects the tables as they are when it is read."""
    db = load(spark, folder, "stores", "products", "store_orders", "order_lines")
    reports.top_selling_products(db["products"], db["order_lines"]).createOrReplaceTempView("top_selling_products")
    reports.store_revenue(db["stores"], db["store_orders"]).createOrReplaceTempView("store_revenue")
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in ["top_selling_products", "store_revenue"]
    ]
    return parts[0].unionByName(parts[1])


def refresh_monthly_sales_pivot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replace the stored monthly sales sheet with the given rows, refusing the
    whole refresh if a store id has no store, then pivot Jan-Mar per store."""
    out = output_dir(spark, "refresh_monthly_sales_pivot", out_dir)
    db = load(spark, folder, "monthly_sales", "stores")
    sheet = db["monthly_sales"]
    orphans = sheet.filter(F.col("store_id").isNotNull()).join(db["stores"].select("store_id"), "store_id", "left_anti")
    if not orphans.isEmpty():
        raise ValueError("monthly sales refresh refused: a store_id matches no store")
    stored = write_version(sheet, out, "monthly_sales", mode="overwrite")
    return reports.monthly_sales_pivot(stored, ("Jan", "Feb", "Mar"))


def cluster_by(df: DataFrame, columns: list, path: str, partitions: int | None = None) -> DataFrame:
    """Rewrite ``df`` range-partitioned and sorted on ``columns`` so that each
    file holds one contiguous, non-overlapping key range: Parquet min/max
    statistics then let a lookup skip every other file."""
    spark = df.sparkSession
    # without a fixed count Spark merges small ranges, so files follow the size of the data
    count = [partitions] if partitions else []
    df.repartitionByRange(*count, *columns).sortWithinPartitions(*columns).write.parquet(path)
    return spark.read.parquet(path)


def cluster_products_by_name(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Products rewritten in name order, one name range per file."""
    out = output_dir(spark, "cluster_products_by_name", out_dir)
    products = load(spark, folder, "products")["products"]
    return cluster_by(products, [F.col("name").asc()], f"{out}/products")


def cluster_orders_by_customer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Orders rewritten in (customer_id, order_date) order, NULL customers last."""
    out = output_dir(spark, "cluster_orders_by_customer", out_dir)
    orders = load(spark, folder, "store_orders")["store_orders"]
    return cluster_by(
        orders, [F.col("customer_id").asc_nulls_last(), F.col("order_date").asc()], f"{out}/store_orders"
    )


def cluster_orders_for_lookups(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Orders rewritten in 64 files of equal size, so that a lookup by customer and one by day
    each read about an eighth of them. Returns the written table with each row's file."""
    out = output_dir(spark, "cluster_orders_for_lookups", out_dir)
    orders = load(spark, folder, "store_orders")["store_orders"]
    placed = grid_layout(orders, "customer_id", "order_date", "order_id").select(*orders.columns, "file_number")
    placed.repartition("file_number").write.partitionBy("file_number").parquet(f"{out}/store_orders")
    return spark.read.parquet(f"{out}/store_orders")
