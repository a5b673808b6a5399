"""How few files a lookup reads, and what a forecast may look at."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopledger import jobs
from shopledger.operators.demand import forecast_product_demand
from shopledger.plans import catalog
from shopledger.sources.tables import read_table


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_lookups_by_customer_and_by_day_read_few_files(spark, data_dir, sub):
    folder = f"{data_dir}/{sub}"
    orders = read_table(spark, folder, "store_orders")
    got = catalog.cluster_orders_for_lookups(spark, folder).cache()
    assert got.columns == [*orders.columns, "file_number"]
    assert got.drop("file_number").exceptAll(orders).isEmpty() and got.count() == orders.count()
    sizes = [r["count"] for r in got.groupBy("file_number").count().collect()]
    assert len(sizes) <= 64 and max(sizes) <= 0.04 * sum(sizes)
    for c in ("customer_id", "order_date"):
        spans = got.groupBy("file_number").agg(F.min(c).alias("low"), F.max(c).alias("high")).collect()
        values = [r[0] for r in got.select(c).where(F.col(c).isNotNull()).distinct().collect()]
        read = sum(s.low is not None and s.low <= v <= s.high for v in values for s in spans) / len(values)
        assert read <= len(sizes) / 4


def test_forecast_beats_last_quarter_and_never_looks_ahead(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    products, orders, lines = (read_table(spark, folder, t) for t in ("products", "store_orders", "order_lines"))
    start, end = dt.date(2025, 10, 1), dt.date(2026, 1, 1)
    got = {r.product_id: (r.forecast_units, r.actual_units) for r in jobs.forecast_product_demand(spark, folder).collect()}
    last = lines.dropDuplicates(["order_item_id"]).join(orders.where("order_date >= '2025-07-01' AND order_date < '2025-10-01'"), "order_id")
    last = {r.product_id: r.n for r in last.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("n")).collect()}
    error = sum(abs(f - a) for f, a in got.values())
    assert min(f for f, _ in got.values()) >= 0 and error <= 0.9 * sum(abs(last.get(i, 0) - a) for i, (_, a) in got.items())
    blind = forecast_product_demand(products, orders.where(F.col("order_date") < start), lines, start, end).collect()
    assert {r.product_id: (r.forecast_units, r.actual_units) for r in blind} == {i: (f, 0) for i, (f, _) in got.items()}
