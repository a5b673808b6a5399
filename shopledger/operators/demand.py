"""Demand forecasts for products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.reports import distinct_lines

QUARTERS = 8  # looked back on: two whole years, so that every season counts twice


def forecast_product_demand(products: DataFrame, orders: DataFrame, lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per product: units expected from ``start`` to before ``end`` (a quarter), from orders
    before ``start`` only, and the units really ordered then.

    The forecast is the product's mean over the last ``QUARTERS`` quarters times the season:
    all products' units in this quarter of earlier years over their mean per quarter. One
    quarter of one product is mostly chance, so its mean says more than its latest value."""
    age = F.months_between(F.lit(start), F.trunc("order_date", "quarter")) / 3  # 1 for the quarter before
    dated = orders.where(F.col("order_date") < F.lit(end)).select("order_id", age.cast("int").alias("age"), (F.col("order_date") >= F.lit(start)).alias("now"))
    dated = dated.where((F.col("age") <= QUARTERS) | F.col("now"))
    sold = distinct_lines(lines.select("order_item_id", "order_id", "product_id", "quantity")).join(dated, "order_id")
    units = sold.groupBy("product_id", "now", "age").agg(F.sum("quantity").alias("units"))
    past, season = ~F.col("now"), F.col("age") % 4 == 0
    total = F.greatest(F.coalesce(F.sum(F.when(past, F.col("units"))), F.lit(0)), F.lit(0))
    per_product = units.groupBy("product_id").agg(total.alias("past"), F.coalesce(F.sum(F.when(F.col("now"), F.col("units"))), F.lit(0)).alias("actual"))
    whole = units.where(past).agg(F.sum(F.when(season, F.col("units"))), F.sum("units")).first()
    factor = 4 * whole[0] / whole[1] if whole[0] and whole[1] and whole[0] > 0 and whole[1] > 0 else 1.0
    return products.select("product_id").join(per_product, "product_id", "left").select(
        "product_id", F.coalesce(F.col("past") * F.lit(float(factor) / QUARTERS), F.lit(0.0)).alias("forecast_units"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual_units"))
