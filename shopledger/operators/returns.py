"""Goods that come back: return rates, the booking of returns and the stock ledger.

A return belongs to an order line. Lines are few per return and returns few per line, so
both meet by ``order_item_id``, which no single line dominates; figures per product are
summed before any shuffle by product, so a product on a tenth of all lines does no harm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.columns import LINE_SUM, MONEY_SUM
from shopledger.functions.dealing import deal
from shopledger.functions.prefix import DEFAULT_BUCKETS, DEFAULT_MAX_GROUP_ROWS
from shopledger.operators.reports import distinct_lines
from shopledger.operators.stock import settle
from shopledger.sources.tables import stage


def _total(x: Column, kind: str = "long") -> Column:
    return F.coalesce(F.sum(x), F.lit(0)).cast(kind)


def product_return_rate(products: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product with a line: units sold and returned, their ratio, and revenue before and
    after returns. Sums skip NULLs; the rate is NULL unless more than 0 units were sold."""
    back = deal(returns.where("order_item_id IS NOT NULL"), "order_item_id", like=lines)
    back = back.groupBy("order_item_id").agg(F.sum("returned_quantity").alias("back"))
    sold = distinct_lines(lines.select("order_item_id", "product_id", "quantity", "price")).join(back, "order_item_id", "left")
    per_product = sold.groupBy("product_id").agg(
        _total(F.col("quantity")).alias("units_sold"), _total(F.col("back")).alias("units_returned"),
        _total(F.col("price") * F.col("quantity"), LINE_SUM).alias("revenue"), _total(F.col("price") * F.col("back"), LINE_SUM).alias("lost"),
    )
    rate = F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
    return per_product.join(products.select("product_id"), "product_id", "left_semi").select(
        "product_id", "units_sold", "units_returned", rate.cast("double").alias("return_rate"), "revenue",
        (F.col("revenue") - F.col("lost")).cast(LINE_SUM).alias("net_revenue"),
    )


def product_stock_ledger(products: DataFrame, orders: DataFrame, lines: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product and day with a movement: units sold, received and returned, and the stock
    at the end of the day, counted from the stored stock before the first movement.

    Movements without quantity or date, of unknown products, orders or lines are left out.
    A product has at most one row per calendar day once movements are summed, so its
    timeline is short however many lines it has."""
    stored, lines = lines, distinct_lines(lines.select("order_item_id", "order_id", "product_id", "quantity"))
    dated = deal(orders.select("order_id", "order_date"), "order_id", like=stored)
    sold = deal(lines.where("order_id IS NOT NULL"), "order_id", like=stored).join(dated, "order_id").select("product_id", F.col("order_date").alias("day"), F.col("quantity").alias("sold"))
    received = shipments.select("product_id", F.col("shipment_date").alias("day"), F.col("quantity").alias("received"))
    returned = deal(returns.where("order_item_id IS NOT NULL"), "order_item_id", like=stored).join(lines.select("order_item_id", "product_id"), "order_item_id").select(
        "product_id", F.col("return_date").alias("day"), F.col("returned_quantity").alias("returned"))
    kinds = {"sold": sold, "received": received, "returned": returned}
    daily = [
        moved.where(F.col(k).isNotNull() & F.col("day").isNotNull() & F.col("product_id").isNotNull()).groupBy("product_id", "day").agg(F.sum(k).alias(k))
        for k, moved in kinds.items()
    ]
    daily = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), daily)
    daily = daily.groupBy("product_id", "day").agg(*[_total(F.col(k)).alias(k) for k in kinds])
    by_day = "PARTITION BY product_id ORDER BY day"
    return daily.join(products.select("product_id", "stock"), "product_id").select(
        "product_id", "day", *kinds, F.expr(f"stock + sum(received + returned - sold) OVER ({by_day})").cast("long").alias("closing_stock"))


def decide_returns(
    returns: DataFrame, lines: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Accept or refuse each return in ascending return_id: (return_id, product_id,
    returned_quantity, accepted, refund, reason).

    A return is accepted while the line's accepted units stay within its quantity. A refused
    return uses none of them, so a later smaller one can pass."""
    bought = distinct_lines(lines.select("order_item_id", "product_id", "quantity", "price")).withColumn("known", F.lit(True))
    asked = returns.select("return_id", "order_item_id", "returned_quantity").join(bought, "order_item_id", "left")
    reason = (
        F.when(F.col("order_item_id").isNull(), "no_receipt").when(F.col("known").isNull(), "unknown_line")
        .when(F.col("returned_quantity").isNull(), "no_quantity").when(F.col("returned_quantity") <= 0, "not_positive")
        .when(F.col("quantity").isNull(), "line_without_quantity")
    )
    asked = stage(asked.withColumn("reason", reason), "returns")
    events = asked.where("reason IS NULL AND quantity >= 0").select(
        "order_item_id", "return_id", (-F.col("returned_quantity").cast("long")).alias("_delta"), F.col("quantity").cast("long").alias("_start"))
    settled = settle(events, "order_item_id", "return_id", max_group_rows, buckets).where("accepted").select("return_id", "accepted")
    accepted = F.coalesce("accepted", F.lit(False))
    return asked.join(settled, "return_id", "left").select(
        "return_id", "product_id", "returned_quantity", accepted.alias("accepted"),
        F.when(accepted, F.col("price") * F.col("returned_quantity")).otherwise(0).cast(MONEY_SUM).alias("refund"),
        F.when(~accepted, F.coalesce("reason", F.lit("more_than_bought"))).alias("reason"),
    )


def stock_after_returns(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Products with the accepted units back in stock; NULL stock stays NULL."""
    back = decisions.where("accepted").groupBy("product_id").agg(F.sum("returned_quantity").alias("back"))
    stock = (F.col("stock") + F.coalesce("back", F.lit(0))).cast(products.schema["stock"].dataType)
    return products.join(back, "product_id", "left").withColumn("stock", stock).select(*products.columns)
