"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.sources.tables import stage


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products found in a common order, with the orders that hold both and
    each, and the lift: how many times as often they meet as chance would have it.

    Baskets meet themselves by order, so even a product in a tenth of all orders is spread
    over all tasks, and pairs are counted before they are sent. A product in very many pairs
    would gather in one task when its count is looked up. Pairs and counts are therefore
    written first, which lets Spark broadcast the counts or split such a product."""
    held = stage(lines.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct(), "baskets")
    orders = stage(held.groupBy("product_id").agg(F.count("*").alias("orders")), "product_orders")
    n = held.agg(F.count_distinct("order_id")).first()[0]
    one, other = (held.select("order_id", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = one.join(other, "order_id").where("product_a < product_b")
    pairs = stage(pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")), "product_pairs")
    for c in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{c}"), F.col("orders").alias(f"orders_{c}")), f"product_{c}")
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
