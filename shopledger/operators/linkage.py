"""Customers stored more than once: finding them and moving their orders to one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.components import connected_components
from shopledger.sources.tables import stage


def email_key(email: Column) -> Column:
    """An email without surrounding white space and case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"^\s+|\s+$", "")), F.lit(""))


def phone_key(phone: Column) -> Column:
    """The last ten digits before an extension; NULL for fewer."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"(?is)ext.*\z", ""), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def customer_masters(customers: DataFrame) -> DataFrame:
    """(customer_id, master_id): the lowest id of the customers that share an email key or a
    phone key, directly or through others.

    Each key links its customers to their lowest id, so a key with very many customers
    gives as many links, not their square. Keys are written first, which lets Spark split
    such a key."""
    kinds = {"email": email_key(F.col("email")), "phone": phone_key(F.col("phone"))}
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()])).alias("key")
    keys = stage(customers.select("customer_id", keys).select("customer_id", "key.*").where("value IS NOT NULL"), "customer_keys")
    shared = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("most")).where("b < most").drop("most")
    edges = keys.join(stage(shared, "shared_keys"), ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    masters = connected_components(edges).select(F.col("node").alias("customer_id"), F.col("comp").alias("master_id"))
    found = customers.select("customer_id").join(stage(masters, "masters"), "customer_id", "left")
    return found.select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def move_orders(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """Orders with ``customer_id`` set to the master of their customer; others as they are."""
    moved = masters.where("customer_id <> master_id")
    return orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(*orders.columns)


def moved_orders(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """(customer_id, master_id, moved_orders): how many orders each customer passes on."""
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    gone = F.when(F.col("customer_id") != F.col("master_id"), F.coalesce("n", F.lit(0))).otherwise(0)
    return masters.join(counts, "customer_id", "left").select("customer_id", "master_id", gone.cast("long").alias("moved_orders"))
