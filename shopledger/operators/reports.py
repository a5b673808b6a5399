"""Read-only reports over the retail tables.

Every report is a lazy DataFrame. Aggregations run before joins to single-row
dimensions (stores, customers, products, suppliers), which is valid because
those keys are unique, and which shrinks a fact table to one row per key before
it is shuffled to the join; Spark's partial aggregation also collapses hot keys
(the walk-in customer, the carry-bag product, the busiest store) on the map
side. Date filters are half-open ranges on the raw column so they reach the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.columns import (
    MONEY_SUM,
    as_date,
    line_amount,
    line_sum,
    month_bounds,
    month_from_abbreviation,
    month_start,
    years_before,
)
from shopledger.functions.dealing import one_copy


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines once per order_item_id (rows sharing it are identical copies)."""
    return one_copy(lines, "order_item_id")


def store_revenue(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time revenue per store from stored order totals; idle stores at 0.

    Orders with a NULL or unknown store are left out; stores sharing a name stay
    separate. Ordered by revenue descending, then store id."""
    totals = (
        orders.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("total_revenue"))
    )
    return (
        stores.select("store_id", F.col("name").alias("store_name"))
        .join(totals, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("store_id").asc())
    )


def customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time spend per customer from stored order totals; 0 without orders."""
    totals = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spending"))
    )
    return (
        customers.select("customer_id", F.col("name").alias("customer_name"))
        .join(totals, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            F.coalesce(F.col("total_spending"), F.lit(0)).cast(MONEY_SUM).alias("total_spending"),
        )
        .orderBy(F.col("total_spending").desc(), F.col("customer_id").asc())
    )


def top_selling_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold per product that has lines, best sellers first (no limit)."""
    units = (
        distinct_lines(lines.select("order_item_id", "product_id", "quantity"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("total_quantity_sold"))
    )
    return (
        products.select("product_id", F.col("name").alias("product_name"))
        .join(units, "product_id", "inner")
        .orderBy(F.col("total_quantity_sold").desc_nulls_first(), F.col("product_id").asc())
    )


def monthly_sales_report(
    stores: DataFrame, orders: DataFrame, lines: DataFrame, year: int = 2024, month: int = 1
) -> DataFrame:
    """Revenue of one calendar month per store name from line price x quantity.

    Stores with identical names merge. Only names with at least one line appear;
    monthly_revenue is NULL when every line lacked price or quantity."""
    start, end = month_bounds(year, month)
    month_orders = orders.filter(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)) & F.col("store_id").isNotNull()
    ).select("order_id", "store_id")
    month_lines = (
        lines.select("order_item_id", "order_id", "price", "quantity")
        .join(month_orders, "order_id", "inner")
        .dropDuplicates(["order_item_id"])
    )
    per_store = month_lines.groupBy("store_id").agg(line_sum(line_amount()).alias("revenue"))
    return (
        per_store.join(stores.select("store_id", F.col("name").alias("store_name")), "store_id", "inner")
        .groupBy("store_name")
        .agg(line_sum(F.col("revenue")).alias("monthly_revenue"))
        .orderBy(F.col("monthly_revenue").desc_nulls_first(), F.col("store_name").asc())
    )


def monthly_sales_at_list_price(
    stores: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    month: str = "Jan",
    year: int = 2024,
) -> DataFrame:
    """Older monthly report: month by abbreviation, valued at current list price.

    Stores whose month orders have no valued line show 0; names without orders in
    the month are absent. Ordered by store name (binary order)."""
    start, end = month_bounds(year, month_from_abbreviation(month))
    month_orders = (
        orders.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
        .select("order_id", "store_id")
        .join(stores.select("store_id", F.col("name").alias("store_name")), "store_id", "inner")
    )
    valued = (
        lines.select("order_item_id", "order_id", "product_id", "quantity")
        .join(month_orders.select("order_id"), "order_id", "left_semi")
        .dropDuplicates(["order_item_id"])
        .join(products.select("product_id", F.col("price").alias("list_price")), "product_id", "left")
        .groupBy("order_id")
        .agg(line_sum(line_amount("list_price", "quantity")).alias("order_value"))
    )
    return (
        month_orders.join(valued, "order_id", "left")
        .groupBy("store_name")
        .agg(F.coalesce(line_sum(F.col("order_value")), F.lit(0).cast("decimal(31,2)")).alias("monthly_sales"))
        .orderBy(F.col("store_name").asc())
    )


def monthly_sales_pivot(monthly_sales: DataFrame, months: Sequence[str] = ("Jan", "Feb", "Mar")) -> DataFrame:
    """Long (store_id, month, total_sales) to one row per store, one column per month.

    Each column sums exactly its own label, so values never change places; rows
    of other months only make their store appear. Written as conditional sums in
    one aggregation rather than ``pivot``, which would add a discovery job."""
    return (
        monthly_sales.groupBy("store_id")
        .agg(
            *[
                F.sum(F.when(F.col("month") == F.lit(m), F.col("total_sales"))).cast(MONEY_SUM).alias(m.lower())
                for m in months
            ]
        )
        .orderBy(F.col("store_id").asc_nulls_last())
    )


def products_in_category(products: DataFrame, category: str = "Electronics") -> DataFrame:
    """Products whose category equals the parameter exactly."""
    return products.filter(F.col("category") == F.lit(category)).select("product_id", "name", "price")


def product_stock(products: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Current stock of the products named in ``product_ids`` (column product_id).

    A semi join, so an id named many times still yields one row."""
    return products.join(product_ids.select("product_id"), "product_id", "left_semi").select(
        "product_id", "name", "stock"
    )


def stock_adjustment_product_ids(requests: DataFrame) -> DataFrame:
    return requests.filter(
        (F.col("entity") == "product") & (F.col("action") == "adjust_stock") & F.col("product_id").isNotNull()
    ).select("product_id")


def find_customers_by_name(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Every customer whose name equals that of a customer update request."""
    wanted = requests.filter(
        (F.col("entity") == "customer") & (F.col("action") == "update") & F.col("name").isNotNull()
    ).select("request_id", "name")
    return wanted.join(customers, "name", "inner").select(
        "request_id", "customer_id", "name", "email", "phone", "city"
    )


def find_customers_by_id(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Each different id of ``ids`` (customer_id) with whether it exists, and that customer's
    details, all NULL if not."""
    details = ["name", "email", "phone", "city"]
    wanted = ids.select("customer_id").where("customer_id IS NOT NULL").distinct()
    known = customers.select("customer_id", *details, F.lit(True).alias("known"))
    return wanted.join(known, "customer_id", "left").select("customer_id", F.col("known").isNotNull().alias("found"), *details)


def orders_of_customer(orders: DataFrame, customer_id: int = 1) -> DataFrame:
    """Every order of one customer, all columns."""
    return orders.filter(F.col("customer_id") == F.lit(customer_id))


def tenured_employees(employees: DataFrame, as_of: dt.date | str = "2025-12-31", years: int = 5) -> DataFrame:
    """Employees hired strictly before as_of minus ``years``."""
    cutoff = years_before(as_of, years)
    return employees.filter(F.col("hire_date") < F.lit(cutoff)).select("employee_id", "name", "salary", "hire_date")


def row_counts(tables: dict[str, DataFrame], dated: dict[str, str] | None = None, cutoff=None) -> DataFrame:
    """Physical row count per table, plus rows dated on or after ``cutoff`` for
    the tables named in ``dated`` (table -> date column); NULL for the others."""
    dated = dated or {}
    parts = []
    for name, df in tables.items():
        if name in dated and cutoff is not None:
            recent = F.count_if(F.col(dated[name]) >= F.lit(as_date(cutoff))).cast("long")
        else:
            recent = F.lit(None).cast("long")
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), recent.alias("recent_count")).select(
                F.lit(name).alias("table_name"), "row_count", "recent_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_customer_ids(orders: DataFrame, cutoff: dt.date | str = "2023-12-31") -> DataFrame:
    """Distinct non-NULL customer ids with an order on or after the cutoff."""
    return (
        orders.filter((F.col("order_date") >= F.lit(as_date(cutoff))) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def people_directory(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """UNION of customer and employee names tagged with their kind, distinct on the pair."""
    return (
        customers.select("name", F.lit("Customer").alias("type"))
        .unionByName(employees.select("name", F.lit("Employee").alias("type")))
        .distinct()
    )


def order_activity(orders: DataFrame, as_of: dt.date | str = "2025-12-31", years: int = 1) -> DataFrame:
    """UNION ALL of every order tagged Active and orders older than the cutoff
    tagged Inactive; old orders appear twice by design."""
    cutoff = years_before(as_of, years)
    base = orders.select("order_id", "order_date")
    return base.withColumn("order_status", F.lit("Active")).unionByName(
        base.filter(F.col("order_date") < F.lit(cutoff)).withColumn("order_status", F.lit("Inactive"))
    )


def order_revenue_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored total beside line total and paid total for every order.

    Both fact tables are reduced to one row per order before the join, and all
    three inputs then share the order_id partitioning."""
    line_agg = (
        distinct_lines(lines.select("order_item_id", "order_id", "price", "quantity"))
        .groupBy("order_id")
        .agg(line_sum(line_amount()).alias("line_total"), F.count(F.lit(1)).cast("long").alias("line_count"))
    )
    pay_agg = payments.groupBy("order_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("paid_total"), F.count(F.lit(1)).cast("long").alias("payment_count")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(line_agg, "order_id", "left")
        .join(pay_agg, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            "line_total",
            F.coalesce("line_count", F.lit(0).cast("long")).alias("line_count"),
            "paid_total",
            F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"),
        )
    )


def supplier_revenue(suppliers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and line revenue per supplier through its products; 0 without lines."""
    per_product = (
        distinct_lines(lines.select("order_item_id", "product_id", "price", "quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units"), line_sum(line_amount()).alias("revenue"))
    )
    per_supplier = (
        per_product.join(products.select("product_id", "supplier_id"), "product_id", "inner")
        .groupBy("supplier_id")
        .agg(F.sum("units").cast("long").alias("units"), line_sum(F.col("revenue")).alias("revenue"))
    )
    return suppliers.select("supplier_id", F.col("name").alias("supplier_name")).join(
        per_supplier, "supplier_id", "left"
    ).select(
        "supplier_id",
        "supplier_name",
        F.coalesce("units", F.lit(0).cast("long")).alias("units"),
        F.coalesce("revenue", F.lit(0).cast("decimal(31,2)")).alias("revenue"),
    )


def category_monthly_revenue(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line revenue and units per product category (as stored) and calendar month."""
    dated = distinct_lines(lines.select("order_item_id", "order_id", "product_id", "price", "quantity")).join(
        orders.select("order_id", month_start("order_date").alias("month")), "order_id", "inner"
    )
    per_product = dated.groupBy("product_id", "month").agg(
        F.sum("quantity").cast("long").alias("units"), line_sum(line_amount()).alias("revenue")
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("units").cast("long").alias("units"), line_sum(F.col("revenue")).alias("revenue"))
    )


def store_monthly_revenue(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and revenue per store and calendar month."""
    per_store = (
        orders.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("order_count"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )
    return per_store.join(stores.select("store_id"), "store_id", "left_semi").select(
        "store_id", "month", "order_count", "revenue"
    )


def daily_store_revenue(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and revenue per store and order day (the batch form of the
    daily revenue stream). Orders of unknown or NULL stores are left out."""
    per_day = orders.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )
    return per_day.join(stores.select("store_id"), "store_id", "left_semi")


def customer_cohort_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per (cohort month, order month), where a
    customer's cohort is the month of its first order.

    Orders are first reduced to one row per (customer, month), which partial
    aggregation does map-side even for the walk-in account; the cohort is then
    the minimum month over that small per-customer table, so raw orders are
    never joined. Orders of NULL or unknown customers are left out."""
    monthly = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).cast("long").alias("_orders"), F.sum("total_amount").alias("_revenue"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    with_cohort = monthly.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    return with_cohort.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("_orders").cast("long").alias("orders"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"),
    )


def customer_order_summary(customers: DataFrame, orders: DataFrame, cutoff: dt.date | str = "2023-12-31") -> DataFrame:
    """One profile row per customer: counts, first/last order, spend, activity."""
    c = F.lit(as_date(cutoff))
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("total_amount").alias("total_spending"),
            F.max((F.col("order_date") >= c).cast("int")).alias("_active"),
        )
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
        "first_order_date",
        "last_order_date",
        F.coalesce("total_spending", F.lit(0)).cast(MONEY_SUM).alias("total_spending"),
        (F.coalesce("_active", F.lit(0)) == 1).alias("active"),
    )


def approx_active_customers_by_store(
    stores: DataFrame, orders: DataFrame, cutoff: dt.date | str = "2023-12-31", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct recent customers per store.

    One pass with a fixed-size sketch per store, so a busy store costs no more
    memory than a quiet one; rsd 0.01 keeps estimates well inside 5%."""
    recent = orders.filter(
        (F.col("order_date") >= F.lit(as_date(cutoff))) & F.col("customer_id").isNotNull() & F.col("store_id").isNotNull()
    )
    return (
        recent.groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
        .join(stores.select("store_id"), "store_id", "left_semi")
    )


def approx_order_total_quantiles(stores: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order totals per store.

    percentile_approx keeps a bounded Greenwald-Khanna summary per group whose
    rank error is at most n / accuracy, and returns values that occur in the data."""
    per_store = (
        orders.filter(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("order_count"),
            F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return per_store.join(stores.select("store_id"), "store_id", "left_semi").select(
        "store_id",
        "order_count",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def payment_method_totals(payments: DataFrame) -> DataFrame:
    """Payment count and amount per method, ignoring case and outer white space."""
    method = F.lower(F.regexp_replace(F.col("payment_method"), r"^\s+|\s+$", ""))
    return payments.groupBy(method.alias("method")).agg(
        F.count(F.lit(1)).cast("long").alias("payment_count"), F.sum("amount").cast(MONEY_SUM).alias("amount")
    )
