"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``folder`` (one ``<table>.parquet`` per table), applies the operator with
the standard business parameters (run date 2025-12-31, two-year activity
window, five-year tenure, Electronics repricing by 10%, ...) and returns the
result as a lazy DataFrame. Jobs that also write tables put them in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.columns import years_before
from shopledger.operators import baskets, demand, hierarchy, joins, reports, returns
from shopledger.sources.tables import load, read_table

AS_OF = dt.date(2025, 12, 31)
ACTIVITY_CUTOFF = years_before(AS_OF, 2)


def _t(spark: SparkSession, folder: str, *names: str):
    db = load(spark, folder, *names)
    return [db[n] for n in names]


# ---- reports -------------------------------------------------------------


def store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_revenue(*_t(spark, folder, "stores", "store_orders"))


def customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_spending(*_t(spark, folder, "customers", "store_orders"))


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_selling_products(*_t(spark, folder, "products", "order_lines"))


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_report(*_t(spark, folder, "stores", "store_orders", "order_lines"), year=2024, month=1)


def monthly_sales_at_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_at_list_price(
        *_t(spark, folder, "stores", "store_orders", "order_lines", "products"), month="Jan", year=2024
    )


def monthly_sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_pivot(read_table(spark, folder, "monthly_sales"), ("Jan", "Feb", "Mar"))


def products_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_in_category(read_table(spark, folder, "products"), "Electronics")


def product_stock(spark: SparkSession, folder: str) -> DataFrame:
    products, requests = _t(spark, folder, "products", "admin_requests")
    return reports.product_stock(products, reports.stock_adjustment_product_ids(requests))


def find_customers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return reports.find_customers_by_name(*_t(spark, folder, "customers", "admin_requests"))


def find_customers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The customers that update and delete requests name."""
    customers, requests = _t(spark, folder, "customers", "admin_requests")
    named = requests.where((F.col("entity") == "customer") & F.col("action").isin("update", "delete"))
    return reports.find_customers_by_id(customers, named)


def orders_of_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_of_customer(read_table(spark, folder, "store_orders"), customer_id=1)


def tenured_employees(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tenured_employees(read_table(spark, folder, "employees"), AS_OF, 5)


ALL_TABLES = [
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
    "order_workbooks",
    "admin_requests",
]


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    db = load(spark, folder, *ALL_TABLES)
    return reports.row_counts(
        db, dated={"store_orders": "order_date", "payments": "payment_date"}, cutoff=ACTIVITY_CUTOFF
    )


def active_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_customer_ids(read_table(spark, folder, "store_orders"), ACTIVITY_CUTOFF)


def people_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.people_directory(*_t(spark, folder, "customers", "employees"))


def order_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_activity(read_table(spark, folder, "store_orders"), AS_OF, 1)


def order_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_revenue_reconciliation(*_t(spark, folder, "store_orders", "order_lines", "payments"))


def supplier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_revenue(*_t(spark, folder, "suppliers", "products", "order_lines"))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_monthly_revenue(*_t(spark, folder, "products", "store_orders", "order_lines"))


def store_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_monthly_revenue(*_t(spark, folder, "stores", "store_orders"))


def daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_store_revenue(*_t(spark, folder, "stores", "store_orders"))


def customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_revenue(*_t(spark, folder, "customers", "store_orders"))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(*_t(spark, folder, "customers", "store_orders"), ACTIVITY_CUTOFF)


def approx_active_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_active_customers_by_store(*_t(spark, folder, "stores", "store_orders"), ACTIVITY_CUTOFF)


def approx_order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_total_quantiles(*_t(spark, folder, "stores", "store_orders"))


def payment_method_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_method_totals(read_table(spark, folder, "payments"))


# ---- joins and membership ------------------------------------------------


def customer_orders_inner(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_orders_inner(*_t(spark, folder, "customers", "store_orders"))


def customer_orders_left(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_orders_left(*_t(spark, folder, "customers", "store_orders"))


def customer_orders_right(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_orders_right(*_t(spark, folder, "customers", "store_orders"))


def customer_orders_full(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customer_orders_full(*_t(spark, folder, "customers", "store_orders"))


def employee_peers(spark: SparkSession, folder: str) -> DataFrame:
    return joins.employee_peers(read_table(spark, folder, "employees"))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return joins.inactive_customers(*_t(spark, folder, "customers", "store_orders"), ACTIVITY_CUTOFF)


def inactive_customers_strict(spark: SparkSession, folder: str) -> DataFrame:
    return joins.inactive_customers_strict(*_t(spark, folder, "customers", "store_orders"), ACTIVITY_CUTOFF)


def customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customers_with_orders(*_t(spark, folder, "customers", "store_orders"))


def customers_with_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return joins.customers_with_orders(*_t(spark, folder, "customers", "store_orders"), open_only=True)


# ---- reporting tree ------------------------------------------------------


def employee_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.employee_hierarchy(read_table(spark, folder, "employees"))


def reporting_chain_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.reporting_chain_sizes(read_table(spark, folder, "employees"))


def unreachable_employees(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.unreachable_employees(read_table(spark, folder, "employees"))


# ---- goods and demand ------------------------------------------------------


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return returns.product_return_rate(*_t(spark, folder, "products", "order_lines", "order_returns"))


def product_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    tables = _t(spark, folder, "products", "store_orders", "order_lines", "shipments", "order_returns")
    return returns.product_stock_ledger(*tables)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(read_table(spark, folder, "order_lines"))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product expected for October to December 2025, beside those really sold."""
    tables = _t(spark, folder, "products", "store_orders", "order_lines")
    return demand.forecast_product_demand(*tables, dt.date(2025, 10, 1), dt.date(2026, 1, 1))
