"""The read-only reports stated as plain SQL over the retail tables.

Each constant computes the same rows as the DataFrame report of the same name
in :mod:`shopledger.operators.reports` or :mod:`shopledger.operators.joins`,
with the standard job parameters (run date 2025-12-31, two-year activity
window, January 2024, ...). They are written for any engine that takes
standard SQL with the tables registered as views under their own names, and
serve as an independent statement of what each report returns.
"""

# Order lines with copies removed: rows that share order_item_id are copies.
_LINES = "(SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_lines)"

STORE_REVENUE_SQL = """
SELECT s.store_id, s.name AS store_name,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM stores s LEFT JOIN store_orders o ON o.store_id = s.store_id
GROUP BY s.store_id, s.name
ORDER BY total_revenue DESC, s.store_id
"""

CUSTOMER_SPENDING_SQL = """
SELECT c.customer_id, c.name AS customer_name,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS total_spending
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
ORDER BY total_spending DESC, c.customer_id
"""

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT p.product_id, p.name AS product_name, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity_sold
FROM products p JOIN {_LINES} l ON l.product_id = p.product_id
GROUP BY p.product_id, p.name
ORDER BY total_quantity_sold DESC NULLS FIRST, p.product_id
"""

FIND_CUSTOMERS_BY_ID_SQL = """
SELECT r.customer_id, c.customer_id IS NOT NULL AS found, c.name, c.email, c.phone, c.city
FROM (SELECT DISTINCT customer_id FROM admin_requests
      WHERE entity = 'customer' AND action IN ('update', 'delete') AND customer_id IS NOT NULL) r
LEFT JOIN customers c ON c.customer_id = r.customer_id
"""

PRODUCT_RETURN_RATE_SQL = f"""
SELECT p.product_id, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(SUM(r.back), 0) AS BIGINT) AS units_returned,
       CASE WHEN SUM(l.quantity) > 0 THEN COALESCE(SUM(r.back), 0) / SUM(l.quantity) END AS return_rate,
       CAST(COALESCE(SUM(l.price * l.quantity), 0) AS DECIMAL(31,2)) AS revenue,
       CAST(COALESCE(SUM(l.price * l.quantity), 0) - COALESCE(SUM(l.price * r.back), 0) AS DECIMAL(31,2)) AS net_revenue
FROM products p JOIN {_LINES} l ON l.product_id = p.product_id
LEFT JOIN (SELECT order_item_id, CAST(SUM(returned_quantity) AS INTEGER) AS back FROM order_returns GROUP BY order_item_id) r
  ON r.order_item_id = l.order_item_id
GROUP BY p.product_id
"""

PRODUCT_STOCK_LEDGER_SQL = f"""
WITH moved AS (
  SELECT l.product_id, o.order_date AS day, l.quantity AS sold, 0 AS received, 0 AS returned
  FROM {_LINES} l JOIN store_orders o ON o.order_id = l.order_id
  UNION ALL SELECT product_id, shipment_date, 0, quantity, 0 FROM shipments
  UNION ALL SELECT l.product_id, r.return_date, 0, 0, r.returned_quantity FROM order_returns r JOIN {_LINES} l ON l.order_item_id = r.order_item_id
), daily AS (
  SELECT product_id, day, CAST(SUM(sold) AS BIGINT) AS sold, CAST(SUM(received) AS BIGINT) AS received, CAST(SUM(returned) AS BIGINT) AS returned
  FROM moved WHERE day IS NOT NULL AND sold + received + returned IS NOT NULL GROUP BY product_id, day
)
SELECT product_id, day, sold, received, returned,
       CAST(p.stock + SUM(received + returned - sold) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS closing_stock
FROM daily JOIN products p USING (product_id)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     counts AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
"""


MONTHLY_SALES_REPORT_SQL = f"""
SELECT s.name AS store_name, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS monthly_revenue
FROM store_orders o
JOIN stores s ON s.store_id = o.store_id
JOIN {_LINES} l ON l.order_id = o.order_id
WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2024-02-01'
GROUP BY s.name
ORDER BY monthly_revenue DESC NULLS FIRST, store_name
"""

MONTHLY_SALES_AT_LIST_PRICE_SQL = f"""
SELECT s.name AS store_name,
       CAST(COALESCE(SUM(p.price * l.quantity), 0) AS DECIMAL(31,2)) AS monthly_sales
FROM store_orders o
JOIN stores s ON s.store_id = o.store_id
LEFT JOIN {_LINES} l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE o.order_date >= DATE '2024-01-01' AND o.order_date < DATE '2024-02-01'
GROUP BY s.name
ORDER BY store_name
"""

MONTHLY_SALES_PIVOT_SQL = """
SELECT store_id,
       CAST(SUM(CASE WHEN month = 'Jan' THEN total_sales END) AS DECIMAL(20,2)) AS jan,
       CAST(SUM(CASE WHEN month = 'Feb' THEN total_sales END) AS DECIMAL(20,2)) AS feb,
       CAST(SUM(CASE WHEN month = 'Mar' THEN total_sales END) AS DECIMAL(20,2)) AS mar
FROM monthly_sales
GROUP BY store_id
ORDER BY store_id NULLS LAST
"""

PRODUCTS_IN_CATEGORY_SQL = """
SELECT product_id, name, price FROM products WHERE category = 'Electronics'
"""

ORDERS_OF_CUSTOMER_SQL = """
SELECT order_id, customer_id, store_id, order_date, total_amount, order_status
FROM store_orders WHERE customer_id = 1
"""

TENURED_EMPLOYEES_SQL = """
SELECT employee_id, name, salary, hire_date FROM employees WHERE hire_date < DATE '2020-12-31'
"""

ACTIVE_CUSTOMER_IDS_SQL = """
SELECT DISTINCT customer_id FROM store_orders
WHERE order_date >= DATE '2023-12-31' AND customer_id IS NOT NULL
"""

PEOPLE_DIRECTORY_SQL = """
SELECT name, 'Customer' AS type FROM customers
UNION
SELECT name, 'Employee' AS type FROM employees
"""

ORDER_ACTIVITY_SQL = """
SELECT order_id, order_date, 'Active' AS order_status FROM store_orders
UNION ALL
SELECT order_id, order_date, 'Inactive' AS order_status FROM store_orders
WHERE order_date < DATE '2024-12-31'
"""

ORDER_REVENUE_RECONCILIATION_SQL = f"""
WITH l AS (
    SELECT order_id, CAST(SUM(price * quantity) AS DECIMAL(31,2)) AS line_total,
           COUNT(DISTINCT order_item_id) AS line_count
    FROM {_LINES} GROUP BY order_id
), p AS (
    SELECT order_id, CAST(SUM(amount) AS DECIMAL(20,2)) AS paid_total, COUNT(*) AS payment_count
    FROM payments GROUP BY order_id
)
SELECT o.order_id, o.total_amount, l.line_total, COALESCE(l.line_count, 0) AS line_count,
       p.paid_total, COALESCE(p.payment_count, 0) AS payment_count
FROM store_orders o
LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
"""

SUPPLIER_REVENUE_SQL = f"""
SELECT s.supplier_id, s.name AS supplier_name,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.price * l.quantity), 0) AS DECIMAL(31,2)) AS revenue
FROM suppliers s
LEFT JOIN products p ON p.supplier_id = s.supplier_id
LEFT JOIN {_LINES} l ON l.product_id = p.product_id
GROUP BY s.supplier_id, s.name
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS revenue
FROM {_LINES} l
JOIN store_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.category, CAST(date_trunc('month', o.order_date) AS DATE)
"""

STORE_MONTHLY_REVENUE_SQL = """
SELECT o.store_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       COUNT(*) AS order_count, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM store_orders o JOIN stores s ON s.store_id = o.store_id
GROUP BY o.store_id, CAST(date_trunc('month', o.order_date) AS DATE)
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, COUNT(o.order_id) AS order_count,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date,
       CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS total_spending,
       COALESCE(BOOL_OR(o.order_date >= DATE '2023-12-31'), FALSE) AS active
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

# White space is blank, tab, line feed, vertical tab, form feed and carriage return.
PAYMENT_METHOD_TOTALS_SQL = """
SELECT lower(trim(payment_method, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS method,
       COUNT(*) AS payment_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
FROM payments
GROUP BY 1
"""

OVERSOLD_PRODUCTS_SQL = f"""
SELECT p.product_id, p.stock, CAST(SUM(l.quantity) AS BIGINT) AS ordered_quantity
FROM products p JOIN {_LINES} l ON l.product_id = p.product_id
WHERE p.stock IS NOT NULL
GROUP BY p.product_id, p.stock
HAVING SUM(l.quantity) > p.stock
"""

CUSTOMER_ORDERS_INNER_SQL = """
SELECT c.customer_id, c.name AS customer_name, o.order_id, o.order_date, o.total_amount
FROM customers c JOIN store_orders o ON o.customer_id = c.customer_id
ORDER BY c.customer_id
"""

CUSTOMER_ORDERS_LEFT_SQL = """
SELECT c.customer_id, c.name AS customer_name, o.order_id, o.order_date, o.total_amount
FROM customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
ORDER BY c.customer_id
"""

CUSTOMER_ORDERS_RIGHT_SQL = """
SELECT c.customer_id, c.name AS customer_name, o.order_id, o.order_date, o.total_amount
FROM customers c RIGHT JOIN store_orders o ON o.customer_id = c.customer_id
ORDER BY o.order_id
"""

CUSTOMER_ORDERS_FULL_SQL = """
SELECT c.customer_id, c.name AS customer_name, o.order_id, o.order_date, o.total_amount
FROM customers c FULL JOIN store_orders o ON o.customer_id = c.customer_id
ORDER BY c.customer_id NULLS LAST, o.order_id NULLS LAST
"""

EMPLOYEE_PEERS_SQL = """
SELECT a.employee_id AS emp1_id, a.name AS emp1_name, b.employee_id AS emp2_id, b.name AS emp2_name,
       a.manager_id
FROM employees a JOIN employees b ON a.manager_id = b.manager_id AND a.employee_id <> b.employee_id
ORDER BY a.manager_id, a.employee_id
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT c.customer_id, c.name FROM customers c
WHERE NOT EXISTS (
    SELECT 1 FROM store_orders o
    WHERE o.customer_id = c.customer_id AND o.order_date >= DATE '2023-12-31'
)
"""

INACTIVE_CUSTOMERS_STRICT_SQL = """
SELECT c.customer_id, c.name FROM customers c
WHERE c.customer_id NOT IN (SELECT customer_id FROM store_orders WHERE order_date >= DATE '2023-12-31')
"""

CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.name FROM customers c
WHERE EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = c.customer_id)
"""

CUSTOMERS_WITH_OPEN_ORDERS_SQL = """
SELECT c.customer_id, c.name FROM customers c
WHERE EXISTS (
    SELECT 1 FROM store_orders o
    WHERE o.customer_id = c.customer_id AND o.order_status IS NOT NULL AND o.order_status <> 'completed'
)
"""

DAILY_STORE_REVENUE_SQL = """
SELECT o.store_id, o.order_date, COUNT(*) AS order_count, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM store_orders o JOIN stores s ON s.store_id = o.store_id
GROUP BY o.store_id, o.order_date
"""

CUSTOMER_COHORT_REVENUE_SQL = """
WITH o AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, o.total_amount
    FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
), cohort AS (
    SELECT customer_id, MIN(order_month) AS cohort_month FROM o GROUP BY customer_id
)
SELECT k.cohort_month, o.order_month, COUNT(DISTINCT o.customer_id) AS customers, COUNT(*) AS orders,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN cohort k ON k.customer_id = o.customer_id
GROUP BY k.cohort_month, o.order_month
"""

FIND_CUSTOMERS_BY_NAME_SQL = """
SELECT r.request_id, c.customer_id, c.name, c.email, c.phone, c.city
FROM admin_requests r JOIN customers c ON c.name = r.name
WHERE r.entity = 'customer' AND r.action = 'update' AND r.name IS NOT NULL
"""

PRODUCT_STOCK_SQL = """
SELECT p.product_id, p.name, p.stock FROM products p
WHERE p.product_id IN (
    SELECT product_id FROM admin_requests
    WHERE entity = 'product' AND action = 'adjust_stock' AND product_id IS NOT NULL
)
"""

ROW_COUNTS_SQL = """
SELECT 'stores' AS table_name, COUNT(*) AS row_count, CAST(NULL AS BIGINT) AS recent_count FROM stores
UNION ALL SELECT 'employees', COUNT(*), NULL FROM employees
UNION ALL SELECT 'customers', COUNT(*), NULL FROM customers
UNION ALL SELECT 'suppliers', COUNT(*), NULL FROM suppliers
UNION ALL SELECT 'products', COUNT(*), NULL FROM products
UNION ALL SELECT 'store_orders', COUNT(*), COUNT(*) FILTER (WHERE order_date >= DATE '2023-12-31') FROM store_orders
UNION ALL SELECT 'order_lines', COUNT(*), NULL FROM order_lines
UNION ALL SELECT 'payments', COUNT(*), COUNT(*) FILTER (WHERE payment_date >= DATE '2023-12-31') FROM payments
UNION ALL SELECT 'shipments', COUNT(*), NULL FROM shipments
UNION ALL SELECT 'monthly_sales', COUNT(*), NULL FROM monthly_sales
UNION ALL SELECT 'order_workbooks', COUNT(*), NULL FROM order_workbooks
UNION ALL SELECT 'admin_requests', COUNT(*), NULL FROM admin_requests
"""

DEDUPE_ORDER_LINES_SQL = _LINES.strip("()")

# Report name -> SQL, for the reports above.
REPORT_SQL = {
    "store_revenue": STORE_REVENUE_SQL,
    "customer_spending": CUSTOMER_SPENDING_SQL,
    "top_selling_products": TOP_SELLING_PRODUCTS_SQL,
    "monthly_sales_report": MONTHLY_SALES_REPORT_SQL,
    "monthly_sales_at_list_price": MONTHLY_SALES_AT_LIST_PRICE_SQL,
    "monthly_sales_pivot": MONTHLY_SALES_PIVOT_SQL,
    "products_in_category": PRODUCTS_IN_CATEGORY_SQL,
    "orders_of_customer": ORDERS_OF_CUSTOMER_SQL,
    "tenured_employees": TENURED_EMPLOYEES_SQL,
    "active_customer_ids": ACTIVE_CUSTOMER_IDS_SQL,
    "people_directory": PEOPLE_DIRECTORY_SQL,
    "order_activity": ORDER_ACTIVITY_SQL,
    "order_revenue_reconciliation": ORDER_REVENUE_RECONCILIATION_SQL,
    "supplier_revenue": SUPPLIER_REVENUE_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "store_monthly_revenue": STORE_MONTHLY_REVENUE_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "payment_method_totals": PAYMENT_METHOD_TOTALS_SQL,
    "oversold_products": OVERSOLD_PRODUCTS_SQL,
    "customer_orders_inner": CUSTOMER_ORDERS_INNER_SQL,
    "customer_orders_left": CUSTOMER_ORDERS_LEFT_SQL,
    "customer_orders_right": CUSTOMER_ORDERS_RIGHT_SQL,
    "customer_orders_full": CUSTOMER_ORDERS_FULL_SQL,
    "employee_peers": EMPLOYEE_PEERS_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "inactive_customers_strict": INACTIVE_CUSTOMERS_STRICT_SQL,
    "customers_with_orders": CUSTOMERS_WITH_ORDERS_SQL,
    "customers_with_open_orders": CUSTOMERS_WITH_OPEN_ORDERS_SQL,
    "dedupe_order_lines": DEDUPE_ORDER_LINES_SQL,
    "daily_store_revenue": DAILY_STORE_REVENUE_SQL,
    "customer_cohort_revenue": CUSTOMER_COHORT_REVENUE_SQL,
    "find_customers_by_name": FIND_CUSTOMERS_BY_NAME_SQL,
    "product_stock": PRODUCT_STOCK_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "find_customers_by_id": FIND_CUSTOMERS_BY_ID_SQL,
    "product_return_rate": PRODUCT_RETURN_RATE_SQL,
    "product_stock_ledger": PRODUCT_STOCK_LEDGER_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
}

# Jobs whose result is another report's rows: the exports return their file
# read back, and the pivot refresh returns the pivot of the stored sheet.
SAME_AS_REPORT = {
    "refresh_monthly_sales_pivot": MONTHLY_SALES_PIVOT_SQL,
}
