"""The update and delete rounds stated as plain SQL over the retail tables.

Each constant returns the same rows as the job of the same name in
:mod:`shopledger.plans.updates` or :mod:`shopledger.plans.deletes`, with the
standard parameters (Electronics repriced by 10%, run date 2025-12-31, two-year
activity window, five-year tenure raised by 5%). The tables are registered as
views under their own names.
"""

REPRICE_CATEGORY_SQL = """
SELECT product_id,
       CASE WHEN category = 'Electronics' THEN CAST(ROUND(price * 1.10, 2) AS DECIMAL(10,2)) ELSE price END AS price
FROM products
"""

RAISE_TENURED_SALARIES_SQL = """
SELECT employee_id,
       CASE WHEN hire_date < DATE '2020-12-31' THEN CAST(ROUND(salary * 1.05, 2) AS DECIMAL(10,2)) ELSE salary END
           AS salary
FROM employees
"""

RESTOCK_FROM_SHIPMENTS_SQL = """
SELECT p.product_id, CAST(p.stock + COALESCE(s.qty, 0) AS INTEGER) AS stock
FROM products p
LEFT JOIN (SELECT product_id, SUM(quantity) AS qty FROM shipments GROUP BY product_id) s
    ON s.product_id = p.product_id
"""

BACKFILL_HIRE_DATES_SQL = """
WITH changes AS (
    SELECT employee_id, hire_date,
           ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY requested_at, request_id) AS pick
    FROM admin_requests
    WHERE entity = 'employee' AND action = 'set_hire_date'
      AND employee_id IS NOT NULL AND hire_date IS NOT NULL
)
SELECT e.employee_id, COALESCE(e.hire_date, c.hire_date) AS hire_date
FROM employees e LEFT JOIN changes c ON c.employee_id = e.employee_id AND c.pick = 1
"""

_DOOMED_CUSTOMERS = """
    SELECT c.customer_id FROM customers c
    WHERE NOT EXISTS (
        SELECT 1 FROM store_orders o
        WHERE o.customer_id = c.customer_id AND o.order_date >= DATE '2023-12-31'
    )
"""

PURGE_INACTIVE_CUSTOMERS_SQL = f"""
WITH doomed AS ({_DOOMED_CUSTOMERS}),
doomed_orders AS (
    SELECT order_id FROM store_orders WHERE customer_id IN (SELECT customer_id FROM doomed)
)
SELECT 'customers' AS table_name, customer_id AS row_id FROM doomed
UNION ALL
SELECT 'store_orders', order_id FROM doomed_orders
UNION ALL
SELECT DISTINCT 'order_lines', order_item_id FROM order_lines
WHERE order_id IN (SELECT order_id FROM doomed_orders)
UNION ALL
SELECT 'payments', payment_id FROM payments WHERE order_id IN (SELECT order_id FROM doomed_orders)
"""

DELETE_SUPPLIER_CASCADE_SQL = """
WITH doomed AS (SELECT supplier_id FROM suppliers WHERE contact_person IS NULL),
doomed_products AS (
    SELECT product_id FROM products WHERE supplier_id IN (SELECT supplier_id FROM doomed)
)
SELECT 'suppliers' AS table_name, supplier_id AS row_id FROM doomed
UNION ALL
SELECT 'products', product_id FROM doomed_products
UNION ALL
SELECT DISTINCT 'order_lines', order_item_id FROM order_lines
WHERE product_id IN (SELECT product_id FROM doomed_products)
"""

DELETE_CUSTOMERS_WITHOUT_ORDERS_SQL = """
WITH ids AS (
    SELECT DISTINCT customer_id FROM admin_requests
    WHERE entity = 'customer' AND action = 'delete' AND customer_id IS NOT NULL
)
SELECT i.customer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = i.customer_id) THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = i.customer_id) THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM ids i
"""

DELETE_ORDERS_SQL = """
WITH doomed AS (
    SELECT order_id FROM store_orders
    WHERE order_id IN (
        SELECT order_id FROM admin_requests
        WHERE entity = 'order' AND action = 'delete' AND order_id IS NOT NULL
    )
)
SELECT 'store_orders' AS table_name, order_id AS row_id FROM doomed
UNION ALL
SELECT DISTINCT 'order_lines', order_item_id FROM order_lines WHERE order_id IN (SELECT order_id FROM doomed)
UNION ALL
SELECT 'payments', payment_id FROM payments WHERE order_id IN (SELECT order_id FROM doomed)
"""

DELETE_STORE_SET_NULL_SQL = """
WITH doomed AS (SELECT store_id FROM stores WHERE store_id IN (17, 41))
SELECT 'stores' AS table_name, store_id AS row_id, 'deleted' AS action FROM doomed
UNION ALL
SELECT 'employees', employee_id, 'set_null' FROM employees WHERE store_id IN (SELECT store_id FROM doomed)
UNION ALL
SELECT 'store_orders', order_id, 'set_null' FROM store_orders WHERE store_id IN (SELECT store_id FROM doomed)
"""

DELETE_BLOCKERS_SQL = """
WITH doomed_stores AS (SELECT store_id FROM stores WHERE store_id IN (17, 41)),
doomed_products AS (
    SELECT product_id FROM products
    WHERE supplier_id IN (SELECT supplier_id FROM suppliers WHERE contact_person IS NULL)
)
SELECT 'shipments' AS blocking_table, 'products' AS parent_table, product_id AS parent_id,
       COUNT(*) AS blocking_rows
FROM shipments WHERE product_id IN (SELECT product_id FROM doomed_products) GROUP BY product_id
UNION ALL
SELECT 'monthly_sales', 'stores', store_id, COUNT(*)
FROM monthly_sales WHERE store_id IN (SELECT store_id FROM doomed_stores) GROUP BY store_id
"""

DELETE_CUSTOMERS_WITHOUT_OPEN_ORDERS_SQL = """
WITH ids AS (
    SELECT DISTINCT customer_id FROM admin_requests
    WHERE entity = 'customer' AND action = 'delete' AND customer_id IS NOT NULL
), judged AS (
    SELECT i.customer_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = i.customer_id) THEN 'unknown'
                WHEN EXISTS (
                    SELECT 1 FROM store_orders o
                    WHERE o.customer_id = i.customer_id AND o.order_status IS NOT NULL
                      AND o.order_status <> 'completed'
                ) THEN 'refused'
                ELSE 'deleted' END AS outcome
    FROM ids i
)
SELECT j.customer_id, j.outcome,
       CASE WHEN j.outcome = 'deleted'
            THEN (SELECT COUNT(*) FROM store_orders o WHERE o.customer_id = j.customer_id) ELSE 0 END
           AS deleted_orders
FROM judged j
"""

_INSERT_BATCH = """
    SELECT request_id, customer_id, name, email, phone, city FROM admin_requests
    WHERE entity = 'customer' AND action = 'insert'
"""

APPEND_CUSTOMER_BATCH_SQL = f"""
WITH b AS ({_INSERT_BATCH})
SELECT DISTINCT request_id, rule, column_name FROM (
    SELECT request_id, 'not_null' AS rule, 'customer_id' AS column_name FROM b WHERE customer_id IS NULL
    UNION ALL SELECT request_id, 'not_null', 'name' FROM b WHERE name IS NULL
    UNION ALL SELECT request_id, 'not_null', 'email' FROM b WHERE email IS NULL
    UNION ALL SELECT request_id, 'not_null', 'phone' FROM b WHERE phone IS NULL
    UNION ALL SELECT request_id, 'not_null', 'city' FROM b WHERE city IS NULL
    UNION ALL SELECT request_id, 'too_long', 'name' FROM b WHERE length(name) > 255
    UNION ALL SELECT request_id, 'too_long', 'email' FROM b WHERE length(email) > 255
    UNION ALL SELECT request_id, 'too_long', 'phone' FROM b WHERE length(phone) > 20
    UNION ALL SELECT request_id, 'too_long', 'city' FROM b WHERE length(city) > 255
    UNION ALL SELECT request_id, 'primary_key', 'customer_id' FROM b x
        WHERE EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = x.customer_id)
           OR EXISTS (SELECT 1 FROM b y WHERE y.customer_id = x.customer_id AND y.request_id <> x.request_id)
    UNION ALL SELECT request_id, 'unique', 'email' FROM b x
        WHERE EXISTS (SELECT 1 FROM customers c WHERE c.email = x.email)
           OR EXISTS (SELECT 1 FROM b y WHERE y.email = x.email AND y.request_id <> x.request_id)
    UNION ALL SELECT request_id, 'unique', 'phone' FROM b x
        WHERE EXISTS (SELECT 1 FROM customers c WHERE c.phone = x.phone)
           OR EXISTS (SELECT 1 FROM b y WHERE y.phone = x.phone AND y.request_id <> x.request_id)
)
"""

SEED_CUSTOMERS_IF_ABSENT_SQL = f"""
WITH b AS ({_INSERT_BATCH}),
kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY request_id) AS pick FROM b
        WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
    ) WHERE pick = 1
),
failing AS (
    SELECT request_id FROM kept x
    WHERE x.name IS NULL OR x.email IS NULL OR x.phone IS NULL OR x.city IS NULL
       OR length(x.name) > 255 OR length(x.email) > 255 OR length(x.phone) > 20 OR length(x.city) > 255
       OR EXISTS (SELECT 1 FROM customers c WHERE c.email = x.email OR c.phone = x.phone)
       OR EXISTS (SELECT 1 FROM kept y WHERE y.request_id <> x.request_id AND (y.email = x.email OR y.phone = x.phone))
)
SELECT customer_id, name, email, phone, city FROM customers
UNION ALL
SELECT customer_id, name, email, phone, city FROM kept WHERE NOT EXISTS (SELECT 1 FROM failing)
"""

DELETE_EMPLOYEES_WITH_AUDIT_SQL = """
WITH ids AS (
    SELECT DISTINCT employee_id FROM admin_requests
    WHERE entity = 'employee' AND action = 'delete'
      AND employee_id IN (SELECT employee_id FROM employees)
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY e.employee_id) AS BIGINT) AS audit_id,
       e.employee_id, e.name, e.role, e.store_id, e.salary, e.manager_id,
       TIMESTAMP '2025-12-31 00:00:00' AS deleted_at
FROM employees e WHERE e.employee_id IN (SELECT employee_id FROM ids)
"""

# Job name -> SQL, for the jobs above.
MAINTENANCE_SQL = {
    "reprice_category": REPRICE_CATEGORY_SQL,
    "raise_tenured_salaries": RAISE_TENURED_SALARIES_SQL,
    "restock_from_shipments": RESTOCK_FROM_SHIPMENTS_SQL,
    "backfill_hire_dates": BACKFILL_HIRE_DATES_SQL,
    "purge_inactive_customers": PURGE_INACTIVE_CUSTOMERS_SQL,
    "delete_supplier_cascade": DELETE_SUPPLIER_CASCADE_SQL,
    "delete_customers_without_orders": DELETE_CUSTOMERS_WITHOUT_ORDERS_SQL,
    "delete_orders": DELETE_ORDERS_SQL,
    "delete_store_set_null": DELETE_STORE_SET_NULL_SQL,
    "delete_blockers": DELETE_BLOCKERS_SQL,
    "delete_customers_without_open_orders": DELETE_CUSTOMERS_WITHOUT_OPEN_ORDERS_SQL,
    "delete_employees_with_audit": DELETE_EMPLOYEES_WITH_AUDIT_SQL,
    "append_customer_batch": APPEND_CUSTOMER_BATCH_SQL,
    "seed_customers_if_absent": SEED_CUSTOMERS_IF_ABSENT_SQL,
}
