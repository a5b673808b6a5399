"""The constraint checks stated as plain SQL over the retail tables.

Each constant returns the same rows as the check of the same name in
:mod:`shopledger.operators.quality`. The rules are written out here on their
own, from the declared schema: required columns, unique columns, value ranges
and declared string lengths. The tables are registered as views under their
own names.
"""

# Required non-key columns as (table, key, column).
REQUIRED_COLUMNS = [
    ("stores", "store_id", "name"),
    ("stores", "store_id", "location"),
    ("employees", "employee_id", "name"),
    ("employees", "employee_id", "role"),
    ("customers", "customer_id", "name"),
    ("customers", "customer_id", "email"),
    ("customers", "customer_id", "phone"),
    ("customers", "customer_id", "city"),
    ("suppliers", "supplier_id", "name"),
    ("suppliers", "supplier_id", "contact_person"),
    ("suppliers", "supplier_id", "phone"),
    ("suppliers", "supplier_id", "city"),
    ("products", "product_id", "name"),
    ("products", "product_id", "category"),
    ("store_orders", "order_id", "order_date"),
    ("payments", "payment_id", "payment_method"),
    ("payments", "payment_id", "payment_date"),
    ("shipments", "shipment_id", "quantity"),
]

# Range rules as (table, key, column, condition that passes).
RANGE_RULES = [
    ("employees", "employee_id", "salary", "salary >= 0"),
    ("products", "product_id", "price", "price >= 0"),
    ("products", "product_id", "stock", "stock >= 0"),
    ("store_orders", "order_id", "total_amount", "total_amount >= 0"),
    ("order_lines", "order_item_id", "quantity", "quantity > 0"),
    ("order_lines", "order_item_id", "price", "price >= 0"),
    ("payments", "payment_id", "amount", "amount >= 0"),
]

# Declared string lengths as (table, key, column, length).
LENGTH_RULES = [
    ("stores", "store_id", "name", 255),
    ("stores", "store_id", "location", 255),
    ("employees", "employee_id", "name", 255),
    ("employees", "employee_id", "role", 100),
    ("customers", "customer_id", "name", 255),
    ("customers", "customer_id", "email", 255),
    ("customers", "customer_id", "phone", 20),
    ("customers", "customer_id", "city", 255),
    ("suppliers", "supplier_id", "name", 255),
    ("suppliers", "supplier_id", "contact_person", 255),
    ("suppliers", "supplier_id", "phone", 20),
    ("suppliers", "supplier_id", "city", 255),
    ("products", "product_id", "name", 255),
    ("products", "product_id", "category", 100),
    ("payments", "payment_id", "payment_method", 50),
]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, k, c in REQUIRED_COLUMNS
)

CHECK_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE NOT ({cond})"
    for t, k, c, cond in RANGE_RULES
)

CONFORM_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'too_long' AS rule, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, k, c, n in LENGTH_RULES
)

CHECK_UNIQUE_SQL = """
SELECT 'customers' AS table_name, 'email' AS column_name, email AS value, COUNT(*) AS occurrences
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers', 'phone', phone, COUNT(*) FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
UNION ALL
SELECT 'suppliers', 'phone', phone, COUNT(*) FROM suppliers WHERE phone IS NOT NULL GROUP BY phone HAVING COUNT(*) > 1
"""

# Key columns of the keyed tables as (table, key).
KEYS = [
    ("stores", "store_id"),
    ("employees", "employee_id"),
    ("customers", "customer_id"),
    ("suppliers", "supplier_id"),
    ("products", "product_id"),
    ("store_orders", "order_id"),
    ("order_lines", "order_item_id"),
    ("payments", "payment_id"),
    ("shipments", "shipment_id"),
]

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS row_key, COUNT(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL"
    for t, k in KEYS
)

# Reference edges as (child table, child key, column, parent table, parent column).
REFERENCES = [
    ("employees", "employee_id", "store_id", "stores", "store_id"),
    ("employees", "employee_id", "manager_id", "employees", "employee_id"),
    ("products", "product_id", "supplier_id", "suppliers", "supplier_id"),
    ("store_orders", "order_id", "customer_id", "customers", "customer_id"),
    ("store_orders", "order_id", "store_id", "stores", "store_id"),
    ("order_lines", "order_item_id", "order_id", "store_orders", "order_id"),
    ("order_lines", "order_item_id", "product_id", "products", "product_id"),
    ("payments", "payment_id", "order_id", "store_orders", "order_id"),
    ("shipments", "shipment_id", "product_id", "products", "product_id"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT {'DISTINCT ' if t == 'order_lines' else ''}'{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(x.{k} AS VARCHAR) AS row_key, x.{c} AS missing_id FROM {t} x "
        f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c})"
        for t, k, c, p, pc in REFERENCES
    ]
    + [
        "SELECT 'monthly_sales' AS table_name, 'store_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key, "
        "x.store_id AS missing_id FROM monthly_sales x "
        "WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id)"
    ]
)

# Check name -> SQL, for the checks above.
QUALITY_SQL = {
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "conform_types": CONFORM_TYPES_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
}
