"""Declared schema of the retail tables.

Every rule the tables obey is written down here once, as data: column types,
required columns, keys, unique columns, declared string lengths, value ranges
and reference edges with their delete actions. The quality checks, the bulk
insert checks and the table bootstrap all read these declarations, so a rule is
never restated in two places.

Two tables are stored under other names than their logical ones: ``orders`` is
stored as ``store_orders`` and ``order_items`` as ``order_lines``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: str | None
    unique: tuple[str, ...] = ()
    logical_name: str | None = None
    # columns filled with the run date (or timestamp) when an insert omits them
    date_defaults: tuple[str, ...] = ()
    # range rules as (column, comparison, bound); NULL always passes
    ranges: tuple[tuple[str, str, int], ...] = field(default=())

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required_columns(self) -> list[str]:
        """Required columns other than the key."""
        return [c.name for c in self.columns if c.required and c.name != self.key]

    @property
    def length_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]


@dataclass(frozen=True)
class Reference:
    """A reference edge child.column -> parent.parent_column."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "no_action"


def _c(name, dtype, required=False, max_length=None):
    return Column(name, dtype, required, max_length)


LONG, INT, STR, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()

TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "stores",
            (
                _c("store_id", LONG, True),
                _c("name", STR, True, 255),
                _c("location", STR, True, 255),
                _c("manager_id", LONG),
            ),
            key="store_id",
        ),
        Table(
            "employees",
            (
                _c("employee_id", LONG, True),
                _c("name", STR, True, 255),
                _c("role", STR, True, 100),
                _c("store_id", LONG),
                _c("salary", MONEY),
                _c("manager_id", LONG),
                _c("hire_date", DATE),
            ),
            key="employee_id",
            ranges=(("salary", ">=", 0),),
        ),
        Table(
            "customers",
            (
                _c("customer_id", LONG, True),
                _c("name", STR, True, 255),
                _c("email", STR, True, 255),
                _c("phone", STR, True, 20),
                _c("city", STR, True, 255),
            ),
            key="customer_id",
            unique=("email", "phone"),
        ),
        Table(
            "suppliers",
            (
                _c("supplier_id", LONG, True),
                _c("name", STR, True, 255),
                _c("contact_person", STR, True, 255),
                _c("phone", STR, True, 20),
                _c("city", STR, True, 255),
            ),
            key="supplier_id",
            unique=("phone",),
        ),
        Table(
            "products",
            (
                _c("product_id", LONG, True),
                _c("name", STR, True, 255),
                _c("category", STR, True, 100),
                _c("price", MONEY),
                _c("stock", INT),
                _c("supplier_id", LONG),
            ),
            key="product_id",
            ranges=(("price", ">=", 0), ("stock", ">=", 0)),
        ),
        Table(
            "store_orders",
            (
                _c("order_id", LONG, True),
                _c("customer_id", LONG),
                _c("store_id", LONG),
                _c("order_date", DATE, True),
                _c("total_amount", MONEY),
                _c("order_status", STR),
            ),
            key="order_id",
            logical_name="orders",
            date_defaults=("order_date",),
            ranges=(("total_amount", ">=", 0),),
        ),
        Table(
            "order_lines",
            (
                _c("order_item_id", LONG, True),
                _c("order_id", LONG),
                _c("product_id", LONG),
                _c("quantity", INT),
                _c("price", MONEY),
            ),
            key="order_item_id",
            logical_name="order_items",
            ranges=(("quantity", ">", 0), ("price", ">=", 0)),
        ),
        Table(
            "payments",
            (
                _c("payment_id", LONG, True),
                _c("order_id", LONG),
                _c("amount", MONEY),
                _c("payment_method", STR, True, 50),
                _c("payment_date", DATE, True),
            ),
            key="payment_id",
            date_defaults=("payment_date",),
            ranges=(("amount", ">=", 0),),
        ),
        Table(
            "employee_audit",
            (
                _c("audit_id", LONG, True),
                _c("employee_id", LONG),
                _c("name", STR, False, 255),
                _c("role", STR, False, 255),
                _c("store_id", LONG),
                _c("salary", MONEY),
                _c("manager_id", LONG),
                _c("deleted_at", T.TimestampNTZType()),
            ),
            key="audit_id",
            date_defaults=("deleted_at",),
        ),
        Table(
            "monthly_sales",
            (
                _c("store_id", LONG),
                _c("month", STR),
                _c("total_sales", MONEY),
            ),
            key=None,
        ),
        Table(
            "shipments",
            (
                _c("shipment_id", LONG, True),
                _c("product_id", LONG),
                _c("quantity", INT, True),
                _c("shipment_date", DATE),
            ),
            key="shipment_id",
            date_defaults=("shipment_date",),
        ),
    ]
}

# The eleven tables in declaration order.
TABLE_ORDER = [
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_lines",
    "payments",
    "employee_audit",
    "monthly_sales",
    "shipments",
]

# The ten reference edges; stores.manager_id is deliberately not one of them.
REFERENCES: tuple[Reference, ...] = (
    Reference("employees", "store_id", "stores", "store_id", "set_null"),
    Reference("employees", "manager_id", "employees", "employee_id", "set_null"),
    Reference("products", "supplier_id", "suppliers", "supplier_id", "cascade"),
    Reference("store_orders", "customer_id", "customers", "customer_id", "cascade"),
    Reference("store_orders", "store_id", "stores", "store_id", "set_null"),
    Reference("order_lines", "order_id", "store_orders", "order_id", "cascade"),
    Reference("order_lines", "product_id", "products", "product_id", "cascade"),
    Reference("payments", "order_id", "store_orders", "order_id", "cascade"),
    Reference("monthly_sales", "store_id", "stores", "store_id", "no_action"),
    Reference("shipments", "product_id", "products", "product_id", "no_action"),
)


def table(name: str) -> Table:
    return TABLES[name]


def references_from(child: str) -> list[Reference]:
    return [r for r in REFERENCES if r.child == child]


def references_to(parent: str) -> list[Reference]:
    return [r for r in REFERENCES if r.parent == parent]
