"""Table maintenance as pure transformations: updates, deletes, inserts.

Parquet tables have no UPDATE or DELETE, so each operation returns the new
version of every table it changes (and, where useful, the removed or refused
rows); a plan then writes the new versions to fresh folders. Updates are one
join or one expression each; deletes are semi joins that find doomed keys and
anti joins that keep the survivors, following the reference rules declared in
:mod:`shopledger.schema` (cascade, set NULL, or block).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.columns import as_date, scale_money, years_before
from shopledger.functions.ids import sequential_ids
from shopledger.sources.tables import stage

# ---- requests ------------------------------------------------------------


def requests_of(requests: DataFrame, entity: str, action: str) -> DataFrame:
    return requests.filter((F.col("entity") == entity) & (F.col("action") == action))


# ---- updates -------------------------------------------------------------


def reprice_category(products: DataFrame, category: str = "Electronics", factor: str | Decimal = "1.10") -> DataFrame:
    """Prices of one category (exact match) times ``factor``, rounded half up."""
    return products.withColumn(
        "price", F.when(F.col("category") == F.lit(category), scale_money("price", factor)).otherwise(F.col("price"))
    )


def hire_date_changes(requests: DataFrame) -> DataFrame:
    """Earliest (requested_at, request_id) hire date request per employee.

    min_by aggregates partially on the map side, so many requests for one
    employee never meet in one task."""
    return (
        requests_of(requests, "employee", "set_hire_date")
        .filter(F.col("employee_id").isNotNull() & F.col("hire_date").isNotNull())
        .groupBy("employee_id")
        .agg(F.min_by("hire_date", F.struct("requested_at", "request_id")).alias("_new_hire_date"))
    )


def backfill_hire_dates(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Fill NULL hire dates from ``changes`` (employee_id, _new_hire_date); a
    date already present is never overwritten. Adds hire_date if absent."""
    if "hire_date" not in employees.columns:
        employees = add_column(employees, "hire_date", "date")
    cols = employees.columns
    return (
        employees.join(changes, "employee_id", "left")
        .withColumn("hire_date", F.coalesce(F.col("hire_date"), F.col("_new_hire_date")))
        .select(*cols)
    )


def raise_tenured_salaries(
    employees: DataFrame, as_of: dt.date | str = "2025-12-31", years: int = 5, factor: str | Decimal = "1.05"
) -> DataFrame:
    """Salary times ``factor`` for employees hired before as_of minus ``years``."""
    cutoff = years_before(as_of, years)
    return employees.withColumn(
        "salary", F.when(F.col("hire_date") < F.lit(cutoff), scale_money("salary", factor)).otherwise(F.col("salary"))
    )


def restock_from_shipments(products: DataFrame, shipments: DataFrame) -> DataFrame:
    """Stock plus all shipped quantities (returns subtract). Shipments are summed
    per product before the join, so the join sees one row per product."""
    shipped = shipments.groupBy("product_id").agg(F.sum("quantity").alias("_shipped"))
    cols = products.columns
    return (
        products.join(shipped, "product_id", "left")
        .withColumn("stock", (F.col("stock") + F.coalesce(F.col("_shipped"), F.lit(0))).cast("int"))
        .select(*cols)
    )


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a nullable column only when it is absent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def apply_defaults(rows: DataFrame, table: str, as_of: dt.date | str | dt.datetime) -> DataFrame:
    """Complete an insert batch to the table's columns.

    Omitted columns with a default take the run date (or timestamp); omitted
    columns without one become NULL; present columns keep their values, NULL
    included. A column the table does not declare is an error."""
    t = schema.table(table)
    unknown = [c for c in rows.columns if c not in t.column_names]
    if unknown:
        raise ValueError(f"{table} has no column(s) {unknown}")
    out = []
    for c in t.columns:
        if c.name in rows.columns:
            out.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.name in t.date_defaults:
            value = as_of if isinstance(as_of, dt.datetime) else as_date(as_of)
            out.append(F.lit(value).cast(c.dtype).alias(c.name))
        else:
            out.append(F.lit(None).cast(c.dtype).alias(c.name))
    return rows.select(*out)


# ---- deletes -------------------------------------------------------------


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def cascade_delete(db: dict[str, DataFrame], table: str, doomed_keys: DataFrame) -> tuple[dict, dict]:
    """Delete rows of ``table`` whose key is in ``doomed_keys`` and everything
    that cascades from them.

    Returns (removed, survivors): removed[t] holds the distinct doomed keys of
    table t (a single ``key`` column), survivors[t] the remaining rows of every
    table that lost rows. Set-NULL and blocking edges are not applied here (see
    :func:`set_null` and :func:`delete_blockers`). Children are visited parent
    first, so a child with two cascading parents loses the union. Each set of doomed
    keys is computed once and staged."""
    key = schema.table(table).key
    first = doomed_keys.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    removed = {table: stage(first, f"doomed_{table}")}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        for ref in schema.references_to(parent):
            if ref.on_delete != "cascade" or ref.child == parent or ref.child not in db:
                continue
            child = db[ref.child]
            ck = schema.table(ref.child).key
            hit = child.join(
                removed[parent].withColumnRenamed("key", ref.column), ref.column, "left_semi"
            ).select(F.col(ck).alias("key"))
            hit = removed[ref.child].unionByName(hit) if ref.child in removed else hit
            removed[ref.child] = stage(hit.distinct(), f"doomed_{ref.child}")
            if ref.child not in frontier:
                frontier.append(ref.child)
    survivors = {}
    for t, keys in removed.items():
        k = schema.table(t).key
        survivors[t] = db[t].join(keys.withColumnRenamed("key", k), k, "left_anti")
    return removed, survivors


def removed_rows(removed: dict[str, DataFrame], order: list[str]) -> DataFrame:
    """(table_name, row_id) for every removed row."""
    return _union_all(
        [removed[t].select(F.lit(t).alias("table_name"), F.col("key").cast("long").alias("row_id")) for t in order if t in removed]
    )


def set_null(df: DataFrame, column: str, doomed_keys: DataFrame) -> DataFrame:
    """Set ``column`` to NULL where it references a doomed key (ON DELETE SET NULL)."""
    hits = doomed_keys.select(F.col("key").alias("_doomed")).distinct().withColumn("_hit", F.lit(True))
    cols = df.columns
    return (
        df.join(hits, df[column] == hits["_doomed"], "left")
        .withColumn(column, F.when(F.col("_hit"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)))
        .select(*cols)
    )


def delete_orders(db: dict[str, DataFrame], order_ids: DataFrame) -> tuple[dict, dict]:
    """Remove existing orders among ``order_ids`` with their lines and payments.

    An id matching no order removes nothing, so lines and payments carrying
    it stay. Product stock is not restored."""
    existing = db["store_orders"].join(
        order_ids.select("order_id").filter(F.col("order_id").isNotNull()).distinct(), "order_id", "left_semi"
    )
    return cascade_delete(db, "store_orders", existing.select("order_id"))


def customer_delete_outcomes(customers: DataFrame, orders: DataFrame, ids: DataFrame, open_only: bool) -> DataFrame:
    """Outcome of each requested customer delete: deleted, refused or unknown.

    ``open_only`` refuses only for an order whose status is non-NULL and not
    'completed'; otherwise any order refuses."""
    blocking = orders.filter(F.col("customer_id").isNotNull())
    if open_only:
        blocking = blocking.filter(F.col("order_status").isNotNull() & (F.col("order_status") != "completed"))
    blocked = blocking.select("customer_id").distinct().withColumn("_blocked", F.lit(True))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    wanted = ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (
        wanted.join(known, "customer_id", "left")
        .join(blocked, "customer_id", "left")
        .select(
            "customer_id",
            F.when(F.col("_known").isNull(), F.lit("unknown"))
            .when(F.col("_blocked"), F.lit("refused"))
            .otherwise(F.lit("deleted"))
            .alias("outcome"),
        )
    )


def delete_blockers(db: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> DataFrame:
    """Rows that forbid a deletion: references to a doomed row with no delete rule.

    ``doomed`` maps parent table -> DataFrame(key). One output row per doomed
    parent with blockers: blocking_table, parent_table, parent_id, blocking_rows."""
    out = []
    for ref in schema.REFERENCES:
        if ref.on_delete != "no_action" or ref.parent not in doomed:
            continue
        keys = doomed[ref.parent].select(F.col("key").alias(ref.column)).distinct()
        out.append(
            db[ref.child]
            .join(keys, ref.column, "inner")
            .groupBy(ref.column)
            .agg(F.count(F.lit(1)).cast("long").alias("blocking_rows"))
            .select(
                F.lit(ref.child).alias("blocking_table"),
                F.lit(ref.parent).alias("parent_table"),
                F.col(ref.column).cast("long").alias("parent_id"),
                "blocking_rows",
            )
        )
    return _union_all(out)


def delete_rows(db: dict[str, DataFrame], table: str, ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the rows of any table whose key is in the first column of ``ids``, by the
    schema's reference rules: dependent rows go too, or lose their reference, or forbid it.

    Returns (effects, changed tables). Effects are (table_name, row_id, effect): 'deleted' or
    'cleared' rows, or only the 'blocked' parents if any row forbids the deletion, which then
    changes nothing. Of every table in ``db`` only the changed ones are returned, written anew."""
    key = schema.table(table).key
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
    removed, after = cascade_delete(db, table, db[table].join(wanted, key, "left_semi"))

    def effect(name: str, keys: DataFrame, what: str) -> DataFrame:
        return keys.select(F.lit(name).alias("table_name"), F.col(keys.columns[0]).cast("long").alias("row_id"), F.lit(what).alias("effect"))

    references = [r for r in schema.REFERENCES if r.parent in removed and r.child in db]
    forbidden = [
        effect(r.parent, removed[r.parent].join(db[r.child].select(F.col(r.column).alias("key")), "key", "left_semi"), "blocked")
        for r in references if r.on_delete == "no_action"
    ]
    if forbidden:
        blocked = stage(_union_all(forbidden).distinct(), "blocked")
        if not blocked.isEmpty():
            return blocked, {}
    effects = [effect(t, keys, "deleted") for t, keys in removed.items()]
    for r in references:
        if r.on_delete == "set_null":
            child = after.get(r.child, db[r.child])
            hit = child.join(removed[r.parent].withColumnRenamed("key", r.column), r.column, "left_semi")
            effects.append(effect(r.child, hit.select(schema.table(r.child).key), "cleared"))
            after[r.child] = set_null(child, r.column, removed[r.parent])
    effects = stage(_union_all(effects).distinct(), "effects")
    touched = {r.table_name for r in effects.select("table_name").distinct().collect()}  # a row per table at most
    return effects, {t: stage(after[t], t) for t in touched}


def employee_audit_rows(
    employees: DataFrame, ids: DataFrame, deleted_at: dt.datetime, first_audit_id: int = 1
) -> DataFrame:
    """Audit copies of the employees being deleted, numbered in employee_id order."""
    doomed = employees.join(ids.select("employee_id").distinct(), "employee_id", "left_semi")
    audit = doomed.select(
        "employee_id", "name", "role", "store_id", "salary", "manager_id",
        F.lit(deleted_at).cast("timestamp_ntz").alias("deleted_at"),
    )
    audit = sequential_ids(audit, ["employee_id"], "audit_id", start=first_audit_id)
    return audit.select(*schema.table("employee_audit").column_names)


def delete_employees(employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Employees without the deleted ones; their reports become top-level."""
    doomed = employees.join(ids.select("employee_id").distinct(), "employee_id", "left_semi").select(
        F.col("employee_id").alias("key")
    )
    kept = employees.join(doomed.withColumnRenamed("key", "employee_id"), "employee_id", "left_anti")
    return set_null(kept, "manager_id", doomed)


# ---- inserts -------------------------------------------------------------

CUSTOMER_FIELDS = ["name", "email", "phone", "city"]


def text_violations(rows: DataFrame, table: str, columns: list[str], id_col: str) -> DataFrame:
    """(id, rule, column_name) for NULLs and over-long values among ``columns``."""
    t = schema.table(table)
    hits: list[Column] = []
    for c in columns:
        hits.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
        n = t.column(c).max_length
        if n:
            hits.append(
                F.when(F.length(F.col(c)) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
            )
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return rows.select(F.col(id_col), F.explode(arr).alias("_v")).select(id_col, "_v.rule", "_v.column_name")


def clash_violations(batch: DataFrame, existing: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """(id, 'unique', column) where a batch value equals an existing row's or
    another batch row's value exactly. One count per value (partial aggregation
    first), then a join back to the batch rows."""
    out = []
    for c in columns:
        values = (
            batch.select(F.col(c).alias("_v"), F.lit(1).alias("_in_batch"), F.lit(0).alias("_in_table"))
            .unionByName(existing.select(F.col(c).alias("_v"), F.lit(0).alias("_in_batch"), F.lit(1).alias("_in_table")))
            .filter(F.col("_v").isNotNull())
            .groupBy("_v")
            .agg(F.sum("_in_batch").alias("_nb"), F.sum("_in_table").alias("_nt"))
            .filter((F.col("_nt") > 0) | (F.col("_nb") > 1))
        )
        out.append(
            batch.join(values, batch[c] == values["_v"], "inner").select(
                id_col, F.lit("unique").alias("rule"), F.lit(c).alias("column_name")
            )
        )
    return _union_all(out)
