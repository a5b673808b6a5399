"""Data-quality checks derived from the declared schema.

Plain Parquet tables enforce no keys, NOT NULL, CHECK or reference rules, so the
rules become checks that return the violating rows as DataFrames. All rules come
from :mod:`shopledger.schema`. Each single-table rule is a column expression
evaluated in one scan; keys, unique columns and references need one shuffle
each (a count per value or an anti join against the parent's keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.functions.columns import key_text
from shopledger.functions.dealing import one_copy
from shopledger.sources.tables import stage

NOT_NULL_TABLES = ["stores", "employees", "customers", "suppliers", "products", "store_orders", "payments", "shipments"]
KEY_TABLES = [
    "stores",
    "employees",
    "customers",
    "suppliers",
    "products",
    "store_orders",
    "order_lines",
    "payments",
    "shipments",
]
RANGE_TABLES = ["employees", "products", "store_orders", "order_lines", "payments"]
LENGTH_TABLES = ["stores", "employees", "customers", "suppliers", "products", "payments"]
UNIQUE_COLUMNS = [("customers", "email"), ("customers", "phone"), ("suppliers", "phone")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _range_ok(col: str, op: str, bound: int) -> Column:
    c = F.col(col)
    return {">=": c >= bound, ">": c > bound, "<=": c <= bound, "<": c < bound}[op]


def _one_copy(name: str, df: DataFrame) -> DataFrame:
    """Tables whose key may repeat only as identical copies are read once per key."""
    t = schema.table(name)
    if name == "order_lines" and t.key:
        return df.dropDuplicates([t.key])
    return df


def _explode_hits(df: DataFrame, hits: list[Column], key: str | None, extra: list[Column]) -> DataFrame:
    """One output row per non-NULL entry of ``hits`` (each a struct or NULL)."""
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    key_col = key_text(key) if key else F.lit(None).cast("string")
    return df.select(key_col.alias("row_key"), F.explode(arr).alias("_hit"), *extra)


def check_not_null(db: dict[str, DataFrame], tables: list[str] = NOT_NULL_TABLES) -> DataFrame:
    """NULLs in required non-key columns: (table_name, rule, column_name, row_key)."""
    out = []
    for name in tables:
        t = schema.table(name)
        cols = t.required_columns
        if not cols:
            continue
        hits = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
        out.append(
            _explode_hits(db[name], hits, t.key, []).select(
                F.lit(name).alias("table_name"),
                F.lit("not_null").alias("rule"),
                F.col("_hit").alias("column_name"),
                "row_key",
            )
        )
    return _union(out)


def check_primary_key(db: dict[str, DataFrame], tables: list[str] = KEY_TABLES) -> DataFrame:
    """Key values held by two or more rows, plus one row per table for NULL keys.

    A count per key with map-side partial aggregation: repeated keys cost one
    partial row per input partition before the shuffle."""
    out = []
    for name in tables:
        key = schema.table(name).key
        counts = db[name].groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        out.append(
            counts.filter((F.col("occurrences") > 1) | F.col(key).isNull()).select(
                F.lit(name).alias("table_name"), key_text(key).alias("row_key"), "occurrences"
            )
        )
    return _union(out)


def check_unique(db: dict[str, DataFrame], columns: list[tuple[str, str]] = UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values of unique columns held by two or more rows (exact compare)."""
    out = []
    for name, col in columns:
        counts = (
            db[name]
            .filter(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        out.append(
            counts.select(
                F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("value"), "occurrences"
            )
        )
    return _union(out)


def check_ranges(db: dict[str, DataFrame], tables: list[str] = RANGE_TABLES) -> DataFrame:
    """Rows breaking a range rule: (table_name, column_name, row_key). NULL passes."""
    out = []
    for name in tables:
        t = schema.table(name)
        hits = [F.when(~_range_ok(c, op, b), F.lit(c)) for c, op, b in t.ranges]
        out.append(
            _explode_hits(_one_copy(name, db[name]), hits, t.key, []).select(
                F.lit(name).alias("table_name"), F.col("_hit").alias("column_name"), "row_key"
            )
        )
    return _union(out)


def check_foreign_keys(db: dict[str, DataFrame], references=schema.REFERENCES) -> DataFrame:
    """Non-NULL references with no parent: (table_name, column_name, row_key, missing_id)."""
    out = []
    for ref in references:
        t = schema.table(ref.child)
        child = _one_copy(ref.child, db[ref.child]).filter(F.col(ref.column).isNotNull())
        # repeated parent keys do no harm here, and without a distinct() Spark can split a hot reference
        parent_keys = db[ref.parent].select(F.col(ref.parent_column).alias(ref.column))
        orphans = child.join(parent_keys, ref.column, "left_anti")
        out.append(
            orphans.select(
                F.lit(ref.child).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                (key_text(t.key) if t.key else F.lit(None).cast("string")).alias("row_key"),
                F.col(ref.column).cast("long").alias("missing_id"),
            )
        )
    return _union(out)


def conform_types(db: dict[str, DataFrame], tables: list[str] = LENGTH_TABLES) -> DataFrame:
    """Strings longer than their declared length, counted in code points."""
    out = []
    for name in tables:
        t = schema.table(name)
        hits = [
            F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("c"), F.length(F.col(c)).alias("n")))
            for c, n in t.length_limits
        ]
        out.append(
            _explode_hits(db[name], hits, t.key, []).select(
                F.lit(name).alias("table_name"),
                F.lit("too_long").alias("rule"),
                F.col("_hit.c").alias("column_name"),
                "row_key",
                F.col("_hit.n").cast("int").alias("length"),
            )
        )
    return _union(out)


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with rows identical in every column collapsed to one."""
    return one_copy(lines, *lines.columns)


# ---- whole-table validation ----------------------------------------------


def collapse_copies(name: str, df: DataFrame) -> DataFrame:
    """``df`` with identical repeated rows collapsed to one.

    Copies share their key, so a table in which no key repeats stays as it lies: only its
    keys are shuffled, not its rows. Otherwise partial aggregation drops copies map-side, so
    even a row sent very many times costs one row per input partition on the wire. That
    result is written once, as the rules read it several times."""
    key = schema.table(name).key
    if key:
        most = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
        if most is None or most == 1:
            return df
    return stage(df.distinct(), name)


def _clashing_values(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with ``flag``.

    A count per value with partial aggregation: a value held by a large share
    of all rows is one row per input partition before the shuffle."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(f"{flag}_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(f"{flag}_v", F.lit(True).alias(flag))
    )


def _flag_clashes(x: DataFrame, base: DataFrame, col: str, flag: str) -> DataFrame:
    """``x`` plus ``flag`` (True or NULL) for rows whose ``col`` value clashes.
    The clash list is written first: AQE then broadcasts it when it is small and splits
    a hot value's partition when it is not."""
    clashes = stage(_clashing_values(base, col, flag), "clashes")
    return x.join(clashes, x[col] == clashes[f"{flag}_v"], "left").drop(f"{flag}_v")


def _orphans(df: DataFrame, ref: schema.Reference, parent: DataFrame, name: str) -> DataFrame:
    """The values of a reference that no parent row has, in the column ``name``. Only ids are
    shuffled. The list is written first, for the reason given in :func:`_flag_clashes`."""
    values = df.select(F.col(ref.column).alias(name)).filter(F.col(name).isNotNull()).distinct()
    return stage(values.join(parent.select(F.col(ref.parent_column).alias(name)), name, "left_anti"), "orphans")


def row_rule_flags(name: str, df: DataFrame, db: dict[str, DataFrame], clashes: bool = True) -> DataFrame:
    """``df`` plus ``_rules``: the array of every rule label the row breaks.

    Labels are ``rule:column``. Single-row rules are expressions; the key and
    unique rules join the list of values held more than once (counted with
    partial aggregation), and every reference rule the list of values without a
    parent. These lists are short unless much is broken, and then no row is shuffled.
    ``df`` is read once for each list, so it should be stored.
    Without ``clashes`` rows are not compared with each other."""
    t = schema.table(name)
    labels: list[Column] = []
    x = df
    for c in t.required_columns:
        labels.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, op, b in t.ranges:
        labels.append(F.when(~_range_ok(c, op, b), F.lit(f"range:{c}")))
    for c, n in t.length_limits:
        labels.append(F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}")))
    if t.key and clashes:
        x = _flag_clashes(x, df, t.key, "_key_clash")
        labels.append(
            F.when(F.col(t.key).isNull() | F.col("_key_clash").isNotNull(), F.lit(f"primary_key:{t.key}"))
        )
    for c in t.unique if clashes else ():
        x = _flag_clashes(x, df, c, f"_u_{c}")
        labels.append(F.when(F.col(f"_u_{c}").isNotNull(), F.lit(f"unique:{c}")))
    for i, ref in enumerate(schema.references_from(name)):
        x = x.join(_orphans(df, ref, db[ref.parent], f"_fk{i}"), F.col(ref.column) == F.col(f"_fk{i}"), "left")
        labels.append(F.when(F.col(f"_fk{i}").isNotNull(), F.lit(f"foreign_key:{ref.column}")))
    rules = F.filter(F.array(*labels), lambda v: v.isNotNull()) if labels else F.array().cast("array<string>")
    helper = [c for c in x.columns if c.startswith("_")]
    return x.withColumn("_rules", rules).drop(*helper)


def split_valid(name: str, df: DataFrame, db: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with table, key and rules broken).

    Identical repeated rows collapse to one first."""
    flagged = row_rule_flags(name, collapse_copies(name, df), db)
    return split_flagged(name, flagged)


def split_flagged(name: str, flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a table already carrying ``_rules``."""
    t = schema.table(name)
    valid = flagged.filter(F.size("_rules") == 0).drop("_rules")
    quarantined = flagged.filter(F.size("_rules") > 0).select(
        F.lit(name).alias("table_name"),
        (key_text(t.key) if t.key else F.lit(None).cast("string")).alias("row_key"),
        F.col("_rules").alias("rules"),
        F.to_json(F.struct(*[F.col(c) for c in t.column_names if c in flagged.columns])).alias("row"),
    )
    return valid, quarantined
