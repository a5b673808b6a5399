"""Loading uploaded workbooks into any table: appending, filling gaps or replacing.

A workbook is taken whole or not at all. It is refused if it can't be read, if its header
names unknown columns, or if any row lacks its key, has a cell that doesn't fit its column
or breaks a rule of the schema: required columns, ranges, lengths and references. Accepted
workbooks apply in ascending number:

* ``append`` adds all their rows;
* ``insert_if_absent`` adds rows whose key the table doesn't hold yet, so stored rows win,
  then those of the lowest workbook, then of the first row;
* ``replace`` drops all that the table holds first, so that the last workbook's rows remain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger import schema
from shopledger.operators.quality import row_rule_flags
from shopledger.plans.common import write_version
from shopledger.sources.table_sheets import read_table_workbooks
from shopledger.sources.tables import stage

MODES = ("append", "insert_if_absent", "replace")


def load_workbooks_into(
    name: str, mode: str, workbooks: DataFrame, stored: DataFrame, parents: dict[str, DataFrame], out: str
) -> DataFrame:
    """Load ``workbooks`` (workbook: their number, content) into table ``name``, which holds
    ``stored``. References are looked up in ``parents`` (by table name).

    Writes the new table to ``<out>/<name>`` and refused workbooks with their reasons to
    ``<out>/refused/<name>``. Returns (table_name, workbook, row_count, accepted, final_rows),
    the last being the workbook's rows that the table still holds at the end."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {', '.join(MODES)}")
    t = schema.table(name)
    if mode == "insert_if_absent" and not t.key:
        raise ValueError(f"{name} has no key to tell absent rows by")
    read = stage(read_table_workbooks(workbooks, name), f"uploaded_{name}")
    rows = read.where("row_number IS NOT NULL")
    checked = row_rule_flags(name, rows, parents, clashes=False)
    no_key = F.when(F.col(t.key).isNull(), f"not_null:{t.key}") if t.key else F.lit(None).cast("string")
    broken = checked.select("workbook", "row_number", F.array_compact(F.concat("faults", "_rules", F.array(no_key))).alias("faults"))
    broken = broken.unionByName(read.where("row_number IS NULL").select("workbook", "row_number", "faults"))
    # a workbook's reasons are few: one for each rule and column at most
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("faults"))))
    decisions = broken.groupBy("workbook").agg(F.count("row_number").alias("row_count"), reasons.alias("reasons"))
    decisions = stage(decisions.withColumn("accepted", F.size("reasons") == 0), f"decided_{name}")

    accepted = rows.join(decisions.where("accepted").select("workbook"), "workbook")
    kept = stored.select(*t.column_names)
    if mode == "replace":
        last = decisions.where("accepted").agg(F.max("workbook")).first()[0]
        new = accepted.where(F.col("workbook") == last)
        kept = kept if last is None else kept.limit(0)
    elif mode == "insert_if_absent":
        first = accepted.groupBy(t.key).agg(F.min(F.struct("workbook", "row_number")).alias("first"))
        first = first.join(kept.select(t.key), t.key, "left_anti").select("first.*")
        new = accepted.join(first, ["workbook", "row_number"])
    else:
        new = accepted
    new = stage(new.select("workbook", *t.column_names), f"new_{name}")
    write_version(kept.unionByName(new.drop("workbook")), out, name)
    write_version(decisions.where("NOT accepted").select("workbook", "reasons"), f"{out}/refused", name)
    final = new.groupBy("workbook").agg(F.count("*").alias("final_rows"))
    return decisions.join(final, "workbook", "left").select(
        F.lit(name).alias("table_name"), "workbook", "row_count", "accepted", F.coalesce("final_rows", F.lit(0)).cast("long").alias("final_rows"))


def load_all(loads: list[tuple[str, str, DataFrame, DataFrame]], parents: dict[str, DataFrame], out: str) -> DataFrame:
    """:func:`load_workbooks_into` for several tables: (name, mode, workbooks, stored) each."""
    return reduce(DataFrame.unionByName, [load_workbooks_into(*load, parents, out) for load in loads])
