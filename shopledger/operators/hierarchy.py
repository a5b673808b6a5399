"""The reporting tree: levels, subtree sizes and employees outside the tree.

Levels come from pointer doubling rather than a level-by-level walk. Every
employee keeps a pointer up its chain and the distance covered; each round
replaces the pointer by the pointer's pointer, so a chain of length d is
resolved in about log2(d) rounds whatever the shape of the tree. A chain ends at
a top manager (level = distance), at a manager id that matches no employee, or
never: when a round resolves nobody new, every employee still open is in or
under a cycle. Each round is one equi-join over the still-open employees and is
checkpointed to the shared checkpoint folder, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir

ROOT, MISSING = "root", "missing_manager"


def resolve_chains(employees: DataFrame) -> DataFrame:
    """Per employee: employee_id, status ('root' when it reaches a top manager,
    'missing_manager', or 'cycle') and level (reached employees only)."""
    spark = employees.sparkSession
    checkpoint_dir(spark)
    e = employees.select("employee_id", "manager_id")
    ids = e.select(F.col("employee_id").alias("_pid")).filter(F.col("_pid").isNotNull()).distinct()
    state = (
        e.join(ids, e["manager_id"] == ids["_pid"], "left")
        .select(
            "employee_id",
            F.when(F.col("manager_id").isNull(), F.lit(ROOT))
            .when(F.col("_pid").isNull(), F.lit(MISSING))
            .alias("status"),
            F.when(F.col("manager_id").isNull(), F.lit(0)).alias("level"),
            F.when(F.col("_pid").isNotNull(), F.col("manager_id")).alias("anc"),
            F.when(F.col("_pid").isNotNull(), F.lit(1)).alias("dist"),
        )
        .checkpoint()
    )
    resolved_before = state.filter(F.col("status").isNotNull()).count()
    while True:
        open_ = state.filter(F.col("status").isNull())
        target = state.select(
            F.col("employee_id").alias("_tid"),
            F.col("status").alias("_ts"),
            F.col("level").alias("_tl"),
            F.col("anc").alias("_ta"),
            F.col("dist").alias("_td"),
        )
        stepped = open_.join(target, open_["anc"] == target["_tid"], "inner").select(
            "employee_id",
            F.col("_ts").alias("status"),
            F.when(F.col("_ts") == ROOT, F.col("dist") + F.col("_tl")).alias("level"),
            F.when(F.col("_ts").isNull(), F.col("_ta")).alias("anc"),
            F.when(F.col("_ts").isNull(), F.col("dist") + F.col("_td")).alias("dist"),
        )
        state = state.filter(F.col("status").isNotNull()).unionByName(stepped).checkpoint()
        resolved = state.filter(F.col("status").isNotNull()).count()
        if resolved == resolved_before:
            break
        resolved_before = resolved
    return state.select(
        "employee_id",
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
        F.col("level").cast("int").alias("level"),
    )


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Employees reachable from a top manager with their level, by level then id."""
    chains = resolve_chains(employees).filter(F.col("status") == ROOT).select("employee_id", "level")
    return (
        employees.select("employee_id", "name", "role", "manager_id")
        .join(chains, "employee_id", "inner")
        .orderBy("level", "employee_id")
    )


def unreachable_employees(employees: DataFrame) -> DataFrame:
    """Employees outside the tree, with reason 'cycle' or 'missing_manager'."""
    chains = resolve_chains(employees).filter(F.col("status") != ROOT)
    return employees.select("employee_id", "manager_id").join(chains, "employee_id", "inner").select(
        "employee_id", "manager_id", F.col("status").alias("reason")
    )


def reporting_chain_sizes(employees: DataFrame) -> DataFrame:
    """Direct and total reports of every reached employee.

    ``size`` counts an employee and those fewer than h levels below, and ``anc`` is
    the manager h levels up. Adding the sizes of all who point to an employee
    doubles h, so a tree of depth d takes about log2(d) rounds."""
    tree = employee_hierarchy(employees).select("employee_id", "manager_id", "level").checkpoint()
    state = tree.select("employee_id", F.col("manager_id").alias("anc"), F.lit(1).cast("long").alias("size"))
    while not state.filter(F.col("anc").isNotNull()).isEmpty():
        below = state.filter(F.col("anc").isNotNull()).groupBy("anc").agg(F.sum("size").alias("_below"))
        above = state.select(F.col("employee_id").alias("anc"), F.col("anc").alias("_next"))
        state = (
            state.join(below.withColumnRenamed("anc", "employee_id"), "employee_id", "left")
            .join(above, "anc", "left")
            .select(
                "employee_id", F.col("_next").alias("anc"), (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size")
            )
            .checkpoint()
        )
    direct = tree.groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("_direct"))
    return (
        tree.select("employee_id", "level")
        .join(direct, "employee_id", "left")
        .join(state, "employee_id")
        .select(
            "employee_id",
            "level",
            F.coalesce("_direct", F.lit(0)).cast("long").alias("direct_reports"),
            (F.col("size") - 1).alias("total_reports"),
        )
    )
