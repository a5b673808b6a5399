"""Reporting tree levels, subtree sizes and unreachable employees on a small
tree with a cycle, a self-manager and a dangling manager id."""

from shopledger.operators import hierarchy

SCHEMA = "employee_id long, name string, role string, store_id long, salary decimal(10,2), hire_date date, manager_id long"


def employees(spark):
    rows = [
        (1, "a", "ceo", None, None, None, None),
        (2, "b", "vp", None, None, None, 1),
        (3, "c", "vp", None, None, None, 1),
        (4, "d", "m", None, None, None, 2),
        (5, "e", "m", None, None, None, 4),
        (6, "f", "x", None, None, None, 7),  # 6 and 7 manage each other
        (7, "g", "x", None, None, None, 6),
        (8, "h", "x", None, None, None, 8),  # manages itself
        (9, "i", "x", None, None, None, 42),  # manager does not exist
        (10, "j", "x", None, None, None, 9),  # under the dangling one
        (11, "k", "x", None, None, None, 8),  # under the self-manager
        (12, "l", "root", None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_levels(spark):
    got = [(r.employee_id, r.level) for r in hierarchy.employee_hierarchy(employees(spark)).collect()]
    assert got == [(1, 0), (12, 0), (2, 1), (3, 1), (4, 2), (5, 3)]


def test_unreachable_reasons(spark):
    got = {r.employee_id: r.reason for r in hierarchy.unreachable_employees(employees(spark)).collect()}
    assert got == {6: "cycle", 7: "cycle", 8: "cycle", 11: "cycle", 9: "missing_manager", 10: "missing_manager"}


def test_chain_sizes(spark):
    got = {r.employee_id: (r.level, r.direct_reports, r.total_reports)
           for r in hierarchy.reporting_chain_sizes(employees(spark)).collect()}
    assert got == {1: (0, 2, 4), 2: (1, 1, 2), 3: (1, 0, 0), 4: (2, 1, 1), 5: (3, 0, 0), 12: (0, 0, 0)}


def test_long_chain_resolves(spark):
    rows = [(1, "r", "x", None, None, None, None)] + [(i, "e", "x", None, None, None, i - 1) for i in range(2, 300)]
    got = {r.employee_id: r.level for r in hierarchy.employee_hierarchy(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - 1 for i in range(1, 300)}


def test_chain_sizes_of_a_deep_tree(spark):
    rows = [(1, "r", "x", None, None, None, None)] + [(i, "e", "x", None, None, None, i - 1) for i in range(2, 1001)]
    got = {r.employee_id: (r.level, r.direct_reports, r.total_reports)
           for r in hierarchy.reporting_chain_sizes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (i - 1, int(i < 1000), 1000 - i) for i in range(1, 1001)}
