"""Large tables are dealt over more tasks, and copies found without a table of all keys."""

import pytest

from shopledger.functions import dealing
from shopledger.operators import quality, reports

LINES = "order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2)"


@pytest.fixture
def lines(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    rows = [(i, i // 3, i % 7, i % 5, None) for i in range(200)]
    return spark.createDataFrame(rows + rows[:50] + rows[:50] + [(None, 1, 1, 1, None)] * 2, LINES)


def test_tasks_grow_with_the_table_and_copies_go(lines):
    once = reports.distinct_lines(lines)
    assert once.rdd.getNumPartitions() == 31  # 302 rows, 10 in each task
    assert sorted(r.order_item_id or -1 for r in once.collect()) == sorted([-1, -1, *range(1, 200)])
    assert sorted(map(str, quality.dedupe_order_lines(lines).collect())) == sorted(map(str, lines.distinct().collect()))
