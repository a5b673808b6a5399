"""Return booking against a plain loop, on the tables and on made-up returns."""

import random

import pytest

from shopledger.operators.returns import decide_returns
from shopledger.plans import stock_jobs
from shopledger.sources.tables import read_table


def _loop(returns, lines):
    """return_id -> (product, accepted) and the accepted units per product."""
    lines = {r.order_item_id: r for r in lines}
    used, out, back = {}, {}, {}
    for r in sorted(returns, key=lambda r: r.return_id):
        line, n = lines.get(r.order_item_id), r.returned_quantity
        ok = bool(line and line.quantity is not None and n is not None and n > 0 and used.get(r.order_item_id, 0) + n <= line.quantity)
        if ok:
            used[r.order_item_id] = used.get(r.order_item_id, 0) + n
            back[line.product_id] = back.get(line.product_id, 0) + n
        refund = 0 if not ok else None if line.price is None else line.price * n
        out[r.return_id] = (line.product_id if line else None, ok, refund)
    return out, back


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_returns_match_a_plain_loop(spark, data_dir, sub, tmp_path):
    folder = f"{data_dir}/{sub}"
    got = stock_jobs.book_returns(spark, folder, str(tmp_path)).collect()
    want, back = _loop(read_table(spark, folder, "order_returns").collect(), read_table(spark, folder, "order_lines").collect())
    assert {r.return_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    stock = {r.product_id: None if r.stock is None else r.stock + back.get(r.product_id, 0) for r in read_table(spark, folder, "products").collect()}
    assert {r.product_id: r.stock for r in spark.read.parquet(f"{tmp_path}/products").collect()} == stock
    refused = spark.read.parquet(f"{tmp_path}/refused_returns").collect()
    assert {r.return_id for r in refused} == {i for i, (_, ok, _) in want.items() if not ok} and all(r.reason for r in refused)


def test_smaller_return_passes_after_a_refusal_also_on_a_hot_line(spark):
    rnd = random.Random(1)
    returns = [(1, 7, 2), (2, 7, 2), (3, 7, 1)] + [(i, 8, rnd.randrange(-1, 5)) for i in range(4, 90)] + [(99, None, 1), (100, 5, 1)]
    lines = [(7, 1, 3, 10), (7, 1, 3, 10), (8, 2, 40, None), (9, 2, -1, 1)]
    r = spark.createDataFrame(returns, "return_id long, order_item_id long, returned_quantity int")
    lines = spark.createDataFrame(lines, "order_item_id long, product_id long, quantity int, price int")
    got = {d.return_id: (d.product_id, d.accepted, d.refund) for d in decide_returns(r, lines, max_group_rows=20, buckets=4).collect()}
    assert [got[i][1] for i in (1, 2, 3)] == [True, False, True]
    assert got == _loop(r.collect(), lines.collect())[0]
