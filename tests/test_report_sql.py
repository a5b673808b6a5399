"""Every read-only report equals its SQL statement run by DuckDB, on the small
tables and on the odd tables with NULLs, copies and repeated keys."""

import pytest

from shopledger import jobs
from shopledger.operators.report_sql import REPORT_SQL
from shopledger.plans import quality_jobs, stock_jobs
from tests.helpers import duck, ordered_rows_of_spark, ordered_rows_of_sql, rows_of_spark, rows_of_sql

JOBS = {name: getattr(jobs, name, None) for name in REPORT_SQL}
JOBS["oversold_products"] = stock_jobs.oversold_products
JOBS["dedupe_order_lines"] = quality_jobs.dedupe_order_lines

# Reports whose row order is part of the result; their sort keys are unique.
ORDERED = {
    "store_revenue",
    "customer_spending",
    "top_selling_products",
    "monthly_sales_report",
    "monthly_sales_at_list_price",
    "monthly_sales_pivot",
}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    got = JOBS[name](spark, folder)
    con = duck(folder)
    assert rows_of_spark(got) == rows_of_sql(con, REPORT_SQL[name])
    if name in ORDERED:
        assert ordered_rows_of_spark(got) == ordered_rows_of_sql(con, REPORT_SQL[name])
