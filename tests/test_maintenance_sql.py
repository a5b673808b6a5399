"""Update and delete jobs against their SQL statements run by DuckDB, on the
small tables and on the odd tables."""

import pytest

from shopledger.plans import deletes, inserts, updates
from shopledger.plans.maintenance_sql import MAINTENANCE_SQL
from tests.helpers import duck, rows_of_spark, rows_of_sql

JOBS = {
    name: getattr(updates, name, None) or getattr(deletes, name, None) or getattr(inserts, name)
    for name in MAINTENANCE_SQL
}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(MAINTENANCE_SQL))
def test_job_matches_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    got = JOBS[name](spark, folder)
    assert rows_of_spark(got) == rows_of_sql(duck(folder), MAINTENANCE_SQL[name])
