"""The constraint checks against their SQL statements run by DuckDB, on the
small tables and on the odd tables with NULLs, copies and repeated keys."""

import pytest

from shopledger.operators.quality_sql import QUALITY_SQL
from shopledger.plans import quality_jobs
from tests.helpers import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_check_matches_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    got = getattr(quality_jobs, name)(spark, folder)
    assert rows_of_spark(got) == rows_of_sql(duck(folder), QUALITY_SQL[name])
