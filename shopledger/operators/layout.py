"""File layouts that let lookups by several columns read few files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ids import sequential_ids
from shopledger.sources.tables import stage


def grid_layout(rows: DataFrame, first: str, second: str, key: str, cuts: int = 8) -> DataFrame:
    """``rows`` with ``file_number``, from 0 to ``cuts`` squared less one, for files of equal size.

    Rows are cut into ``cuts`` slabs along ``first``, and each slab into ``cuts`` files along
    ``second``. A value of either column then lies in about one file in ``cuts``. Cuts go by
    rank, so a value with very many rows spans several files and none grows. ``key`` is unique."""
    rows = stage(rows, "to_lay_out")
    n = rows.count()
    slab = F.expr(f"CAST((place * {cuts}) div {max(n, 1)} AS INT)")
    slabs = sequential_ids(rows.select(key, first, second), [first, key], "place", start=0).select(key, second, slab.alias("slab"))
    placed = sequential_ids(slabs, ["slab", second, key], "place", start=0)
    number = F.expr(f"CAST((place * {cuts * cuts}) div {max(n, 1)} AS INT)").alias("file_number")
    return rows.join(placed.select(key, number), key)
