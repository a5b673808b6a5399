"""Rows of any declared table as workbooks, typed by the table's schema.

A workbook's first sheet has a header row of column names, in any order, and one row per
table row; NULLs are blank cells. Every value that fits its column reads back unchanged:
numbers are numeric cells, dates ISO date cells, text keeps blanks and control characters.
Dates are also read from text and from the day numbers that spreadsheet programs store.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from collections.abc import Callable, Iterator
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopledger import schema
from shopledger.sources.exports import _open_folder, qualified
from shopledger.sources.workbooks import parse_money, parse_whole
from shopledger.sources.xlsx import first_sheet_rows, write_workbook

_DAY_ZERO = dt.datetime(1899, 12, 30)  # of the day numbers in workbooks


def parse_moment(text: str) -> tuple[dt.datetime | None, bool]:
    """(value, ok) of a date or time cell: ISO text or a day number."""
    try:
        return dt.datetime.fromisoformat(text.strip()), True
    except ValueError:
        pass
    try:
        return _DAY_ZERO + dt.timedelta(days=float(text)), True
    except (ValueError, OverflowError):
        return None, False


def _parse_date(text: str) -> tuple[dt.date | None, bool]:
    moment, ok = parse_moment(text)
    whole = ok and moment.time() == dt.time()
    return (moment.date() if whole else None), whole


def cell_parser(dtype: T.DataType) -> Callable[[str], tuple]:
    """A function from cell text to (value, ok) for a column type of the declared tables."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        most = 2 ** (63 if isinstance(dtype, T.LongType) else 31) - 1
        return lambda text: parse_whole(text, most)
    if isinstance(dtype, T.DecimalType):
        return parse_money
    if isinstance(dtype, T.DateType):
        return _parse_date
    return parse_moment if isinstance(dtype, T.TimestampNTZType) else lambda text: (text, True)


def write_table_workbooks(rows: DataFrame, name: str, number: str, folder: str) -> DataFrame:
    """Write ``rows`` of table ``name`` as one workbook per value of the column ``number``:
    ``<folder>/<name>/<number>.xlsx``. Returns (path, rows) of the files written.

    The caller's numbering bounds a workbook, which is encoded in one task."""
    columns = schema.table(name).column_names
    target = f"{qualified(rows.sparkSession, folder.rstrip('/'))}/{name}"

    def encode(key: tuple, table: pa.Table) -> pa.Table:
        content = write_workbook(name, columns, list(zip(*[c.to_pylist() for c in table.select(columns).columns])))
        storage, path = _open_folder(target)
        storage.create_dir(path, recursive=True)
        with storage.open_output_stream(f"{path}/{key[0].as_py()}.xlsx") as out:
            out.write(content)
        return pa.table({"path": [f"{target}/{key[0].as_py()}.xlsx"], "rows": pa.array([table.num_rows], pa.int64())})

    return rows.select(number, *columns).groupBy(number).applyInArrow(encode, "path string, rows bigint")


def decode_sheet(content: bytes, name: str) -> tuple[list[tuple[int, dict, list[str]]], list[str]]:
    """(rows, faults) of a workbook for table ``name``. A row is (sheet row, values, names of
    unreadable columns). Faults concern the whole workbook: it can't be read, or its header
    names columns that the table lacks, or one twice."""
    try:
        sheet = first_sheet_rows(content)
    except (zipfile.BadZipFile, ParseError, KeyError, AttributeError, StopIteration, ValueError, IndexError):
        return [], ["not_a_workbook"]
    if not sheet:
        return [], []
    parsers = {c.name: cell_parser(c.dtype) for c in schema.table(name).columns}
    header = sheet[0][1]
    names = list(header.values())
    faults = [f"unknown_column:{n}" for n in names if n not in parsers] + [f"repeated_column:{n}" for n in sorted({n for n in names if names.count(n) > 1})]
    out = []
    for number, cells in sheet[1:]:
        if cells:
            read = {n: parsers[n](cells[at]) for at, n in header.items() if n in parsers and at in cells}
            out.append((number, {n: v for n, (v, _) in read.items()}, [n for n, (_, ok) in read.items() if not ok]))
    return out, faults


def read_table_workbooks(workbooks: DataFrame, name: str) -> DataFrame:
    """The rows of workbooks (workbook, content) for table ``name``: workbook, row_number,
    the table's columns and ``faults``. A workbook's own faults come in a row without
    row_number, as does a workbook without rows."""
    columns = schema.table(name).columns
    fields = [T.StructField("workbook", T.LongType()), T.StructField("row_number", T.LongType())]
    made = T.StructType([*fields, *[T.StructField(c.name, c.dtype) for c in columns], T.StructField("faults", T.ArrayType(T.StringType()))])
    arrow = to_arrow_schema(made)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for number, content in zip(b.column(0).to_pylist(), b.column(1)):
                rows, faults = decode_sheet(content.as_py(), name)
                out = [{"workbook": number, "faults": faults}]
                out += [{"workbook": number, "row_number": n, "faults": [f"unreadable:{c}" for c in bad], **values} for n, values, bad in rows]
                yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return workbooks.select("workbook", "content").repartition("workbook").mapInArrow(decode, made)
