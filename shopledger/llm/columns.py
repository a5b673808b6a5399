"""New columns computed from texts in Python, with all other columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_ARROW = {"double": pa.float64(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, since texts, and what is made of them, can be large."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def add_from_text(docs: DataFrame, new: dict[str, str], compute: Callable[[list], tuple]) -> DataFrame:
    """``docs`` with the columns ``new`` (name: type), which ``compute`` returns for a list of texts.

    Other columns pass as Arrow data, so that large ids stay exact beside missing ones. A
    column of ``docs`` that has the name of a new one gives way to it."""
    docs = docs.drop(*new)
    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, T._parse_datatype_string(t)) for n, t in new.items()]])
    at, names, types = docs.columns.index("text"), [*docs.columns, *new], [_ARROW[t] for t in new.values()]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            made = compute(b.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns, *[pa.array(v, t) for v, t in zip(made, types)]], names=names)

    return docs.mapInArrow(added, schema)
