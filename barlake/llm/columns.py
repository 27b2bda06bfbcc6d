"""Apply a Python function to every text of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE = 128


def per_text(column: str | Column, fn: Callable, kind: pa.DataType, once: bool = False) -> Column:
    """Column of ``fn(value)`` for each value (None for null), with values of type ``kind``.

    With ``once``, filters on the result stay where they are written, and other Python
    functions read it instead of having it worked out again as a part of them.
    """
    def run(values: pa.Array) -> pa.Array:
        # a batch can hold thousands of texts; few results at a time exist as Python objects
        parts = (values[i:i + SLICE] for i in range(0, len(values), SLICE))
        return pa.concat_arrays([pa.array([fn(v.as_py()) for v in part], kind) for part in parts] or [pa.array([], kind)])

    mapped = F.arrow_udf(run, from_arrow_type(kind))
    return (mapped.asNondeterministic() if once else mapped)(column)
