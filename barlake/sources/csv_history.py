"""Exported price history in CSV files.

Exports differ in the order and the number of their columns, so each file's columns are
found by the names in its own first line. Files with the same first line are read
together, and their fields are turned into the declared types. Fields may be quoted and then hold commas, line ends and
doubled quotes. Times without a zone are UTC, whatever the session's zone.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schemas import MINUTE_BARS

#: Columns that every file must have; venue and symbol too, unless the caller gives them.
REQUIRED = ("timestamp", "open", "high", "low", "close", "volume")

#: Stands for a quoted field without text, which is an empty text but no number.
EMPTY = "\0"
OPTIONS = {"header": True, "multiLine": True, "escape": '"', "emptyValue": EMPTY, "ignoreMissingFiles": False,
           "enforceSchema": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}


def first_lines(spark, path: str) -> dict[str, list[str]]:
    """The files below ``path``, by their first line."""
    lines = spark.read.option("ignoreMissingFiles", False).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_block_start").alias("start"))
    heads = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("head"))
    grouped = heads.groupBy("head").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {row["head"]: [unquote(file) for file in row["files"]] for row in grouped.collect()}


def typed(text: Column, kind: T.DataType) -> Column:
    """A field's value; null if it is missing or doesn't fit the type."""
    if kind == T.StringType():
        return F.when(text == EMPTY, "").otherwise(text)
    if kind == T.TimestampType():
        return F.coalesce(*[F.concat(text, F.lit(end)).try_cast(kind) for end in ("Z", "T00:00:00Z", "")])
    return text.try_cast(kind)


def read_csv_history(spark, path: str, venue: str | None = None, symbol: str | None = None) -> DataFrame:
    """Rows of all CSV files below ``path`` as raw minute bars, ``ts`` from the column ``timestamp``.

    ``venue`` and ``symbol`` fill these columns for files of a single series that lack
    them. Other columns of minute bars are null where a file lacks them; further columns
    are left out. ``unreadable`` holds the text of a row of which a value does not fit its
    type or that has too few or too many fields, and is null for all others. A missing
    path, files without any line and a missing required column are errors.
    """
    given = {name: value for name, value in (("venue", venue), ("symbol", symbol)) if value is not None}
    types = {"timestamp" if f.name == "ts" else f.name: f.dataType for f in MINUTE_BARS.fields}
    tables = []
    for head, files in first_lines(spark, path).items():
        names = [name.strip() for name in next(csv.reader([head.removeprefix("\ufeff")]), [])]
        missing = [name for name in ("venue", "symbol", *REQUIRED) if name not in names and name not in given]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        # places stand for names, so that columns which are not used may have any name, even twice
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(f"{schema}, unreadable string").options(**OPTIONS).csv(files)
        texts = {name: F.col(f"c{names.index(name)}") for name in types if name in names}
        wrong = [text.isNotNull() & (text != EMPTY) & typed(text, types[name]).isNull() for name, text in texts.items()]
        whole = F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in rows.columns[:-1]])
        values = [typed(texts[name], kind) if name in texts else F.lit(given.get(name)).cast(kind) for name, kind in types.items()]
        tables.append(rows.select(*[value.alias(f.name) for value, f in zip(values, MINUTE_BARS.fields)],
                                  F.coalesce("unreadable", F.when(reduce(or_, wrong), whole)).alias("unreadable")))
    if not tables:
        raise FileNotFoundError(f"no lines in {path}")
    history = tables[0]
    for table in tables[1:]:
        history = history.unionByName(table)
    return history
