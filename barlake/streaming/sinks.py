"""Idempotent micro-batch sinks for ``foreachBatch`` jobs, and their compaction.

Each micro-batch is written aside and then moved, in one step, to its own
``batch=<id>`` folder, so a folder with that name is always complete. A batch that is
replayed after a restart writes nothing if its folder is there; what a stopped attempt
left aside is never read. A restart neither loses nor repeats rows.

Whenever ``FAN_IN`` batches are complete, ``compact`` merges them into one ``run``
folder, as many runs into a longer one, and so on. A run appears in one step as well, and
readers take the longest runs, so the folders they read grow with the logarithm of the
number of batches, and a row is rewritten no more often than that. Merged folders stay
where they are: replayed batches are recognised by them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

FAN_IN = 8


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed(spark, path: str) -> bool:
    fs, hpath = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def _write_once(df: DataFrame, table: str, folder: str) -> None:
    path = f"{table}/{folder}"
    if committed(df.sparkSession, path):
        return
    aside = f"{table}-unfinished/{uuid.uuid4().hex}"
    df.write.parquet(aside)
    fs, target = _fs(df.sparkSession, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(df.sparkSession, aside)[1], target):
        raise OSError(f"could not move {aside} to {path}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch to ``table`` exactly once."""
    _write_once(df, table, f"batch={batch_id}")


def exists(spark, table: str) -> bool:
    """Whether the table has a batch."""
    fs, hpath = _fs(spark, f"{table}/batch=*")
    return len(fs.globStatus(hpath)) > 0


def next_batch(spark, table: str) -> int:
    """The number after that of the table's last batch, for jobs that are not streams."""
    fs, hpath = _fs(spark, f"{table}/batch=*")
    return max((int(status.getPath().getName().partition("=")[2]) + 1 for status in fs.globStatus(hpath) or ()), default=0)


def current_folders(spark, table: str, first: int = 0, last: float = float("inf")) -> list[str]:
    """The fewest folders that hold the batches from ``first`` to ``last``, each once."""
    fs, hpath = _fs(spark, f"{table}/*=*")
    spans = {}
    for status in fs.globStatus(hpath):
        name = status.getPath().getName()
        if found := re.fullmatch(r"batch=(\d+)|run=(\d+)-(\d+)", name):
            start, end = (int(found[1]),) * 2 if found[1] else (int(found[2]), int(found[3]))
            if first <= start and end <= last:
                spans[start] = max(spans.get(start, (-1, "")), (end, name))
    folders, after = [], -1
    for start, (end, name) in sorted(spans.items()):
        if start > after:
            folders.append(f"{table}/{name}")
            after = end
    return folders


def read_batches(spark, table: str, schema, first: int = 0, last: float = float("inf")) -> DataFrame:
    """The rows of a table that ``compact`` may have merged."""
    folders = current_folders(spark, table, first, last)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark, table: str, schema, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the batches up to ``batch_id``, just written, if it completes a run.

    ``merge`` reduces rows to those that readers need; it must not matter whether it is
    applied once to all rows or first to some of them.
    """
    size = 1
    while (batch_id + 1) % (size * FAN_IN) == 0:
        size *= FAN_IN
    if size > 1:
        first = batch_id + 1 - size
        _write_once(merge(read_batches(spark, table, schema, first, batch_id)), table, f"run={first}-{batch_id}")
