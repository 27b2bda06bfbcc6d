"""Session settings and the shared work folder.

Jobs that persist tables (curated bars, logs, models, stream checkpoints) write
below one work root. On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the session. Only when the setting is
absent in a session on one machine (a laptop or a test run) is a private folder
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Tables of up to so many rows, some 50 MB, are sent to all executors when they are joined.
BROADCAST_ROWS = 500_000

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "barlake", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC clock, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` (or a directory already registered with the
    context). When neither is set, a session on one machine gets a private folder;
    on a cluster that is an error, since executors would write to their own disks.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        # the context appends a random child folder to the directory it was given
        return jdir.get().rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="barlake-")
    spark.sparkContext.setCheckpointDir(local)
    try:
        spark.conf.set("spark.checkpoint.dir", local)
    except Exception:
        pass  # some sessions refuse core settings at run time; the context keeps the folder
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the work root.

    Each run writes into its own folder, so no run ever deletes or overwrites
    another run's output.
    """
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as a parquet table in the work folder and continue from it.

    Used where one intermediate result feeds several branches of a plan (for
    example an indicator table that is both aggregated into thresholds and
    joined with them), so it is computed once, and to cut long lineages so a
    lost executor does not recompute them. The table lives in the shared
    checkpoint folder, never on a machine-local disk of a cluster.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df):
    """Write a small table, for example with one row per series, to join it with a large one.

    The join sends it to all executors, so the large table is not shuffled and no key's rows
    meet in one task. With more than ``BROADCAST_ROWS`` rows it is joined like any other table.
    """
    table = materialize(df)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
