"""The signal log: normalisation of the shared log, appends without repeats,
and export.

Live jobs write the log in two time conventions (UTC text, and Singapore time
with ``+08:00``) and log a refreshed bar again. The normalised log holds one
row per ``(venue, symbol, ts, type, trigger)`` with ``ts`` a UTC instant, the
greatest price seen and the number of writes merged. Merging is a partial
aggregate keyed by the signal, so it scales with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import SIGNAL_LOG, SIGNAL_LOG_RAW, read_table

LOG_KEY = ["venue", "symbol", "ts", "type", "trigger"]
LOG_COLUMNS = [f.name for f in SIGNAL_LOG.fields]

UTC_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+08:00$"


def read_signal_log(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_log", SIGNAL_LOG_RAW)


def parsed_time(text: F.Column) -> F.Column:
    """UTC instant of a log time, or NULL when the text has neither form.

    The fields are read from the text and placed in their zone explicitly, so
    the result does not depend on the session time zone.
    """
    def part(start: int, length: int) -> F.Column:
        return F.substring(text, start, length).cast("int")

    def instant(zone: str) -> F.Column:
        return F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    part(18, 2), F.lit(zone))

    return (F.when(text.rlike(UTC_PATTERN), instant("UTC"))
            .when(text.rlike(LOCAL_PATTERN), instant("Asia/Singapore")))


def with_parsed_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parsed_time(F.col("signal_time")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Log rows whose time parses in neither convention."""
    return with_parsed_time(raw).where(F.col("ts").isNull()).drop("ts")


def normalize(raw: DataFrame) -> DataFrame:
    parsed = with_parsed_time(raw).where(F.col("ts").isNotNull())
    parsed = parsed.withColumn("trigger", F.coalesce(F.col("trigger"), F.lit("")))
    return (parsed.groupBy(*LOG_KEY)
            .agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("writes"))
            .select(*LOG_COLUMNS))


def new_entries(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows (venue, symbol, ts, type, price, trigger) not yet in the log, once each."""
    fresh = (rows.withColumn("trigger", F.coalesce(F.col("trigger"), F.lit("")))
             .groupBy(*LOG_KEY).agg(F.max("price").alias("price"))
             .withColumn("writes", F.lit(1).cast("long")))
    return fresh.join(log.select(*LOG_KEY), LOG_KEY, "left_anti").select(*LOG_COLUMNS)


def append(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The log after appending ``rows``: old rows as they were, plus the new ones."""
    return (log.withColumn("origin", F.lit("log"))
            .unionByName(new_entries(log, rows).withColumn("origin", F.lit("new"))))


def write_log(log: DataFrame, path: str) -> str:
    log.write.mode("errorifexists").parquet(path)
    return path


def append_to_stored_log(spark, path: str, rows: DataFrame) -> DataFrame:
    """Append only the new rows to the stored log at ``path``; returns the log."""
    stored = spark.read.schema(SIGNAL_LOG).parquet(path)
    fresh = new_entries(stored, rows)
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(SIGNAL_LOG).parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV files with a header."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path
