"""Streaming bar ingest and closed 5-minute bars.

``run_bar_ingest`` reads a landing folder of minute-bar files as a stream
(declared schema), writes invalid rows to the quarantine and upserts the valid
ones into the curated table. The curated table is kept merge-on-read: each
micro-batch lands its reduced rows as one batch folder, older batches are merged into
runs, and readers keep the latest version of each bar (``minute_bars.latest_versions``). That reduction is
associative and commutative, so the table does not depend on batch boundaries
and a replayed batch changes nothing.

``closed_bars_stream`` builds 5-minute bars with a watermark: a bucket is
emitted once, when the watermark (latest bar time read minus the delay) passes
its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import MINUTE_BARS
from barlake.sources import minute_bars as mb
from barlake.streaming.sinks import compact, read_batches, write_batch

POLL_SECONDS = 300


def trigger_options(once: bool) -> dict:
    return {"availableNow": True} if once else {"processingTime": f"{POLL_SECONDS} seconds"}


def minute_bar_stream(spark, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MINUTE_BARS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_bar_ingest(spark, source: str, table: str, quarantine: str, checkpoint: str,
                   once: bool = True, files_per_batch: int | None = None):
    """Ingest landing files into the curated table and the quarantine."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(mb.quarantine(batch), quarantine, batch_id)
        write_batch(mb.latest_versions(mb.valid_rows(batch)), table, batch_id)
        compact(spark, table, MINUTE_BARS, batch_id, mb.latest_versions)
        batch.unpersist()

    q = (minute_bar_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(once)).start())
    if once:
        q.awaitTermination()
    return q


def read_curated_stream_table(spark, table: str) -> DataFrame:
    """The curated bars: the latest version of each bar over all landed batches."""
    return mb.latest_versions(read_batches(spark, table, MINUTE_BARS)).select(*mb.RAW_COLUMNS)


def closed_bars_stream(stream: DataFrame, width_minutes: int = 5, delay_minutes: int = 10) -> DataFrame:
    """Closed bars of ``width_minutes`` from a raw minute-bar stream.

    Rows are validated and symbols normalised; repeated versions of a minute
    are reduced first (latest ``ingested_at``, then volume, then close), and
    buckets are emitted once the watermark passes them. Minutes stay open as long as
    their bucket, so late minutes and corrections count until it closes.
    """
    valid = mb.valid_rows(stream).withWatermark("ts", f"{delay_minutes} minutes")
    order = F.struct("ingested_at", "volume", "close")
    minute = (valid.groupBy("venue", "symbol", F.window("ts", f"{width_minutes} minutes"),
                            F.unix_seconds("ts").alias("at"))
              .agg(F.max_by(F.struct("open", "high", "low", "close", "volume"), order).alias("v"))
              .select("venue", "symbol", "window", "at", "v.*"))
    buckets = (minute.groupBy("venue", "symbol", "window")
               .agg(F.min_by("open", "at").alias("open"), F.max("high").alias("high"),
                    F.min("low").alias("low"), F.max_by("close", "at").alias("close"),
                    F.sum("volume").alias("volume")))
    return buckets.select("venue", "symbol", F.col("window.start").alias("ts"),
                          "open", "high", "low", "close", "volume")


def run_closed_bars(spark, source: str, table: str, checkpoint: str, delay_minutes: int = 10,
                    once: bool = True, files_per_batch: int | None = None):
    bars = closed_bars_stream(minute_bar_stream(spark, source, files_per_batch), 5, delay_minutes)
    q = (bars.writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(once)).start())
    if once:
        q.awaitTermination()
    return q
