"""Hourly stand-in price bars built from a generic event table.

Each event type is a series. Ordered by ``(ts, event_id)``, tick ``t`` has the
price ``(5000000 + sum of (round(value*100) - 5000) up to t) / 100`` and the
volume ``k + 1`` from ``props`` ``{"k": k}``. Sums are taken in integer cents.

A running sum over one event type would need the whole type in one task, so
the sum is composed from bounded pieces instead: ticks are grouped into
one-minute slices, each slice gets its own running sum (with its maximum and
minimum) in a window over that slice only, and slices and hours are then
stacked by prefix sums over the small per-slice and per-hour tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.resample import bucket_start
from barlake.schemas import EVENTS, read_table

BASE_CENTS = 5_000_000
STEP_OFFSET = 5_000


def read_events(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events", EVENTS)


def event_ticks(events: DataFrame) -> DataFrame:
    """Usable ticks: symbol, ts, event_id, price step in cents, tick volume."""
    k_text = F.get_json_object(F.col("props"), "$.k")
    usable = (F.col("ts").isNotNull() & F.col("value").isNotNull() & F.col("event_type").isNotNull()
              & k_text.rlike(r"^-?[0-9]+$"))
    return (events.where(usable)
            .select(F.col("event_type").alias("symbol"), "ts", "event_id",
                    (F.round(F.col("value") * 100).cast("long") - F.lit(STEP_OFFSET)).alias("step"),
                    (k_text.cast("long") + 1).cast("double").alias("tick_volume")))


def event_bars(events: DataFrame, width_minutes: int = 60, slice_seconds: int = 60) -> DataFrame:
    ticks = (event_ticks(events)
             .withColumn("bar", bucket_start(F.col("ts"), width_minutes))
             .withColumn("slice", F.floor(F.unix_micros("ts") / F.lit(slice_seconds * 1_000_000)).cast("long")))
    w_slice = Window.partitionBy("symbol", "slice").orderBy("ts", "event_id")
    run = F.sum("step").over(w_slice.rowsBetween(Window.unboundedPreceding, 0))
    # repeated events share (ts, event_id); the tick position from the same
    # window decides which running value is the first
    slices = (ticks.withColumn("run", run).withColumn("pos", F.row_number().over(w_slice))
              .groupBy("symbol", "bar", "slice")
              .agg(F.min_by("run", "pos").alias("first_run"),
                   F.sum("step").alias("slice_sum"),
                   F.max("run").alias("max_run"),
                   F.min("run").alias("min_run"),
                   F.sum("tick_volume").alias("volume")))
    # offset of each slice inside its bar, from the slices before it
    w_bar = Window.partitionBy("symbol", "bar").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("in_bar", F.coalesce(F.sum("slice_sum").over(w_bar), F.lit(0)))
    bars = (slices.groupBy("symbol", "bar")
            .agg(F.min_by(F.col("in_bar") + F.col("first_run"), F.col("slice")).alias("open_run"),
                 F.max(F.col("in_bar") + F.col("max_run")).alias("high_run"),
                 F.min(F.col("in_bar") + F.col("min_run")).alias("low_run"),
                 F.sum("slice_sum").alias("bar_sum"),
                 F.sum("volume").alias("volume")))
    # offset of each bar from all earlier bars of the symbol
    w_sym = Window.partitionBy("symbol").orderBy("bar").rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumn("base", F.lit(BASE_CENTS) + F.coalesce(F.sum("bar_sum").over(w_sym), F.lit(0)))

    def price(run_col: str):
        return ((F.col("base") + F.col(run_col)).cast("double") / F.lit(100.0))

    return bars.select(
        F.lit("events").alias("venue"), "symbol", F.col("bar").alias("ts"),
        price("open_run").alias("open"), price("high_run").alias("high"),
        price("low_run").alias("low"), price("bar_sum").alias("close"),
        "volume")
