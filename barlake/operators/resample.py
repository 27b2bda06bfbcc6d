"""Wider OHLCV bars from narrower ones.

Buckets are ``[k*width, (k+1)*width)`` counted from the epoch and labelled by
their start. Open is the open of the earliest bar and close the close of the
latest (``min_by``/``max_by`` on ``ts``), high the maximum, low the minimum and
volume the sum. Every one of these is a partial aggregate, so each task reduces
its own rows before the shuffle, and the grouping key includes the bucket, so
a long series spreads over all tasks. Empty buckets produce no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import SERIES


def bucket_start(ts: Column, width_minutes: int) -> Column:
    width_us = width_minutes * 60 * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def resample(bars: DataFrame, width_minutes: int = 5, keys: Sequence[str] = SERIES) -> DataFrame:
    keys = list(keys)
    b = bars.withColumn("_bucket", bucket_start(F.col("ts"), width_minutes))
    out = b.groupBy(*keys, "_bucket").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    )
    return out.select(*keys, F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume")
