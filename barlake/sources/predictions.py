"""Prediction scoring: the prediction log, the hit rate and settlement against
the next bar.

A prediction is directional when its label starts with ``UP`` or ``DOWN``
exactly as written. Its return is ``(close_now - close_prev) / close_prev``;
it hits when the label is exactly ``UP`` with a positive return or exactly
``DOWN`` with a negative one, so ``UP_STRONG`` is logged but never hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import PREDICTION_LOG, PREDICTIONS, read_table

LOG_COLUMNS = [f.name for f in PREDICTION_LOG.fields]


def read_predictions(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions", PREDICTIONS)


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """One row per ``pred_id``; repeats of an id are copies, so any one is kept."""
    return preds.dropDuplicates(["pred_id"])


def score(preds: DataFrame) -> DataFrame:
    """The prediction log rows of directional, scorable predictions."""
    label = F.col("prediction")
    ret = F.try_divide(F.col("close_now") - F.col("close_prev"), F.col("close_prev"))
    directional = label.startswith("UP") | label.startswith("DOWN")
    scored = (preds.withColumn("return", ret)
              .where(F.coalesce(directional, F.lit(False)) & F.col("return").isNotNull()
                     & ~F.isnan("return")))
    hit = (((label == "UP") & (F.col("return") > 0)) | ((label == "DOWN") & (F.col("return") < 0)))
    return scored.withColumn("hit", F.when(hit, 1).otherwise(0).cast("int")).select(*LOG_COLUMNS)


def hit_rate(log: DataFrame) -> DataFrame:
    """One row: count, hits and their ratio; 0, 0, 0.0 for an empty log."""
    agg = log.agg(F.count(F.lit(1)).alias("predictions"),
                  F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("hits"))
    return agg.withColumn("hit_rate", F.coalesce(
        F.try_divide(F.col("hits").cast("double"), F.col("predictions").cast("double")), F.lit(0.0)))


def settle_on_next_bar(preds: DataFrame, bars: DataFrame) -> DataFrame:
    """Pair each prediction with the next bar after its ``ts`` in its series.

    Predictions and bars are unioned and ordered per (series, bar time); each
    prediction takes the first bar that follows it. Both sides are sorted
    together by a range-partitioned window on (series, time block), with the
    following block's first bar brought in from a small per-block table, so no
    task holds a whole series.
    """
    day_us = 86_400 * 1_000_000
    p = preds.select("pred_id", "venue", "symbol", "ts", "prediction", "close_now",
                     F.lit(1).alias("_kind"))
    b = bars.select(F.lit(None).cast("long").alias("pred_id"), "venue", "symbol", "ts",
                    F.lit(None).cast("string").alias("prediction"),
                    F.col("close").alias("close_now"), F.lit(0).alias("_kind"))
    both = p.unionByName(b).withColumn("_blk", F.floor(F.unix_micros("ts") / day_us).cast("long"))
    # a bar "follows" a prediction only when its ts is strictly greater, so at
    # equal ts bars (kind 0) sort before predictions (kind 1)
    w = (Window.partitionBy("venue", "symbol", "_blk").orderBy("ts", F.asc("_kind"))
         .rowsBetween(1, Window.unboundedFollowing))
    nxt = F.min_by(F.struct(F.col("ts"), F.col("close_now")),
                   F.when(F.col("_kind") == 0, F.col("ts"))).over(w)
    both = both.withColumn("_next", nxt)
    first_bar = (b.withColumn("_blk", F.floor(F.unix_micros("ts") / day_us).cast("long"))
                 .groupBy("venue", "symbol", "_blk")
                 .agg(F.min_by(F.struct("ts", "close_now"), "ts").alias("_first")))
    # every block that holds a prediction, with or without bars
    pred_blocks = (both.where(F.col("_kind") == 1).select("venue", "symbol", "_blk").distinct()
                   .withColumn("_first", F.lit(None).cast(first_bar.schema["_first"].dataType)))
    blocks = (first_bar.unionByName(pred_blocks).groupBy("venue", "symbol", "_blk")
              .agg(F.first("_first", ignorenulls=True).alias("_first")))
    wf = Window.partitionBy("venue", "symbol").orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    later = F.min_by("_first", F.when(F.col("_first").isNotNull(), F.col("_blk"))).over(wf)
    blocks = blocks.withColumn("_later", later)
    preds_only = both.where(F.col("_kind") == 1).join(
        blocks.select("venue", "symbol", "_blk", "_later"), ["venue", "symbol", "_blk"], "left")
    # the next bar is inside the block if one follows there, else the first bar of a later block
    nxt_bar = F.coalesce(F.col("_next"), F.col("_later"))
    out = preds_only.select(
        "pred_id", "venue", "symbol", "ts", "prediction", "close_now",
        nxt_bar["ts"].alias("next_ts"), nxt_bar["close_now"].alias("next_close"))
    ret = F.try_divide(F.col("next_close") - F.col("close_now"), F.col("close_now"))
    return out.withColumn("outcome_return", F.when(F.col("close_now") != 0, ret))
