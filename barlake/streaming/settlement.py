"""Prediction settlement as a stream.

Re-sent predictions are dropped by ``dropDuplicates`` on ``pred_id``, whose
state remembers every id seen (a repeat is dropped however late it comes).
Each micro-batch's scored rows are appended to the prediction log once, and
the hit-rate table gets a new row with the running totals (the previous
totals plus the batch's own counts, so no batch re-reads the log), so its
latest row is the hit rate over everything read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import PREDICTIONS
from barlake.sources import predictions as pr
from barlake.streaming.bars import trigger_options
from barlake.streaming.sinks import exists, write_batch


def run_settlement(spark, source: str, folder: str, once: bool = True,
                   files_per_batch: int | None = None):
    log_table = f"{folder}/prediction_log"
    rate_table = f"{folder}/hit_rate"
    reader = spark.readStream.schema(PREDICTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fresh = reader.parquet(source).dropDuplicates(["pred_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        scored = pr.score(batch)
        write_batch(scored, log_table, batch_id)
        # running totals: the last totals before this batch plus this batch's counts
        mine = spark.read.schema(scored.schema).parquet(f"{log_table}/batch={batch_id}").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("h"))
        if exists(spark, rate_table):
            rates = spark.read.parquet(rate_table).where(F.col("batch") < batch_id)
            last = rates.orderBy(F.desc("after_batch")).limit(1).select("predictions", "hits")
        else:
            last = spark.createDataFrame([], "predictions long, hits long")
        prev = last.agg(F.coalesce(F.sum("predictions"), F.lit(0)).alias("p0"),
                        F.coalesce(F.sum("hits"), F.lit(0)).alias("h0"))
        totals = prev.withColumn("_one", F.lit(1)).join(mine.withColumn("_one", F.lit(1)), "_one").select(
            (F.col("p0") + F.col("n")).cast("long").alias("predictions"),
            (F.col("h0") + F.col("h")).cast("long").alias("hits"))
        rate = totals.withColumn("hit_rate", F.coalesce(
            F.try_divide(F.col("hits").cast("double"), F.col("predictions").cast("double")), F.lit(0.0)))
        write_batch(rate.withColumn("after_batch", F.lit(batch_id).cast("long")), rate_table, batch_id)

    q = (fresh.writeStream.foreachBatch(step).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(**trigger_options(once)).start())
    if once:
        q.awaitTermination()
    return q


def read_log(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/prediction_log").drop("batch")


def latest_hit_rate(spark, folder: str) -> DataFrame:
    rates = spark.read.parquet(f"{folder}/hit_rate")
    last = rates.agg(F.max("after_batch").alias("after_batch"))
    return rates.join(last, "after_batch").select("predictions", "hits", "hit_rate")
