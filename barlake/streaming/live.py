"""Live jobs over landed poller responses.

The closed 5-minute bars of each micro-batch of ``kline_payloads`` files continue their
series (``streaming.indicators.continued_bars``): a bar that many polls return is
evaluated once, and no stored bars are read. Strategy signals go to the signal log and
model scores to the score table. Every output is written once per batch id, so a restart
adds nothing twice.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import rules
from barlake.operators import ml
from barlake.schemas import KLINE_PAYLOADS
from barlake.sources import klines as kl
from barlake.streaming.bars import trigger_options
from barlake.streaming.indicators import BAR, accepted_indicators, continued_bars
from barlake.streaming.sinks import write_batch

RETRY_SECONDS = 60
RULE_KEEP = ["close_1", "lower", "lower_1", "volume", "volume_ma20", "hammer", "shooting_star", "engulfing"]


def keep_live(start, pause: float = RETRY_SECONDS) -> None:
    """Run the streaming query that ``start()`` returns until it is stopped.

    When it fails, it is started again from its checkpoint after ``pause`` seconds.
    """
    while True:
        try:
            return start().awaitTermination()
        except StreamingQueryException:
            time.sleep(pause)


def payload_stream(spark, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(KLINE_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def signal_rows(ind: DataFrame, strategy: str) -> DataFrame:
    if strategy == "strategy34":
        frame = ind.withColumns(rules.strategy34(rules.relaxed_rules()))
    else:
        frame = ind.withColumns(rules.strategy25())
    return frame.where(F.col("signal") == 1).select(
        "venue", "symbol", "ts", F.lit("bullish").alias("type"), F.col("close").alias("price"), "trigger")


def run_live(spark, source: str, folder: str, strategy: str, model_path: str | None = None,
             once: bool = True, files_per_batch: int | None = None):
    """Run a live job; ``strategy`` is 'strategy34', 'strategy25' or 'model25'."""
    output = f"{folder}/signal_log" if strategy != "model25" else f"{folder}/scores"
    model = PipelineModel.load(model_path) if model_path else None

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ind = accepted_indicators(batch, RULE_KEEP)
        if strategy == "model25":
            rows = ind.select(*BAR, F.col("macd_hist").alias("macd_diff"), "rsi", "macd", "macd_signal",
                              "rsi_lag1", "rsi_lag2", F.col("macd_hist_lag1").alias("macd_diff_lag1"),
                              F.col("macd_hist_lag2").alias("macd_diff_lag2"), "engulfing")
            complete = F.lit(True)
            for f in ml.FEATURES25:
                complete = complete & F.col(f).isNotNull()
            scored = ml.predict(model, rows.where(complete), positive=1, negative=0)
            write_batch(scored.select("venue", "symbol", "ts", F.col("p_positive").alias("probability")),
                        output, batch_id)
        else:
            write_batch(signal_rows(ind, strategy), output, batch_id)
        batch.unpersist()

    klines = kl.typed_klines(payload_stream(spark, source, files_per_batch))
    closed = klines.where((F.col("interval") == "5m") & ~F.col("is_forming"))
    q = (continued_bars(closed, ["fetched_at", "fetch_id"]).writeStream.foreachBatch(step)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(**trigger_options(once)).start())
    if once:
        q.awaitTermination()
    return q
