"""Streaming jobs run over the landed tables of a data folder.

Each function runs its stream once over everything landed (the ``availableNow``
trigger; in production the same job runs with a 300-second trigger), writing
below a fresh run folder, and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.plans import models
from barlake.schemas import table_path
from barlake.session import run_folder
from barlake.streaming import bars as sbars
from barlake.streaming import indicators as sind
from barlake.streaming import live, settlement


def landed(data_dir: str, name: str) -> str:
    """The landing path of a table, as a file-stream source (a glob over its files)."""
    return table_path(data_dir, name) + "*"


def stream_bar_ingest(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_bar_ingest")
    sbars.run_bar_ingest(spark, landed(data_dir, "minute_bars"), f"{folder}/curated_bars",
                         f"{folder}/quarantine", f"{folder}/checkpoint")
    return sbars.read_curated_stream_table(spark, f"{folder}/curated_bars")


def _closed_bars(spark, data_dir: str, folder: str, delay_minutes: int = 10) -> str:
    table = f"{folder}/closed_bars"
    sbars.run_closed_bars(spark, landed(data_dir, "minute_bars"), table, f"{folder}/checkpoint",
                          delay_minutes)
    return table


def stream_closed_bars(spark, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    folder = run_folder(spark, "stream_closed_bars")
    table = _closed_bars(spark, data_dir, folder, delay_minutes)
    return spark.read.parquet(table)


def stream_indicators(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_indicators")
    closed = _closed_bars(spark, data_dir, f"{folder}/bars")
    table = f"{folder}/indicators"
    sind.run_stream_indicators(spark, closed, table, f"{folder}/checkpoint")
    return spark.read.parquet(table).select(*sind.BAR, *sind.STREAM_COLUMNS)


def _live(spark, data_dir: str, strategy: str, job: str, model_path: str | None = None) -> DataFrame:
    folder = run_folder(spark, job)
    live.run_live(spark, landed(data_dir, "kline_payloads"), folder, strategy, model_path)
    out = "scores" if strategy == "model25" else "signal_log"
    return spark.read.parquet(f"{folder}/{out}").drop("batch")


def live_strategy34_stream(spark, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "strategy34", "live_strategy34_stream")


def live_strategy25_stream(spark, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, "strategy25", "live_strategy25_stream")


def live_model_scoring_stream(spark, data_dir: str) -> DataFrame:
    """Train and save model 2+5 on the history, then score the live bars with it."""
    path, _ = models.train25(models._features25(spark, data_dir), run_folder(spark, "model25"))
    return _live(spark, data_dir, "model25", "live_model_scoring_stream", path)


def prediction_settlement_stream(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "prediction_settlement_stream")
    settlement.run_settlement(spark, landed(data_dir, "predictions"), folder)
    return settlement.read_log(spark, folder)
