"""Inputs shared by the jobs: clean 1-minute bars, resampled bars, event bars
and their indicator tables, each built from the landed tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.operators.indicators import indicator_table
from barlake.operators.resample import resample
from barlake.schemas import BAR_COLUMNS
from barlake.sources.events import event_bars, read_events
from barlake.sources.minute_bars import clean_bars, read_minute_bars


def clean_minute_bars(spark, data_dir: str) -> DataFrame:
    """The curated 1-minute bars (validated, latest version of each bar)."""
    return clean_bars(read_minute_bars(spark, data_dir))


def ohlcv(spark, data_dir: str) -> DataFrame:
    return clean_bars(read_minute_bars(spark, data_dir), BAR_COLUMNS)


def five_minute_bars(spark, data_dir: str, width: int = 5) -> DataFrame:
    return resample(clean_minute_bars(spark, data_dir), width)


def hourly_event_bars(spark, data_dir: str) -> DataFrame:
    return event_bars(read_events(spark, data_dir))


def minute_indicators(spark, data_dir: str, recursive: bool = True, keep=None) -> DataFrame:
    return indicator_table(ohlcv(spark, data_dir), recursive=recursive, keep=keep)


def five_minute_indicators(spark, data_dir: str, recursive: bool = True, keep=None) -> DataFrame:
    return indicator_table(five_minute_bars(spark, data_dir), recursive=recursive, keep=keep)
