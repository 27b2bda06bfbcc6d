"""barlake: market-bar analytics on Spark.

Bars, indicators, candle patterns, rule signals, backtests, model training and
live scoring, written as DataFrame operations that run over any number of
series. A series is one ``(venue, symbol)``; every per-series computation runs
in bounded ``(series, block)`` groups, so one very long series spreads over
many tasks instead of landing in one.
"""

SERIES = ("venue", "symbol")

__all__ = ["SERIES"]
