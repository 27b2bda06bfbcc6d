"""Candle patterns on planted bars."""

import random

import pandas as pd
import pytest

from pyspark.sql import functions as F

from barlake.operators.indicators import indicator_table
from barlake.plans.patterns import inside_bar, outside_bar


def _frame(spark, bars, **options):
    n = len(bars)
    pdf = pd.DataFrame(bars, columns=["open", "high", "low", "close"])
    pdf.insert(0, "ts", pd.date_range("2024-01-01", periods=n, freq="5min"))
    pdf.insert(0, "symbol", "S")
    pdf.insert(0, "venue", "v")
    pdf["volume"] = 1.0
    return indicator_table(spark.createDataFrame(pdf), recursive=False, **options).orderBy("ts").toPandas()


def test_engulfing_example(spark):
    # made-up bars: any bar, then a black bar, then a white bar engulfing it
    got = _frame(spark, [(9.0, 9.5, 8.5, 9.2), (10.0, 10.2, 8.8, 9.0), (8.5, 10.8, 8.4, 10.5)])
    assert got["engulfing"].tolist() == [0, 0, 100]
    assert got["negated_engulfing"].tolist()[-1] == -100
    assert got["bullish_engulfing"].tolist()[-1] == 100


def test_engulfing_needs_two_earlier_bars(spark):
    got = _frame(spark, [(10.0, 10.2, 8.8, 9.0), (8.5, 10.8, 8.4, 10.5)])
    assert got["engulfing"].tolist() == [0, 0]


def test_hammer_planted(spark):
    # ten made-up ordinary bars, then a bar with a long lower shadow near the prior low
    bars = [(100.0 + k, 102.0 + k, 99.0 + k, 101.5 + k) for k in range(11)]
    bars.append((109.5, 109.7, 104.0, 109.6))
    got = _frame(spark, bars)
    assert got["hammer"].iloc[-1] == 100
    assert (got["hammer"].iloc[:-1] == 0).all()


def test_inside_and_outside_bars(spark):
    # made-up bars: any bar, one within its range, one beyond that on both sides, one with an equal edge
    bars = [(10.0, 12.0, 8.0, 11.0), (10.0, 11.0, 9.0, 10.0), (10.0, 13.0, 7.0, 8.0), (10.0, 13.0, 8.0, 9.0)]
    got = _frame(spark, bars, patterns={"inside_bar": inside_bar, "outside_bar": outside_bar})
    assert got["inside_bar"].tolist() == [0, 100, 0, 0]
    assert got["outside_bar"].tolist() == [0, 0, -100, 0]


def test_own_patterns_look_back_any_number_of_bars(spark):
    # made-up closes; the pattern compares them with those of a hundred bars before
    rng = random.Random(1)
    closes = [float(rng.randrange(50, 99)) for _ in range(700)]
    rules = {"century": lambda open, high, low, close: F.when(close[0] > close[-100], 7), "never": lambda *prices: F.lit(None)}
    bars = [(c, c + 1, c - 1, c) for c in closes]
    got = _frame(spark, bars, patterns=rules, block_rows=150)
    assert got["century"].tolist() == [7 if i >= 100 and c > closes[i - 100] else 0 for i, c in enumerate(closes)]
    assert set(got["never"]) == {0}
    assert got["engulfing"].equals(_frame(spark, bars)["engulfing"])


@pytest.mark.parametrize("pattern, value, before, fires, misses", [
    ("hanging_man", -100, [], (103, 103.2, 101, 103.1), (102.1, 102.3, 100.1, 102.2)),
    ("inverted_hammer", 100, [], (99.5, 101.5, 99.3, 99.8), (99.8, 101.8, 99.6, 100.1)),
    ("shooting_star", -100, [], (102.5, 104.5, 102.3, 102.8), (101.9, 103.9, 101.7, 102.2)),
    ("dragonfly_doji", 100, [], (100, 100.1, 98, 100), (100, 100.1, 99.7, 100)),
    ("gravestone_doji", 100, [], (100, 102, 99.9, 100), (100, 100.3, 99.9, 100)),
    ("long_line", 100, [], (100, 103.2, 99.8, 103), (100, 102.1, 99.8, 101.9)),
    ("long_line", -100, [], (103, 103.2, 99.8, 100), (103, 104.2, 99.8, 100)),
    ("piercing", 100, [(102, 102.5, 98.5, 99)], (98, 101.5, 97.5, 101), (98, 101.5, 97.5, 100.4)),
    ("dark_cloud", -100, [(100, 104, 99.5, 103.5)], (105, 105.5, 101, 101.5), (105, 105.5, 101, 101.9)),
    ("morning_star", 100, [(102, 102.5, 97.5, 98), (97, 97.6, 96.4, 97.3)], (96.5, 99.6, 96, 99.3), (96.5, 99.6, 96, 99.1)),
    ("evening_star", -100, [(100, 105, 99.5, 104.5), (105, 105.8, 104.8, 105.5)], (106, 106.2, 102, 103), (106, 106.2, 102, 103.3)),
    ("evening_doji_star", -100, [(100, 105, 99.5, 104.5), (105, 105.8, 104.8, 105.2)], (106, 106.2, 102, 103), (106, 106.2, 102, 103.3)),
    ("three_line_strike", 100, [(101, 104, 100, 103), (102, 105, 101, 104)], (105, 105.5, 98, 99), (105, 105.5, 98, 100.5)),
    ("three_line_strike", -100, [(102, 103, 99, 100), (101, 102, 98, 99), (100, 101, 97, 98)], (97, 104, 96, 103), (97, 104, 96, 101.9))])
def test_patterns_fire_and_just_miss(spark, pattern, value, before, fires, misses):
    # made-up bars: equal ones with a body of 2, shadows of 1 and a range of 4, then those of the pattern
    for last, expected in ((fires, value), (misses, 0)):
        bars = [tuple(map(float, bar)) for bar in [(100, 103, 99, 102)] * 12 + before + [last]]
        assert _frame(spark, bars)[pattern].iloc[-1] == expected
