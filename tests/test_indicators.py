"""Indicators against loop versions written from their definitions."""

import numpy as np
import pandas as pd
import pytest
from brute import series_indicators

from barlake.operators.indicators import indicator_table
from barlake.plans.common import ohlcv

COLUMNS = ["rsi", "atr", "mean_atr", "macd", "macd_signal", "adosc", "ma5", "ma20", "lower", "upper",
           "volume_ma20", "obv", "ad", "mfi", "bop", "next_return"]


def _compare(got: pd.DataFrame, exp: pd.DataFrame, tol=1e-9):
    m = exp.merge(got, on=["venue", "symbol", "ts"], suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got)
    assert (m["i_e"] == m["i_g"]).all()
    for col in COLUMNS:
        a = m[f"{col}_e"].astype("float64")
        b = m[f"{col}_g"].astype("float64")
        assert (a.isna() == b.isna()).all(), col
        rel = ((a - b).abs() / (1 + a.abs())).max()
        assert not rel > tol, (col, rel)


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    parts = [series_indicators(g.sort_values("ts").reset_index(drop=True))
             for _, g in pdf.groupby(["venue", "symbol"])]
    return pd.concat(parts)


def test_minute_bars_match_loops(spark, sf001):
    bars = ohlcv(spark, sf001).cache()
    exp = _expected(bars.toPandas())
    got = indicator_table(bars, block_rows=96).toPandas()
    _compare(got, exp)


def _walk(n, seed, symbol="LONG"):
    # made-up random-walk bars for the test
    rng = np.random.default_rng(seed)
    c = 100 + np.cumsum(rng.normal(0, 1, n))
    o = np.r_[c[0], c[:-1]]
    return pd.DataFrame({
        "venue": "x", "symbol": symbol, "ts": pd.date_range("2024-01-01", periods=n, freq="min"),
        "open": o, "high": np.maximum(o, c) + rng.uniform(0, 1, n),
        "low": np.minimum(o, c) - rng.uniform(0, 1, n), "close": c, "volume": rng.uniform(1, 10, n)})


@pytest.mark.parametrize("block_rows", [700, 2048])
def test_long_series_split_into_blocks(spark, block_rows):
    # a made-up random walk longer than the block size, so blocks start mid-series
    pdf = pd.concat([_walk(4000, 1), _walk(900, 2, "SHORT")])
    got = indicator_table(spark.createDataFrame(pdf), block_rows=block_rows).toPandas()
    _compare(got, _expected(pdf))


def test_rsi_remembers_moves_before_a_long_run_of_equal_closes(spark):
    # made up: a walk, then equal closes across the edges of blocks, then one more move
    pdf = _walk(3500, 3)
    pdf.loc[900:3300, "close"] = pdf["close"][900]
    exp = _expected(pdf)
    assert exp["rsi"].iloc[3000] > 1
    for block_rows, back in ((1024, 64), (2048, 64), (650, 640), (300, 40)):
        got = indicator_table(spark.createDataFrame(pdf), block_rows=block_rows, back=back).toPandas()
        m = exp.merge(got, on="ts", suffixes=("_e", "_g"))
        assert np.allclose(m["rsi_e"].astype(float), m["rsi_g"].astype(float), rtol=1e-9, equal_nan=True), block_rows


def test_averages_continue_through_a_long_quiet_run(spark):
    # made up: a walk, then flat bars without volume across the edges of blocks
    pdf = _walk(3000, 4)
    quiet = slice(700, 2990)
    for col in ("open", "high", "low", "close"):
        pdf.loc[quiet, col] = pdf["close"][700]
    pdf.loc[quiet, "volume"] = 0.0
    exp = _expected(pdf)
    for block_rows in (512, 1500):
        got = indicator_table(spark.createDataFrame(pdf), block_rows=block_rows).toPandas()
        _compare(got, exp)
        run = got.sort_values("ts").iloc[720:2990]
        # the slower average is the last to arrive, so its side decides
        assert run["adosc"].map(np.sign).nunique() == run["macd"].map(np.sign).nunique() == 1
        assert np.sign(run["adosc"].iloc[0]) == np.sign(exp["adosc"].iloc[740]) != 0


def _bars(spark, closes, volumes=None, highs=None, lows=None):
    n = len(closes)
    volumes = volumes or [1.0] * n
    pdf = pd.DataFrame({"venue": "v", "symbol": "S", "ts": pd.date_range("2024-01-01", periods=n, freq="min"),
                        "open": closes, "high": highs or closes, "low": lows or closes,
                        "close": closes, "volume": volumes})
    return spark.createDataFrame(pdf)


def test_obv_example(spark):
    got = indicator_table(_bars(spark, [10.0, 11.0, 11.0, 9.0], [5.0, 3.0, 4.0, 2.0])).orderBy("ts").toPandas()
    assert got["obv"].tolist() == [5, 8, 8, 6]


def test_rsi_of_rising_closes(spark):
    got = indicator_table(_bars(spark, [float(x) for x in range(1, 21)])).orderBy("ts").toPandas()
    assert got["rsi"].isna().sum() == 14
    assert (got["rsi"].dropna() == 100).all()


def test_flat_series_is_zero_once_defined(spark):
    got = indicator_table(_bars(spark, [5.0] * 40)).orderBy("ts").toPandas()
    for col in ("rsi", "atr", "macd", "ad", "bop"):
        assert (got[col].dropna() == 0).all(), col
    assert got["rsi"].notna().sum() == 26


def test_later_bars_change_no_earlier_value(spark):
    pdf = _walk(300, 5)
    full = indicator_table(spark.createDataFrame(pdf)).toPandas().set_index("ts").sort_index()
    part = indicator_table(spark.createDataFrame(pdf.iloc[:200])).toPandas().set_index("ts").sort_index()
    for col in ("rsi", "macd", "adosc", "obv", "mfi"):
        a, b = part[col].astype(float), full[col].iloc[:200].astype(float)
        assert np.allclose(a.fillna(-1), b.fillna(-1), rtol=1e-12), col
