"""Results ignore input order and partitioning, and series do not affect each other."""

import numpy as np
import pandas as pd

from barlake.operators.indicators import indicator_table

COLUMNS = ["rsi", "atr", "macd", "macd_signal", "adosc", "obv", "ad", "mfi", "lower", "hammer", "engulfing"]


def _bars(seed, symbol, n):
    # made-up random-walk bars for the test
    rng = np.random.default_rng(seed)
    c = 100 + np.cumsum(rng.normal(0, 1, n))
    o = np.r_[c[0], c[:-1]]
    return pd.DataFrame({"venue": "x", "symbol": symbol,
                         "ts": pd.date_range("2024-01-01", periods=n, freq="min"),
                         "open": o, "high": np.maximum(o, c) + rng.uniform(0, 1, n),
                         "low": np.minimum(o, c) - rng.uniform(0, 1, n), "close": c,
                         "volume": rng.uniform(0, 5, n).round(2)})


def _table(spark, pdf, parts=1, block_rows=300):
    df = spark.createDataFrame(pdf).repartition(parts)
    out = indicator_table(df, block_rows=block_rows).toPandas()
    return out.sort_values(["venue", "symbol", "ts"]).reset_index(drop=True)


def _same(a, b):
    assert len(a) == len(b)
    for c in COLUMNS:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(x), np.isnan(y)), c
        assert np.allclose(x[~np.isnan(x)], y[~np.isnan(y)], rtol=1e-10, atol=1e-10), c


def test_order_and_partitioning_do_not_matter(spark):
    pdf = pd.concat([_bars(1, "A", 1500), _bars(2, "B", 700)])
    base = _table(spark, pdf)
    shuffled = pdf.sample(frac=1.0, random_state=3)
    _same(base, _table(spark, shuffled, parts=7))
    _same(base, _table(spark, pdf, parts=3, block_rows=1000))


def test_series_are_independent(spark):
    a, b = _bars(5, "A", 900), _bars(6, "B", 400)
    together = _table(spark, pd.concat([a, b]))
    alone = pd.concat([_table(spark, a), _table(spark, b)]).sort_values(["venue", "symbol", "ts"])
    _same(together, alone.reset_index(drop=True))


def test_rsi_and_mfi_stay_in_range(spark):
    out = _table(spark, _bars(9, "A", 800))
    for c in ("rsi", "mfi"):
        v = out[c].dropna()
        assert ((v >= 0) & (v <= 100)).all(), c
