"""Bar sources checked against SQL on DuckDB and against hand-worked cases."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators.indicators import indicator_table
from barlake.operators.resample import resample
from barlake.schemas import KLINE_PAYLOADS
from barlake.sources import klines
from barlake.sources import minute_bars as mb
from barlake.sources.csv_history import read_csv_history


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("minute_bars", "events", "signal_log", "predictions", "kline_payloads"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(df, key):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c], utc=True)
    return df.sort_values(key).reset_index(drop=True)


def test_resample_example(spark):
    rows = [("v", "S", pd.Timestamp("2024-01-01 00:00").to_pydatetime(), 10.0, 12.0, 9.0, 11.0, 1.0),
            ("v", "S", pd.Timestamp("2024-01-01 00:04").to_pydatetime(), 11.0, 15.0, 10.0, 14.0, 2.0),
            ("v", "S", pd.Timestamp("2024-01-01 00:10").to_pydatetime(), 14.0, 14.0, 13.0, 13.0, 5.0)]
    df = spark.createDataFrame(rows, "venue string, symbol string, ts timestamp, open double, high double, "
                                     "low double, close double, volume double")
    got = resample(df, 5).orderBy("ts").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == [(10, 15, 9, 14, 3), (14, 14, 13, 13, 5)]


def test_csv_history_feeds_indicators_and_own_patterns(spark, tmp_path):
    # made-up history of three bars
    (tmp_path / "history.csv").write_text("timestamp,open,high,low,close,volume\n2024-05-01 00:00:00,1,3,1,2,5\n"
                                          "2024-05-01 00:01:00,2,4,2,3,6\n2024-05-01 00:02:00,3,3,1,1,7\n")
    bars = read_csv_history(spark, str(tmp_path / "history.csv"), "x", "AB")
    falls = {"falling": lambda open, high, low, close: F.when(close[0] < close[-1], 100)}
    rows = indicator_table(bars, keep=["obv"], patterns=falls).orderBy("ts").collect()
    assert [(r.obv, r.falling) for r in rows] == [(5.0, 0), (11.0, 0), (4.0, 100)]


def test_symbols_lose_all_surrounding_white_space(spark):
    # made-up symbols
    got = mb.normalize_symbol(spark.createDataFrame([("\tab\n",), ("\u00a0a b\r\n ",), (" ",), (None,)], "symbol string"))
    assert [r.symbol for r in got.collect()] == ["AB", "A B", "", None]


@pytest.mark.parametrize("price, good", [("1.5", True), ("NaN", False), ("Infinity", False), ("", False), ("x", False)])
def test_responses_need_finite_numbers(spark, price, good):
    # a made-up response of one bar
    payload = f'[[0,"1","2","1","{price}","5",59999,"1",3,"1","1","0"]]'
    landed = spark.createDataFrame([(1, "x", "A", "5m", 1, None, 200, payload)], KLINE_PAYLOADS)
    assert (klines.decode(landed).count(), klines.quarantine(landed).count()) == (good, not good)
