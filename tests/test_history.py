"""Merged history, settled signals and compared strategies on planted bars."""

from datetime import datetime, timedelta, timezone

import pytest

from barlake.plans import history
from barlake.plans.klines import upsert_polled_bars
from barlake.schemas import KLINE_PAYLOADS
from barlake.sources import klines as kl
from barlake.streaming import sinks

STORED = "venue string, symbol string, ts timestamp, open double, high double, low double, close double, volume double"
START = datetime(2024, 5, 1)


def at(k):
    return START + timedelta(minutes=5 * k)


def stored(spark, bars):
    return spark.createDataFrame([(v, s, at(k), p, p, p, p, 1.0) for v, s, k, p in bars], STORED)


def test_polled_bars_win_over_stored_ones(spark):
    # made-up bars: (symbol, time, price, fetched at, fetch, interval, forming)
    polls = [(" ab", 1, 20.0, 5, 1, "5m", False), ("AB", 1, 21.0, 5, 2, "5m", False), ("AB", 2, 30.0, 9, 3, "5m", True),
             ("AB", 3, -1.0, 9, 4, "5m", False), ("AB", 4, 40.0, 9, 5, "1m", False), ("NEW", 0, 7.0, 1, 6, "5m", False)]
    rows = [(f, "v", s, i, at(100 + a), at(k), p, p, p, p, 1.0, None, None, None, None, None, forming) for s, k, p, a, f, i, forming in polls]
    types = {"fetch_id": "long", "trades": "long", "is_forming": "boolean", "venue": "string", "symbol": "string", "interval": "string",
             "fetched_at": "timestamp", "ts": "timestamp", "close_time": "timestamp"}
    polled = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'double')}" for c in kl.DECODED_COLUMNS))
    old = stored(spark, [("v", "AB", k, 10.0 + k) for k in range(4)] + [("v", "OLD", 0, 5.0)])
    want = {("AB", at(0), 10.0, "history"), ("AB", at(1), 21.0, "poll"), ("AB", at(2), 12.0, "history"), ("AB", at(3), 13.0, "history"),
            ("NEW", at(0), 7.0, "poll"), ("OLD", at(0), 5.0, "history")}
    for again in (polled, polled.union(polled).orderBy("ts")):
        got = history.merged_history(old, again).collect()
        assert {(r.symbol, r.ts, r.close, r.source) for r in got} == want and len(got) == len(want)


def test_signals_are_settled_on_the_next_bar(spark):
    # made-up closes, the last after a gap of two days, and signals on them
    bars = stored(spark, [("v", "AB", 0, 1.0), ("v", "AB", 1, 2.0), ("v", "AB", 2, 2.0), ("v", "AB", 600, 1.0)])
    log = [(0, "bullish", "a"), (1, "bullish", "a"), (2, "bearish", "b"), (2, "bullish", "a"), (600, "bullish", "a"), (5, "bearish", "c")]
    log = spark.createDataFrame([("v", "AB", at(k), kind, trigger) for k, kind, trigger in log],
                                "venue string, symbol string, ts timestamp, type string, trigger string")
    got = {r.trigger: (r.signal_count, r.settled_count, r.correct_predictions, r.accuracy) for r in history.settled_signals(log, bars).collect()}
    assert got == {"a": (4, 3, 1, pytest.approx(1 / 3)), "b": (1, 1, 1, 1.0), "c": (1, 0, 0, None)}


def test_strategies_against_holding(spark):
    # made-up indicator rows: 2+5 fires on bar 1, both sides fire on bar 3, only the exit on bar 4
    names = ("macd", "macd_signal", "engulfing", "rsi", "shooting_star", "atr", "mean_atr", "volume_ma20", "lower")
    quiet = dict.fromkeys(names, 0.0) | {"rsi": 50.0}
    enter = quiet | {"macd": 1.0, "engulfing": 100.0}
    leave = quiet | {"rsi": 20.0, "atr": 9.0}
    rows = [quiet, enter, quiet, enter | {"rsi": 20.0, "atr": 9.0}, leave, quiet]
    closes = [100.0, 100.0, 110.0, 120.0, 150.0, 50.0]
    ind = spark.createDataFrame([("v", "S", at(i), i, 6, c, closes[i - 1] if i else None, 1.0, *[row[n] for n in names])
                                 for i, (c, row) in enumerate(zip(closes, rows))],
                                "venue string, symbol string, ts timestamp, i long, n long, close double, close_1 double, volume double, "
                                + ", ".join(f"{n} double" for n in names)).selectExpr(
        "*", "0 hammer", "0 close_2", "0d lower_1", "0d rsi_lag1", "0d rsi_lag2", "0d macd_hist")
    got = {r.strategy: (round(r.final_balance, 6), r.buy_count, r.sell_count) for r in history.compared_strategies(ind).collect()}
    # 3+4 buys on bar 3, where its fourth rule fires as well as the exit, and again on bar 4 the buy outweighs the sale
    assert got == {"2+5": (15000.0, 1, 1), "3+4": (round(1e4 / 120 * 50, 6), 1, 0), "hold": (5000.0, 1, 0)}


def test_compacted_batches_read_like_all_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FAN_IN", 2)
    table = str(tmp_path / "t")
    for k in range(7):
        sinks.write_batch(spark.createDataFrame([(k,), (0,)], "x long"), table, k)
        sinks.compact(spark, table, "x long", k, lambda rows: rows.distinct())
        assert {r.x for r in sinks.read_batches(spark, table, "x long").collect()} == set(range(k + 1))
    assert [f.rsplit("/", 1)[1] for f in sinks.current_folders(spark, table)] == ["run=0-3", "run=4-5", "batch=6"]


def test_polls_merge_into_the_stored_table(spark, tmp_path):
    # made-up polls: each returns the bar that was forming at the last one, now higher, and a new one
    polls = []
    for k in range(10):
        bars = ",".join(f'[{t * 300000},"1","9","1","{k + 1}","5",{t * 300000 + 299999},"1",3,"1","1","0"]' for t in (k, k + 1))
        row = {"fetch_id": k, "venue": "x", "symbol": "A", "interval": "5m", "http_status": 200, "payload": f"[{bars}]",
               "fetched_at": datetime.fromtimestamp((k + 1) * 300 + 10, timezone.utc)}
        polls.append(tuple(row.get(c) for c in KLINE_PAYLOADS.names))
        spark.createDataFrame(polls[-1:], KLINE_PAYLOADS).write.parquet(f"{tmp_path}/{k}/kline_payloads.parquet")
    order = [3, 0, 9, 9, 1, 2, 8, 4, 6, 5, 7]
    for k in order:
        merged = upsert_polled_bars(spark, f"{tmp_path}/{k}", f"{tmp_path}/table")
    got = {int(r.ts.timestamp()) // 300: (r.fetch_id, r.close, r.is_forming) for r in merged.collect()}
    assert merged.count() == 11
    assert list(got[min(got)]) == [0, 1.0, False] and sorted(v[0] for v in got.values()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert [v[2] for _, v in sorted(got.items())] == [False] * 10 + [True]
