"""The long/flat backtest against its loop form, and the quantile thresholds."""

import numpy as np
import pandas as pd
import pytest
from brute import long_flat

from barlake import session
from barlake.operators import backtest as bt
from barlake.operators.quantiles import approx_quantiles, exact_quantiles
from barlake.operators.sequence import number_bars
from barlake.plans import backtests


def _positions(spark, closes, signals, block_rows=4):
    n = len(closes)
    pdf = pd.DataFrame({"venue": "v", "symbol": "S", "ts": pd.date_range("2024-01-01", periods=n, freq="min"),
                        "i": range(n), "n": n, "close": closes,
                        "close_1": [None] + closes[:-1], "indicator": "OBV", "ordinal": 0, "signal": signals})
    df = spark.createDataFrame(pdf, "venue string, symbol string, ts timestamp, i long, n long, close double, "
                                    "close_1 double, indicator string, ordinal int, signal int")
    return bt.positions(df, block_rows=block_rows).orderBy("i").toPandas()


def test_example_balance(spark):
    closes = [100.0, 100.0, 110.0, 121.0, 110.0, 100.0, 120.0]
    pos = _positions(spark, closes, [1, 1, 1, -1, -1, 1, 0], block_rows=3)
    assert pos["action"].tolist() == [None, "buy", None, "sell", None, "buy", None]
    assert abs(pos["equity"].iloc[-1] - 14520.0) < 1e-8


def test_random_backtests_match_loop(spark):
    # made-up closes and signals for the test
    rng = np.random.default_rng(7)
    closes = list(100 + np.cumsum(rng.normal(0, 1, 500)))
    signals = list(rng.choice([-1, 0, 0, 1], 500))
    actions, final = long_flat(closes, signals)
    pos = _positions(spark, closes, signals, block_rows=37)
    assert pos["action"].tolist() == actions
    assert abs(pos["equity"].iloc[-1] - final) / final < 1e-12


def test_exact_quantiles_example(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (10, 20, 30, 40, 50)] + [("b", None)],
                               "symbol string, mfi double")
    got = {r.symbol: (r.q20, r.q80) for r in exact_quantiles(df, ["symbol"], "mfi", [0.2, 0.8],
                                                             ["q20", "q80"]).collect()}
    assert got["a"] == (18.0, 42.0)
    assert got["b"] == (None, None)


def test_exact_quantiles_of_mostly_equal_values(spark):
    groups = {"zeros": [0.0] * 1500 + [float(v) for v in range(500)], "few": [1.0, 2.0] * 300 + [9.0], "one": [4.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "symbol string, mfi double")
    for accuracy in (10, 10_000):
        got = {r.symbol: (r.q20, r.q80) for r in exact_quantiles(df, ["symbol"], "mfi", [0.2, 0.8], ["q20", "q80"], accuracy).collect()}
        assert got.pop("none") == (None, None)
        assert got == {g: pytest.approx(np.quantile(groups[g], [0.2, 0.8]).tolist()) for g in got} and len(got) == 3


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(50, 20, 20000).round(3)
    df = spark.createDataFrame(pd.DataFrame({"symbol": "a", "mfi": vals}))
    r = exact_quantiles(df, ["symbol"], "mfi", [0.2, 0.8], ["q20", "q80"], accuracy=100).first()
    assert abs(r.q20 - np.quantile(vals, 0.2)) < 1e-9
    assert abs(r.q80 - np.quantile(vals, 0.8)) < 1e-9
    a = approx_quantiles(df, ["symbol"], "mfi", [0.2, 0.8], ["q20", "q80"]).first()
    s = np.sort(vals)
    m = len(s)
    lo, hi = np.searchsorted(s, a.q20, "left"), np.searchsorted(s, a.q20, "right") - 1
    target = 0.2 * (m - 1)
    assert min(abs(lo - target), abs(hi - target)) <= 0.001 * m + 1 or lo <= target <= hi


def _falls(curve):
    """Greatest fall from the peak, bars below it, and the most of them in a row."""
    peak = longest = run = bars = 0
    most = 0.0
    for equity in curve:
        peak = max(peak, equity)
        fall = round(1 - equity / peak, 9)
        most, run = max(most, fall), run + 1 if fall > 0 else 0
        bars, longest = bars + (fall > 0), max(longest, run)
    return most, bars, longest


@pytest.mark.parametrize("block_rows", [1, 3, 50, 4096])
def test_drawdowns_match_loop(spark, block_rows):
    # made-up equity curves: a short example, one that never trades, one that never recovers, two random ones
    rng = np.random.default_rng(2)
    curves = {"OBV": [10000, 12000, 9000, 10800, 12000, 11400], "AD": [10000] * 20, "ADOSC": [10000, *range(9000, 8900, -1)],
              "MFI": 10000 * np.exp(np.cumsum(rng.normal(0, 0.01, 300))), "BOP": 10000 * np.exp(np.cumsum(rng.normal(0.02, 0.02, 300)))}
    rows = [("v", "S", name, k, i, float(e)) for k, (name, curve) in enumerate(curves.items()) for i, e in enumerate(curve)]
    pos = spark.createDataFrame(rows, "venue string, symbol string, indicator string, ordinal int, i long, equity double")
    got = {r.indicator: r for r in bt.risk_ranks(bt.drawdowns(pos, block_rows=block_rows)).collect()}
    for name, curve in curves.items():
        r = got[name]
        assert (r.max_drawdown, r.underwater_bars, r.longest_underwater) == pytest.approx(_falls(curve), abs=1e-9), name
        assert r.final_balance == curve[-1]
    assert (got["OBV"].max_drawdown, got["OBV"].underwater_bars, got["OBV"].longest_underwater) == (0.25, 3, 2)
    assert got["AD"].risk_rank == 1
    assert sorted(curves, key=lambda n: -curves[n][-1]) == sorted(got, key=lambda n: got[n].balance_rank)


@pytest.mark.parametrize("query", [backtests.drawdown_report, backtests.trade_ledger, backtests.equity_curve, backtests.final_balances, backtests.top3_strategies, backtests.volume_strategy_report, backtests.long_flat_positions])
def test_backtests_share_one_narrow_row_per_bar(spark, sf001, monkeypatch, query):
    """What is written between the steps has one row for each bar, and only the columns that the backtests need."""
    written, materialize = [], backtests.materialize
    monkeypatch.setattr(backtests, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    query(spark, sf001)
    bars = backtests.ohlcv(spark, sf001).count()
    assert [t.count() for t in written] == [bars, bars]
    assert max(len(t.columns) for t in written) <= 12


@pytest.fixture
def large_tables(spark):
    """Tables are joined as if they were large: only those meant to be sent to all executors are."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("most", [session.BROADCAST_ROWS, 0])
def test_stored_rows_are_numbered_without_another_shuffle(spark, large_tables, capsys, monkeypatch, most):
    monkeypatch.setattr(session, "BROADCAST_ROWS", most)
    times = pd.date_range("2024-01-01", periods=50, freq="7h").to_pydatetime()
    rows = spark.createDataFrame([("v", s, t) for s in "AB" for t in times[::-1]], "venue string, symbol string, ts timestamp")
    numbered = number_bars(rows, store=True)
    numbered.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (most == 0)
    assert [(r.symbol, r.i, r.n) for r in numbered.orderBy("symbol", "ts").collect()] == [(s, i, 50) for s in "AB" for i in range(50)]


def test_closes_are_carried_between_blocks(spark):
    bars = spark.createDataFrame([("v", "S", "OBV", i, close, int(i == 1)) for i, close in enumerate([8.0, 10.0, 20.0, 5.0, 40.0])],
                                 "venue string, symbol string, indicator string, i long, close double, signal int")
    for block_rows in (1, 2, 10):
        assert [r.equity for r in bt.positions(bars, block_rows=block_rows).orderBy("i").collect()] == [10000, 10000, 20000, 5000, 40000]


def test_quantile_sketches_are_made_once(spark, capsys):
    df = spark.createDataFrame([("a", float(x)) for x in (10, 20, 30, 40, 50)], "symbol string, mfi double")
    exact_quantiles(df, ["symbol"], "mfi", [0.2, 0.8], ["q20", "q80"]).explain()
    assert "percentile_approx" not in capsys.readouterr().out


def test_thresholds_are_looked_up_without_shuffling_bars(spark, large_tables, capsys):
    ind = spark.createDataFrame([("v", s, 3, 1.0, 0.0, -1.0, m, None) for s, m in (("A", 10.0), ("B", 90.0), ("C", 50.0))],
                                "venue string, symbol string, i long, obv_diff3 double, ad_diff3 double, adosc double, mfi double, bop double")
    thresholds = spark.createDataFrame([("v", "A", 20.0, 80.0), ("v", "B", 20.0, 80.0)], "venue string, symbol string, q20 double, q80 double")
    signals = bt.volume_signals(ind, thresholds)
    signals.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [tuple(r) for r in signals.orderBy("symbol").select(bt.SIGNAL_COLUMNS).collect()] == [(1, 0, -1, 1, 0), (1, 0, -1, -1, 0), (1, 0, -1, 0, 0)]


def test_only_signs_of_indicators_are_stored(spark, sf001, monkeypatch):
    written, materialize = [], backtests.materialize
    monkeypatch.setattr(backtests, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    backtests.volume_signals(spark, sf001)
    for name in ("obv_diff3", "ad_diff3", "adosc", "bop"):
        assert {r[0] for r in written[0].select(name).distinct().collect()} <= {None, -1, 0, 1}, name


def test_positions_need_no_equity(spark, capsys):
    rows = [("v", "S", i, i, 10.0 + i, *[signal] * 5) for i, signal in enumerate([0, 1, 0, -1])]
    columns = ", ".join(f"{c} int" for c in bt.SIGNAL_COLUMNS)
    signals = spark.createDataFrame(rows, f"venue string, symbol string, ts long, i long, close double, {columns}")
    positions = bt.volume_positions(signals, ["held", "action"])
    positions.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert [tuple(r) for r in positions.where("indicator = 'BOP'").orderBy("i").select("held", "action").collect()] == [
        (False, None), (True, "buy"), (True, None), (False, "sell")]
