"""Relations that must hold between the jobs' outputs."""

import numpy as np

from barlake.functions import rules
from barlake.plans import backtests, evaluation, logs, signals
from barlake.plans.common import minute_indicators


def test_ledger_counts_equal_balance_counts(spark, sf001):
    ledger = backtests.trade_ledger(spark, sf001).groupBy("venue", "symbol", "indicator", "side").count().toPandas()
    bal = backtests.final_balances(spark, sf001).toPandas()
    buys = ledger[ledger.side == "buy"].set_index(["venue", "symbol", "indicator"])["count"]
    sells = ledger[ledger.side == "sell"].set_index(["venue", "symbol", "indicator"])["count"]
    bal = bal.set_index(["venue", "symbol", "indicator"])
    assert (bal["buy_count"] == buys.reindex(bal.index).fillna(0)).all()
    assert (bal["sell_count"] == sells.reindex(bal.index).fillna(0)).all()


def test_last_equity_is_final_balance(spark, sf001):
    eq = backtests.equity_curve(spark, sf001).toPandas()
    last = eq.sort_values("ts").groupby(["venue", "symbol", "indicator"])["equity"].last()
    bal = backtests.final_balances(spark, sf001).toPandas().set_index(["venue", "symbol", "indicator"])
    assert np.allclose(last.reindex(bal.index), bal["final_balance"], rtol=1e-12)
    assert (eq["equity"] > 0).all()


def test_three_top_rows_per_series(spark, sf001):
    top = backtests.top3_strategies(spark, sf001).toPandas()
    report = backtests.volume_strategy_report(spark, sf001).toPandas()
    assert (top.groupby(["venue", "symbol"]).size() == 3).all()
    assert (report.groupby(["venue", "symbol"]).size() == 5).all()
    assert set(top["rank"]) == {1, 2, 3}


def test_custom_registry_reproduces_strict_accuracy(spark, sf001):
    ind = minute_indicators(spark, sf001)
    custom = evaluation.custom_accuracy(ind, rules.rule_registry("strict", "negated"), first_bar=1).toPandas()
    strict = evaluation.accuracy_strict(spark, sf001).toPandas()
    key = ["venue", "symbol", "strategy"]
    m = custom.merge(strict, on=key)
    assert len(m) == len(strict)
    assert (m["signal_count_x"] == m["signal_count_y"]).all()
    assert (m["correct_predictions_x"] == m["correct_predictions_y"]).all()


def test_latest_signals_one_row_per_series_with_two_bars(spark, sf001):
    out = signals.signals_strict_latest(spark, sf001).toPandas()
    assert not out.duplicated(["venue", "symbol"]).any()
    assert set(out["bullish_combined"]) <= {0, 1} and set(out["bearish_combined"]) <= {-1, 0}


def test_appended_log_stays_unique(spark, sf001):
    once = logs.signal_log_append(spark, sf001).toPandas()
    assert not once.duplicated(["venue", "symbol", "ts", "type", "trigger"]).any()
    assert (once.loc[once.origin == "new", "writes"] == 1).all()
