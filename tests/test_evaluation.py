"""The threshold sweep against the accuracy tables and a count of each setting by itself."""

import pandas as pd

from barlake.operators.evaluation import threshold_sweep
from barlake.plans import evaluation
from barlake.plans.common import minute_indicators

SETTING = ["atr_factor", "volume_factor", "rsi_limit"]


def test_sweep_agrees_with_the_accuracy_tables(spark, sf001):
    sweep = evaluation.rule_threshold_sweep(spark, sf001).toPandas()
    assert (sweep.groupby(["venue", "symbol"]).size() == 27).all()
    for table, setting in ((evaluation.accuracy_strict, (1.3, 1.5, 30)), (evaluation.accuracy_relaxed, (1.1, 1.2, 35))):
        rule = table(spark, sf001).where("strategy = 'ATR Spike + Volume Surge + RSI<30'").toPandas()
        both = rule.merge(sweep[(sweep[SETTING] == setting).all(axis=1)], on=["venue", "symbol"], suffixes=("", "_sweep"))
        assert len(both) == len(rule) > 0
        for column in ("signal_count", "correct_predictions", "accuracy"):
            pd.testing.assert_series_equal(both[column], both[f"{column}_sweep"], check_names=False)


def test_sweep_counts_every_setting(spark, sf001):
    ind = minute_indicators(spark, sf001, keep=["volume_ma20", "next_return"])
    values = ([0.9, 1.05], [1.4, 0.8, 0.5], [61, 40])
    got = threshold_sweep(ind, *values).toPandas()
    bars = ind.where("i <= n - 2").toPandas()
    for (atr, volume, rsi), rows in got.groupby(SETTING):
        fires = bars[(bars["atr"] > atr * bars["mean_atr"]) & (bars["volume"] > volume * bars["volume_ma20"]) & (bars["rsi"] < rsi)]
        assert rows["signal_count"].sum() == len(fires) > 0
        assert rows["correct_predictions"].sum() == (fires["next_return"] > 0).sum()
