"""Prediction scoring, hit rate and the signal log."""

import pandas as pd

from barlake.sources import predictions as pr
from barlake.sources import signal_log as slog

PRED_SCHEMA = ("pred_id long, venue string, symbol string, ts timestamp, model string, prediction string, "
               "probability double, close_now double, close_prev double")


def test_prediction_examples(spark):
    ts = pd.Timestamp("2024-05-01").to_pydatetime()
    cases = [("UP", 101.0, 100.0), ("DOWN", 101.0, 100.0), ("UP", 100.0, 100.0), ("UP_STRONG", 101.0, 100.0),
             ("NONE", 101.0, 100.0), ("UP", 101.0, 0.0), (" DOWN", 99.0, 100.0)]
    rows = [(k, "v", "S", ts, "m", lab, None, now, prev) for k, (lab, now, prev) in enumerate(cases)]
    rows.append(rows[0])  # a re-sent copy of the first prediction
    df = spark.createDataFrame(rows, PRED_SCHEMA)
    scored = pr.score(pr.distinct_predictions(df)).orderBy("pred_id").toPandas()
    assert scored["pred_id"].tolist() == [0, 1, 2, 3]
    assert scored["hit"].tolist() == [1, 0, 0, 0]
    rate = pr.hit_rate(pr.score(pr.distinct_predictions(df))).first()
    assert (rate.predictions, rate.hits, rate.hit_rate) == (4, 1, 0.25)


def test_empty_hit_rate(spark):
    empty = spark.createDataFrame([], PRED_SCHEMA)
    rate = pr.hit_rate(pr.score(empty)).first()
    assert (rate.predictions, rate.hits, rate.hit_rate) == (0, 0, 0.0)


def test_signal_log_time_conventions(spark):
    rows = [("v", "S", "2024-06-17 12:35:00+08:00", "bullish", 1.0, None),
            ("v", "S", "2024-06-17 04:35:00", "bullish", 2.0, ""),
            ("v", "S", "17/06/2024 04:35", "bullish", 3.0, "")]  # made-up unparseable time
    df = spark.createDataFrame(rows, "venue string, symbol string, signal_time string, type string, "
                                     "price double, trigger string")
    log = slog.normalize(df).collect()
    assert len(log) == 1 and log[0].writes == 2 and log[0].price == 2.0 and log[0].trigger == ""
    assert str(log[0].ts) == "2024-06-17 04:35:00"
    assert slog.quarantine(df).count() == 1
    again = slog.append(slog.normalize(df), slog.normalize(df).select("venue", "symbol", "ts", "type",
                                                                       "price", "trigger"))
    assert again.where("origin = 'new'").count() == 0
