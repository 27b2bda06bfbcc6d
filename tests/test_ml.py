"""Feature rows, splits, sampling and metrics of the model jobs."""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from barlake.operators import ml
from barlake.plans import models


def _walk(n, seed=11):
    # made-up random-walk bars for the test
    rng = np.random.default_rng(seed)
    c = 100 + np.cumsum(rng.normal(0, 1, n))
    o = np.r_[c[0], c[:-1]]
    return pd.DataFrame({
        "venue": "v", "symbol": "S", "ts": pd.date_range("2024-01-01", periods=n, freq="5min"),
        "open": o, "high": np.maximum(o, c) + 0.5, "low": np.minimum(o, c) - 0.5, "close": c,
        "volume": rng.uniform(1, 10, n)})


def test_feature_rows_of_100_bars(spark):
    bars = spark.createDataFrame(_walk(100))
    f24 = ml.features24(bars).toPandas()
    assert sorted(f24["i"]) == list(range(35, 99))
    assert f24[ml.FEATURES24].notna().all().all()
    assert set(f24["target"]) <= {-1, 0}
    f25 = ml.features25(bars).toPandas()
    assert len(f25) == 64 and set(f25["target"]) <= {0, 1}


def test_ordered_split_of_11_rows(spark):
    rows = spark.createDataFrame([(k, 46, k + 35) for k in range(11)], "k int, n long, i long")
    out = ml.ordered_split(rows).orderBy("k").toPandas()
    assert out["split"].tolist() == ["train"] * 8 + ["test"] * 3


def test_undersample_counts_and_determinism(spark):
    rows = spark.createDataFrame(
        [("v", "S", pd.Timestamp("2024-01-01").to_pydatetime() + pd.Timedelta(minutes=k).to_pytimedelta(),
          -1 if k % 7 == 0 else 0) for k in range(300)], "venue string, symbol string, ts timestamp, target int")
    a = ml.undersample(rows, -1, 0, 1).toPandas()
    b = ml.undersample(rows.repartition(5), -1, 0, 1).toPandas()
    k = (np.arange(300) % 7 == 0).sum()
    assert (a["target"] == -1).sum() == k and (a["target"] == 0).sum() == k
    assert set(a["ts"]) == set(b["ts"])
    three = ml.undersample(rows, -1, 0, 3).toPandas()
    assert (three["target"] == 0).sum() == 3 * k
    shuffled = ml.seeded_shuffle(rows).toPandas()
    assert sorted(shuffled["position"]) == list(range(300))


def test_report_and_confusion(spark):
    df = spark.createDataFrame([(0, 0), (0, -1), (-1, -1), (0, 0)], "target int, prediction int")
    cm = {(r.actual, r.predicted): r.rows for r in ml.confusion_matrix(df).collect()}
    assert cm == {(-1, -1): 1, (-1, 0): 0, (0, -1): 1, (0, 0): 2}
    rep = {r.label: r for r in ml.classification_report(df).collect()}
    assert (rep["-1"].precision, rep["-1"].recall, rep["-1"].support) == (0.5, 1.0, 1)
    assert abs(rep["0"].f1 - 0.8) < 1e-12 and rep["accuracy"].f1 == 0.75
    assert rep["accuracy"].precision is None
    assert abs(rep["macro avg"].precision - 0.75) < 1e-12
    assert abs(rep["weighted avg"].precision - 0.875) < 1e-12


def test_report_names_absent_classes(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "target int, prediction int")
    rep = {r.label: r for r in ml.classification_report(df, classes=(-1, 0)).collect()}
    assert (rep["-1"].f1, rep["-1"].support, rep["macro avg"].f1) == (0.0, 0, 0.5)


def test_fit_without_rows_predicts_the_other_class(spark, tmp_path):
    rows = ml.features25(spark.createDataFrame(_walk(100)))
    model = ml.fit(rows.where("false"), ml.FEATURES25, positive=1)
    model.write().save(str(tmp_path / "model"))
    scored = ml.predict(ml.PipelineModel.load(str(tmp_path / "model")), rows, positive=1, negative=0).collect()
    assert len(scored) == 64
    assert all(r.prediction_class == 0 and r.p_positive < 0.5 for r in scored)


def test_later_bars_change_no_earlier_fold(spark, tmp_path):
    # made-up features over four months; the signal follows one of them
    rng = np.random.default_rng(8)
    days = pd.date_range("2024-01-28", "2024-04-10", freq="2h", tz="UTC").to_pydatetime()
    x = rng.normal(size=len(days))
    rows = spark.createDataFrame([("v", "S", a, b, float(f), int(f > 1)) for a, b, f in zip(days, days[1:], x)],
                                 "venue string, symbol string, ts timestamp, target_ts timestamp, x double, target int")
    pool = np.array([(b.month, f > 1) for b, f in zip(days[1:], x)])
    whole = {str(r.month)[:7]: r for r in ml.fold_report(ml.walk_forward(rows, ["x"], 1, 0, 3, str(tmp_path / "a")), 1).collect()}
    assert list(sorted(whole)) == ["2024-02", "2024-03", "2024-04"]
    for month, fold in whole.items():
        before = pool[pool[:, 0] < int(month[-2:])]
        signals = before[:, 1].sum()
        assert (fold.train_signals, fold.train_rows) == (signals, signals + min(3 * signals, len(before) - signals))
    assert whole["2024-04"].f1 > 0.9 and whole["2024-03"].test_rows == 31 * 12
    early = ml.walk_forward(rows.where("ts < '2024-03-01'"), ["x"], 1, 0, 3, str(tmp_path / "b"))
    assert [tuple(r) for r in ml.fold_report(early, 1).collect()] == [tuple(whole["2024-02"])]
    assert ml.walk_forward(rows.where("ts < '2024-02-01'"), ["x"], 1, 0, 3, str(tmp_path / "c")).count() == 0


def test_training_works_out_its_rows_once(spark, monkeypatch):
    monkeypatch.setattr(ml, "gbt_pipeline", lambda features, seed: Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"), GBTClassifier(maxIter=2)]))
    made = spark.sparkContext.accumulator(0)

    def counted(x):
        made.add(1)
        return float(x)

    rows = spark.range(100).select(F.udf(counted, "double")("id").alias("close"), F.when(F.col("id") < 50, 1).otherwise(0).alias("target"))
    model = ml.fit(rows, ["close"], positive=1)
    assert made.value == 100
    assert [r.prediction for r in model.transform(spark.createDataFrame([(3.0,), (90.0,)], "close double")).collect()] == [1.0, 0.0]


def test_probabilities_work_out_the_indicators_once(spark, sf001, monkeypatch):
    calls, indicators = [], ml.blocked_indicators
    monkeypatch.setattr(ml, "blocked_indicators", lambda *a, **k: calls.append(1) or indicators(*a, **k))
    monkeypatch.setattr(ml, "gbt_pipeline", lambda features, seed: Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"), GBTClassifier(maxIter=2)]))
    assert {r.model for r in models.predict_probability(spark, sf001).collect()} == {"2+4", "2+5"}
    assert len(calls) == 1
