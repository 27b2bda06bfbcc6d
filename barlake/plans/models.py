"""Model queries: feature rows, splits, balancing, training, scoring and metrics.

Model 2+4 learns the bearish 2+4 label of the next bar (classes -1 and 0) and is
evaluated on the time-ordered last fifth of each series. Model 2+5 learns the
bullish 2+5 signal of the next bar (classes 1 and 0); by this model's recipe
it is balanced and shuffled before splitting, so its test rows are neither
later in time nor naturally distributed (``ordered_split`` gives the
time-ordered alternative).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import ml
from barlake.plans import indicators as I
from barlake.plans.bars import NUMBERED_5M_SQL
from barlake.plans.common import five_minute_bars
from barlake.plans.signals import rule_base_sql
from barlake.session import materialize, run_folder

KEY = ["venue", "symbol", "ts"]

_W = "PARTITION BY venue, symbol ORDER BY ts"
_BASE24 = [name for name, _ in ml.BASE24]


def feature_rows_sql(model: str, src: str = NUMBERED_5M_SQL) -> str:
    """Feature rows (with ``i`` and ``n``) of model 2+4 or 2+5 in SQL, over 5-minute bars."""
    label24 = ("CASE WHEN coalesce(macd < macd_signal AND shooting_star < 0, false) OR coalesce(atr > "
               "1.1::DOUBLE * mean_atr AND volume > 1.2::DOUBLE * volume_ma20 AND rsi < 35, false) "
               "THEN -1 ELSE 0 END")
    label25 = ("CASE WHEN coalesce(macd > macd_signal AND engulfing > 0, false) THEN 1 ELSE 0 END")
    base = f"""
WITH RECURSIVE rb AS ({rule_base_sql(src)}),
vi AS ({I.volume_indicators_sql(src)}),
be AS ({I.bop_epsilon_sql(src)}),
j AS (
  SELECT rb.venue, rb.symbol, rb.ts, i, n, close, volume, rsi, macd, macd_signal, macd_hist, atr, mean_atr,
         volume_ma20, shooting_star::DOUBLE AS cdl_shooting_star, obv, ad, adosc, mfi, be.bop AS bop, engulfing,
         {label24 if model == "2+4" else label25} AS label
  FROM rb JOIN vi USING (venue, symbol, ts) JOIN be USING (venue, symbol, ts))"""
    if model == "2+4":
        lags = ", ".join(f"lag({c}, {k}) OVER ({_W}) AS {c}_lag{k}" for k in (1, 2) for c in _BASE24)
        cols = ", ".join(_BASE24 + [f"{c}_lag{k}" for k in (1, 2) for c in _BASE24])
    else:
        lags = (f"lag(rsi, 1) OVER ({_W}) AS rsi_lag1, lag(rsi, 2) OVER ({_W}) AS rsi_lag2, "
                f"lag(macd_hist, 1) OVER ({_W}) AS macd_diff_lag1, lag(macd_hist, 2) OVER ({_W}) AS macd_diff_lag2")
        cols = ("close, volume, rsi, macd, macd_signal, macd_hist AS macd_diff, rsi_lag1, rsi_lag2, "
                "macd_diff_lag1, macd_diff_lag2, engulfing")
    return f"""{base}
SELECT venue, symbol, ts, i, n, {cols}, target FROM (
  SELECT *, {lags}, lead(label) OVER ({_W})::INTEGER AS target FROM j)
WHERE i >= 35 AND i <= n - 2
"""


FEATURES24_SQL = f"SELECT * EXCLUDE (i, n) FROM ({feature_rows_sql('2+4')})"
FEATURES25_SQL = f"SELECT * EXCLUDE (i, n) FROM ({feature_rows_sql('2+5')})"
ORDERED_SPLIT_SQL = f"""
SELECT venue, symbol, ts, target,
       CASE WHEN i - 35 >= (n - 36) - ceil(0.2::DOUBLE * (n - 36)) THEN 'test' ELSE 'train' END AS split
FROM ({feature_rows_sql('2+4')})
"""


def _features24(spark, data_dir: str) -> DataFrame:
    return materialize(ml.features24(five_minute_bars(spark, data_dir)))


def _features25(spark, data_dir: str) -> DataFrame:
    return materialize(ml.features25(five_minute_bars(spark, data_dir)))


def features24(spark, data_dir: str) -> DataFrame:
    return _features24(spark, data_dir).drop("i", "n", "target_ts")


def features25(spark, data_dir: str) -> DataFrame:
    return _features25(spark, data_dir).drop("i", "n", "target_ts")


def ordered_split(spark, data_dir: str) -> DataFrame:
    return ml.ordered_split(_features24(spark, data_dir)).select(*KEY, "target", "split")


def _train24_rows(f24: DataFrame) -> DataFrame:
    split = ml.ordered_split(f24)
    return split.where(F.col("split") == "train").drop("split")


def undersample_1to1(spark, data_dir: str) -> DataFrame:
    rows = _train24_rows(_features24(spark, data_dir))
    return ml.undersample(rows, minority=-1, majority=0, ratio=1).select(*KEY, "target")


def undersample_approx(spark, data_dir: str, ratio: float = 1.0) -> DataFrame:
    rows = _train24_rows(_features24(spark, data_dir))
    return ml.undersample_approx(rows, minority=-1, majority=0, ratio=ratio).select(*KEY, "target")


def _balanced25(f25: DataFrame) -> DataFrame:
    chosen = ml.undersample(f25, minority=1, majority=0, ratio=3)
    return materialize(ml.shuffled_split(chosen))


def undersample_1to3(spark, data_dir: str) -> DataFrame:
    return _balanced25(_features25(spark, data_dir)).select(*KEY, "target", "split")


def seeded_shuffle(spark, data_dir: str, seed: int = ml.SEED) -> DataFrame:
    return ml.seeded_shuffle(_features25(spark, data_dir), seed).select(*KEY, "position")


def train24(f24: DataFrame, folder: str):
    """Fit model 2+4 on its feature rows; returns (saved model path, test rows with predictions)."""
    split = ml.ordered_split(f24)
    train = ml.undersample(split.where(F.col("split") == "train").drop("split"), -1, 0, 1)
    model = ml.fit(train, ml.FEATURES24, positive=-1)
    path = f"{folder}/model24"
    model.write().save(path)
    test = split.where(F.col("split") == "test")
    scored = ml.predict(PipelineModel.load(path), test, positive=-1, negative=0)
    return path, scored


def train25(f25: DataFrame, folder: str):
    bal = _balanced25(f25)
    model = ml.fit(bal.where(F.col("split") == "train"), ml.FEATURES25, positive=1)
    path = f"{folder}/model25"
    model.write().save(path)
    scored = ml.predict(PipelineModel.load(path), bal.where(F.col("split") == "test"), positive=1, negative=0)
    return path, scored


def _report(scored: DataFrame, folder: str, classes: tuple[int, int]) -> DataFrame:
    pred = scored.select("target", F.col("prediction_class").alias("prediction"))
    report = ml.classification_report(pred, classes=classes)
    report.write.mode("errorifexists").parquet(f"{folder}/report")
    ml.confusion_matrix(pred, classes=classes).write.mode("errorifexists").parquet(f"{folder}/confusion_matrix")
    return report.sparkSession.read.parquet(f"{folder}/report")


def train_model24(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "train_model24")
    _, scored = train24(_features24(spark, data_dir), folder)
    return _report(scored, folder, (-1, 0))


def train_model25(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "train_model25")
    _, scored = train25(_features25(spark, data_dir), folder)
    return _report(scored, folder, (0, 1))


def walk_forward_model25(spark, data_dir: str) -> DataFrame:
    """How model 2+5 would have done live, retrained each month on earlier bars only."""
    scored = ml.walk_forward(_features25(spark, data_dir), ml.FEATURES25, 1, 0, 3, run_folder(spark, "walk_forward_model25"))
    return ml.fold_report(scored, positive=1)


def predict_class(spark, data_dir: str) -> DataFrame:
    _, scored = train24(_features24(spark, data_dir), run_folder(spark, "predict_class"))
    return scored.select(*KEY, "target", F.col("prediction_class").alias("prediction"))


def classification_report(spark, data_dir: str) -> DataFrame:
    return ml.classification_report(materialize(predict_class(spark, data_dir)))


def confusion_matrix(spark, data_dir: str) -> DataFrame:
    return ml.confusion_matrix(materialize(predict_class(spark, data_dir)))


def model_roundtrip(spark, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "model_roundtrip")
    f24 = _features24(spark, data_dir)
    split = ml.ordered_split(f24)
    train = ml.undersample(split.where(F.col("split") == "train").drop("split"), -1, 0, 1)
    model = ml.fit(train, ml.FEATURES24, positive=-1)
    test = split.where(F.col("split") == "test")
    before = ml.predict(model, test, -1, 0).select(*KEY, F.col("p_positive").alias("p_before"))
    model.write().save(f"{folder}/model24")
    loaded = PipelineModel.load(f"{folder}/model24")
    after = ml.predict(loaded, test, -1, 0).select(*KEY, F.col("p_positive").alias("p_after"))
    out = materialize(before).join(after, KEY)
    return out.withColumn("same", F.col("p_before") == F.col("p_after"))


def predict_probability(spark, data_dir: str) -> DataFrame:
    """P(-1) of model 2+4 on each series' last bar; P(1) of model 2+5 on its latest closed bar."""
    folder = run_folder(spark, "predict_probability")
    bars = materialize(ml.model_bars(five_minute_bars(spark, data_dir)))
    path24, _ = train24(ml.rows24(bars), folder)
    path25, _ = train25(ml.rows25(bars), folder)
    out = []
    for name, path, offset, features, positive, negative in (
            ("2+4", path24, 0, ml.FEATURES24, -1, 0), ("2+5", path25, 1, ml.FEATURES25, 1, 0)):
        rows = ml.scoring_rows(bars, offset, name)
        complete = F.lit(True)
        for f in features:
            complete = complete & F.col(f).isNotNull()
        scored = ml.predict(PipelineModel.load(path), rows.where(complete), positive, negative)
        out.append(scored.select("venue", "symbol", F.lit(name).alias("model"), "ts",
                                 F.col("p_positive").alias("probability")))
    return out[0].unionByName(out[1])
