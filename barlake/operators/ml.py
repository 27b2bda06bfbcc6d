"""Feature rows, splits, class balancing and the gradient-boosted classifiers.

Feature rows come from the blocked indicator layout, so the next bar's label
(``lead``) is available for every owned bar, including the last one of a
block. Sampling is driven by a seeded 64-bit hash of each row's key: the same
seed and rows give the same choice on any cluster layout, and exact-size
samples rank the hash with ``global_rank`` instead of a single-task sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.functions import rules
from barlake.operators.indicators import blocked_indicators, own_rows
from barlake.operators.sequence import block_window, global_rank
from barlake.session import materialize

KEY = ["venue", "symbol", "ts"]
FIRST_FEATURE_ROW = 35
SEED = 42

# Model 2+4: fourteen indicators at lags 0, 1 and 2 (feature name, source column).
BASE24 = [("close", "close"), ("volume", "volume"), ("rsi", "rsi"), ("macd", "macd"),
          ("macd_signal", "macd_signal"), ("atr", "atr"), ("mean_atr", "mean_atr"),
          ("volume_ma20", "volume_ma20"), ("cdl_shooting_star", "shooting_star"), ("obv", "obv"),
          ("ad", "ad"), ("adosc", "adosc"), ("mfi", "mfi"), ("bop", "bop_eps")]
LAG_SOURCE = {"close": "close_{k}", "volume": "volume_{k}", "rsi": "rsi_lag{k}", "macd": "macd_lag{k}",
              "macd_signal": "macd_signal_lag{k}", "atr": "atr_lag{k}", "mean_atr": "mean_atr_lag{k}",
              "volume_ma20": "volume_ma20_lag{k}", "cdl_shooting_star": "shooting_star_lag{k}",
              "obv": "obv_lag{k}", "ad": "ad_lag{k}", "adosc": "adosc_lag{k}", "mfi": "mfi_lag{k}",
              "bop": "bop_eps_{k}"}
FEATURES24 = ([n for n, _ in BASE24] + [f"{n}_lag1" for n, _ in BASE24] + [f"{n}_lag2" for n, _ in BASE24])
FEATURES25 = ["close", "volume", "rsi", "macd", "macd_signal", "macd_diff", "rsi_lag1", "rsi_lag2",
              "macd_diff_lag1", "macd_diff_lag2", "engulfing"]

WINDOW_INPUTS = ["volume", "close_1", "close_2", "volume_1", "volume_2", "volume_ma20", "volume_ma20_lag1",
                 "volume_ma20_lag2", "shooting_star", "shooting_star_lag1", "shooting_star_lag2",
                 "obv", "obv_lag1", "obv_lag2", "ad", "ad_lag1", "ad_lag2", "mfi", "mfi_lag1", "mfi_lag2",
                 "bop_eps", "bop_eps_1", "bop_eps_2", "engulfing"]


def _columns24() -> list[F.Column]:
    cols = [F.col(src).cast("double").alias(name) for name, src in BASE24]
    for k in (1, 2):
        cols += [F.col(LAG_SOURCE[name].format(k=k)).cast("double").alias(f"{name}_lag{k}")
                 for name, _ in BASE24]
    return cols


def _columns25() -> list[F.Column]:
    renamed = {"macd_diff": "macd_hist", "macd_diff_lag1": "macd_hist_lag1", "macd_diff_lag2": "macd_hist_lag2"}
    return [F.col(renamed.get(name, name)).alias(name) for name in FEATURES25]


def _in_range() -> F.Column:
    return (F.col("i") >= FIRST_FEATURE_ROW) & (F.col("i") <= F.col("n") - 2)


def model_bars(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every bar with position ``i``, series length ``n``, the columns behind both models' features, and of the next
    bar its time (``target_ts``) and labels (``target24``, ``target25``)."""
    g = blocked_indicators(bars, keys, keep=WINDOW_INPUTS)
    g = g.withColumns({"_label24": rules.strategy24_label(), "_label25": rules.strategy25()["signal"]})
    w = block_window(keys)
    g = g.withColumns({"target24": F.lead("_label24", 1).over(w).cast("int"), "target25": F.lead("_label25", 1).over(w).cast("int"),
                       "target_ts": F.lead("ts", 1).over(w)})
    used = [*(src for _, src in BASE24), *(LAG_SOURCE[name].format(k=k) for k in (1, 2) for name, _ in BASE24),
            "macd_hist", "macd_hist_lag1", "macd_hist_lag2", "engulfing"]
    return own_rows(g).select(*KEY, "i", "n", "target_ts", "target24", "target25", *used)


def rows24(rows: DataFrame) -> DataFrame:
    """Model 2+4 feature rows of ``model_bars``."""
    return rows.where(_in_range()).select(*KEY, "i", "n", "target_ts", *_columns24(), F.col("target24").alias("target"))


def rows25(rows: DataFrame) -> DataFrame:
    """Model 2+5 feature rows of ``model_bars``."""
    return rows.where(_in_range()).select(*KEY, "i", "n", "target_ts", *_columns25(), F.col("target25").alias("target"))


def features24(bars: DataFrame) -> DataFrame:
    """Model 2+4 feature rows, with position ``i``, series length ``n`` and the time of the bar that gives the target."""
    return rows24(model_bars(bars))


def features25(bars: DataFrame) -> DataFrame:
    """Model 2+5 feature rows, with position ``i``, series length ``n`` and the time of the bar that gives the target."""
    return rows25(model_bars(bars))


def scoring_rows(rows: DataFrame, offset: int, model: str) -> DataFrame:
    """Feature columns (no target, no row range) of each series' bar ``offset`` before the last, from ``model_bars``."""
    return rows.where(F.col("i") == F.col("n") - 1 - offset).select(*KEY, *(_columns24() if model == "2+4" else _columns25()))


def ordered_split(rows: DataFrame, test_share: float = 0.2) -> DataFrame:
    """The last ``ceil(share * m)`` of each series' m feature rows are 'test'.

    Feature rows are the bars ``35 <= i <= n-2``, so a row's place in its
    series is ``i - 35`` and ``m = n - 36``; no extra sort is needed.
    """
    m = F.col("n") - (FIRST_FEATURE_ROW + 1)
    place = F.col("i") - FIRST_FEATURE_ROW
    test = place >= m - F.ceil(F.lit(test_share) * m)
    return rows.withColumn("split", F.when(test, "test").otherwise("train"))


def row_hash(seed: int = SEED, keys: Sequence[str] = KEY) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def seeded_shuffle(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """A permutation 0..n-1 of the rows, fixed by the seed and the row keys."""
    ranked = global_rank(rows.withColumn("_h", row_hash(seed)), "_h", tie=KEY)
    return ranked.withColumnRenamed("rank", "position").drop("_h")


def _count(rows: DataFrame, cond: F.Column) -> F.Column:
    """A global count as a scalar subquery, computed once and inlined."""
    return rows.where(cond).select(F.count(F.lit(1))).scalar()


def undersample(rows: DataFrame, minority: int, majority: int, ratio: int = 1,
                seed: int = SEED) -> DataFrame:
    """All minority rows and ``min(ratio*k, z)`` majority rows chosen by seeded hash rank."""
    k = _count(rows, F.col("target") == minority)
    maj = rows.where(F.col("target") == majority).withColumn("_h", row_hash(seed))
    chosen = (global_rank(maj, "_h", tie=KEY)
              .where(F.col("rank") < k * ratio)
              .drop("rank", "_h"))
    return rows.where(F.col("target") == minority).unionByName(chosen)


def undersample_approx(rows: DataFrame, minority: int, majority: int, ratio: float = 1.0,
                       seed: int = SEED) -> DataFrame:
    """Keep each majority row independently with probability ``min(1, ratio*k/z)``."""
    k = _count(rows, F.col("target") == minority)
    z = _count(rows, F.col("target") == majority)
    p = F.least(F.lit(1.0), F.try_divide(F.lit(ratio) * k, z.cast("double")))
    u = (F.pmod(row_hash(seed), F.lit(1 << 53)).cast("double") / float(1 << 53))
    maj = rows.where((F.col("target") == majority) & (u < p))
    return rows.where(F.col("target") == minority).unionByName(maj)


def shuffled_split(rows: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded random order; the last ``ceil(share * n)`` rows of that order are 'test'."""
    n = _count(rows, F.lit(True))
    test = F.col("position") >= n - F.ceil(F.lit(test_share) * n)
    return seeded_shuffle(rows, seed).withColumn("split", F.when(test, "test").otherwise("train"))


def gbt_pipeline(features: Sequence[str], seed: int = SEED) -> Pipeline:
    """Feature assembly plus a gradient-boosted tree classifier of ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=100, stepSize=0.1,
                        maxDepth=5, maxBins=255, minInstancesPerNode=20, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def fit(rows: DataFrame, features: Sequence[str], positive: int, seed: int = SEED) -> PipelineModel:
    """Fit on rows with ``target``; the class ``positive`` is label 1.

    The rows are stored first, since training reads them many times. Without any rows
    the model gives every bar the other class.
    """
    train = materialize(rows.select(*features, F.when(F.col("target") == positive, 1.0).otherwise(0.0).alias("label")))
    if train.isEmpty():
        train = rows.sparkSession.range(1).select(*[F.lit(0.0).alias(name) for name in (*features, "label")])
    return gbt_pipeline(features, seed).fit(train)


def predict(model: PipelineModel, rows: DataFrame, positive: int, negative: int) -> DataFrame:
    """Add ``prediction_class`` (the predicted class in the rows' own labels) and ``p_positive``."""
    out = model.transform(rows)
    return (out.withColumn("p_positive", vector_to_array("probability")[1])
            .withColumn("prediction_class",
                        F.when(F.col("prediction") == 1.0, positive).otherwise(negative).cast("int")))


def utc_month(ts: str) -> F.Column:
    """First day of an instant's calendar month in UTC, whatever the session's zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(F.col(ts)) / (86_400 * 1_000_000)).cast("int"))
    return F.trunc(day, "month")


def walk_forward(rows: DataFrame, features: Sequence[str], positive: int, negative: int, ratio: int,
                 folder: str, seed: int = SEED) -> DataFrame:
    """Predictions for every month but the first, each by a model that saw earlier bars only.

    A month's model is trained on the rows whose target was known before the month began,
    balanced like the model's other training sets, and predicts all rows of the month. The
    months' predictions are written below ``folder``, so a fold is never worked out twice.
    Returns the rows with ``month``, ``prediction`` and the size of the training set
    (``train_rows``, ``train_signals``). The loop is over calendar months, not over data.
    """
    rows = rows.withColumns({"month": utc_month("ts"), "known": utc_month("target_ts")})
    months = [r.month for r in rows.select("month").distinct().orderBy("month").collect()]
    table = f"{folder}/predictions"
    for month in months[1:]:
        chosen = materialize(undersample(rows.where(F.col("known") < F.lit(month)), positive, negative, ratio, seed))
        size = chosen.agg(F.count("*").alias("rows"), F.count_if(F.col("target") == positive).alias("signals")).first()
        scored = predict(fit(chosen, features, positive, seed), rows.where(F.col("month") == F.lit(month)), positive, negative)
        (scored.select(*KEY, "month", "target", F.col("prediction_class").alias("prediction"),
                       F.lit(size.rows).cast("long").alias("train_rows"), F.lit(size.signals).cast("long").alias("train_signals"))
         .write.mode("append").parquet(table))
    schema = "venue string, symbol string, ts timestamp, month date, target int, prediction int, train_rows long, train_signals long"
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.sparkSession.read.schema(schema).parquet(table)


def fold_report(predictions: DataFrame, positive: int) -> DataFrame:
    """One row for each month of ``walk_forward``: sizes, and precision, recall and F1 of the class ``positive``."""
    actual, said = F.col("target") == positive, F.col("prediction") == positive
    counts = predictions.groupBy("month", "train_rows", "train_signals").agg(
        F.count("*").alias("test_rows"), F.count_if(actual).alias("test_signals"),
        F.count_if(actual & said).alias("right"), F.count_if(said).alias("said"))

    def share(of: F.Column, total: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(of.cast("double"), total.cast("double")), F.lit(0.0))

    return counts.select("month", "train_rows", "train_signals", "test_rows", "test_signals",
                         share(F.col("right"), F.col("said")).alias("precision"),
                         share(F.col("right"), F.col("test_signals")).alias("recall"),
                         share(2 * F.col("right"), F.col("said") + F.col("test_signals")).alias("f1"))


def classification_report(pred: DataFrame, actual: str = "target", predicted: str = "prediction",
                          classes: Sequence[int] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Classes are the given ones, else the values present in either column. All
    figures come from the confusion counts, a small aggregate.
    """
    cm = confusion_matrix(pred, actual, predicted, classes)
    named = cm.select(F.col("actual").alias("cls")).distinct()
    stats = (cm.withColumn("tp", F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0))
             .groupBy("actual").agg(F.sum("rows").alias("support"), F.sum("tp").alias("tp"))
             .withColumnRenamed("actual", "cls"))
    pred_counts = cm.groupBy("predicted").agg(F.sum("rows").alias("pred_n")).withColumnRenamed("predicted", "cls")
    per = named.join(stats, "cls", "left").join(pred_counts, "cls", "left").fillna(0, ["support", "tp", "pred_n"])
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred_n").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    per = per.withColumn("f1", f1)
    total = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                    F.sum(F.col("precision") * F.col("support")).alias("wp"),
                    F.sum(F.col("recall") * F.col("support")).alias("wr"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf"))
    rows_class = per.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                            F.col("support").cast("long").alias("support"))
    t = F.col("total").cast("double")
    acc = total.select(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"),
                       F.coalesce(F.try_divide(F.col("correct").cast("double"), t), F.lit(0.0)).alias("f1"),
                       F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("support"))
    macro = total.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                         F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("support"))
    weighted = total.select(F.lit("weighted avg").alias("label"),
                            F.try_divide(F.col("wp"), t).alias("precision"),
                            F.try_divide(F.col("wr"), t).alias("recall"),
                            F.try_divide(F.col("wf"), t).alias("f1"),
                            F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("support"))
    return rows_class.unionByName(acc).unionByName(macro).unionByName(weighted)


def confusion_matrix(pred: DataFrame, actual: str = "target", predicted: str = "prediction",
                     classes: Sequence[int] | None = None) -> DataFrame:
    """Counts by (actual, predicted) over the full grid of the classes given, else of those present."""
    counts = pred.groupBy(F.col(actual).cast("int").alias("actual"),
                          F.col(predicted).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    found = (pred.select(F.col(actual).cast("int").alias("c"))
             .unionByName(pred.select(F.col(predicted).cast("int").alias("c"))).distinct())
    if classes is not None:
        found = pred.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, classes))).alias("c"))
    # the class set holds a handful of labels; the grid is built from it in one row
    grid = (found.agg(F.array_sort(F.collect_set("c")).alias("cs"))
            .select(F.explode("cs").alias("actual"), "cs")
            .select("actual", F.explode("cs").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
