"""Signal-log and prediction-log queries, and the table behind the live chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.indicators import indicator_table
from barlake.plans.bars import NUMBERED_5M_SQL, RESAMPLE_5M_SQL
from barlake.plans.indicators import bollinger_bands_sql, rsi14_sql
from barlake.plans.common import five_minute_bars, five_minute_indicators
from barlake.plans.signals import RULE_INPUTS, strategy34_sql, strategy34_frame
from barlake.session import run_folder
from barlake.sources import predictions as pr
from barlake.sources import signal_log as slog

SIGNAL_LOG_NORMALIZE_SQL = """
WITH parsed AS (
  SELECT venue, symbol, type, price, coalesce(trigger, '') AS trigger,
         CASE WHEN regexp_full_match(signal_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(signal_time || '+00:00', '%Y-%m-%d %H:%M:%S%z')
              WHEN regexp_full_match(signal_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\+08:00')
                THEN try_strptime(signal_time, '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM signal_log)
SELECT venue, symbol, ts, type, max(price) AS price, trigger, count(*) AS writes
FROM parsed WHERE ts IS NOT NULL
GROUP BY venue, symbol, ts, type, trigger
"""

SCORE_PREDICTIONS_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pred_id) AS rn FROM predictions) WHERE rn = 1),
scored AS (
  SELECT pred_id, venue, symbol, ts, model, prediction,
         CASE WHEN close_prev <> 0 THEN (close_now - close_prev) / close_prev END AS "return"
  FROM one WHERE starts_with(prediction, 'UP') OR starts_with(prediction, 'DOWN'))
SELECT pred_id, venue, symbol, ts, model, prediction, "return",
       CASE WHEN (prediction = 'UP' AND "return" > 0) OR (prediction = 'DOWN' AND "return" < 0)
            THEN 1 ELSE 0 END AS hit
FROM scored WHERE "return" IS NOT NULL AND NOT isnan("return")
"""

PREDICTION_HIT_RATE_SQL = f"""
WITH s AS ({SCORE_PREDICTIONS_SQL})
SELECT count(*) AS predictions, coalesce(sum(hit), 0)::BIGINT AS hits,
       coalesce(sum(hit)::DOUBLE / nullif(count(*), 0), 0.0) AS hit_rate
FROM s
"""


# The chart table, the signals in its range and the settlement of predictions, in SQL.
CHART_FRAME_SQL = f"""
WITH RECURSIVE s AS ({strategy34_sql(NUMBERED_5M_SQL)}),
b AS ({NUMBERED_5M_SQL}),
l AS ({bollinger_bands_sql(NUMBERED_5M_SQL)}),
r AS ({rsi14_sql(NUMBERED_5M_SQL)})
SELECT b.venue, b.symbol, b.ts, open, high, low, close, volume, lower, rsi, signal, trigger,
       CASE WHEN signal = 1 THEN close * 1.005::DOUBLE END AS marker_price, i = n - 1 AS is_forming
FROM b JOIN s USING (venue, symbol, ts) JOIN l USING (venue, symbol, ts) JOIN r USING (venue, symbol, ts)
WHERE i >= n - 50
"""

HISTORY_IN_RANGE_SQL = f"""
WITH c AS ({CHART_FRAME_SQL}),
g AS (SELECT venue, symbol, min(ts) AS lo, max(ts) AS hi FROM c GROUP BY venue, symbol),
l AS ({SIGNAL_LOG_NORMALIZE_SQL})
SELECT l.venue, l.symbol, l.ts, l.type, l.price, l.trigger, l.writes
FROM l JOIN g ON l.venue = g.venue AND l.symbol = g.symbol AND l.ts BETWEEN g.lo AND g.hi
"""

PREDICTION_OUTCOME_JOIN_SQL = f"""
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pred_id) AS rn FROM predictions) WHERE rn = 1),
b AS ({RESAMPLE_5M_SQL}),
j AS (
  SELECT p.pred_id, p.venue, p.symbol, p.ts, p.prediction, p.close_now,
         (SELECT min(b.ts) FROM b WHERE b.venue = p.venue AND b.symbol = p.symbol AND b.ts > p.ts) AS next_ts
  FROM p)
SELECT j.pred_id, j.venue, j.symbol, j.ts, j.prediction, j.close_now, j.next_ts, b.close AS next_close,
       CASE WHEN j.close_now <> 0 THEN (b.close - j.close_now) / j.close_now END AS outcome_return
FROM j LEFT JOIN b ON b.venue = j.venue AND b.symbol = j.symbol AND b.ts = j.next_ts
"""


SIGNAL_LOG_APPEND_SQL = f"""
WITH RECURSIVE l AS ({SIGNAL_LOG_NORMALIZE_SQL}),
s AS ({strategy34_sql(NUMBERED_5M_SQL)}),
b AS ({RESAMPLE_5M_SQL}),
r AS (SELECT venue, symbol, ts, 'bullish' AS type, max(close) AS price, trigger
      FROM s JOIN b USING (venue, symbol, ts) WHERE signal = 1 GROUP BY venue, symbol, ts, trigger)
SELECT venue, symbol, ts, type, price, trigger, writes, 'log' AS origin FROM l
UNION ALL
SELECT r.venue, r.symbol, r.ts, r.type, r.price, r.trigger, 1 AS writes, 'new' AS origin FROM r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.venue = r.venue AND l.symbol = r.symbol AND l.ts = r.ts
                  AND l.type = r.type AND l.trigger = r.trigger)
"""


def normalized_log(spark, data_dir: str) -> DataFrame:
    return slog.normalize(slog.read_signal_log(spark, data_dir))


def signal_log_normalize(spark, data_dir: str) -> DataFrame:
    """Normalise the shared log; write the table, its quarantine and a CSV export."""
    raw = slog.read_signal_log(spark, data_dir)
    folder = run_folder(spark, "signal_log_normalize")
    slog.write_log(slog.quarantine(raw), f"{folder}/quarantine")
    path = slog.write_log(slog.normalize(raw), f"{folder}/signal_log")
    log = spark.read.schema(slog.SIGNAL_LOG).parquet(path)
    slog.export_csv(log, f"{folder}/signal_log_csv")
    return log


def strategy34_log_rows(spark, data_dir: str) -> DataFrame:
    """Bars where strategy 3+4 fires on 5-minute bars, as bullish log rows."""
    ind = strategy34_frame(five_minute_indicators(spark, data_dir, keep=RULE_INPUTS))
    return ind.where(F.col("signal") == 1).select(
        "venue", "symbol", "ts", F.lit("bullish").alias("type"), F.col("close").alias("price"), "trigger")


def signal_log_append(spark, data_dir: str) -> DataFrame:
    """Append strategy 3+4 signals to the stored normalised log, each signal once."""
    path = slog.write_log(normalized_log(spark, data_dir),
                          f"{run_folder(spark, 'signal_log_append')}/signal_log")
    stored = spark.read.schema(slog.SIGNAL_LOG).parquet(path)
    rows = strategy34_log_rows(spark, data_dir)
    fresh = slog.new_entries(stored, rows)
    fresh.write.mode("append").parquet(path + "_new")
    new = spark.read.schema(slog.SIGNAL_LOG).parquet(path + "_new")
    new.write.mode("append").parquet(path)
    return (stored.withColumn("origin", F.lit("log"))
            .unionByName(new.withColumn("origin", F.lit("new"))))


def chart_table(bars: DataFrame, count: int = 50) -> DataFrame:
    """The last ``count`` bars of each series with band, RSI, strategy 3+4 and markers."""
    ind = strategy34_frame(indicator_table(bars, keep=RULE_INPUTS))
    last = ind.where(F.col("i") >= F.col("n") - count)
    return last.select(
        "venue", "symbol", "ts", "open", "high", "low", "close", "volume", "lower", "rsi",
        "signal", "trigger",
        F.when(F.col("signal") == 1, F.col("close") * 1.005).alias("marker_price"),
        (F.col("i") == F.col("n") - 1).alias("is_forming"))


def chart_frame(spark, data_dir: str, count: int = 50) -> DataFrame:
    return chart_table(five_minute_bars(spark, data_dir), count)


def history_in_range(spark, data_dir: str) -> DataFrame:
    """Logged signals inside the time range of each series' chart rows.

    The range table has one row per series; adaptive execution broadcasts it
    when its measured size is below the broadcast threshold.
    """
    chart = chart_frame(spark, data_dir)
    ranges = chart.groupBy("venue", "symbol").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    log = normalized_log(spark, data_dir)
    joined = log.join(ranges, ["venue", "symbol"])
    return joined.where(F.col("ts").between(F.col("lo"), F.col("hi"))).select(*slog.LOG_COLUMNS)


def score_predictions(spark, data_dir: str) -> DataFrame:
    """Score directional predictions; write the prediction log and its CSV export."""
    scored = pr.score(pr.distinct_predictions(pr.read_predictions(spark, data_dir)))
    folder = run_folder(spark, "score_predictions")
    scored.write.mode("errorifexists").parquet(f"{folder}/prediction_log")
    log = spark.read.schema(scored.schema).parquet(f"{folder}/prediction_log")
    slog.export_csv(log, f"{folder}/prediction_log_csv")
    return log


def prediction_hit_rate(spark, data_dir: str) -> DataFrame:
    return pr.hit_rate(pr.score(pr.distinct_predictions(pr.read_predictions(spark, data_dir))))


def prediction_outcome_join(spark, data_dir: str) -> DataFrame:
    preds = pr.distinct_predictions(pr.read_predictions(spark, data_dir))
    return pr.settle_on_next_bar(preds, five_minute_bars(spark, data_dir))
