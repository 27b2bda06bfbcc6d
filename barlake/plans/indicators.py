"""Indicator queries over the clean 1-minute bars, one row per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.indicators import shape_columns
from barlake.plans.bars import NUMBERED_BARS_SQL
from barlake.plans.common import minute_indicators, ohlcv

KEY = ["venue", "symbol", "ts"]

TREND_COLUMNS = ["ma5", "ma20", "rsi", "atr", "mean_atr", "volume_ma20", "macd", "macd_signal",
                 "macd_hist", "lower"]
VOLUME_COLUMNS = ["obv", "ad", "adosc", "mfi", "bop"]

# SQL forms of the window indicators over the numbered clean bars.
_W = "PARTITION BY venue, symbol ORDER BY ts"

def sma_5_20_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  CASE WHEN i >= 4 THEN avg(close) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
  CASE WHEN i >= 19 THEN avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20
FROM ({src})
"""


SMA_5_20_SQL = sma_5_20_sql()


def volume_ma20_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  CASE WHEN i >= 19 THEN avg(volume) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volume_ma20
FROM ({src})
"""


VOLUME_MA20_SQL = volume_ma20_sql()


def bollinger_bands_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, m + 2 * d AS upper, m AS middle, m - 2 * d AS lower FROM (
  SELECT venue, symbol, ts,
    CASE WHEN i >= 19 THEN avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m,
    CASE WHEN i >= 19 THEN stddev_pop(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS d
  FROM ({src}))
"""


BOLLINGER_BANDS_SQL = bollinger_bands_sql()


def obv_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, sum(t) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS obv FROM (
  SELECT *, CASE WHEN i = 0 THEN volume
                 WHEN close > lag(close) OVER ({_W}) THEN volume
                 WHEN close < lag(close) OVER ({_W}) THEN -volume ELSE 0 END AS t
  FROM ({src}))
"""


OBV_SQL = obv_sql()


def ad_line_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, sum(t) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS ad FROM (
  SELECT *, CASE WHEN high = low THEN 0.0
                 ELSE ((close - low) - (high - close)) / (high - low) END * volume AS t
  FROM ({src}))
"""


AD_LINE_SQL = ad_line_sql()


def mfi14_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  CASE WHEN i < 14 THEN NULL WHEN p + q < 1 THEN 0.0 ELSE 100 * p / (p + q) END AS mfi FROM (
  SELECT *, sum(pos) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS p,
            sum(neg) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS q FROM (
    SELECT *, CASE WHEN i >= 1 AND tp > lag(tp) OVER ({_W}) THEN tp * volume ELSE 0 END AS pos,
              CASE WHEN i >= 1 AND tp < lag(tp) OVER ({_W}) THEN tp * volume ELSE 0 END AS neg
    FROM (SELECT *, (high + low + close) / 3 AS tp FROM ({src}))))
"""


MFI14_SQL = mfi14_sql()


def bop_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, CASE WHEN high = low THEN 0.0 ELSE (close - open) / (high - low) END AS bop
FROM ({src})
"""


BOP_SQL = bop_sql()


def bop_epsilon_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, (close - open) / (high - low + 1e-9) AS bop FROM ({src})
"""


BOP_EPSILON_SQL = bop_epsilon_sql()


def lag_features_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, lag(close, 1) OVER ({_W}) AS close_lag1, lag(close, 2) OVER ({_W}) AS close_lag2,
       lag(volume, 1) OVER ({_W}) AS volume_lag1, lag(volume, 2) OVER ({_W}) AS volume_lag2
FROM ({src})
"""


LAG_FEATURES_SQL = lag_features_sql()


def next_return_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, (lead(close) OVER ({_W}) - close) / close AS next_return
FROM ({src})
"""


NEXT_RETURN_SQL = next_return_sql()


# The recursive indicators in SQL: one recursive step per bar position, all
# series advancing together.
def rsi14_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH RECURSIVE nb AS (
  SELECT *, greatest(close - lag(close) OVER ({_W}), 0) AS gain,
            greatest(lag(close) OVER ({_W}) - close, 0) AS loss
  FROM ({src})),
seed AS (
  SELECT venue, symbol, avg(gain) FILTER (WHERE i BETWEEN 1 AND 14) AS g,
         avg(loss) FILTER (WHERE i BETWEEN 1 AND 14) AS l
  FROM nb GROUP BY venue, symbol HAVING max(i) >= 14),
r(venue, symbol, i, g, l) AS (
  SELECT venue, symbol, 14, g, l FROM seed
  UNION ALL
  SELECT r.venue, r.symbol, r.i + 1, r.g + (nb.gain - r.g) / 14.0::DOUBLE, r.l + (nb.loss - r.l) / 14.0::DOUBLE
  FROM r JOIN nb ON nb.venue = r.venue AND nb.symbol = r.symbol AND nb.i = r.i + 1)
SELECT nb.venue, nb.symbol, nb.ts,
       CASE WHEN r.g + r.l = 0 THEN 0.0 ELSE 100 * r.g / (r.g + r.l) END AS rsi
FROM nb LEFT JOIN r ON nb.venue = r.venue AND nb.symbol = r.symbol AND nb.i = r.i
"""


RSI14_SQL = rsi14_sql()


def _atr_cte(src: str) -> str:
    return f"""
nb AS (
  SELECT *, greatest(high - low, abs(high - lag(close) OVER ({_W})), abs(low - lag(close) OVER ({_W}))) AS tr
  FROM ({src})),
seed AS (
  SELECT venue, symbol, avg(tr) FILTER (WHERE i BETWEEN 1 AND 14) AS a
  FROM nb GROUP BY venue, symbol HAVING max(i) >= 14),
r(venue, symbol, i, a) AS (
  SELECT venue, symbol, 14, a FROM seed
  UNION ALL
  SELECT r.venue, r.symbol, r.i + 1, r.a + (nb.tr - r.a) / 14.0::DOUBLE
  FROM r JOIN nb ON nb.venue = r.venue AND nb.symbol = r.symbol AND nb.i = r.i + 1),
atr AS (
  SELECT nb.venue, nb.symbol, nb.ts, nb.i, r.a AS atr
  FROM nb LEFT JOIN r ON nb.venue = r.venue AND nb.symbol = r.symbol AND nb.i = r.i)
"""


def atr14_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH RECURSIVE {_atr_cte(src)}
SELECT venue, symbol, ts, atr FROM atr
"""


ATR14_SQL = atr14_sql()


def mean_atr20_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH RECURSIVE {_atr_cte(src)}
SELECT venue, symbol, ts,
       CASE WHEN i >= 33 THEN avg(atr) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS mean_atr
FROM atr
"""


MEAN_ATR20_SQL = mean_atr20_sql()


def macd_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH RECURSIVE nb AS (SELECT * FROM ({src})),
seed AS (
  SELECT venue, symbol, avg(close) FILTER (WHERE i BETWEEN 0 AND 25) AS slow,
         avg(close) FILTER (WHERE i BETWEEN 14 AND 25) AS fast
  FROM nb GROUP BY venue, symbol HAVING max(i) >= 25),
e(venue, symbol, i, fast, slow) AS (
  SELECT venue, symbol, 25, fast, slow FROM seed
  UNION ALL
  SELECT e.venue, e.symbol, e.i + 1, e.fast + 2.0::DOUBLE / 13 * (nb.close - e.fast),
         e.slow + 2.0::DOUBLE / 27 * (nb.close - e.slow)
  FROM e JOIN nb ON nb.venue = e.venue AND nb.symbol = e.symbol AND nb.i = e.i + 1),
line AS (SELECT venue, symbol, i, fast - slow AS line FROM e),
sseed AS (
  SELECT venue, symbol, avg(line) FILTER (WHERE i BETWEEN 25 AND 33) AS sig
  FROM line GROUP BY venue, symbol HAVING max(i) >= 33),
s(venue, symbol, i, sig) AS (
  SELECT venue, symbol, 33, sig FROM sseed
  UNION ALL
  SELECT s.venue, s.symbol, s.i + 1, s.sig + 0.2::DOUBLE * (line.line - s.sig)
  FROM s JOIN line ON line.venue = s.venue AND line.symbol = s.symbol AND line.i = s.i + 1)
SELECT nb.venue, nb.symbol, nb.ts, CASE WHEN nb.i >= 33 THEN line.line END AS macd, s.sig AS macd_signal,
       CASE WHEN nb.i >= 33 THEN line.line - s.sig END AS macd_hist
FROM nb LEFT JOIN line ON nb.venue = line.venue AND nb.symbol = line.symbol AND nb.i = line.i
        LEFT JOIN s ON nb.venue = s.venue AND nb.symbol = s.symbol AND nb.i = s.i
"""


MACD_SQL = macd_sql()


def adosc_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH RECURSIVE nb AS (
  SELECT venue, symbol, ts, i, sum(t) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS ad FROM (
    SELECT *, CASE WHEN high = low THEN 0.0
                   ELSE ((close - low) - (high - close)) / (high - low) END * volume AS t
    FROM ({src}))),
e(venue, symbol, i, fast, slow) AS (
  SELECT venue, symbol, 0, ad, ad FROM nb WHERE i = 0
  UNION ALL
  SELECT e.venue, e.symbol, e.i + 1, e.fast + 0.5::DOUBLE * (nb.ad - e.fast),
         e.slow + 2.0::DOUBLE / 11 * (nb.ad - e.slow)
  FROM e JOIN nb ON nb.venue = e.venue AND nb.symbol = e.symbol AND nb.i = e.i + 1)
SELECT nb.venue, nb.symbol, nb.ts, CASE WHEN nb.i >= 9 THEN e.fast - e.slow END AS adosc
FROM nb LEFT JOIN e ON nb.venue = e.venue AND nb.symbol = e.symbol AND nb.i = e.i
"""


ADOSC_SQL = adosc_sql()


def _joined(parts: dict[str, tuple[str, str]]) -> str:
    ctes = ", ".join(f"{k} AS ({sql})" for k, (sql, _) in parts.items())
    first = next(iter(parts))
    cols = ", ".join(cols for _, cols in parts.values())
    joins = " ".join(f"JOIN {k} USING (venue, symbol, ts)" for k in list(parts)[1:])
    return f"WITH RECURSIVE {ctes} SELECT venue, symbol, ts, {cols} FROM {first} {joins}"


def trend_indicators_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return _joined({
        "s": (sma_5_20_sql(src), "ma5, ma20"), "r": (rsi14_sql(src), "rsi"), "a": (atr14_sql(src), "atr"),
        "m": (mean_atr20_sql(src), "mean_atr"), "v": (volume_ma20_sql(src), "volume_ma20"),
        "d": (macd_sql(src), "macd, macd_signal, macd_hist"), "b": (bollinger_bands_sql(src), "lower")})


def volume_indicators_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return _joined({
        "o": (obv_sql(src), "obv"), "a": (ad_line_sql(src), "ad"), "c": (adosc_sql(src), "adosc"),
        "m": (mfi14_sql(src), "mfi"), "b": (bop_sql(src), "bop")})


TREND_INDICATORS_SQL = trend_indicators_sql()
VOLUME_INDICATORS_SQL = volume_indicators_sql()


def _select(spark, data_dir: str, cols: dict, recursive: bool, keep) -> DataFrame:
    ind = minute_indicators(spark, data_dir, recursive=recursive, keep=keep)
    return ind.select(*KEY, *[expr.alias(name) for name, expr in cols.items()])


def _cols(names):
    return {n: F.col(n) for n in names}


def rsi14(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["rsi"]), True, [])


def atr14(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["atr"]), True, [])


def macd(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["macd", "macd_signal", "macd_hist"]), True, [])


def adosc(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["adosc"]), True, [])


def mean_atr20(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["mean_atr"]), True, [])


def trend_indicators(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(TREND_COLUMNS), True, ["ma5", "ma20", "volume_ma20", "lower"])


def volume_indicators(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(VOLUME_COLUMNS), True, ["obv", "ad", "mfi", "bop"])


def sma_5_20(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["ma5", "ma20"]), False, ["ma5", "ma20"])


def volume_ma20(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["volume_ma20"]), False, ["volume_ma20"])


def bollinger_bands(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["upper", "middle", "lower"]), False, ["upper", "middle", "lower"])


def obv(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["obv"]), False, ["obv"])


def ad_line(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["ad"]), False, ["ad"])


def mfi14(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["mfi"]), False, ["mfi"])


def bop(spark, data_dir: str) -> DataFrame:
    return ohlcv(spark, data_dir).select("venue", "symbol", "ts", shape_columns()["bop"].alias("bop"))


def bop_epsilon(spark, data_dir: str) -> DataFrame:
    return ohlcv(spark, data_dir).select("venue", "symbol", "ts", shape_columns()["bop_eps"].alias("bop"))


def lag_features(spark, data_dir: str) -> DataFrame:
    cols = {"close_lag1": F.col("close_1"), "close_lag2": F.col("close_2"),
            "volume_lag1": F.col("volume_1"), "volume_lag2": F.col("volume_2")}
    return _select(spark, data_dir, cols, False, ["close_1", "close_2", "volume_1", "volume_2"])


def next_return(spark, data_dir: str) -> DataFrame:
    return _select(spark, data_dir, _cols(["next_return"]), False, ["next_return"])
