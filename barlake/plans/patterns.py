"""Candle pattern queries: flags per bar, the long-form direction table and the
latest closed bar's patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import candles
from barlake.operators.indicators import indicator_table
from barlake.plans.bars import CLEAN_BARS_SQL, NUMBERED_BARS_SQL
from barlake.plans.common import minute_indicators, ohlcv

KEY = ["venue", "symbol", "ts"]

_W = "PARTITION BY venue, symbol ORDER BY ts"
_LAGS = ", ".join(f"lag({c}, {k}) OVER ({_W}) AS {c}_{k}"
                  for c in ("open", "high", "low", "close", "body", "top", "bot", "white") for k in (1, 2, 3))

# Candle shapes, trailing averages and earlier bars in SQL, the base of the
# SQL forms of the pattern queries.
def candle_base_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
WITH s AS (
  SELECT *, abs(close - open) AS body, high - low AS rng, greatest(open, close) AS top,
         least(open, close) AS bot, high - greatest(open, close) AS up, least(open, close) - low AS dn,
         close >= open AS white
  FROM ({src})),
a AS (
  SELECT *, avg(body) OVER ({_W} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS B,
         avg(rng) OVER ({_W} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) * 0.1 AS T,
         avg(rng) OVER ({_W} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) * 0.2 AS Near,
         avg(up + dn) OVER ({_W} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) * 0.5 AS S
  FROM s)
SELECT *, {_LAGS},
       lag(B, 1) OVER ({_W}) AS B_1, lag(B, 2) OVER ({_W}) AS B_2, lag(T, 1) OVER ({_W}) AS T_1,
       lag(Near, 1) OVER ({_W}) AS Near_1, lag(Near, 2) OVER ({_W}) AS Near_2,
       lag(Near, 3) OVER ({_W}) AS Near_3
FROM a
"""


CANDLE_BASE_SQL = candle_base_sql()


def _flag_sql(cond: str, value: str, first: int) -> str:
    return f"CASE WHEN i >= {first} AND ({cond}) THEN {value} ELSE 0 END"


_ENGULF = ("CASE WHEN i >= 2 AND white AND NOT white_1 AND close > open_1 AND open < close_1 THEN 100 "
           "WHEN i >= 2 AND NOT white AND white_1 AND open > close_1 AND close < open_1 THEN -100 ELSE 0 END")

def cdl_hammer_family_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("body < B AND dn > body AND up < T AND bot <= low_1 + Near_1", "100", 11)} AS hammer,
  {_flag_sql("body < B AND dn > body AND up < T AND bot >= high_1 - Near_1", "-100", 11)} AS hanging_man,
  {_flag_sql("body < B AND up > body AND dn < T AND top < bot_1", "100", 11)} AS inverted_hammer,
  {_flag_sql("body < B AND up > body AND dn < T AND bot > top_1", "-100", 11)} AS shooting_star
FROM ({candle_base_sql(src)})
"""


CDL_HAMMER_FAMILY_SQL = cdl_hammer_family_sql()

def cdl_engulfing_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts, e AS engulfing, CASE WHEN e = 100 THEN 100 ELSE 0 END AS bullish_engulfing,
       CASE WHEN e = -100 THEN -100 ELSE 0 END AS bearish_engulfing, -e AS negated_engulfing
FROM (SELECT *, {_ENGULF} AS e FROM ({candle_base_sql(src)}))
"""


CDL_ENGULFING_SQL = cdl_engulfing_sql()

def cdl_piercing_dark_cloud_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("NOT white_1 AND body_1 > B_1 AND white AND body > B AND open < low_1 "
             "AND close > close_1 + body_1 * 0.5 AND close < open_1", "100", 11)} AS piercing,
  {_flag_sql("white_1 AND body_1 > B_1 AND NOT white AND open > high_1 "
             "AND close > open_1 AND close < close_1 - body_1 * 0.5", "-100", 11)} AS dark_cloud
FROM ({candle_base_sql(src)})
"""


CDL_PIERCING_DARK_CLOUD_SQL = cdl_piercing_dark_cloud_sql()

_EVENING = ("body_2 > B_2 AND white_2 AND {mid} AND bot_1 > top_2 AND body > B AND NOT white "
            "AND close < close_2 - body_2 * 0.3")

def cdl_star_patterns_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("body_2 > B_2 AND NOT white_2 AND body_1 <= B_1 AND top_1 < bot_2 AND body > B AND white "
             "AND close > close_2 + body_2 * 0.3", "100", 12)} AS morning_star,
  {_flag_sql(_EVENING.format(mid="body_1 <= B_1"), "-100", 12)} AS evening_star,
  {_flag_sql(_EVENING.format(mid="body_1 <= T_1"), "-100", 12)} AS evening_doji_star
FROM ({candle_base_sql(src)})
"""


CDL_STAR_PATTERNS_SQL = cdl_star_patterns_sql()

def cdl_doji_patterns_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("body <= T AND up < T AND dn > T", "100", 10)} AS dragonfly_doji,
  {_flag_sql("body <= T AND dn < T AND up > T", "100", 10)} AS gravestone_doji
FROM ({candle_base_sql(src)})
"""


CDL_DOJI_PATTERNS_SQL = cdl_doji_patterns_sql()

def cdl_long_line_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("body > B AND up < S AND dn < S", "CASE WHEN white THEN 100 ELSE -100 END", 10)} AS long_line
FROM ({candle_base_sql(src)})
"""


CDL_LONG_LINE_SQL = cdl_long_line_sql()

def cdl_three_line_strike_sql(src: str = NUMBERED_BARS_SQL) -> str:
    return f"""
SELECT venue, symbol, ts,
  {_flag_sql("white_3 = white_2 AND white_2 = white_1 AND white <> white_1 "
             "AND open_2 >= bot_3 - Near_3 AND open_2 <= top_3 + Near_3 "
             "AND open_1 >= bot_2 - Near_2 AND open_1 <= top_2 + Near_2 "
             "AND ((white_1 AND close_1 > close_2 AND close_2 > close_3 AND open > close_1 AND close < open_3) "
             "OR (NOT white_1 AND close_1 < close_2 AND close_2 < close_3 AND open < close_1 "
             "AND close > open_3))", "CASE WHEN white_1 THEN 100 ELSE -100 END", 8)} AS three_line_strike
FROM ({candle_base_sql(src)})
"""


CDL_THREE_LINE_STRIKE_SQL = cdl_three_line_strike_sql()

def candle_patterns_sql(src: str = NUMBERED_BARS_SQL) -> str:
    """The fifteen registered pattern columns, one row per bar, in SQL."""
    return f"""
SELECT h.venue, h.symbol, h.ts, i, n, hammer, inverted_hammer, bullish_engulfing, piercing, morning_star,
       dragonfly_doji, long_line, hanging_man, shooting_star, bearish_engulfing, dark_cloud,
       evening_doji_star, evening_star, gravestone_doji, three_line_strike
FROM ({cdl_hammer_family_sql(src)}) h
JOIN ({cdl_engulfing_sql(src)}) e USING (venue, symbol, ts)
JOIN ({cdl_piercing_dark_cloud_sql(src)}) p USING (venue, symbol, ts)
JOIN ({cdl_star_patterns_sql(src)}) s USING (venue, symbol, ts)
JOIN ({cdl_doji_patterns_sql(src)}) d USING (venue, symbol, ts)
JOIN ({cdl_long_line_sql(src)}) l USING (venue, symbol, ts)
JOIN ({cdl_three_line_strike_sql(src)}) t USING (venue, symbol, ts)
JOIN (SELECT venue, symbol, ts, i, n FROM ({src})) b USING (venue, symbol, ts)
"""


CANDLE_PATTERNS_SQL = ("SELECT venue, symbol, ts, "
                       + ", ".join(f"{col} AS {name}" for name, col, _ in candles.REGISTERED_PATTERNS)
                       + f" FROM ({candle_patterns_sql()})")


def _direction_arms() -> str:
    arms = []
    for name, col, side in candles.REGISTERED_PATTERNS:
        if name == "GravestoneDoji":
            sig = f"CASE WHEN {col} = 100 THEN -1 ELSE 0 END"
        elif name in candles.EXACT_VALUE_PATTERNS:
            sig = f"CASE WHEN {col} = 100 THEN 1 WHEN {col} = -100 THEN -1 ELSE 0 END"
        else:
            sig = f"CASE WHEN {col} > 0 THEN 1 WHEN {col} < 0 THEN -1 ELSE 0 END"
        arms.append(f"SELECT venue, symbol, ts, i, n, '{name}' AS pattern, {col} AS value, {sig} AS signal, "
                    f"'{side}' AS side FROM c")
    return " UNION ALL ".join(arms)


def _directions_sql(where: str, with_side: bool) -> str:
    side = ", side" if with_side else ""
    return f"""
WITH c AS ({candle_patterns_sql()})
SELECT venue, symbol, ts, pattern, value::INTEGER AS value, signal::INTEGER AS signal,
       CASE signal WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'NONE' END AS direction{side}
FROM ({_direction_arms()}) WHERE {where}
"""


PATTERN_DIRECTIONS_SQL = _directions_sql("true", False)
PATTERNS_LATEST_SQL = _directions_sql("i = n - 2", True)

ALL_PATTERN_COLUMNS = [*candles.PATTERN_COLUMNS, "bullish_engulfing", "bearish_engulfing",
                       "negated_engulfing"]


def _patterns(spark, data_dir: str, names) -> DataFrame:
    ind = minute_indicators(spark, data_dir, recursive=False, keep=list(names))
    return ind.select(*KEY, *names)


def cdl_hammer_family(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["hammer", "hanging_man", "inverted_hammer", "shooting_star"])


def cdl_engulfing(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["engulfing", "bullish_engulfing", "bearish_engulfing",
                                       "negated_engulfing"])


def cdl_piercing_dark_cloud(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["piercing", "dark_cloud"])


def cdl_star_patterns(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["morning_star", "evening_star", "evening_doji_star"])


def cdl_doji_patterns(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["dragonfly_doji", "gravestone_doji"])


def cdl_long_line(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["long_line"])


def cdl_three_line_strike(spark, data_dir: str) -> DataFrame:
    return _patterns(spark, data_dir, ["three_line_strike"])


def inside_bar(open: candles.Price, high: candles.Price, low: candles.Price, close: candles.Price) -> Column:
    """100 if the bar lies within the range of the one before."""
    return F.when((high[0] < high[-1]) & (low[0] > low[-1]), 100)


def outside_bar(open: candles.Price, high: candles.Price, low: candles.Price, close: candles.Price) -> Column:
    """100 or, if it falls, -100 if the bar exceeds the range of the one before on both sides."""
    return F.when((high[0] > high[-1]) & (low[0] < low[-1]), F.when(close[0] >= open[0], 100).otherwise(-100))


def custom_candle_patterns(spark, data_dir: str, own: Mapping[str, candles.PatternRule] | None = None,
                           registered: Sequence[str] = ()) -> DataFrame:
    """The caller's own candle patterns on every bar, beside any of the registered ones.

    ``own`` gives a rule for each name, by default for inside and outside bars.
    ``registered`` names patterns of ``candle_patterns`` to be returned with them.
    """
    own = own or {"inside_bar": inside_bar, "outside_bar": outside_bar}
    columns = {name: col for name, col, _ in candles.REGISTERED_PATTERNS if name in registered}
    ind = indicator_table(ohlcv(spark, data_dir), recursive=False, keep=list(columns.values()), patterns=own)
    return ind.select(*KEY, *own, *[F.col(columns[name]).alias(name) for name in registered])


CUSTOM_CANDLE_PATTERNS_SQL = f"""
SELECT venue, symbol, ts, CASE WHEN high < lag(high) OVER w AND low > lag(low) OVER w THEN 100 ELSE 0 END AS inside_bar,
       CASE WHEN high > lag(high) OVER w AND low < lag(low) OVER w THEN CASE WHEN close >= open THEN 100 ELSE -100 END
            ELSE 0 END AS outside_bar
FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY venue, symbol ORDER BY ts)
"""


def candle_patterns(spark, data_dir: str) -> DataFrame:
    """The fifteen registered pattern columns, named as the live job names them."""
    ind = minute_indicators(spark, data_dir, recursive=False,
                            keep=[col for _, col, _ in candles.REGISTERED_PATTERNS])
    return ind.select(*KEY, *[F.col(col).alias(name) for name, col, _ in candles.REGISTERED_PATTERNS])


def directions(ind: DataFrame, with_side: bool = False) -> DataFrame:
    """Long form: one row per bar and registered pattern with value, signal, direction."""
    regs = candles.REGISTERED_PATTERNS
    stack = F.stack(F.lit(len(regs)), *[
        x for name, col, side in regs
        for x in (F.lit(name), F.col(col), candles.pattern_signal(name, F.col(col)).cast("int"), F.lit(side))])
    long = ind.select(*KEY, "i", "n", stack.alias("pattern", "value", "signal", "side"))
    long = long.withColumn("direction", candles.direction(F.col("signal")))
    cols = [*KEY, "pattern", F.col("value").cast("int").alias("value"), "signal", "direction"]
    if with_side:
        cols.append("side")
    return long.select("i", "n", *cols)


def pattern_directions(spark, data_dir: str) -> DataFrame:
    ind = minute_indicators(spark, data_dir, recursive=False,
                            keep=[col for _, col, _ in candles.REGISTERED_PATTERNS])
    return directions(ind).drop("i", "n")


def patterns_latest(spark, data_dir: str, offset: int = 1) -> DataFrame:
    """Patterns on each series' latest closed bar (computed over the whole series)."""
    ind = minute_indicators(spark, data_dir, recursive=False,
                            keep=[col for _, col, _ in candles.REGISTERED_PATTERNS])
    latest = ind.where(F.col("i") == F.col("n") - 1 - offset)
    return directions(latest, with_side=True).drop("i", "n")
