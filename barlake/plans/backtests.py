"""Volume-signal strategy queries: signals, thresholds, positions, trades,
balances, equity and the per-series ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.operators import backtest as bt
from barlake.operators.indicators import indicator_table
from barlake.operators.quantiles import approx_quantiles, exact_quantiles
from barlake.plans.common import hourly_event_bars, ohlcv
from barlake.plans.bars import EVENT_BARS_SQL, NUMBERED_BARS_SQL, numbered_sql
from barlake.plans.indicators import MFI14_SQL, adosc_sql, mfi14_sql
from barlake.session import materialize

KEY = ["venue", "symbol", "ts"]

# Linear-interpolation quantiles of each series' MFI, in SQL.
MFI_QUANTILES_SQL = f"""
SELECT venue, symbol, quantile_cont(mfi, 0.2) AS q20, quantile_cont(mfi, 0.8) AS q80
FROM ({MFI14_SQL}) GROUP BY venue, symbol
"""
VOLUME_INPUTS = ["obv_diff3", "ad_diff3", "mfi", "bop"]


_W = "PARTITION BY venue, symbol ORDER BY ts"


def volume_signals_sql(src: str = NUMBERED_BARS_SQL) -> str:
    """The five volume signals of every bar, in SQL, over the numbered bars ``src``."""
    return f"""
WITH RECURSIVE a AS ({adosc_sql(src)}),
m AS ({mfi14_sql(src)}),
q AS (SELECT venue, symbol, quantile_cont(mfi, 0.2) AS q20, quantile_cont(mfi, 0.8) AS q80
      FROM m GROUP BY venue, symbol),
t AS (
  SELECT *, CASE WHEN i = 0 THEN volume WHEN close > lag(close) OVER ({_W}) THEN volume
                 WHEN close < lag(close) OVER ({_W}) THEN -volume ELSE 0 END AS obv_t,
            CASE WHEN high = low THEN 0.0
                 ELSE ((close - low) - (high - close)) / (high - low) END * volume AS ad_t,
            CASE WHEN high = low THEN 0.0 ELSE (close - open) / (high - low) END AS bop
  FROM ({src})),
d AS (
  SELECT *, sum(obv_t) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS obv3,
            sum(ad_t) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ad3
  FROM t)
SELECT d.venue, d.symbol, d.ts, d.i, d.n, d.close,
  CASE WHEN d.i >= 3 AND d.i % 3 = 0 THEN CASE WHEN obv3 > 0 THEN 1 WHEN obv3 < 0 THEN -1 ELSE 0 END ELSE 0 END
    AS signal_obv,
  CASE WHEN d.i >= 3 AND d.i % 3 = 0 THEN CASE WHEN ad3 > 0 THEN 1 WHEN ad3 < 0 THEN -1 ELSE 0 END ELSE 0 END
    AS signal_ad,
  CASE WHEN d.i >= 3 AND d.i % 3 = 0 THEN CASE WHEN adosc > 0 THEN 1 WHEN adosc < 0 THEN -1 ELSE 0 END ELSE 0 END
    AS signal_adosc,
  CASE WHEN d.i >= 3 AND d.i % 3 = 0 THEN CASE WHEN mfi < q20 THEN 1 WHEN mfi > q80 THEN -1 ELSE 0 END ELSE 0 END
    AS signal_mfi,
  CASE WHEN d.i >= 3 AND d.i % 3 = 0 THEN CASE WHEN bop > 0 THEN 1 WHEN bop < 0 THEN -1 ELSE 0 END ELSE 0 END
    AS signal_bop
FROM d JOIN a USING (venue, symbol, ts) JOIN m USING (venue, symbol, ts) LEFT JOIN q USING (venue, symbol)
"""


def positions_sql(src: str = NUMBERED_BARS_SQL) -> str:
    """Bar-by-bar position, action and equity of the five backtests, in SQL."""
    arms = " UNION ALL ".join(
        f"SELECT venue, symbol, ts, i, close, '{name}' AS indicator, {k} AS ordinal, {col} AS signal FROM s"
        for k, (name, col) in enumerate(zip(bt.VOLUME_INDICATORS, bt.SIGNAL_COLUMNS)))
    w = "PARTITION BY venue, symbol, indicator ORDER BY i"
    return f"""
WITH RECURSIVE s AS ({volume_signals_sql(src)}),
l AS ({arms}),
h AS (
  SELECT *, coalesce(last_value(CASE WHEN i >= 1 AND signal <> 0 THEN signal END IGNORE NULLS)
                     OVER ({w} ROWS UNBOUNDED PRECEDING) = 1, false) AS held
  FROM l),
p AS (
  SELECT *, CASE WHEN i = 0 THEN false ELSE lag(held, 1, false) OVER ({w}) END AS prev,
            lag(close) OVER ({w}) AS close_1
  FROM h)
SELECT venue, symbol, indicator, ordinal, ts, i, close, held,
       CASE WHEN held AND NOT prev THEN 'buy' WHEN NOT held AND prev THEN 'sell' END AS action,
       10000.0 * product(CASE WHEN prev THEN close / close_1 ELSE 1.0 END)
         OVER ({w} ROWS UNBOUNDED PRECEDING) AS equity
FROM p
"""


def report_sql(src: str = NUMBERED_BARS_SQL) -> str:
    # Equal trade sequences give equal balances; the SQL engine's windowed
    # product may differ in the last bit between them, so ranks compare the
    # balance at 1e-6 and then the indicator order.
    return f"""
WITH RECURSIVE p AS ({positions_sql(src)}),
f AS (
  SELECT venue, symbol, indicator, ordinal, arg_max(equity, i) AS final_balance,
         count(*) FILTER (WHERE action = 'buy') AS buy_count,
         count(*) FILTER (WHERE action = 'sell') AS sell_count
  FROM p GROUP BY venue, symbol, indicator, ordinal)
SELECT venue, symbol, indicator, final_balance, buy_count, sell_count,
       row_number() OVER (PARTITION BY venue, symbol ORDER BY round(final_balance, 6) DESC, ordinal)::INTEGER
         AS rank
FROM f
"""


VOLUME_SIGNALS_SQL = f"""
SELECT venue, symbol, ts, signal_obv, signal_ad, signal_adosc, signal_mfi, signal_bop
FROM ({volume_signals_sql()})
"""

LONG_FLAT_POSITIONS_SQL = f"""
SELECT venue, symbol, indicator, ts, held, action FROM ({positions_sql()})
"""

EQUITY_CURVE_SQL = f"""
SELECT venue, symbol, indicator, ts, equity FROM ({positions_sql()})
"""

TRADE_LEDGER_SQL = f"""
SELECT venue, symbol, indicator, ts, action AS side, close AS price,
       row_number() OVER (PARTITION BY venue, symbol, indicator, action ORDER BY ts)::INTEGER AS trade_no,
       row_number() OVER (PARTITION BY venue, symbol, indicator, action ORDER BY ts) <= 50 AS listed
FROM ({positions_sql()}) WHERE action IS NOT NULL
"""

FINAL_BALANCES_SQL = f"""
SELECT venue, symbol, indicator, final_balance, buy_count, sell_count FROM ({report_sql()})
"""

TOP3_STRATEGIES_SQL = f"""
SELECT venue, symbol, rank, indicator, final_balance FROM ({report_sql()}) WHERE rank <= 3
"""

VOLUME_STRATEGY_REPORT_SQL = f"""
SELECT venue, symbol, indicator, final_balance, buy_count, sell_count, rank, rank <= 3 AS top3
FROM ({report_sql()})
"""

EVENT_VOLUME_TOP3_SQL = f"""
SELECT venue, symbol, rank, indicator, final_balance, buy_count, sell_count
FROM ({report_sql(numbered_sql(EVENT_BARS_SQL))}) WHERE rank <= 3
"""


def mfi_thresholds(ind: DataFrame, exact: bool = True) -> DataFrame:
    fn = exact_quantiles if exact else approx_quantiles
    return fn(ind, SERIES, "mfi", [0.2, 0.8], ["q20", "q80"])


def signal_table(bars: DataFrame) -> DataFrame:
    """Closes and the five volume signals of each bar. Of all indicators but MFI only the sign is stored, which is all they need."""
    ind = indicator_table(bars, keep=VOLUME_INPUTS)
    ind = materialize(ind.select(*KEY, "i", "close", "mfi", *[F.signum(c).alias(c) for c in ("obv_diff3", "ad_diff3", "adosc", "bop")]))
    return bt.volume_signals(ind, mfi_thresholds(ind))


def positions_of(bars: DataFrame, *outputs: str) -> DataFrame:
    """``outputs`` (held, action, equity) of the five backtests on every bar."""
    signals = signal_table(bars).select(*KEY, "i", "close", *bt.SIGNAL_COLUMNS)
    return bt.volume_positions(materialize(signals), outputs)


def report_of(bars: DataFrame) -> DataFrame:
    """Per series and indicator: balance, trade counts, rank and top-3 flag."""
    ranked = bt.ranked_balances(bt.final_balances(positions_of(bars, "action", "equity")))
    return ranked.select("venue", "symbol", "indicator", "final_balance", "buy_count", "sell_count",
                         "rank", (F.col("rank") <= 3).alias("top3"))


def volume_signals(spark, data_dir: str) -> DataFrame:
    return signal_table(ohlcv(spark, data_dir)).select(*KEY, *bt.SIGNAL_COLUMNS)


def mfi_quantiles(spark, data_dir: str) -> DataFrame:
    ind = materialize(indicator_table(ohlcv(spark, data_dir), recursive=False, keep=["mfi"]))
    return mfi_thresholds(ind, exact=True)


def mfi_quantiles_approx(spark, data_dir: str) -> DataFrame:
    ind = indicator_table(ohlcv(spark, data_dir), recursive=False, keep=["mfi"])
    return mfi_thresholds(ind, exact=False)


def long_flat_positions(spark, data_dir: str) -> DataFrame:
    pos = positions_of(ohlcv(spark, data_dir), "held", "action")
    return pos.select("venue", "symbol", "indicator", "ts", "held", "action")


def trade_ledger(spark, data_dir: str) -> DataFrame:
    return bt.trade_ledger(positions_of(ohlcv(spark, data_dir), "action"))


def final_balances(spark, data_dir: str) -> DataFrame:
    bal = bt.final_balances(positions_of(ohlcv(spark, data_dir), "action", "equity"))
    return bal.select("venue", "symbol", "indicator", "final_balance", "buy_count", "sell_count")


def equity_curve(spark, data_dir: str) -> DataFrame:
    pos = positions_of(ohlcv(spark, data_dir), "equity")
    return pos.select("venue", "symbol", "indicator", "ts", "equity")


def drawdown_report(spark, data_dir: str) -> DataFrame:
    """Risk and return of the five backtests of each series, ranked by both."""
    falls = bt.drawdowns(positions_of(ohlcv(spark, data_dir), "equity"))
    return bt.risk_ranks(falls).select("venue", "symbol", "indicator", "max_drawdown", "underwater_bars", "longest_underwater",
                                       "final_balance", "risk_rank", "balance_rank")


def top3_strategies(spark, data_dir: str) -> DataFrame:
    rep = report_of(ohlcv(spark, data_dir))
    return rep.where("top3").select("venue", "symbol", "rank", "indicator", "final_balance")


def volume_strategy_report(spark, data_dir: str) -> DataFrame:
    return report_of(ohlcv(spark, data_dir))


def event_volume_top3(spark, data_dir: str) -> DataFrame:
    """The volume strategy ranking on the hourly event bars, top three per series."""
    rep = report_of(hourly_event_bars(spark, data_dir))
    return rep.where("top3").select("venue", "symbol", "rank", "indicator", "final_balance",
                                    "buy_count", "sell_count")
