"""The per-bar indicator table: moving averages, bands, RSI, ATR, MACD, volume
indicators, candle patterns and lagged values, computed for all series at once.

Plan, for bars of any number of series:

1. ``number_bars`` positions every bar in its series (bounded groups only) and
   writes the bars once; all later steps read them from there.
2. ``with_blocks`` cuts series into (series, block) groups with context bars.
3. One window pass per group computes everything that is a finite window:
   lags, trailing means and deviations, money flow, candle shapes and their
   trailing averages, and the block-local parts of the running sums.
4. OBV and A/D add the per-block prefix sums from a small block table; the
   recursive indicators continue from the averages in another.
5. One ``applyInPandas`` pass per group (same partitioning, so no new shuffle)
   evaluates the recursive indicators (see ``functions.scan``).
6. Owned rows leave; context copies are dropped.

Each shuffle is keyed by (series, block) and every group is bounded by the
block size plus its context, whatever the length of a series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import SERIES
from barlake.functions import candles, scan
from barlake.operators.sequence import (DEFAULT_BACK, DEFAULT_BLOCK_ROWS, DAY_SECONDS,
                                        block_prefix, block_window, decayed_prefix, number_bars,
                                        series_running_sum, with_blocks)

OHLCV = ["open", "high", "low", "close", "volume"]
STARTS = [f"start_{name}" for name in scan.AVERAGES]
HELPER_COLUMNS = ["blk", "own", "blk_start", *STARTS]


def _c(name):
    return F.col(name)


def _gated(value, first: int):
    return F.when(_c("i") >= first, value)


def shape_columns() -> dict:
    """Columns that need only the bar itself."""
    o, h, lo, cl, v = (_c(x) for x in OHLCV)
    rng = h - lo
    mult = F.when(rng == 0, F.lit(0.0)).otherwise(((cl - lo) - (h - cl)) / rng)
    return {
        "body": F.abs(cl - o),
        "rng": rng,
        "top": F.greatest(o, cl),
        "bot": F.least(o, cl),
        "up": h - F.greatest(o, cl),
        "dn": F.least(o, cl) - lo,
        "white": cl >= o,
        "tp": (h + lo + cl) / 3.0,
        "ad_term": mult * v,
        "bop": F.when(rng == 0, F.lit(0.0)).otherwise((cl - o) / rng),
        "bop_eps": (cl - o) / (rng + F.lit(1e-9)),
    }


def _window_columns(w: Window) -> dict:
    cols = {}
    for name in ("open", "high", "low", "close", "volume", "body", "top", "bot", "white", "tp"):
        for k in (1, 2, 3):
            cols[f"{name}_{k}"] = F.lag(name, k).over(w)
    close = _c("close")
    cols["ma5"] = _gated(F.avg(close).over(w.rowsBetween(-4, 0)), 4)
    cols["ma20"] = _gated(F.avg(close).over(w.rowsBetween(-19, 0)), 19)
    cols["dev20"] = _gated(F.stddev_pop(close).over(w.rowsBetween(-19, 0)), 19)
    cols["volume_ma20"] = _gated(F.avg("volume").over(w.rowsBetween(-19, 0)), 19)
    # candle averages over the bars before the current one
    cols["B"] = F.avg("body").over(w.rowsBetween(-10, -1))
    cols["T"] = F.avg("rng").over(w.rowsBetween(-10, -1)) * 0.1
    cols["Near"] = F.avg("rng").over(w.rowsBetween(-5, -1)) * 0.2
    cols["S"] = F.avg(_c("up") + _c("dn")).over(w.rowsBetween(-10, -1)) * 0.5
    cols["next_close"] = F.lead("close", 1).over(w)
    return cols


def _obv_term(before: str):
    cl, c1, v = _c("close"), _c(before), _c("volume")
    return (F.when(_c("i") == 0, v).when(c1.isNull(), F.lit(0.0))
            .when(cl > c1, v).when(cl < c1, -v).otherwise(F.lit(0.0)))


def _term_columns() -> dict:
    tp, tp1 = _c("tp"), _c("tp_1")
    flow = tp * _c("volume")
    return {
        "obv_term": _obv_term("close_1"),
        "pos_flow": F.when((_c("i") >= 1) & (tp > tp1), flow).otherwise(F.lit(0.0)),
        "neg_flow": F.when((_c("i") >= 1) & (tp < tp1), flow).otherwise(F.lit(0.0)),
    }


def _second_pass(w: Window) -> dict:
    pos = F.sum("pos_flow").over(w.rowsBetween(-13, 0))
    neg = F.sum("neg_flow").over(w.rowsBetween(-13, 0))
    total = pos + neg
    mid, dev = _c("ma20"), _c("dev20")
    # the same averages at earlier bars, as lags of one trailing average
    earlier = {f"{name}_{k}": F.lag(name, k).over(w) for name in ("B", "T") for k in (1, 2)}
    earlier.update({f"Near_{k}": F.lag("Near", k).over(w) for k in (1, 2, 3)})
    earlier.update({f"volume_ma20_lag{k}": F.lag("volume_ma20", k).over(w) for k in (1, 2)})
    return {
        "mfi": _gated(F.when(total < 1, F.lit(0.0)).otherwise(F.lit(100.0) * pos / total), 14),
        "upper": mid + F.lit(2.0) * dev,
        "middle": mid,
        "lower": mid - F.lit(2.0) * dev,
        "obv": series_running_sum("obv_term", "obv_before"),
        "ad": series_running_sum("ad_term", "ad_before"),
        # the last three increments, so comparisons with 3 bars back do not
        # depend on rounding in long running sums
        "obv_diff3": F.sum("obv_term").over(w.rowsBetween(-2, 0)),
        "ad_diff3": F.sum("ad_term").over(w.rowsBetween(-2, 0)),
        "next_return": F.try_divide(_c("next_close") - _c("close"), _c("close")),
        **earlier,
    }


def _third_pass(w: Window) -> dict:
    out = {}
    for name in ("lower", "mfi", "shooting_star", "obv", "ad"):
        out[f"{name}_1" if name == "lower" else f"{name}_lag1"] = F.lag(name, 1).over(w)
        if name != "lower":
            out[f"{name}_lag2"] = F.lag(name, 2).over(w)
    for k in (1, 2):
        out[f"bop_eps_{k}"] = F.lag("bop_eps", k).over(w)
    return out


def _with_averages(g: DataFrame, numbered: DataFrame, block_rows: int, back: int, keys: Sequence[str]) -> DataFrame:
    """Blocks with the averages on their first bar, unless their series starts there."""
    before, zero = _c("previous_close"), F.lit(0.0)
    change = F.coalesce(_c("close") - before, zero)
    spread = F.greatest(_c("high") - _c("low"), F.abs(_c("high") - before), F.abs(_c("low") - before))
    terms = {"change": change, "gain": F.greatest(change, zero), "loss": F.greatest(-change, zero),
             "range": F.when(before.isNotNull(), spread).otherwise(zero), "ad_term": F.coalesce(shape_columns()["ad_term"], zero)}
    # only the first bar of a continued series brings averages
    given = {name: F.when(before.isNull(), _c(f"start_{name}")) for name in scan.AVERAGES}
    given["signal_average"] += scan.OF_FAST * given["fast"] - scan.OF_SLOW * given["slow"]
    carried = decayed_prefix(numbered, scan.CARRIES, terms, given, block_rows, back, scan.WARM_UP, keys)
    carried = carried.withColumn("signal_average", _c("signal_average") - scan.OF_FAST * _c("fast") + scan.OF_SLOW * _c("slow"))
    g = g.join(carried, [*keys, "blk"], "left")
    return g.withColumns({f"start_{name}": F.coalesce(name, f"start_{name}") for name in scan.AVERAGES}).drop(*scan.AVERAGES)


KERNEL_INPUTS = ("high", "low", "close", "ad_term")
RUNNING_COLUMNS = ("obv", "ad", "obv_lag1", "obv_lag2", "ad_lag1", "ad_lag2")


def blocked_indicators(bars: DataFrame, keys: Sequence[str] = SERIES,
                       block_rows: int = DEFAULT_BLOCK_ROWS, back: int = DEFAULT_BACK,
                       span_seconds: int = DAY_SECONDS, recursive: bool = True,
                       keep: Sequence[str] | None = None, store: bool = True,
                       patterns: Mapping[str, candles.PatternRule] | None = None) -> DataFrame:
    """All indicators on the blocked layout, context rows included.

    ``recursive=False`` skips the recursive indicators (RSI, ATR, MACD,
    ADOSC), which are the only ones that need the pandas pass. ``keep`` names
    the window columns the caller needs, so unused windows are pruned and
    only those columns travel through the pandas pass. Callers that need
    further windows over the result use ``block_window`` on it before
    ``own_rows``. ``store=False`` writes no table, for small inputs. ``patterns`` adds
    the caller's own candle patterns by name (see ``candles.PatternRule``); blocks carry as
    many bars of context as these look back.

    ``keep`` may also name further columns of ``bars``.

    Bars may continue a series: their columns ``first_i`` and ``start_*`` then hold the
    position of the first bar given and its averages (``scan.AVERAGES``).
    """
    keys = list(keys)
    w = block_window(keys)
    patterns, depth = candles.pattern_columns(patterns or {}, w)
    back = max(back, depth)
    starts = [c for c in ("first_i", *STARTS) if c in bars.columns]
    own = [c for c in keep or () if c in bars.columns and c not in (*keys, "ts", *OHLCV)]
    base = bars.select(*keys, "ts", *[F.col(x).cast("double").alias(x) for x in OHLCV], *starts, *own)
    numbered = number_bars(base, keys, span_seconds=span_seconds, previous=["close"], store=store)
    if starts:
        numbered = numbered.withColumns({c: F.col(c) + F.coalesce("first_i", F.lit(0)) for c in ("i", "n")})
    else:
        numbered = numbered.withColumns({c: F.lit(None).cast("double") for c in STARTS})
    g = with_blocks(numbered.drop("previous_close", "first_i"), block_rows, back, 1, keys, scan.WARM_UP)

    g = g.withColumns(shape_columns())
    g = g.withColumns(_window_columns(w))
    g = g.withColumns(_term_columns())
    running = keep is None or any(c in RUNNING_COLUMNS for c in keep)
    if running:
        prefix = block_prefix(numbered, {"obv": _obv_term("previous_close"), "ad": shape_columns()["ad_term"]}, block_rows, keys)
        g = g.join(prefix, [*keys, "blk"], "left")
    else:
        g = g.withColumns({"obv_before": F.lit(None).cast("double"),
                           "ad_before": F.lit(None).cast("double")})
    if recursive:
        g = _with_averages(g, numbered, block_rows, back, keys)
    g = g.withColumns(_second_pass(w))
    g = g.withColumns({name: fn() for name, fn in candles.PATTERN_COLUMNS.items()})
    if patterns:
        g = g.withColumns(patterns)
    g = g.withColumns(_third_pass(w))
    g = g.withColumns(candles.engulfing_forms())
    if keep is not None:
        wanted = [c for c in dict.fromkeys([*OHLCV, *keep, *patterns, *KERNEL_INPUTS]) if c not in (*keys, "ts", "i", "n")]
        g = g.select(*keys, "ts", "i", "n", *HELPER_COLUMNS, *wanted)
    return apply_scan(g, keys) if recursive else g


def apply_scan(g: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Recursive indicators per (series, block) group; rows keep all columns."""
    fields = [*g.schema.fields, *[T.StructField(name, T.DoubleType()) for name in scan.AVERAGES]]
    for name in scan.SCAN_OUTPUTS:
        for suffix in ("", "_lag1", "_lag2"):
            fields.append(T.StructField(f"{name}{suffix}", T.DoubleType()))
    schema = T.StructType(fields)
    return g.groupBy(*keys, "blk").applyInPandas(scan.scan_frame, schema)


def own_rows(blocked: DataFrame) -> DataFrame:
    """Keep each bar's own copy and drop the block bookkeeping columns."""
    return blocked.where(F.col("own")).drop(*HELPER_COLUMNS)


def indicator_table(bars: DataFrame, keys: Sequence[str] = SERIES,
                    block_rows: int = DEFAULT_BLOCK_ROWS, back: int = DEFAULT_BACK,
                    span_seconds: int = DAY_SECONDS, recursive: bool = True,
                    keep: Sequence[str] | None = None, store: bool = True,
                    patterns: Mapping[str, candles.PatternRule] | None = None) -> DataFrame:
    """One row per bar with every indicator, pattern and lag column."""
    return own_rows(blocked_indicators(bars, keys, block_rows, back, span_seconds, recursive, keep, store, patterns))
