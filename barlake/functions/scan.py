"""Recursive indicators: RSI, ATR, MACD and the A/D oscillator.

Each is an exponential recurrence ``y_i = y_(i-1) + a * (x_i - y_(i-1))`` from a
seed, which no window frame expresses. They run in one Arrow-batched pandas
function per (series, block) group, a bounded loop per group over plain floats.

A group that starts its series applies the exact seeds. One that starts later continues
from the averages on its first bar (``AVERAGES``), which the caller supplies. An average
is linear in all that came before, so it is a sum in which each bar's weight shrinks by
the same factor with every later bar; ``CARRIES`` has these weights. Averages of closes
and of the A/D line are carried as their distance to the current value. That keeps their
sign, however small they become in a long run of equal bars. Warm-up values are masked
by the global position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

RSI_PERIOD = 14
ATR_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
ADOSC_FAST, ADOSC_SLOW = 3, 10
MEAN_ATR_PERIOD = 20

# first positions with a value
RSI_FIRST = RSI_PERIOD
ATR_FIRST = ATR_PERIOD
MACD_LINE_FIRST = MACD_SLOW - 1                         # 25
MACD_FIRST = MACD_LINE_FIRST + MACD_SIGNAL - 1          # 33
ADOSC_FIRST = ADOSC_SLOW - 1                            # 9
MEAN_ATR_FIRST = ATR_FIRST + MEAN_ATR_PERIOD - 1        # 33

SCAN_OUTPUTS = ("rsi", "atr", "mean_atr", "macd", "macd_signal", "macd_hist", "adosc")

#: What a series is continued from: mean gain, loss and true range; distances of the fast
#: and slow averages to the close; MACD's signal; distances of the averages to the A/D line.
AVERAGES = ("avg_gain", "avg_loss", "avg_range", "fast", "slow", "signal_average", "ad_fast", "ad_slow")


def seeded_ema(x: np.ndarray, alpha: float | None, seed_at: int, seed: float,
               divisor: float | None = None) -> np.ndarray:
    """``y[seed_at] = seed``, then ``y_i = y_(i-1) + alpha * (x_i - y_(i-1))``; NaN before.

    With ``divisor`` the step is ``(x_i - y_(i-1)) / divisor`` instead (Wilder's
    form). The recurrence is evaluated in exactly this arithmetic, one bar at a
    time, so ties between consecutive values (common on runs of flat bars)
    come out as the definition gives them, not as a rearranged formula would
    round them.
    """
    n = len(x)
    out = np.full(n, np.nan)
    if seed_at >= n or np.isnan(seed):
        return out
    xs = x.tolist()
    vals = [0.0] * (n - seed_at)
    y = float(seed)
    vals[0] = y
    if divisor is not None:
        d = float(divisor)
        for k in range(1, n - seed_at):
            y = y + (xs[seed_at + k] - y) / d
            vals[k] = y
    else:
        a = float(alpha)
        for k in range(1, n - seed_at):
            y = y + a * (xs[seed_at + k] - y)
            vals[k] = y
    out[seed_at:] = vals
    return out


def wilder_rsi(gain: np.ndarray, loss: np.ndarray) -> np.ndarray:
    """RSI from the average gain and loss."""
    total = gain + loss
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(total == 0, 0.0, 100.0 * gain / total)
    rsi[np.isnan(total)] = np.nan
    return rsi


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    before = np.concatenate([[np.nan], close[:-1]])
    return np.maximum.reduce([high - low, np.abs(high - before), np.abs(low - before)])


def wilder_average(x: np.ndarray, start: float) -> np.ndarray:
    """Wilder's average; the first value of ``x`` has no part in it.

    ``start`` is the average at the first bar; NaN at the start of a series, where the
    mean of the first 14 values is the seed.
    """
    if not np.isnan(start):
        return seeded_ema(x, None, 0, start, divisor=ATR_PERIOD)
    return seeded_ema(x, None, ATR_PERIOD, x[1:ATR_PERIOD + 1].mean() if len(x) > ATR_PERIOD else np.nan, divisor=ATR_PERIOD)


def macd_averages(close: np.ndarray, starts: tuple[float, float, float] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fast and slow average of the closes, and the signal average of their difference.

    ``starts`` are their values at the first bar, if the series began before it.
    """
    at, fast_at, signal_at = (0, 0, 0) if starts else (MACD_LINE_FIRST, MACD_LINE_FIRST, MACD_FIRST)
    if len(close) <= at:
        return (np.full(len(close), np.nan),) * 3
    fast, slow, signal = starts or (close[at - MACD_FAST + 1:at + 1].mean(), close[:at + 1].mean(), np.nan)
    fast = seeded_ema(close, 2 / (MACD_FAST + 1), fast_at, fast)
    slow = seeded_ema(close, 2 / (MACD_SLOW + 1), at, slow)
    line = fast - slow
    if not starts and len(close) > signal_at:
        signal = line[at:signal_at + 1].mean()
    return fast, slow, seeded_ema(line, 2 / (MACD_SIGNAL + 1), signal_at, signal)


class Carry(NamedTuple):
    """An average as a sum over the bars so far.

    At position ``len(seeds) - 1`` it is the sum of the terms up to there times ``seeds``.
    With every later bar it shrinks to ``keep`` of itself and gains ``weight`` times the
    bar's term.
    """

    term: str
    seeds: tuple[float, ...]
    weight: float
    keep: float


def _distance(term: str, period: int, first: int, last: int) -> Carry:
    """An average's distance to its input, from the input's changes; it starts as the mean of positions first to last."""
    keep = 1 - 2 / (period + 1)
    return Carry(term, tuple(-max(0, i - first) / (last - first + 1) for i in range(last + 1)), -keep, keep)


def _signal_carry() -> tuple[Carry, float, float]:
    """The part of MACD's signal that shrinks at the signal's own pace.

    The signal is this part minus a multiple of the fast distance plus one of the slow
    distance; the multiples follow.
    """
    keep, fast, slow = (1 - 2 / (n + 1) for n in (MACD_SIGNAL, MACD_FAST, MACD_SLOW))
    of_fast, of_slow = ((1 - keep) * k / (keep - k) for k in (fast, slow))
    seeds = []
    for i in range(MACD_FIRST + 1):
        # what a change of one at position i leaves at the position of the first signal
        averages = macd_averages(np.where(np.arange(MACD_FIRST + 1) >= i, 1.0, 0.0))
        at_fast, at_slow, signal = (float(a[-1]) for a in averages)
        seeds.append(signal + of_fast * (at_fast - 1) - of_slow * (at_slow - 1))
    return Carry("change", tuple(seeds), -(of_fast - of_slow) * keep, keep), of_fast, of_slow


_WILDER = ((0.0,) + (1 / ATR_PERIOD,) * ATR_PERIOD, 1 / ATR_PERIOD, 1 - 1 / ATR_PERIOD)
_SIGNAL, OF_FAST, OF_SLOW = _signal_carry()
CARRIES = dict(zip(AVERAGES, (
    Carry("gain", *_WILDER), Carry("loss", *_WILDER), Carry("range", *_WILDER),
    _distance("change", MACD_FAST, MACD_LINE_FIRST - MACD_FAST + 1, MACD_LINE_FIRST),
    _distance("change", MACD_SLOW, 0, MACD_LINE_FIRST), _SIGNAL,
    _distance("ad_term", ADOSC_FAST, 0, 0), _distance("ad_term", ADOSC_SLOW, 0, 0))))

#: From this position on, all averages exist.
WARM_UP = MACD_FIRST


def _mask(values: np.ndarray, pos: np.ndarray, first: int) -> np.ndarray:
    out = values.copy()
    out[pos < first] = np.nan
    return out


def scan_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add the recursive indicators to one (series, block) group.

    Needs columns ``i`` (global position), ``high``, ``low``, ``close``, ``ad_term`` (the
    A/D multiplier times volume) and, on the first bar, ``start_*`` for each of
    ``AVERAGES``: its value there, null at the start of a series. Adds ``AVERAGES``,
    ``SCAN_OUTPUTS`` and the latter's values one and two bars earlier (``*_lag1``, ``*_lag2``).
    """
    pdf = pdf.sort_values("i", kind="stable").reset_index(drop=True)
    pos = pdf["i"].to_numpy()
    high, low, close, ad_term = (pdf[c].to_numpy(dtype="float64") for c in ("high", "low", "close", "ad_term"))
    start = {name: float(pdf[f"start_{name}"].iloc[0]) for name in AVERAGES}
    continued = not np.isnan(start["fast"])

    move = np.diff(close, prepend=np.nan)
    gain = wilder_average(np.where(move > 0, move, 0.0), start["avg_gain"])
    loss = wilder_average(np.where(move < 0, -move, 0.0), start["avg_loss"])
    atr = wilder_average(true_range(high, low, close), start["avg_range"])
    level = close - close[0] if continued else close
    fast, slow, signal = macd_averages(level, (start["fast"], start["slow"], start["signal_average"]) if continued else None)
    ad = np.cumsum(np.where(np.isnan(ad_term), 0.0, ad_term))
    if continued:
        ad -= ad[0]
    ad_fast, ad_slow = (seeded_ema(ad, 2 / (n + 1), 0, start[name] if continued else ad[0])
                        for n, name in ((ADOSC_FAST, "ad_fast"), (ADOSC_SLOW, "ad_slow")))
    averages = (gain, loss, atr, fast - level, slow - level, signal, ad_fast - ad, ad_slow - ad)
    mean_atr = pd.Series(atr).rolling(MEAN_ATR_PERIOD, min_periods=MEAN_ATR_PERIOD).mean().to_numpy()
    macd, macd_signal = _mask(fast - slow, pos, MACD_FIRST), _mask(signal, pos, MACD_FIRST)
    values = {"rsi": _mask(wilder_rsi(gain, loss), pos, RSI_FIRST), "atr": _mask(atr, pos, ATR_FIRST),
              "mean_atr": _mask(mean_atr, pos, MEAN_ATR_FIRST), "macd": macd, "macd_signal": macd_signal,
              "macd_hist": macd - macd_signal, "adosc": _mask(ad_fast - ad_slow, pos, ADOSC_FIRST)}
    added = dict(zip(AVERAGES, averages))
    for name, arr in values.items():
        series = pd.Series(arr)
        added |= {name: arr, f"{name}_lag1": series.shift(1).to_numpy(), f"{name}_lag2": series.shift(2).to_numpy()}
    return pd.concat([pdf, pd.DataFrame(added)], axis=1)
