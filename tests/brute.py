"""Plain-Python versions of the bar computations, written as loops from their
definitions, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _mean(xs):
    return sum(xs) / len(xs)


def ema_seeded(xs, alpha, seed_at, seed):
    out = [None] * len(xs)
    if seed_at >= len(xs):
        return out
    y = seed
    out[seed_at] = y
    for i in range(seed_at + 1, len(xs)):
        y = y + alpha * (xs[i] - y)
        out[i] = y
    return out


def series_indicators(df: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one series (rows in ts order) by direct loops."""
    o = df["open"].tolist()
    h = df["high"].tolist()
    lo = df["low"].tolist()
    c = df["close"].tolist()
    v = df["volume"].tolist()
    n = len(c)
    out = {k: [None] * n for k in ("rsi", "atr", "mean_atr", "macd", "macd_signal", "adosc",
                                   "ma5", "ma20", "lower", "upper", "volume_ma20", "obv", "ad",
                                   "mfi", "bop", "next_return")}
    # RSI
    if n > 14:
        gains = [0.0] + [max(c[i] - c[i - 1], 0.0) for i in range(1, n)]
        losses = [0.0] + [max(c[i - 1] - c[i], 0.0) for i in range(1, n)]
        g = ema_seeded(gains, 1 / 14, 14, _mean(gains[1:15]))
        lo_ = ema_seeded(losses, 1 / 14, 14, _mean(losses[1:15]))
        for i in range(14, n):
            t = g[i] + lo_[i]
            out["rsi"][i] = 0.0 if t == 0 else 100 * g[i] / t
        tr = [None] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, n)]
        atr = ema_seeded(tr, 1 / 14, 14, _mean(tr[1:15]))
        out["atr"] = atr
        for i in range(33, n):
            out["mean_atr"][i] = _mean(atr[i - 19:i + 1])
    if n > 25:
        slow = ema_seeded(c, 2 / 27, 25, _mean(c[0:26]))
        fast = ema_seeded(c, 2 / 13, 25, _mean(c[14:26]))
        line = [None if slow[i] is None else fast[i] - slow[i] for i in range(n)]
        if n > 33:
            sig = ema_seeded(line, 0.2, 33, _mean(line[25:34]))
            for i in range(33, n):
                out["macd"][i] = line[i]
                out["macd_signal"][i] = sig[i]
    mult = [0.0 if h[i] == lo[i] else ((c[i] - lo[i]) - (h[i] - c[i])) / (h[i] - lo[i]) for i in range(n)]
    ad, run = [], 0.0
    for i in range(n):
        run += mult[i] * v[i]
        ad.append(run)
    out["ad"] = ad
    if n:
        fast = ema_seeded(ad, 0.5, 0, ad[0])
        slow = ema_seeded(ad, 2 / 11, 0, ad[0])
        for i in range(9, n):
            out["adosc"][i] = fast[i] - slow[i]
    obv = []
    for i in range(n):
        if i == 0:
            obv.append(v[0])
        elif c[i] > c[i - 1]:
            obv.append(obv[-1] + v[i])
        elif c[i] < c[i - 1]:
            obv.append(obv[-1] - v[i])
        else:
            obv.append(obv[-1])
    out["obv"] = obv
    tp = [(h[i] + lo[i] + c[i]) / 3 for i in range(n)]
    for i in range(n):
        if i >= 4:
            out["ma5"][i] = _mean(c[i - 4:i + 1])
        if i >= 19:
            w = c[i - 19:i + 1]
            m = _mean(w)
            dev = math.sqrt(sum((x - m) ** 2 for x in w) / 20)
            out["ma20"][i] = m
            out["lower"][i] = m - 2 * dev
            out["upper"][i] = m + 2 * dev
            out["volume_ma20"][i] = _mean(v[i - 19:i + 1])
        if i >= 14:
            pos = neg = 0.0
            for j in range(i - 13, i + 1):
                if tp[j] > tp[j - 1]:
                    pos += tp[j] * v[j]
                elif tp[j] < tp[j - 1]:
                    neg += tp[j] * v[j]
            out["mfi"][i] = 0.0 if pos + neg < 1 else 100 * pos / (pos + neg)
        out["bop"][i] = 0.0 if h[i] == lo[i] else (c[i] - o[i]) / (h[i] - lo[i])
        if i + 1 < n:
            out["next_return"][i] = (c[i + 1] - c[i]) / c[i]
    res = df.copy()
    for k, vals in out.items():
        res[k] = pd.array(vals, dtype="Float64")
    res["i"] = np.arange(n)
    return res


def long_flat(closes, signals, start_cash=10_000.0):
    """The all-in long/flat backtest as a loop: actions and final balance."""
    cash, units, held = start_cash, 0.0, False
    actions = [None]
    for i in range(1, len(closes)):
        act = None
        if signals[i] == 1 and not held:
            units, cash, held, act = cash / closes[i], 0.0, True, "buy"
        elif signals[i] == -1 and held:
            cash, units, held, act = units * closes[i], 0.0, False, "sell"
        actions.append(act)
    final = cash + units * closes[-1] if closes else start_cash
    return actions, final
