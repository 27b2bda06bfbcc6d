"""Rule strategies as boolean Columns over an indicator row.

All comparisons are strict, and a comparison with NULL counts as false, so no
rule fires during warm-up. Thresholds are parameters with the strategies'
defaults. A rule registry is a list of ``Rule(name, side, column)``; any
caller-defined rule or pattern test plugs into the same evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    side: str          # 'bullish' or 'bearish'
    condition: Column


def c(name: str) -> Column:
    return F.col(name)


def holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def bear_engulf_test(mode: str = "negated") -> Column:
    """The bearish engulfing test of rule 5.

    ``'negated'`` tests the negated column for -100, which holds on a *bullish*
    engulfing (the historical backtests' form); ``'true'`` tests for a real
    bearish engulfing (the live form).
    """
    if mode == "negated":
        return (-c("engulfing")) == -100
    if mode == "true":
        return c("engulfing") == -100
    raise ValueError(f"bear_engulf must be 'negated' or 'true', not {mode!r}")


def strict_rules(bear_engulf: str = "negated") -> dict[str, Column]:
    return {
        "r1": holds((c("rsi") > c("rsi_lag1")) & (c("close") < c("close_1")) & (c("hammer") > 0)),
        "r2": holds((c("macd_hist") < 0) & (c("macd_hist_lag1") > 0) & (c("shooting_star") < 0)),
        "r3": holds((c("close_1") < c("lower_1")) & (c("close") > c("lower"))
                    & (c("rsi") > 50) & (c("engulfing") == 100)),
        "r4": holds((c("atr") > F.lit(1.3) * c("mean_atr"))
                    & (c("volume") > F.lit(1.5) * c("volume_ma20")) & (c("rsi") < 30)),
        "r5": holds((c("rsi") > 70) & (c("macd") < c("macd_signal")) & bear_engulf_test(bear_engulf)),
    }


def relaxed_rules(bear_engulf: str = "negated") -> dict[str, Column]:
    return {
        "r1": holds((c("rsi") > c("rsi_lag1")) & (c("rsi_lag1") > c("rsi_lag2")) & (c("hammer") > 0)),
        "r1_combo": holds((c("rsi") > c("rsi_lag1")) & (c("hammer") > 0)),
        "r2": holds((c("macd_hist") < 0) & (c("shooting_star") < 0)),
        "r3": holds((c("close") < F.lit(1.01) * c("lower")) & (c("rsi") > 45) & (c("engulfing") == 100)),
        "r4": holds((c("atr") > F.lit(1.1) * c("mean_atr"))
                    & (c("volume") > F.lit(1.2) * c("volume_ma20")) & (c("rsi") < 35)),
        "r5": holds((c("rsi") > 65) & (c("macd") < c("macd_signal")) & bear_engulf_test(bear_engulf)),
    }


BULLISH_RULES = ("r1", "r3", "r4")
BEARISH_RULES = ("r2", "r5")

# Names of rules 1 to 5 in the accuracy tables.
ACCURACY_NAMES = [
    "RSI Divergence + Hammer",
    "MACD Flip + ShootingStar",
    "Bollinger Rebound + RSI + Engulfing",
    "ATR Spike + Volume Surge + RSI<30",
    "RSI>70 + MACD Cross + BearishEngulfing",
]

# Signal-log trigger texts of strict rules 1 to 5.
STRICT_TRIGGERS = [
    "RSI Divergence + Hammer",
    "MACD Flip + ShootingStar",
    "Bollinger Rebound + RSI + BullishEngulfing",
    "ATR Spike + Volume Surge + RSI<30",
    "RSI>70 + MACD Cross + BearishEngulfing",
]

# Signal-log trigger texts of relaxed rules 1 to 5.
RELAXED_TRIGGERS = [
    "RSI up 3 bars + Hammer",
    "MACD < Signal + ShootingStar",
    "Near Lower BB + RSI>45 + BullishEngulfing",
    "ATR↑ + Vol↑ + RSI<35",
    "RSI>65 + MACD<Signal + BearishEngulfing",
]

# Rule combinations: name and member rules.
COMBINATIONS = [
    ("Strategy 1 + 3", ("r1", "r3")),
    ("Strategy 2 + 5", ("r2", "r5")),
    ("Strategy 2 + 4", ("r2", "r4")),
    ("Strategy 3 + 4", ("r3", "r4")),
    ("Strategy 1 + 2 + 4", ("r1", "r2", "r4")),
]


def any_of(flags: dict[str, Column], members) -> Column:
    out = F.lit(False)
    for m in members:
        out = out | flags[m]
    return out


def combination_flags(strict: dict[str, Column], relaxed: dict[str, Column]) -> list[tuple[str, str, Column]]:
    """(combination name, rule set, fired) for the ten named combinations.

    The relaxed set uses the two-bar rule 1 (``r1_combo``).
    """
    relaxed_for_combo = dict(relaxed, r1=relaxed["r1_combo"])
    out = []
    for name, members in COMBINATIONS:
        out.append((name, "relaxed", any_of(relaxed_for_combo, members)))
    for name, members in COMBINATIONS:
        out.append((f"{name} (strict)", "strict", any_of(strict, members)))
    return out


def strategy34(relaxed: dict[str, Column]) -> dict[str, Column]:
    """Relaxed rules 3 or 4 give a bullish signal; trigger names which held."""
    s3, s4 = relaxed["r3"], relaxed["r4"]
    return {
        "s3": s3,
        "s4": s4,
        "signal": F.when(s3 | s4, 1).otherwise(0).cast("int"),
        "trigger": F.concat_ws(" + ", F.when(s3, F.lit("Strategy 3")), F.when(s4, F.lit("Strategy 4"))),
    }


def strategy25() -> dict[str, Column]:
    """MACD above its signal with a positive engulfing; with RSI above 65 as well."""
    s2 = holds((c("macd") > c("macd_signal")) & (c("engulfing") > 0))
    s5 = s2 & holds(c("rsi") > 65)
    return {
        "s2": s2,
        "s5": s5,
        "signal": F.when(s2 | s5, 1).otherwise(0).cast("int"),
        "trigger": F.when(s5, F.lit("Strategy 2 + Strategy 5"))
                    .when(s2, F.lit("Strategy 2")).otherwise(F.lit("")),
    }


def strategy24_label() -> Column:
    """Bearish label: MACD below signal with a shooting star, or relaxed rule 4."""
    macd_flip = holds((c("macd") < c("macd_signal")) & (c("shooting_star") < 0))
    spike = holds((c("atr") > F.lit(1.1) * c("mean_atr"))
                  & (c("volume") > F.lit(1.2) * c("volume_ma20")) & (c("rsi") < 35))
    return F.when(macd_flip | spike, -1).otherwise(0).cast("int")


def rule_registry(kind: str = "strict", bear_engulf: str = "negated") -> list[Rule]:
    """The five rules of a set as a registry, under their accuracy-table names."""
    flags = strict_rules(bear_engulf) if kind == "strict" else relaxed_rules(bear_engulf)
    sides = ["bullish", "bearish", "bullish", "bullish", "bearish"]
    return [Rule(ACCURACY_NAMES[k], sides[k], flags[f"r{k + 1}"]) for k in range(5)]
