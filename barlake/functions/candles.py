"""Candlestick pattern flags as Column expressions.

Patterns are evaluated on columns prepared by ``operators.indicators``: the
bar's own shape (``body``, ``top``, ``bot``, ``up``, ``dn``, ``white``), its
earlier bars (``<col>_<k>`` for ``k`` bars back) and the trailing candle
averages, which exclude the current bar:

* ``B``    mean body of the 10 bars before (``B_1``: the same at bar -1, ...)
* ``T``    0.1 x mean range of the 10 bars before
* ``Near`` 0.2 x mean range of the 5 bars before
* ``S``    half the mean of upper plus lower shadow over the 10 bars before

Each pattern is 0 before its first bar and wherever its condition fails.
Callers add their own patterns as functions of the prices, which may look back any
number of bars (``PatternRule``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def c(name: str) -> Column:
    return F.col(name)


def _flag(cond: Column, value: int | Column, first: int) -> Column:
    return (F.when((c("i") >= first) & F.coalesce(cond, F.lit(False)), value)
            .otherwise(0).cast("int"))


def hammer() -> Column:
    cond = ((c("body") < c("B")) & (c("dn") > c("body")) & (c("up") < c("T"))
            & (c("bot") <= c("low_1") + c("Near_1")))
    return _flag(cond, 100, 11)


def hanging_man() -> Column:
    cond = ((c("body") < c("B")) & (c("dn") > c("body")) & (c("up") < c("T"))
            & (c("bot") >= c("high_1") - c("Near_1")))
    return _flag(cond, -100, 11)


def inverted_hammer() -> Column:
    cond = ((c("body") < c("B")) & (c("up") > c("body")) & (c("dn") < c("T"))
            & (c("top") < c("bot_1")))
    return _flag(cond, 100, 11)


def shooting_star() -> Column:
    cond = ((c("body") < c("B")) & (c("up") > c("body")) & (c("dn") < c("T"))
            & (c("bot") > c("top_1")))
    return _flag(cond, -100, 11)


def engulfing() -> Column:
    bull = (c("white") & ~c("white_1") & (c("close") > c("open_1")) & (c("open") < c("close_1")))
    bear = (~c("white") & c("white_1") & (c("open") > c("close_1")) & (c("close") < c("open_1")))
    value = F.when(F.coalesce(bull, F.lit(False)), 100).when(F.coalesce(bear, F.lit(False)), -100)
    return F.when(c("i") >= 2, F.coalesce(value, F.lit(0))).otherwise(0).cast("int")


def piercing() -> Column:
    cond = (~c("white_1") & (c("body_1") > c("B_1")) & c("white") & (c("body") > c("B"))
            & (c("open") < c("low_1"))
            & (c("close") > c("close_1") + c("body_1") * 0.5) & (c("close") < c("open_1")))
    return _flag(cond, 100, 11)


def dark_cloud() -> Column:
    cond = (c("white_1") & (c("body_1") > c("B_1")) & ~c("white")
            & (c("open") > c("high_1"))
            & (c("close") > c("open_1")) & (c("close") < c("close_1") - c("body_1") * 0.5))
    return _flag(cond, -100, 11)


def morning_star() -> Column:
    cond = ((c("body_2") > c("B_2")) & ~c("white_2")
            & (c("body_1") <= c("B_1")) & (c("top_1") < c("bot_2"))
            & (c("body") > c("B")) & c("white")
            & (c("close") > c("close_2") + c("body_2") * 0.3))
    return _flag(cond, 100, 12)


def _evening(middle: Column) -> Column:
    return ((c("body_2") > c("B_2")) & c("white_2")
            & middle & (c("bot_1") > c("top_2"))
            & (c("body") > c("B")) & ~c("white")
            & (c("close") < c("close_2") - c("body_2") * 0.3))


def evening_star() -> Column:
    return _flag(_evening(c("body_1") <= c("B_1")), -100, 12)


def evening_doji_star() -> Column:
    return _flag(_evening(c("body_1") <= c("T_1")), -100, 12)


def dragonfly_doji() -> Column:
    cond = (c("body") <= c("T")) & (c("up") < c("T")) & (c("dn") > c("T"))
    return _flag(cond, 100, 10)


def gravestone_doji() -> Column:
    cond = (c("body") <= c("T")) & (c("dn") < c("T")) & (c("up") > c("T"))
    return _flag(cond, 100, 10)


def long_line() -> Column:
    cond = (c("body") > c("B")) & (c("up") < c("S")) & (c("dn") < c("S"))
    return _flag(cond, F.when(c("white"), 100).otherwise(-100), 10)


def three_line_strike() -> Column:
    same = (c("white_3") == c("white_2")) & (c("white_2") == c("white_1")) & (c("white") != c("white_1"))
    opens = ((c("open_2") >= c("bot_3") - c("Near_3")) & (c("open_2") <= c("top_3") + c("Near_3"))
             & (c("open_1") >= c("bot_2") - c("Near_2")) & (c("open_1") <= c("top_2") + c("Near_2")))
    white_trio = (c("white_1") & (c("close_1") > c("close_2")) & (c("close_2") > c("close_3"))
                  & (c("open") > c("close_1")) & (c("close") < c("open_3")))
    black_trio = (~c("white_1") & (c("close_1") < c("close_2")) & (c("close_2") < c("close_3"))
                  & (c("open") < c("close_1")) & (c("close") > c("open_3")))
    cond = same & opens & (white_trio | black_trio)
    return _flag(cond, F.when(c("white_1"), 100).otherwise(-100), 8)


# The fifteen registered pattern columns and their output names.
PATTERN_COLUMNS: dict[str, Callable[[], Column]] = {
    "hammer": hammer,
    "hanging_man": hanging_man,
    "inverted_hammer": inverted_hammer,
    "shooting_star": shooting_star,
    "engulfing": engulfing,
    "piercing": piercing,
    "dark_cloud": dark_cloud,
    "morning_star": morning_star,
    "evening_star": evening_star,
    "evening_doji_star": evening_doji_star,
    "dragonfly_doji": dragonfly_doji,
    "gravestone_doji": gravestone_doji,
    "long_line": long_line,
    "three_line_strike": three_line_strike,
}

# Registered pattern names in the order the live job lists them, with the
# column each reads, and which side it reports: bullish, bearish or both.
REGISTERED_PATTERNS = [
    ("Hammer", "hammer", "bullish"),
    ("InvertedHammer", "inverted_hammer", "bullish"),
    ("BullishEngulfing", "bullish_engulfing", "bullish"),
    ("PiercingLine", "piercing", "bullish"),
    ("MorningStar", "morning_star", "bullish"),
    ("DragonflyDoji", "dragonfly_doji", "bullish"),
    ("LongLine", "long_line", "both"),
    ("HangingMan", "hanging_man", "bearish"),
    ("ShootingStar", "shooting_star", "bearish"),
    ("BearishEngulfing", "bearish_engulfing", "bearish"),
    ("DarkCloudCover", "dark_cloud", "bearish"),
    ("EveningDojiStar", "evening_doji_star", "bearish"),
    ("EveningStar", "evening_star", "bearish"),
    ("GravestoneDoji", "gravestone_doji", "bearish"),
    ("ThreeLineStrike", "three_line_strike", "both"),
]

# Patterns whose signal needs exactly +-100 (the rest only need the sign).
EXACT_VALUE_PATTERNS = ("BullishEngulfing", "BearishEngulfing", "ThreeLineStrike")


class Price:
    """A price of a series for a caller's pattern: ``price[0]`` on the bar itself, ``price[-k]`` k bars before.

    Before the first bar it is null. ``depth`` is the farthest bar asked for so far.
    """

    def __init__(self, name: str, window: WindowSpec):
        self.name, self.window, self.depth = name, window, 0

    def __getitem__(self, offset: int) -> Column:
        if offset > 0:
            raise ValueError("a pattern cannot look at later bars")
        self.depth = max(self.depth, -offset)
        return F.lag(self.name, -offset).over(self.window) if offset else F.col(self.name)


#: Turns a series' open, high, low and close into a whole number for each bar.
PatternRule = Callable[[Price, Price, Price, Price], Column]


def pattern_columns(rules: Mapping[str, PatternRule], window: WindowSpec) -> tuple[dict[str, Column], int]:
    """The column of each rule (0 where it gives null), and how many bars back they look."""
    prices = [Price(name, window) for name in ("open", "high", "low", "close")]
    columns = {name: F.coalesce(rule(*prices), F.lit(0)).cast("int") for name, rule in rules.items()}
    return columns, max(price.depth for price in prices)


def engulfing_forms() -> dict[str, Column]:
    """Bullish, bearish and negated (backtest) forms of the engulfing column."""
    e = c("engulfing")
    return {
        "bullish_engulfing": F.when(e == 100, 100).otherwise(0).cast("int"),
        "bearish_engulfing": F.when(e == -100, -100).otherwise(0).cast("int"),
        "negated_engulfing": (-e).cast("int"),
    }


def pattern_signal(name: str, value: Column) -> Column:
    """Signal -1/0/1 of a registered pattern value."""
    if name == "GravestoneDoji":
        return F.when(value == 100, -1).otherwise(0)
    if name in EXACT_VALUE_PATTERNS:
        return F.when(value == 100, 1).when(value == -100, -1).otherwise(0)
    return F.when(value > 0, 1).when(value < 0, -1).otherwise(0)


def direction(signal: Column) -> Column:
    return F.when(signal == 1, "UP").when(signal == -1, "DOWN").otherwise("NONE")
