"""Next-bar accuracy of rules, rule combinations and any caller registry.

All rules of a registry are counted in one aggregate over the indicator table
(``count_if`` pairs per rule), a partial aggregate keyed by series, then
turned into one row per series and rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.functions.rules import BEARISH_RULES, BULLISH_RULES, Rule, any_of


def accuracy_text(acc: Column) -> Column:
    """Accuracy as a percentage with two decimals, or 'N/A'.

    ``format_string`` renders a NULL argument as text, so NULL is tested first.
    """
    return F.when(acc.isNull(), F.lit("N/A")).otherwise(F.format_string("%.2f%%", acc * 100))


def _summarise(counts: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    stack = F.stack(F.lit(len(names)), *[
        x for k, name in enumerate(names)
        for x in (F.lit(name), F.lit(k), F.col(f"_n{k}"), F.col(f"_h{k}"))])
    out = counts.select(*keys, stack.alias("strategy", "ordinal", "signal_count", "correct_predictions"))
    acc = F.try_divide(F.col("correct_predictions").cast("double"), F.col("signal_count").cast("double"))
    return out.select(*keys, "strategy", "signal_count", "correct_predictions",
                      acc.alias("accuracy"), accuracy_text(acc).alias("accuracy_text"))


def rule_accuracy(ind: DataFrame, rules: Sequence[Rule], first_bar: int,
                  keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and rule: bars ``first_bar <= i <= n-2`` where it fires, and hits.

    A bullish rule hits when the next return is positive, a bearish one when it
    is negative; a zero return is a miss.
    """
    keys = list(keys)
    evaluated = (F.col("i") >= first_bar) & (F.col("i") <= F.col("n") - 2)
    nr = F.col("next_return")
    aggs = []
    for k, rule in enumerate(rules):
        fired = evaluated & rule.condition
        good = (nr > 0) if rule.side == "bullish" else (nr < 0)
        aggs += [F.count_if(fired).alias(f"_n{k}"),
                 F.count_if(fired & F.coalesce(good, F.lit(False))).alias(f"_h{k}")]
    counts = ind.groupBy(*keys).agg(*aggs)
    return _summarise(counts, [r.name for r in rules], keys)


def combination_accuracy(ind: DataFrame, combos: Sequence[tuple[str, Column]],
                         flags: dict[str, Column], first_bar: int = 2,
                         keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and combination. A firing bar hits on a rise when any bullish
    rule fires, or on a fall when any bearish rule fires, member or not."""
    keys = list(keys)
    evaluated = (F.col("i") >= first_bar) & (F.col("i") <= F.col("n") - 2)
    nr = F.col("next_return")
    hit = F.coalesce(((nr > 0) & any_of(flags, BULLISH_RULES)) | ((nr < 0) & any_of(flags, BEARISH_RULES)),
                     F.lit(False))
    aggs = []
    for k, (_, fired) in enumerate(combos):
        aggs += [F.count_if(evaluated & fired).alias(f"_n{k}"),
                 F.count_if(evaluated & fired & hit).alias(f"_h{k}")]
    counts = ind.groupBy(*keys).agg(*aggs)
    return _summarise(counts, [name for name, _ in combos], keys)


def threshold_sweep(ind: DataFrame, atr_factors: Sequence[float], volume_factors: Sequence[float],
                    rsi_limits: Sequence[float], keys: Sequence[str] = SERIES) -> DataFrame:
    """Next-bar accuracy of the volatility rule for every combination of its thresholds.

    A bar that passes a threshold passes all milder ones. So each bar is counted once, in
    the cell of a grid that tells how many thresholds it passes on each axis, and a
    setting's count is the sum of the cells at or beyond it. The number of combinations
    adds to the work on cells only, not to that on bars.
    """
    keys = list(keys)
    axes = {"atr_factor": (sorted(atr_factors), lambda x: F.col("atr") > F.lit(x) * F.col("mean_atr")),
            "volume_factor": (sorted(volume_factors), lambda x: F.col("volume") > F.lit(x) * F.col("volume_ma20")),
            "rsi_limit": (sorted(rsi_limits, reverse=True), lambda x: F.col("rsi") < F.lit(x))}
    passed = [sum(F.coalesce(test(x), F.lit(False)).cast("int") for x in values).alias(f"passed_{name}")
              for name, (values, test) in axes.items()]
    evaluated = F.col("i") <= F.col("n") - 2
    cells = ind.groupBy(*keys, *passed).agg(F.count_if(evaluated).alias("signals"),
                                            F.count_if(evaluated & (F.col("next_return") > 0)).alias("hits"))
    settings = F.array(*[F.struct(*[F.lit(v).cast("double").alias(name) for name, (_, v) in zip(axes, setting)],
                                  *[F.lit(k).alias(f"at_{name}") for name, (k, _) in zip(axes, setting)])
                         for setting in product(*[enumerate(values) for values, _ in axes.values()])])
    grid = cells.withColumn("setting", F.explode(settings)).select("*", "setting.*")
    reached = reduce(and_, [F.col(f"passed_{name}") > F.col(f"at_{name}") for name in axes])
    counts = grid.groupBy(*keys, *axes).agg(F.sum(F.when(reached, F.col("signals")).otherwise(0)).alias("signal_count"),
                                            F.sum(F.when(reached, F.col("hits")).otherwise(0)).alias("correct_predictions"))
    return counts.withColumn("accuracy", F.try_divide("correct_predictions", "signal_count"))
