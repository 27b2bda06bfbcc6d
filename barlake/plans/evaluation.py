"""Accuracy queries: each rule set and its combinations over whole histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import rules
from barlake.functions.rules import Rule
from barlake.operators.evaluation import combination_accuracy, rule_accuracy, threshold_sweep
from barlake.plans.common import minute_indicators
from barlake.plans.signals import RULE_INPUTS, relaxed_rules_sql, rule_base_sql, strict_rules_sql
from barlake.session import run_folder


def _accuracy_sql(arms: list[tuple[str, str, str]], first_bar: int) -> str:
    """Per series and named condition: firing bars in range and hits, in SQL."""
    parts = []
    for name, fired, hit in arms:
        cond = f"({fired}) AND i >= {first_bar} AND i <= n - 2"
        parts.append(f"SELECT venue, symbol, '{name}' AS strategy, count(*) FILTER (WHERE {cond}) AS signal_count, "
                     f"count(*) FILTER (WHERE {cond} AND ({hit})) AS correct_predictions FROM base "
                     f"GROUP BY venue, symbol")
    return f"""
WITH base AS ({rule_base_sql()}),
c AS ({" UNION ALL ".join(parts)})
SELECT venue, symbol, strategy, signal_count, correct_predictions,
       correct_predictions::DOUBLE / nullif(signal_count, 0) AS accuracy,
       coalesce(printf('%.2f%%', correct_predictions::DOUBLE / nullif(signal_count, 0) * 100), 'N/A')
         AS accuracy_text
FROM c
"""


def _rule_arms(flags: dict[str, str]) -> list[tuple[str, str, str]]:
    hits = ["coalesce(next_return > 0, false)", "coalesce(next_return < 0, false)"]
    sides = [0, 1, 0, 0, 1]
    return [(rules.ACCURACY_NAMES[k], flags[f"r{k + 1}"], hits[sides[k]]) for k in range(5)]


def _combo_arms(flags: dict[str, str], suffix: str) -> list[tuple[str, str, str]]:
    hit = (f"coalesce(next_return > 0, false) AND ({flags['r1']} OR {flags['r3']} OR {flags['r4']}) "
           f"OR coalesce(next_return < 0, false) AND ({flags['r2']} OR {flags['r5']})")
    return [(f"{name}{suffix}", " OR ".join(flags[m] for m in members), hit)
            for name, members in rules.COMBINATIONS]


ACCURACY_STRICT_SQL = _accuracy_sql(_rule_arms(strict_rules_sql()), 1)
ACCURACY_RELAXED_SQL = _accuracy_sql(_rule_arms(relaxed_rules_sql()), 2)
COMBO_ACCURACY_STRICT_SQL = _accuracy_sql(_combo_arms(strict_rules_sql(), " (strict)"), 2)
COMBO_ACCURACY_RELAXED_SQL = _accuracy_sql(
    _combo_arms(dict(relaxed_rules_sql(), r1=relaxed_rules_sql()["r1_combo"]), ""), 2)


def _written(summary: DataFrame, job: str) -> DataFrame:
    """Write the accuracy summary table of a run and continue from it."""
    path = f"{run_folder(summary.sparkSession, job)}/accuracy_summary"
    summary.write.mode("errorifexists").parquet(path)
    return summary.sparkSession.read.schema(summary.schema).parquet(path)


def accuracy_strict(spark, data_dir: str) -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=[*RULE_INPUTS, "next_return"])
    return _written(rule_accuracy(ind, rules.rule_registry("strict", "negated"), first_bar=1), "accuracy_strict")


def accuracy_relaxed(spark, data_dir: str) -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=[*RULE_INPUTS, "next_return"])
    return _written(rule_accuracy(ind, rules.rule_registry("relaxed", "negated"), first_bar=2), "accuracy_relaxed")


def rule_threshold_sweep(spark, data_dir: str, atr_factors: Sequence[float] = (1.1, 1.2, 1.3),
                         volume_factors: Sequence[float] = (1.2, 1.35, 1.5),
                         rsi_limits: Sequence[float] = (30, 32.5, 35)) -> DataFrame:
    """Accuracy of the volatility rule at every setting from its relaxed to its strict form."""
    ind = minute_indicators(spark, data_dir, keep=["volume_ma20", "next_return"])
    return threshold_sweep(ind, atr_factors, volume_factors, rsi_limits)


def _combo(spark, data_dir: str, rule_set: str) -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=[*RULE_INPUTS, "next_return"])
    strict, relaxed = rules.strict_rules(), rules.relaxed_rules()
    combos = [(name, fired) for name, rs, fired in rules.combination_flags(strict, relaxed)
              if rs == rule_set]
    flags = strict if rule_set == "strict" else dict(relaxed, r1=relaxed["r1_combo"])
    return combination_accuracy(ind, combos, flags, first_bar=2)


def combo_accuracy_strict(spark, data_dir: str) -> DataFrame:
    return _combo(spark, data_dir, "strict")


def combo_accuracy_relaxed(spark, data_dir: str) -> DataFrame:
    return _combo(spark, data_dir, "relaxed")


def pattern_rules() -> list[Rule]:
    """Every candle pattern that stands for one side as a rule on that side."""
    c = F.col
    return [
        Rule("Hammer", "bullish", c("hammer") > 0),
        Rule("InvertedHammer", "bullish", c("inverted_hammer") > 0),
        Rule("BullishEngulfing", "bullish", c("engulfing") == 100),
        Rule("PiercingLine", "bullish", c("piercing") > 0),
        Rule("MorningStar", "bullish", c("morning_star") > 0),
        Rule("DragonflyDoji", "bullish", c("dragonfly_doji") > 0),
        Rule("HangingMan", "bearish", c("hanging_man") < 0),
        Rule("ShootingStar", "bearish", c("shooting_star") < 0),
        Rule("BearishEngulfing", "bearish", c("engulfing") == -100),
        Rule("DarkCloudCover", "bearish", c("dark_cloud") < 0),
        Rule("EveningDojiStar", "bearish", c("evening_doji_star") < 0),
        Rule("EveningStar", "bearish", c("evening_star") < 0),
        Rule("GravestoneDoji", "bearish", c("gravestone_doji") == 100),
    ]


def custom_accuracy(ind: DataFrame, registry: Sequence[Rule], first_bar: int = 1) -> DataFrame:
    """Accuracy of any registry of named rules (Column conditions with a side)."""
    return rule_accuracy(ind, [Rule(r.name, r.side, rules.holds(r.condition)) for r in registry],
                         first_bar=first_bar)


def custom_rule_accuracy(spark, data_dir: str, registry: Sequence[Rule] | None = None) -> DataFrame:
    """A registry in one pass; by default the strict and relaxed rules and every pattern."""
    if registry is None:
        strict = rules.strict_rules()
        relaxed = rules.relaxed_rules()
        registry = ([Rule(f"strict {r.name}", r.side, r.condition) for r in rules.rule_registry("strict")]
                    + [Rule(f"relaxed {r.name}", r.side, r.condition) for r in rules.rule_registry("relaxed")]
                    + [Rule("strategy 3+4", "bullish", relaxed["r3"] | relaxed["r4"]),
                       Rule("strategy 2+5", "bullish", rules.strategy25()["signal"] == 1),
                       Rule("strategy 2+4 label", "bearish", rules.strategy24_label() == -1),
                       Rule("strict any bearish", "bearish", strict["r2"] | strict["r5"])]
                    + pattern_rules())
    ind = minute_indicators(spark, data_dir)
    return custom_accuracy(ind, registry, first_bar=1)


def registry_from(conditions: dict[str, tuple[str, Column]]) -> list[Rule]:
    """Build a registry from ``name -> (side, condition)``."""
    return [Rule(name, side, cond) for name, (side, cond) in conditions.items()]
