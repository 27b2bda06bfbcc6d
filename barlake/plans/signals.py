"""Rule flags, rule combinations, strategy signals and the latest-bar signals
the live jobs log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import rules
from barlake.plans import indicators as I
from barlake.plans import patterns as P
from barlake.plans.bars import NUMBERED_5M_SQL, NUMBERED_BARS_SQL
from barlake.plans.common import five_minute_indicators, minute_indicators
from barlake.session import run_folder
from barlake.sources import signal_log as slog

KEY = ["venue", "symbol", "ts"]


def rule_base_sql(src: str = NUMBERED_BARS_SQL) -> str:
    """Every column the rules read, per bar, in SQL, over the numbered bars ``src``."""
    w = "PARTITION BY venue, symbol ORDER BY ts"
    parts = {
        "s": I.sma_5_20_sql(src), "r": I.rsi14_sql(src), "a": I.atr14_sql(src), "m": I.mean_atr20_sql(src),
        "v": I.volume_ma20_sql(src), "d": I.macd_sql(src), "bb": I.bollinger_bands_sql(src),
        "h": P.cdl_hammer_family_sql(src), "e": P.cdl_engulfing_sql(src), "nr": I.next_return_sql(src),
    }
    ctes = ",\n".join(f"{k} AS ({v})" for k, v in parts.items())
    joins = " ".join(f"JOIN {k} USING (venue, symbol, ts)" for k in parts)
    return f"""
WITH RECURSIVE {ctes},
b AS ({src}),
j AS (
  SELECT b.venue, b.symbol, b.ts, b.i, b.n, b.close, b.volume, ma5, ma20, rsi, atr, mean_atr, volume_ma20,
         macd, macd_signal, macd_hist, lower, hammer, shooting_star, engulfing, next_return
  FROM b {joins})
SELECT *, lag(close) OVER ({w}) AS close_1, lag(lower) OVER ({w}) AS lower_1,
       lag(rsi) OVER ({w}) AS rsi_1, lag(rsi, 2) OVER ({w}) AS rsi_2, lag(macd_hist) OVER ({w}) AS hist_1
FROM j
"""


def _bear_sql(mode: str) -> str:
    return "-engulfing = -100" if mode == "negated" else "engulfing = -100"


def strict_rules_sql(mode: str = "negated") -> dict[str, str]:
    return {
        "r1": "coalesce(rsi > rsi_1 AND close < close_1 AND hammer > 0, false)",
        "r2": "coalesce(macd_hist < 0 AND hist_1 > 0 AND shooting_star < 0, false)",
        "r3": "coalesce(close_1 < lower_1 AND close > lower AND rsi > 50 AND engulfing = 100, false)",
        "r4": "coalesce(atr > 1.3::DOUBLE * mean_atr AND volume > 1.5::DOUBLE * volume_ma20 AND rsi < 30, false)",
        "r5": f"coalesce(rsi > 70 AND macd < macd_signal AND {_bear_sql(mode)}, false)",
    }


def relaxed_rules_sql(mode: str = "negated") -> dict[str, str]:
    return {
        "r1": "coalesce(rsi > rsi_1 AND rsi_1 > rsi_2 AND hammer > 0, false)",
        "r1_combo": "coalesce(rsi > rsi_1 AND hammer > 0, false)",
        "r2": "coalesce(macd_hist < 0 AND shooting_star < 0, false)",
        "r3": "coalesce(close < 1.01::DOUBLE * lower AND rsi > 45 AND engulfing = 100, false)",
        "r4": "coalesce(atr > 1.1::DOUBLE * mean_atr AND volume > 1.2::DOUBLE * volume_ma20 AND rsi < 35, false)",
        "r5": f"coalesce(rsi > 65 AND macd < macd_signal AND {_bear_sql(mode)}, false)",
    }


def rule_flags_sql(kind: str, src: str = NUMBERED_BARS_SQL) -> str:
    flags = strict_rules_sql() if kind == "strict" else relaxed_rules_sql()
    cols = ", ".join(f"{v} AS {k}" for k, v in flags.items())
    return f"SELECT venue, symbol, ts, {cols} FROM ({rule_base_sql(src)})"


RULE_FLAGS_STRICT_SQL = rule_flags_sql("strict")
RULE_FLAGS_RELAXED_SQL = rule_flags_sql("relaxed")


def rule_combination_flags_sql(src: str = NUMBERED_BARS_SQL) -> str:
    strict, relaxed = strict_rules_sql(), relaxed_rules_sql()
    relaxed = dict(relaxed, r1=relaxed["r1_combo"])
    arms = []
    for rule_set, flags, suffix in (("relaxed", relaxed, ""), ("strict", strict, " (strict)")):
        for name, members in rules.COMBINATIONS:
            fired = " OR ".join(flags[m] for m in members)
            arms.append(f"SELECT venue, symbol, ts, '{name}{suffix}' AS combination, '{rule_set}' AS rule_set, "
                        f"({fired}) AS fired FROM base")
    return f"WITH base AS ({rule_base_sql(src)})\n" + "\nUNION ALL\n".join(arms)


RULE_COMBINATION_FLAGS_SQL = rule_combination_flags_sql()


def strategy34_sql(src: str) -> str:
    f = relaxed_rules_sql()
    return f"""
SELECT venue, symbol, ts, s3, s4, CASE WHEN s3 OR s4 THEN 1 ELSE 0 END AS signal,
       concat_ws(' + ', CASE WHEN s3 THEN 'Strategy 3' END, CASE WHEN s4 THEN 'Strategy 4' END) AS trigger
FROM (SELECT *, {f["r3"]} AS s3, {f["r4"]} AS s4 FROM ({rule_base_sql(src)}))
"""


STRATEGY34_SIGNALS_SQL = strategy34_sql(NUMBERED_5M_SQL)

def signals_latest_sql(kind: str) -> str:
    """Combined signals of each series' latest closed 5-minute bar (live form of rule 5)."""
    f = strict_rules_sql("true") if kind == "strict" else relaxed_rules_sql("true")
    return f"""
SELECT venue, symbol, ts,
       CASE WHEN {f["r1"]} OR {f["r3"]} OR {f["r4"]} THEN 1 ELSE 0 END AS bullish_combined,
       CASE WHEN {f["r2"]} OR {f["r5"]} THEN -1 ELSE 0 END AS bearish_combined, close
FROM ({rule_base_sql(NUMBERED_5M_SQL)}) WHERE i = n - 2
"""


SIGNALS_STRICT_LATEST_SQL = signals_latest_sql("strict")
SIGNALS_RELAXED_LATEST_SQL = signals_latest_sql("relaxed")

STRATEGY25_SIGNALS_SQL = f"""
SELECT venue, symbol, ts, s2, s5, CASE WHEN s2 OR s5 THEN 1 ELSE 0 END AS signal,
       CASE WHEN s5 THEN 'Strategy 2 + Strategy 5' WHEN s2 THEN 'Strategy 2' ELSE '' END AS trigger
FROM (SELECT *, s2 AND coalesce(rsi > 65, false) AS s5 FROM (
  SELECT *, coalesce(macd > macd_signal AND engulfing > 0, false) AS s2 FROM ({rule_base_sql(NUMBERED_5M_SQL)})))
"""

STRATEGY24_LABELS_SQL = f"""
SELECT venue, symbol, ts,
  CASE WHEN coalesce(macd < macd_signal AND shooting_star < 0, false)
         OR coalesce(atr > 1.1::DOUBLE * mean_atr AND volume > 1.2::DOUBLE * volume_ma20 AND rsi < 35, false)
       THEN -1 ELSE 0 END AS label
FROM ({rule_base_sql(NUMBERED_5M_SQL)})
"""

# window columns the rules read (the recursive ones come from the pandas pass)
RULE_INPUTS = ["close_1", "lower", "lower_1", "volume", "volume_ma20", "hammer", "shooting_star", "engulfing"]


def rule_flags_strict(spark, data_dir: str, bear_engulf: str = "negated") -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=RULE_INPUTS)
    flags = rules.strict_rules(bear_engulf)
    return ind.select(*KEY, *[flags[k].alias(k) for k in ("r1", "r2", "r3", "r4", "r5")])


def rule_flags_relaxed(spark, data_dir: str, bear_engulf: str = "negated") -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=RULE_INPUTS)
    flags = rules.relaxed_rules(bear_engulf)
    return ind.select(*KEY, *[flags[k].alias(k) for k in ("r1", "r1_combo", "r2", "r3", "r4", "r5")])


def rule_combination_flags(spark, data_dir: str) -> DataFrame:
    ind = minute_indicators(spark, data_dir, keep=RULE_INPUTS)
    combos = rules.combination_flags(rules.strict_rules(), rules.relaxed_rules())
    stack = F.stack(F.lit(len(combos)), *[x for name, rs, fired in combos
                                          for x in (F.lit(name), F.lit(rs), fired)])
    return ind.select(*KEY, stack.alias("combination", "rule_set", "fired"))


def strategy34_frame(ind: DataFrame) -> DataFrame:
    cols = rules.strategy34(rules.relaxed_rules())
    return ind.withColumns(cols)


def strategy25_frame(ind: DataFrame) -> DataFrame:
    return ind.withColumns(rules.strategy25())


def strategy34_signals(spark, data_dir: str) -> DataFrame:
    ind = five_minute_indicators(spark, data_dir, keep=RULE_INPUTS)
    return strategy34_frame(ind).select(*KEY, "s3", "s4", "signal", "trigger")


def strategy25_signals(spark, data_dir: str) -> DataFrame:
    ind = five_minute_indicators(spark, data_dir, keep=["engulfing"])
    return strategy25_frame(ind).select(*KEY, "s2", "s5", "signal", "trigger")


def strategy24_labels(spark, data_dir: str) -> DataFrame:
    ind = five_minute_indicators(spark, data_dir, keep=["volume", "volume_ma20", "shooting_star"])
    return ind.select(*KEY, rules.strategy24_label().alias("label"))


def latest_signals(ind: DataFrame, flags: dict, triggers: list[str], offset: int = 1):
    """Combined signals on each series' latest closed bar, and the log rows of the rules fired."""
    latest = ind.where(F.col("i") == F.col("n") - 1 - offset)
    bull = F.lit(False)
    for r in rules.BULLISH_RULES:
        bull = bull | flags[r]
    bear = F.lit(False)
    for r in rules.BEARISH_RULES:
        bear = bear | flags[r]
    summary = latest.select(*KEY, F.when(bull, 1).otherwise(0).cast("int").alias("bullish_combined"),
                            F.when(bear, -1).otherwise(0).cast("int").alias("bearish_combined"),
                            "close")
    entries = F.array(*[
        F.when(flags[f"r{k + 1}"], F.struct(
            F.lit("bullish" if f"r{k + 1}" in rules.BULLISH_RULES else "bearish").alias("type"),
            F.lit(triggers[k]).alias("trigger")))
        for k in range(5)])
    log_rows = (latest.select(*KEY, F.col("close").alias("price"),
                              F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
                .select(*KEY, "e.type", "price", "e.trigger"))
    return summary, log_rows


def _signals_latest(spark, data_dir: str, flags: dict, triggers: list[str], job: str) -> DataFrame:
    ind = five_minute_indicators(spark, data_dir, keep=RULE_INPUTS)
    summary, log_rows = latest_signals(ind, flags, triggers)
    # append the fired rules to a signal log, once per (series, ts, type, trigger)
    log_path = f"{run_folder(spark, job)}/signal_log"
    slog.write_log(slog.normalize(slog.read_signal_log(spark, data_dir)), log_path)
    slog.append_to_stored_log(spark, log_path, log_rows)
    return summary


def signals_strict_latest(spark, data_dir: str) -> DataFrame:
    return _signals_latest(spark, data_dir, rules.strict_rules("true"), rules.STRICT_TRIGGERS,
                           "signals_strict_latest")


def signals_relaxed_latest(spark, data_dir: str) -> DataFrame:
    return _signals_latest(spark, data_dir, rules.relaxed_rules("true"), rules.RELAXED_TRIGGERS,
                           "signals_relaxed_latest")
