"""Stored history and live polls as one bar table, and how the logged signals and strategies did on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.functions import rules
from barlake.operators import backtest as bt
from barlake.operators.indicators import OHLCV
from barlake.operators.sequence import number_bars
from barlake.plans.common import five_minute_bars, five_minute_indicators
from barlake.plans.signals import RULE_INPUTS
from barlake.session import materialize, run_folder
from barlake.sources import klines as kl
from barlake.sources import signal_log as slog
from barlake.sources.minute_bars import valid_rows

INTERVAL = "5m"


def merged_history(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """One bar per series and time from stored bars and from polled bars (rows of ``klines.latest_versions``).

    The polled bar counts where there is one, as a stored bar may lack minutes; of several
    the latest fetched. Polled bars that are still forming, or that would not pass as
    stored bars, are left out. All values of a row come from the same bar, named by
    ``source``. The choice does not depend on the order in which bars are merged.
    """
    closed = valid_rows(polled.where((F.col("interval") == INTERVAL) & ~F.col("is_forming")))
    bars = (closed.select(*SERIES, "ts", *OHLCV, F.lit("poll").alias("source"), "fetched_at", "fetch_id")
            .unionByName(stored.select(*SERIES, "ts", *OHLCV, F.lit("history").alias("source")), allowMissingColumns=True))
    best = F.max_by(F.struct(*OHLCV, "source"), F.struct(F.col("source") == "poll", "fetched_at", "fetch_id"))
    return bars.groupBy(*SERIES, "ts").agg(best.alias("bar")).select(*SERIES, "ts", "bar.*")


def live_history_backfill(spark, data_dir: str) -> DataFrame:
    """Write and return the bar table that live jobs start from."""
    polled = kl.latest_versions(kl.decode(kl.read_payloads(spark, data_dir)))
    merged = merged_history(five_minute_bars(spark, data_dir), polled)
    path = f"{run_folder(spark, 'live_history_backfill')}/bars"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def settled_signals(log: DataFrame, bars: DataFrame) -> DataFrame:
    """How often the next bar went the way each logged trigger said.

    A signal is settled if its series has a bar at its time and a later one. The later bar
    carries time and close of the one before it, so each signal meets at most one row.
    """
    steps = number_bars(bars.select(*SERIES, "ts", "close"), previous=["ts", "close"]).where("i > 0")
    steps = steps.select(*SERIES, F.col("previous_ts").alias("ts"), (F.col("close") - F.col("previous_close")).alias("move"))
    right = F.when(F.col("type") == "bullish", F.col("move") > 0).when(F.col("type") == "bearish", F.col("move") < 0)
    counts = log.join(steps, [*SERIES, "ts"], "left").groupBy(*SERIES, "type", "trigger").agg(
        F.count("*").alias("signal_count"), F.count("move").alias("settled_count"), F.count_if(right).alias("correct_predictions"))
    return counts.withColumn("accuracy", F.try_divide("correct_predictions", "settled_count"))


def signal_history_evaluation(spark, data_dir: str) -> DataFrame:
    """Accuracy of the recorded signal history, per series, type and trigger."""
    return settled_signals(slog.normalize(slog.read_signal_log(spark, data_dir)), live_history_backfill(spark, data_dir))


def compared_strategies(ind: DataFrame) -> DataFrame:
    """Balance and trades of the two bullish strategies, with the bearish one as exit, and of holding.

    ``ind`` is the indicator table of all bars. A buy signal outweighs a sell signal on the same bar.
    """
    leave = rules.holds(rules.strategy24_label() == -1)
    entries = {"2+5": rules.strategy25()["signal"], "3+4": rules.strategy34(rules.relaxed_rules())["signal"]}
    signals = [F.struct(F.lit(name).alias("indicator"), F.lit(k).alias("ordinal"),
                        F.when(rules.holds(enter == 1), 1).when(leave, -1).otherwise(0).alias("signal"))
               for k, (name, enter) in enumerate(entries.items())]
    rows = materialize(ind.select(*SERIES, "ts", "i", "n", "close", F.explode(F.array(*signals)).alias("s"))
                       .select("*", "s.*").drop("s"))
    traded = bt.final_balances(bt.positions(rows)).withColumnRenamed("indicator", "strategy").drop("ordinal")
    held = bt.START_CASH / F.min_by("close", "i") * F.max_by("close", "i")
    hold = rows.groupBy(*SERIES).agg(F.lit("hold").alias("strategy"), held.alias("final_balance"),
                                     F.lit(1).cast("long").alias("buy_count"), F.lit(0).cast("long").alias("sell_count"))
    return traded.unionByName(hold).select(*SERIES, "strategy", "final_balance", "buy_count", "sell_count")


def strategy_comparison_report(spark, data_dir: str) -> DataFrame:
    """Whether the live strategies would have made money on the 5-minute bars, against buying and holding."""
    return compared_strategies(five_minute_indicators(spark, data_dir, keep=RULE_INPUTS))
