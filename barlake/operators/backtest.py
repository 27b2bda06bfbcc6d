"""Volume-indicator signals and the all-in long/flat backtest.

The backtest is a state machine (flat -> buy on 1 -> long -> sell on -1), but
its state after bar ``i`` is simply whether the last non-zero signal up to
``i`` was a buy. That is a running "last non-null" over the series, and the
account value is a running product of close-to-close factors over the bars
held. Both compose from blocks: each (series, block) group computes
them locally and takes the state and product carried from earlier blocks from
a small per-block table. No group holds more than one block of bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.operators.sequence import DAY_SECONDS, DEFAULT_BLOCK_ROWS, number_bars, spread
from barlake.session import lookup, materialize

START_CASH = 10_000.0
MAX_PRINT = 50

# Volume indicators in their fixed order; ties in rankings keep this order.
VOLUME_INDICATORS = ["OBV", "AD", "ADOSC", "MFI", "BOP"]
SIGNAL_COLUMNS = ["signal_obv", "signal_ad", "signal_adosc", "signal_mfi", "signal_bop"]


def _sign(x) -> F.Column:
    return F.when(x > 0, 1).when(x < 0, -1).otherwise(0).cast("int")


def volume_signals(ind: DataFrame, thresholds: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The five -1/0/1 signals, evaluated on every third bar (``i >= 3``, ``i % 3 == 0``).

    ``thresholds`` holds ``q20`` and ``q80`` of MFI per series (one row per
    series, looked up by key; it grows with the number of series, not with bars).
    """
    stride = (F.col("i") >= 3) & (F.col("i") % 3 == 0)
    j = ind.join(lookup(thresholds), list(keys), "left")
    sig = {
        "signal_obv": _sign(F.col("obv_diff3")),
        "signal_ad": _sign(F.col("ad_diff3")),
        "signal_adosc": _sign(F.col("adosc")),
        "signal_mfi": F.when(F.col("mfi") < F.col("q20"), 1).when(F.col("mfi") > F.col("q80"), -1)
                       .otherwise(0).cast("int"),
        "signal_bop": _sign(F.col("bop")),
    }
    return j.withColumns({k: F.when(stride, v).otherwise(0).cast("int") for k, v in sig.items()})


def traded(signals: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES,
           block_rows: int = DEFAULT_BLOCK_ROWS, start_cash: float = START_CASH, equity: bool = True) -> DataFrame:
    """One backtest for each signal column: adds ``held_*``, ``action_*`` and ``equity_*`` to every bar.

    Bar 0 is ignored; a buy spends all cash at the bar's close, a sell sells
    all units at the bar's close. Equity is cash plus units at the close. All
    backtests of a bar share its row, so a bar is shuffled once for all of them.
    Without ``equity`` only positions and actions are worked out.
    """
    keys = [*keys, "blk"]
    bars = signals.withColumn("blk", F.floor(F.col("i") / F.lit(block_rows)).cast("long"))
    w = Window.partitionBy(*keys).orderBy("i")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys[:-1]).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    no = F.lit(False)
    turns = {c: F.when((F.col("i") >= 1) & (F.col(c) != 0), F.col(c)) for c in columns}
    # per block: the last close and the last non-zero signal of earlier blocks
    last = bars.groupBy(*keys).agg(F.max_by("close", "i").alias("_close"), *[
        F.max_by(turn, F.when(turn.isNotNull(), F.col("i"))).alias(c) for c, turn in turns.items()])
    last = last.select(*keys, F.last("_close").over(earlier).alias("_carry_close"), *[(F.last(c, ignorenulls=True).over(earlier) == 1).alias(f"_carry_{c}") for c in columns])
    df = spread(bars, *keys).join(last, keys, "left")
    df = df.withColumns({f"held_{c}": F.coalesce(F.last(turn, ignorenulls=True).over(so_far) == 1, f"_carry_{c}", no)
                         for c, turn in turns.items()})
    df = df.withColumns({f"_prev_{c}": F.when(F.col("i") == 0, no).otherwise(
        F.coalesce(F.lag(f"held_{c}").over(w), f"_carry_{c}", no)) for c in columns})
    df = df.withColumns({f"action_{c}": F.when(F.col(f"held_{c}") & ~F.col(f"_prev_{c}"), F.lit("buy"))
                         .when(~F.col(f"held_{c}") & F.col(f"_prev_{c}"), F.lit("sell")) for c in columns})
    if not equity:
        return df.drop("blk", "_carry_close", *[f"_{name}_{c}" for name in ("carry", "prev") for c in columns])
    # equity: running product of factors, times the product of earlier blocks
    change = F.col("close") / F.coalesce(F.lag("close").over(w), "_carry_close")
    df = df.withColumns({f"_factor_{c}": F.when(F.col(f"_prev_{c}"), change).otherwise(F.lit(1.0)) for c in columns})
    grown = df.groupBy(*keys).agg(*[F.product(f"_factor_{c}").alias(c) for c in columns])
    grown = grown.select(*keys, *[F.coalesce(F.product(c).over(earlier), F.lit(1.0)).alias(f"_before_{c}") for c in columns])
    df = df.join(grown, keys, "left").withColumns({
        f"equity_{c}": F.lit(start_cash) * F.col(f"_before_{c}") * F.product(f"_factor_{c}").over(so_far) for c in columns})
    return df.drop("blk", "_carry_close", *[f"_{name}_{c}" for name in ("carry", "prev", "factor", "before") for c in columns])


def positions(sig_long: DataFrame, keys: Sequence[str] = SERIES,
              block_rows: int = DEFAULT_BLOCK_ROWS, start_cash: float = START_CASH) -> DataFrame:
    """``held``, ``action`` and ``equity`` of signals that come as one row per series, indicator and bar."""
    df = traded(sig_long, ["signal"], [*keys, "indicator"], block_rows, start_cash)
    return df.withColumnsRenamed({f"{name}_signal": name for name in ("held", "action", "equity")})


def volume_positions(signals: DataFrame, outputs: Sequence[str], keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per series, bar and volume indicator with the ``outputs`` of its backtest (held, action, equity)."""
    rows = F.stack(F.lit(len(VOLUME_INDICATORS)), *[
        x for k, (name, c) in enumerate(zip(VOLUME_INDICATORS, SIGNAL_COLUMNS))
        for x in (F.lit(name), F.lit(k), *[F.col(f"{out}_{c}") for out in outputs])])
    done = traded(signals, SIGNAL_COLUMNS, keys, equity="equity" in outputs)
    return done.select(*keys, "ts", "i", "close", rows.alias("indicator", "ordinal", *outputs))


def final_balances(pos: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Equity on the last bar, with the numbers of buys and sells."""
    keys = list(keys)
    return (pos.groupBy(*keys, "indicator", "ordinal")
            .agg(F.max_by("equity", "i").alias("final_balance"),
                 F.count_if(F.col("action") == "buy").alias("buy_count"),
                 F.count_if(F.col("action") == "sell").alias("sell_count")))


def ranked_balances(balances: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rank 1..5 by final balance, ties in indicator order (5 rows per series)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("final_balance"), F.asc("ordinal"))
    return balances.withColumn("rank", F.row_number().over(w).cast("int"))


def trade_ledger(pos: DataFrame, keys: Sequence[str] = SERIES, max_print: int = MAX_PRINT) -> DataFrame:
    """Every buy and sell, numbered per side in time order; the first ``max_print`` are listed."""
    keys = list(keys)
    trades = pos.where(F.col("action").isNotNull()).select(
        *keys, "indicator", "ts", F.col("action").alias("side"), F.col("close").alias("price"))
    numbered = number_bars(trades, [*keys, "indicator", "side"], "ts", 7 * DAY_SECONDS, store=True)
    return numbered.select(*keys, "indicator", "ts", "side", "price",
                           (F.col("i") + 1).cast("int").alias("trade_no"),
                           ((F.col("i") + 1) <= max_print).alias("listed"))


def drawdowns(pos: DataFrame, keys: Sequence[str] = SERIES, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per series and indicator: deepest fall of equity from its peak, and time spent below the peak.

    The peak so far is the running peak of the block or that of earlier blocks. Bars below
    it form a spell for each bar at a peak that they follow. A spell that began in an
    earlier block is known there by its last bar at a peak, so counts by that bar are added
    up like any others, and a spell may cover any number of blocks.
    """
    gkeys = [*keys, "indicator", "ordinal"]
    blk = F.floor(F.col("i") / F.lit(block_rows)).cast("long")
    earlier = Window.partitionBy(*gkeys).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*gkeys, "blk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    df = materialize(pos.select(*gkeys, "i", "equity")).withColumn("blk", blk)
    peaks = df.groupBy(*gkeys, "blk").agg(F.max("equity").alias("peak")).select(
        *gkeys, "blk", F.max("peak").over(earlier).alias("before"))
    peak = F.greatest("before", F.max("equity").over(so_far))
    df = (spread(df, *gkeys, "blk").join(peaks, [*gkeys, "blk"])
          .withColumn("fall", F.round(1 - F.col("equity") / peak, 9)).withColumn("under", F.col("fall") > 0)
          .withColumn("since", F.max(F.when(~F.col("under"), F.col("i"))).over(so_far)))
    spells = materialize(df.groupBy(*gkeys, "blk", "since").agg(
        F.count_if("under").alias("bars"), F.max("fall").alias("fall"), F.max(F.struct("i", "equity")).alias("last")))
    peaks = spells.groupBy(*gkeys, "blk").agg(F.max("since").alias("since")).select(
        *gkeys, "blk", F.max("since").over(earlier).alias("before"))
    spells = (spells.join(peaks, [*gkeys, "blk"]).groupBy(*gkeys, F.coalesce("since", "before").alias("since"))
              .agg(F.sum("bars").alias("bars"), F.max("fall").alias("fall"), F.max("last").alias("last")))
    return spells.groupBy(*gkeys).agg(
        F.max("fall").alias("max_drawdown"), F.sum("bars").alias("underwater_bars"),
        F.max("bars").alias("longest_underwater"), F.max("last")["equity"].alias("final_balance"))


def risk_ranks(falls: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rank each series' strategies by the least drawdown and by the highest balance, ties in indicator order."""
    by_risk = Window.partitionBy(*keys).orderBy("max_drawdown", "ordinal")
    by_balance = Window.partitionBy(*keys).orderBy(F.round("final_balance", 6).desc(), "ordinal")
    return falls.withColumns({"risk_rank": F.row_number().over(by_risk), "balance_rank": F.row_number().over(by_balance)})
