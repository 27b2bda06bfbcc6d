"""Positional work on series without putting a whole series in one task.

Indicators are positional: a bar's value depends on the bars before it in its
series, counted in bars, not in time. ``Window.partitionBy(series)`` would hand
a whole series to one task, and one series may hold a large share of all rows.
Instead:

1. ``number_bars`` gives every bar its position ``i`` and its series length
   ``n``. Bars are grouped by (series, time block); the per-block counts are a
   small table whose running sums give each block's first position, so only
   bounded groups are ever sorted.
2. ``with_blocks`` cuts each series into blocks of ``block_rows`` positions and
   copies the ``back`` bars before each block (and ``fwd`` after it) into the
   block as read-only context. A window or scan over a (series, block) group
   then sees every bar it needs, and every group is bounded by
   ``block_rows + back + fwd`` rows.
3. Running sums over a whole series are block-local running sums plus the sum
   of all earlier blocks (``block_prefix``), which again only needs the small
   per-block table. Exponential averages continue from the average at the
   block's first bar (``decayed_prefix``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import SERIES
from barlake.functions.scan import Carry
from barlake.session import lookup, materialize

DAY_SECONDS = 86_400
DEFAULT_BLOCK_ROWS = 4_096
DEFAULT_BACK = 64
DEFAULT_FWD = 1


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into ``spark.sql.shuffle.partitions`` parts.

    Used before CPU-heavy per-group stages (windows, the pandas pass): their
    input is small in bytes but costly per row, and adaptive execution would
    otherwise merge it into a few partitions by size. An explicit partition
    count keeps the configured parallelism; later windows and group functions
    keyed by the same columns reuse this partitioning without a new shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def number_bars(bars: DataFrame, keys: Sequence[str] = SERIES, ts: str = "ts",
                span_seconds: int = DAY_SECONDS, order: Sequence[str] = (),
                previous: Sequence[str] = (), store: bool = False) -> DataFrame:
    """Add ``i`` (0-based position in the series by ``ts``) and ``n`` (series length).

    ``span_seconds`` is the time block used for counting. With bars unique on
    (series, ts) and aligned to their width, a block holds at most
    ``span_seconds / width`` bars, so the sort inside each group is bounded.
    ``order`` adds tie-breaking columns after ``ts``. For each column named in
    ``previous``, ``previous_<name>`` is its value on the bar before. With ``store``
    the bars are written once, so the plan behind them runs only once, and the counts are
    looked up without another shuffle of the bars.
    """
    keys = list(keys)
    tb = F.floor(F.unix_micros(F.col(ts)) / F.lit(span_seconds * 1_000_000)).cast("long")
    w_in = Window.partitionBy(*keys, "_tb").orderBy(F.col(ts), *[F.col(c) for c in order])
    b = spread(bars.withColumn("_tb", tb), *keys, "_tb").withColumns({
        "_place": F.row_number().over(w_in),
        **{f"previous_{c}": F.lag(c).over(w_in) for c in previous}})
    if store:
        b = materialize(b)
    counts = b.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_cnt"),
                                         *[F.max_by(c, "_place").alias(f"_last_{c}") for c in previous])
    w_series = Window.partitionBy(*keys)
    w_run = w_series.orderBy("_tb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(
        *keys, "_tb",
        (F.sum("_cnt").over(w_run) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(w_series).alias("n"),
        *[F.lag(f"_last_{c}").over(w_series.orderBy("_tb")).alias(f"_last_{c}") for c in previous],
    )
    joined = b.join(lookup(counts) if store else counts, [*keys, "_tb"])
    first = F.col("_place") == 1
    return (joined.withColumns({
        "i": F.col("_off") + F.col("_place") - 1,
        **{f"previous_{c}": F.when(first, F.col(f"_last_{c}")).otherwise(F.col(f"previous_{c}")) for c in previous}})
        .drop("_tb", "_off", "_place", *[f"_last_{c}" for c in previous]))


def with_blocks(numbered: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                back: int = DEFAULT_BACK, fwd: int = DEFAULT_FWD,
                keys: Sequence[str] = SERIES, warm_up: int = 0) -> DataFrame:
    """Copy each bar into its own block and, as context, into neighbouring blocks.

    Block ``b`` owns positions ``[b*K, (b+1)*K)`` and also receives positions
    ``[b*K - back, b*K)`` and ``[(b+1)*K, (b+1)*K + fwd)``. ``own`` marks the
    copy in the bar's own block; only those rows leave a block computation. Blocks
    whose context would start before position ``warm_up`` get their series from its start.
    """
    k = F.lit(block_rows)
    i = F.col("i")
    last_block = F.floor((F.col("n") - 1) / k)
    lo = F.greatest(F.lit(0), F.floor((i - F.lit(fwd)) / k))
    hi = F.least(last_block, F.floor((F.greatest(i, F.lit(warm_up - 1)) + F.lit(back)) / k))
    blocked = (numbered
               .withColumn("blk", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
               .withColumn("own", F.col("blk") == F.floor(i / k))
               .withColumn("blk_start", F.col("blk") * k))
    return spread(blocked, *keys, "blk")


def block_window(keys: Sequence[str] = SERIES) -> Window:
    """The window over one (series, block) group in bar order."""
    return Window.partitionBy(*keys, "blk").orderBy("i")


def block_prefix(numbered: DataFrame, terms: dict[str, Column], block_rows: int = DEFAULT_BLOCK_ROWS,
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Per (series, block): the sum of each term over all earlier blocks.

    The result has one row per block: a small table that is joined by (series, block).
    """
    keys = list(keys)
    sums = (numbered.groupBy(*keys, F.floor(F.col("i") / F.lit(block_rows)).alias("blk"))
            .agg(*[F.sum(F.coalesce(col, F.lit(0.0))).alias(f"_{name}_sum")
                   for name, col in terms.items()]))
    w = (Window.partitionBy(*keys).orderBy("blk")
         .rowsBetween(Window.unboundedPreceding, -1))
    return sums.select(*keys, "blk", *[
        F.coalesce(F.sum(f"_{name}_sum").over(w), F.lit(0.0)).alias(f"{name}_before")
        for name in terms])


def decayed_prefix(numbered: DataFrame, carries: dict[str, Carry], terms: dict[str, Column], given: dict[str, Column],
                   block_rows: int = DEFAULT_BLOCK_ROWS, back: int = DEFAULT_BACK, warm_up: int = 0,
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Per (series, block): the value of each carry on the block's first context bar.

    A term's weight falls by the same factor with every later bar. Bars are summed with
    their weight on the first context bar of the next block that starts there, and these
    sums, one per block, are added up in turn. Where ``given`` is not null, it is the
    value on that bar, and earlier bars are not there. Blocks that start before position
    ``warm_up`` have no row: they hold their series from its first bar.
    """
    keys = list(keys)

    def start(block: Column) -> Column:
        return block * block_rows - back

    block = F.floor((F.greatest("i", F.lit(warm_up)) + (back - 1)) / F.lit(block_rows)) + 1
    sums = []
    for name, carry in carries.items():
        last = len(carry.seeds) - 1
        weight = F.coalesce(F.get(F.array(*map(F.lit, carry.seeds)), F.col("i").cast("int")), F.lit(carry.weight))
        faded = F.pow(F.lit(carry.keep), start(block) - F.greatest("i", F.lit(last)))
        sums.append(F.sum(F.coalesce(given[name], terms[carry.term] * weight) * faded).alias(name))
    sums = numbered.groupBy(*keys, block.alias("blk")).agg(*sums)
    # older blocks weigh less than the smallest positive double
    reach = -(-math.ceil(-745 / math.log(max(c.keep for c in carries.values()))) // block_rows)
    w = Window.partitionBy(*keys).orderBy("blk").rowsBetween(-reach, 0)
    earlier = sums.select(*keys, "blk", F.collect_list(F.struct("blk", *carries)).over(w).alias("_sums"))

    def total(name: str, keep: float) -> Column:
        return F.aggregate("_sums", F.lit(0.0), lambda t, s: t + s[name] * F.pow(F.lit(keep), start(F.col("blk")) - start(s["blk"])))

    return earlier.select(*keys, "blk", *[total(name, carry.keep).alias(name) for name, carry in carries.items()])


def series_running_sum(term: str, before: str, keys: Sequence[str] = SERIES) -> Column:
    """Running sum of ``term`` over the whole series, for every row of a block.

    ``before`` holds the sum over all earlier blocks. Inside the group the
    running sum starts at the first context row, so the context rows' terms
    (positions below the block start) are taken off again. The first row of a
    group that does not start its series has an unknown term; it is set to 0
    in both sums and cancels.
    """
    w = block_window(keys)
    run = F.sum(term).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ctx = F.sum(F.when(F.col("i") < F.col("blk_start"), F.col(term)).otherwise(0.0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.col(before) + run - ctx


def global_rank(df: DataFrame, value: str, tie: Sequence[str] = (), buckets: int = 4096) -> DataFrame:
    """Add ``rank`` (0..n-1): the position of each row ordered by ``value`` (a
    uniformly spread 64-bit hash) and then ``tie``.

    Rows are bucketed by the hash's top bits, so buckets are balanced; bucket
    counts give each bucket's first rank, and rows are ranked only inside
    their bucket. No step sorts all rows in one task.
    """
    shift = 64 - (buckets - 1).bit_length()
    b = df.withColumn("_hb", F.shiftright(F.col(value), shift))
    counts = b.groupBy("_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    j = b.join(counts.select("_hb", "_off"), "_hb")
    wi = Window.partitionBy("_hb").orderBy(F.col(value), *[F.col(c) for c in tie])
    return j.withColumn("rank", F.col("_off") + F.row_number().over(wi) - 1).drop("_hb", "_off")
