"""Per-group quantiles with linear interpolation, exact, without holding a group.

``percentile`` would keep every distinct value of a group in one task. Here an
approximate sketch (``percentile_approx``, bounded memory) first brackets each
target rank; only the values inside the bracket are placed exactly, and the
count of values below the bracket places them. Equal values are counted before they are
shuffled, so for a group of ``m`` values at most about ``4 m / accuracy`` distinct ones are
sorted, even if most of the group is a single value. A group whose bracket misses
its ranks (the sketch's rank error bound makes this rare) has all its distinct values placed
instead, so the result is always exact. Brackets are sent to the values, so a large group is
not gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import lookup

DEFAULT_ACCURACY = 10_000


def _placed(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct values, each with the first rank that its copies take and the first after them."""
    counts = values.groupBy(*keys, "pi", "frac", "r0", "r1", "below", value).count()
    after = F.col("below") + F.sum("count").over(Window.partitionBy(*keys, "pi").orderBy(value))
    return counts.withColumn("_after", after).withColumn("_first", F.col("_after") - F.col("count"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group: the ``probs`` quantiles of ``value`` (nulls skipped).

    Quantile p of m sorted values: ``h = p*(m-1)``, ``x[floor h] + frac(h) *
    (x[floor h + 1] - x[floor h])``. Groups with no value get NULLs.
    """
    keys = list(keys)
    d = 2.0 / accuracy
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*keys, value)
    groups = df.select(*keys).distinct()

    lo_probs = [max(0.0, p - d) for p in probs]
    hi_probs = [min(1.0, p + d) for p in probs]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.percentile_approx(value, F.array(*[F.lit(p) for p in [*lo_probs, *hi_probs]]), accuracy).alias("_at"),
    )
    per_p = stats.select(*keys, "m", "_at", F.posexplode(F.slice("_at", 1, len(probs))).alias("pi", "lo"))
    per_p = per_p.select(*keys, "m", "pi", "lo", F.col("_at")[F.col("pi") + len(probs)].alias("hi"),
                         F.array(*[F.lit(float(p)) for p in probs])[F.col("pi")].alias("p"))
    h = F.col("p") * (F.col("m") - 1)
    per_p = per_p.withColumns({"r0": F.floor(h).cast("long"), "frac": h - F.floor(h)})
    per_p = per_p.withColumn("r1", F.least(F.col("r0") + 1, F.col("m") - 1))
    per_p = lookup(per_p)

    joined = vals.join(per_p, keys)
    below = (joined.groupBy(*keys, "pi")
             .agg(F.count_if(F.col(value) < F.col("lo")).alias("below"),
                  F.count_if(F.col(value) <= F.col("hi")).alias("upto")))
    plan = per_p.join(below, [*keys, "pi"])
    ok = (F.col("below") <= F.col("r0")) & (F.col("upto") > F.col("r1"))
    plan = lookup(plan.withColumn("ok", ok))

    inside = (vals.join(plan.where("ok"), keys)
              .where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))))
    missed = vals.join(plan.where(~F.col("ok")), keys).withColumn("below", F.lit(0).cast("long"))
    placed = _placed(inside.unionByName(missed), keys, value)

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_first") <= F.col(rank)) & (F.col(rank) < F.col("_after")), F.col(value)))

    picked = placed.groupBy(*keys, "pi", "frac").agg(at("r0").alias("x0"), at("r1").alias("x1"))
    q = picked.withColumn("q", F.col("x0") + F.col("frac") * (F.col("x1") - F.col("x0")))
    wide = q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("pi") == k, F.col("q"))).alias(names[k]) for k in range(len(probs))])
    return groups.join(wide, keys, "left")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Sketch-based quantiles: each is a value of the group within rank error m/accuracy."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    agg = vals.groupBy(*keys).agg(
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    wide = agg.select(*keys, *[F.col("_q")[k].alias(names[k]) for k in range(len(probs))])
    return df.select(*keys).distinct().join(wide, keys, "left")
