"""Decide for each URL whether to allow or block it.

Explicit rules on hosts and paths come first. All other URLs are looked up in a list
of unwanted hosts, which is held as a cascade of Bloom filters: the first level encodes
the listed hosts, the second those unlisted hosts of the corpus that the first takes
for listed, the third the listed hosts that the second takes for such errors, and so on
until no error is left. Over the hosts from which it was built, membership is exact,
at about two bytes for each listed host, and the URLs are not joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from barlake.session import materialize

#: (verdict, host/path). A rule holds for the host and its subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Parts of host names, between dots and hyphens, that mark unwanted hosts.
UNWANTED = ("adult", "bet", "bets", "betting", "casino", "pills", "porn", "viagra", "xxx")

#: Bits per key and number of hashes of a level; about one key in 120 passes wrongly.
BITS_PER_KEY = 10
HASHES = 7

#: Listed hosts in one cascade. Longer lists are split into several by hash, and each
#: is sent (as some 20 MB at most) only to the tasks that look up its share of the hosts.
SHARD_KEYS = 10_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fit = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit positions of keys in a level, one row per key, from two hashes of the key."""
    step = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(HASHES * level)
    mixed = first.view(np.uint64)[:, None] + step * (second.view(np.uint64)[:, None] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(11)) % np.uint64(bits)


def passes(level: np.ndarray, number: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether a level's filter takes each key for one of its own."""
    at = positions(first, second, number, 64 * len(level))
    return ((level[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(1)


def member(levels: Broadcast, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the number of levels it passes in a row is odd."""
    depth, alive = np.zeros(len(first), int), np.ones(len(first), bool)
    for number, level in enumerate(levels.value):
        alive &= passes(level, number, first, second)
        depth += alive
    return depth % 2 == 1


def per_key(test: Callable) -> Column:
    """Column of ``test(first, second)`` over the key hashes of a batch of rows."""
    def run(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(test(first.to_numpy(), second.to_numpy()))

    return F.arrow_udf(run, BooleanType())("first", "second")


def fill_level(keys: DataFrame, number: int, n_keys: int) -> np.ndarray:
    """A Bloom filter of the keys, as 64-bit words. Tasks send combined words, not keys."""
    n_words = max(1, -(-n_keys * BITS_PER_KEY // 64))

    def words(batches):
        for batch in batches:
            first, second = (batch.column(i).to_numpy() for i in (0, 1))
            at = np.unique(positions(first, second, number, 64 * n_words))
            word, start = np.unique(at >> np.uint64(6), return_index=True)
            if len(word):
                bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), start)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    filled = (keys.select("first", "second").mapInArrow(words, "word bigint, bits bigint")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    level = np.zeros(n_words, np.uint64)
    level[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    return level


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Levels over ``keys (first, second, listed)``, each distinct key once."""
    levels: list[np.ndarray] = []
    inside, outside = keys.where("listed"), keys.where("not listed")
    while n_keys := inside.count():
        levels.append(level := fill_level(inside, number := len(levels), n_keys))
        # the next level encodes what passes this one wrongly, against what it holds
        taken = per_key(partial(passes, level, number))
        inside, outside = materialize(outside.where(taken)), inside
    return levels


def hashes(host: Column) -> list[Column]:
    return [F.xxhash64(host).alias("first"), F.xxhash64(host, F.lit(1)).alias("second")]


def filter_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """Verdict for each page (columns ``page_id, url``) given a list of hosts (``host``).

    Returns ``(page_id, host, path, rule, verdict)``: the longest rule that fits decides,
    otherwise ``block`` for listed hosts and ``allow`` for all others.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    names = listed.select("host").distinct().withColumn("listed", F.lit(True))
    keys = materialize(urls.select("host").distinct().join(names, "host", "left")
                       .select(*hashes(F.col("host")), F.coalesce("listed", F.lit(False)).alias("listed")))
    shards = -(-keys.where("listed").count() // SHARD_KEYS) or 1
    looked_up = []
    for shard in range(shards):
        def own(df: DataFrame) -> DataFrame:
            return df.where(F.pmod("first", F.lit(shards)) == shard) if shards > 1 else df

        levels = spark.sparkContext.broadcast(build_cascade(own(keys)))
        looked_up.append(own(urls.select("*", *hashes(F.col("host")))).withColumn("listed", per_key(partial(member, levels))))
    ruled = reduce(DataFrame.unionAll, looked_up).withColumn("by", longest_rule(F.col("host"), F.col("path"), rules))
    return ruled.select("page_id", "host", "path", F.col("by.rule").alias("rule"),
                        F.coalesce("by.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def unwanted_hosts(pages: DataFrame, parts=UNWANTED) -> DataFrame:
    """Hosts of the pages that have one of the given words in their name."""
    host, _ = host_and_path(F.col("url"))
    hosts = pages.select(host.alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, parts))))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return filter_urls(pages, unwanted_hosts(pages))
