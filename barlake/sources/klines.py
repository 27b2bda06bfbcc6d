"""Landed kline responses of the live poller: decoding and the polled bar table.

A successful response is a JSON array of 12-element klines: open time (epoch
ms), open, high, low, close, volume, close time (epoch ms), quote volume,
trades, taker-buy base and quote volume, and an ignored field. Responses that
do not parse, or hold a kline with a missing or non-numeric (``NaN``, infinite) field, are
quarantined whole. Consecutive polls overlap almost entirely; the polled bar
table keeps, per bar, the version from the latest fetch, which is an
associative and commutative choice, so payloads can be merged in any order,
one at a time or all at once, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schemas import KLINE_PAYLOADS, read_table

DECODED_COLUMNS = ["fetch_id", "venue", "symbol", "interval", "fetched_at", "ts", "open", "high", "low",
                   "close", "volume", "close_time", "quote_volume", "trades", "taker_buy_base",
                   "taker_buy_quote", "is_forming"]
BAR_KEY = ["venue", "symbol", "interval", "ts"]


def read_payloads(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_payloads", KLINE_PAYLOADS)


def _parsed(payloads: DataFrame) -> DataFrame:
    ok = payloads.where((F.col("http_status") == 200) & F.col("payload").isNotNull())
    arr = F.from_json(F.col("payload"), "array<array<string>>")
    numeric = [k for k in range(11)]

    def good_kline(k):
        checks = F.size(k) == 12
        for idx in numeric:
            checks = checks & (F.abs(k[idx].try_cast("double")) < float("inf"))
        for idx in (0, 6, 8):
            checks = checks & k[idx].try_cast("long").isNotNull()
        return checks

    return (ok.withColumn("_arr", arr)
            .withColumn("_valid", F.col("_arr").isNotNull()
                        & F.forall(F.col("_arr"), lambda k: F.coalesce(good_kline(k), F.lit(False)))))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Successful responses whose payload does not decode, with the reason."""
    p = _parsed(payloads)
    reason = F.when(F.col("_arr").isNull(), F.lit("invalid_json")).otherwise(F.lit("invalid_kline"))
    return p.where(~F.col("_valid")).select("fetch_id", "venue", "symbol", "interval", "fetched_at",
                                            reason.alias("reason"))


def typed_klines(payloads: DataFrame) -> DataFrame:
    """Typed bar rows of the klines of each good payload, repeats included."""
    p = _parsed(payloads).where("_valid")
    k = F.col("_k")
    rows = p.select("fetch_id", "venue", "symbol", "interval", "fetched_at", F.explode("_arr").alias("_k"))
    rows = rows.select(
        "fetch_id", "venue", "symbol", "interval", "fetched_at",
        F.timestamp_millis(k[0].cast("long")).alias("ts"),
        k[1].cast("double").alias("open"), k[2].cast("double").alias("high"),
        k[3].cast("double").alias("low"), k[4].cast("double").alias("close"),
        k[5].cast("double").alias("volume"),
        F.timestamp_millis(k[6].cast("long")).alias("close_time"),
        k[7].cast("double").alias("quote_volume"), k[8].cast("long").alias("trades"),
        k[9].cast("double").alias("taker_buy_base"), k[10].cast("double").alias("taker_buy_quote"))
    return rows.withColumn("is_forming", F.col("close_time") > F.col("fetched_at"))


def decode(payloads: DataFrame) -> DataFrame:
    """One typed bar row per kline of each good payload (a repeated kline counts once)."""
    rows = typed_klines(payloads)
    rest = [c for c in DECODED_COLUMNS if c not in ("fetch_id", "ts")]
    one = rows.groupBy("fetch_id", "ts").agg(F.max(F.struct(*rest)).alias("_v"))
    return one.select("fetch_id", "ts", *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*DECODED_COLUMNS)


def latest_versions(decoded: DataFrame) -> DataFrame:
    """Per (venue, symbol, interval, ts): the version of the latest fetch (ties: greater fetch_id)."""
    rest = [c for c in DECODED_COLUMNS if c not in BAR_KEY]
    picked = decoded.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("_v"))
    return picked.select(*BAR_KEY, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*DECODED_COLUMNS)
