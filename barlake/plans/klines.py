"""Kline payload queries: decoding landed responses and the polled bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.session import run_folder
from barlake.sources import klines as kl
from barlake.streaming.sinks import compact, next_batch, read_batches, write_batch

_NUMERIC = " AND ".join([f"coalesce(isfinite(TRY_CAST(k[{j}] AS DOUBLE)), false)" for j in range(1, 12)]
                        + [f"TRY_CAST(k[{j}] AS BIGINT) IS NOT NULL" for j in (1, 7, 9)])

# Decoded klines of good responses, in SQL (epoch milliseconds added to the epoch
# as an interval, so the instants do not depend on the session zone).
DECODE_KLINE_PAYLOADS_SQL = f"""
WITH ok AS (
  SELECT *, json_transform(payload, '[["VARCHAR"]]') AS arr
  FROM kline_payloads WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)),
good AS (
  SELECT * FROM ok
  WHERE arr IS NOT NULL AND coalesce(list_bool_and(list_transform(arr, lambda k: len(k) = 12 AND {_NUMERIC})), true)),
rows AS (
  SELECT fetch_id, venue, symbol, interval, fetched_at, unnest(arr) AS k FROM good)
SELECT DISTINCT fetch_id, venue, symbol, interval, fetched_at,
       to_timestamp(0) + to_milliseconds(CAST(k[1] AS BIGINT)) AS ts,
       CAST(k[2] AS DOUBLE) AS open, CAST(k[3] AS DOUBLE) AS high, CAST(k[4] AS DOUBLE) AS low,
       CAST(k[5] AS DOUBLE) AS close, CAST(k[6] AS DOUBLE) AS volume,
       to_timestamp(0) + to_milliseconds(CAST(k[7] AS BIGINT)) AS close_time,
       CAST(k[8] AS DOUBLE) AS quote_volume, CAST(k[9] AS BIGINT) AS trades,
       CAST(k[10] AS DOUBLE) AS taker_buy_base, CAST(k[11] AS DOUBLE) AS taker_buy_quote,
       to_timestamp(0) + to_milliseconds(CAST(k[7] AS BIGINT)) > fetched_at AS is_forming
FROM rows
"""

UPSERT_POLLED_BARS_SQL = f"""
SELECT fetch_id, venue, symbol, interval, fetched_at, ts, open, high, low, close, volume, close_time,
       quote_volume, trades, taker_buy_base, taker_buy_quote, is_forming
FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol, interval, ts
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM ({DECODE_KLINE_PAYLOADS_SQL}))
WHERE rn = 1
"""


def decode_kline_payloads(spark, data_dir: str) -> DataFrame:
    """Decode good responses; write the quarantine of those that do not parse."""
    payloads = kl.read_payloads(spark, data_dir)
    folder = run_folder(spark, "decode_kline_payloads")
    kl.quarantine(payloads).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return kl.decode(payloads)


def upsert_polled_bars(spark, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all decoded klines into a polled bar table and return the table.

    ``table`` is the folder of a stored table, to which one job writes at a time; without it a new one is
    begun. A merge adds one batch, which appears in one step, and readers keep the latest version of
    each bar. So a merge that was stopped can be repeated, and neither order nor repetition matters.
    """
    table = table or f"{run_folder(spark, 'upsert_polled_bars')}/polled_bars"
    bars = kl.latest_versions(kl.decode(kl.read_payloads(spark, data_dir)))
    batch_id = next_batch(spark, table)
    write_batch(bars, table, batch_id)
    compact(spark, table, bars.schema, batch_id, kl.latest_versions)
    return kl.latest_versions(read_batches(spark, table, bars.schema))
