"""Streams over several landed files equal their batch counterparts, and a
restart from the checkpoint adds nothing."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.operators.indicators import indicator_table
from barlake.operators.resample import resample
from barlake.sources import minute_bars as mb
from barlake.sources import predictions as pr
from barlake.streaming import bars as sbars
from barlake.streaming import indicators as sind
from barlake.streaming import settlement


def land(data_dir, name, parts):
    """Split a table into ``parts`` files in landing order, in a new folder."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    edges = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for k in range(parts):
        pq.write_table(table.slice(edges[k], edges[k + 1] - edges[k]), os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_bar_ingest_equals_batch_and_survives_restart(spark, sf001):
    source = land(sf001, "minute_bars", 4)
    out = tempfile.mkdtemp(prefix="ingest-")
    args = (spark, source, f"{out}/curated", f"{out}/quarantine", f"{out}/checkpoint")
    sbars.run_bar_ingest(*args, files_per_batch=1)
    sbars.run_bar_ingest(*args, files_per_batch=1)
    key = ["venue", "symbol", "ts"]
    got = _sorted(sbars.read_curated_stream_table(spark, f"{out}/curated"), key)
    exp = _sorted(mb.clean_bars(mb.read_minute_bars(spark, sf001)), key)
    pd.testing.assert_frame_equal(got, exp)
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert bad == mb.quarantine(mb.read_minute_bars(spark, sf001)).count()


def test_closed_bars_equal_batch_buckets(spark, sf001):
    source = land(sf001, "minute_bars", 1)
    out = tempfile.mkdtemp(prefix="closed-")
    sbars.run_closed_bars(spark, source, f"{out}/bars", f"{out}/checkpoint")
    key = ["venue", "symbol", "ts"]
    got = _sorted(spark.read.parquet(f"{out}/bars"), key)
    exp = _sorted(resample(mb.clean_bars(mb.read_minute_bars(spark, sf001)), 5), key)
    m = got.merge(exp, on=key, suffixes=("_s", "_b"))
    assert len(m) == len(got) and len(got) > 0.95 * len(exp)
    for c in ("open", "high", "low", "close", "volume"):
        assert np.allclose(m[f"{c}_s"], m[f"{c}_b"], rtol=1e-12), c


def test_late_minutes_count_until_their_bucket_closes(spark):
    # made-up minutes of one series in landing order: time, price, volume; each list is one batch
    batches = [[("00:01", 10.0, 1.0), ("00:02", 11.0, 1.0)],
               [("00:13", 12.0, 1.0)],  # the watermark passes 00:02, but not the end of its bucket
               [("00:00", 9.0, 2.0), ("00:02", 11.5, 10.0)],
               [("00:40", 12.0, 1.0)], [("00:41", 12.0, 1.0)]]
    source, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    for k, batch in enumerate(batches):
        rows = pa.Table.from_pylist([
            {"venue": "x", "symbol": "AB", "ts": pd.Timestamp(f"2024-05-01 {at}", tz="UTC"), "open": price, "high": price,
             "low": price, "close": price, "volume": volume, "ingested_at": pd.Timestamp(f"2024-05-02 00:0{k}", tz="UTC")}
            for at, price, volume in batch])
        path = os.path.join(source, f"part-{k}.parquet")
        pq.write_table(rows, path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    sbars.run_closed_bars(spark, source, f"{out}/bars", f"{out}/checkpoint", files_per_batch=1)
    first = spark.read.parquet(f"{out}/bars").orderBy("ts").first()
    assert (first.open, first.high, first.low, first.close, first.volume) == (9.0, 11.5, 9.0, 11.5, 13.0)


def test_stream_indicators_equal_batch(spark, sf001):
    bars = resample(mb.clean_bars(mb.read_minute_bars(spark, sf001)), 5).toPandas()
    bars = bars.sort_values("ts").reset_index(drop=True)
    source = tempfile.mkdtemp(prefix="closed-bars-")
    landed = bars.assign(ts=bars["ts"].dt.tz_localize("UTC").astype("datetime64[us, UTC]"))
    for k, part in enumerate(np.array_split(landed, 3)):
        part.to_parquet(os.path.join(source, f"part-{k:03d}.parquet"), index=False)
    out = tempfile.mkdtemp(prefix="stream-ind-")
    sind.run_stream_indicators(spark, source, f"{out}/ind", f"{out}/checkpoint", files_per_batch=1)
    key = ["venue", "symbol", "ts"]
    got = _sorted(spark.read.parquet(f"{out}/ind").drop("batch"), key)
    exp = _sorted(indicator_table(spark.createDataFrame(bars)), key)
    assert len(got) == len(exp)
    for c in sind.STREAM_COLUMNS:
        a, b = got[c].astype(float).to_numpy(), exp[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-9), c


def test_settlement_equals_batch_and_survives_restart(spark, sf001):
    source = land(sf001, "predictions", 3)
    out = tempfile.mkdtemp(prefix="settle-")
    settlement.run_settlement(spark, source, out, files_per_batch=1)
    settlement.run_settlement(spark, source, out, files_per_batch=1)
    got = _sorted(settlement.read_log(spark, out), ["pred_id"])
    exp = _sorted(pr.score(pr.distinct_predictions(pr.read_predictions(spark, sf001))), ["pred_id"])
    pd.testing.assert_frame_equal(got, exp)
    rate = settlement.latest_hit_rate(spark, out).first()
    batch = pr.hit_rate(pr.score(pr.distinct_predictions(pr.read_predictions(spark, sf001)))).first()
    assert (rate.predictions, rate.hits) == (batch.predictions, batch.hits)


def test_stream_indicators_continue_long_series(spark):
    # a made-up random walk long enough that later batches see only a trimmed context
    rng = np.random.default_rng(4)
    n = 2400
    c = 100 + np.cumsum(rng.normal(0, 1, n))
    c[500:2300] = c[500]  # equal closes for longer than the context
    o = np.r_[c[0], c[:-1]]
    bars = pd.DataFrame({"venue": "x", "symbol": "LONG",
                         "ts": pd.date_range("2024-01-01", periods=n, freq="5min", tz="UTC").astype("datetime64[us, UTC]"),
                         "open": o, "high": np.maximum(o, c) + 0.3, "low": np.minimum(o, c) - 0.3,
                         "close": c, "volume": rng.uniform(1, 10, n)})
    source = tempfile.mkdtemp(prefix="long-bars-")
    out = tempfile.mkdtemp(prefix="stream-long-")
    for k, rows in enumerate(np.split(np.arange(n), [600, 601, 1800])):
        bars.iloc[rows].to_parquet(os.path.join(source, f"part-{k:03d}.parquet"), index=False)
        if k != 1:  # the job is stopped and started again between its batches
            sind.run_stream_indicators(spark, source, f"{out}/ind", f"{out}/checkpoint", files_per_batch=1)
    got = spark.read.parquet(f"{out}/ind").drop("batch").toPandas().sort_values("ts").reset_index(drop=True)
    exp = indicator_table(spark.createDataFrame(bars)).toPandas().sort_values("ts").reset_index(drop=True)
    assert len(got) == n
    assert (got["i"].to_numpy() == np.arange(n)).all()
    for col in sind.STREAM_COLUMNS:
        a, b = got[col].astype(float).to_numpy(), exp[col].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-9), col


def _closed_polled(spark, data_dir):
    from barlake.sources import klines as kl
    merged = kl.latest_versions(kl.decode(kl.read_payloads(spark, data_dir)))
    return merged.where("interval = '5m' AND NOT is_forming").select(*sind.BAR)


def test_live_strategies_equal_batch_on_closed_bars(spark, sf001):
    from pyspark.sql import functions as F

    from barlake.functions import rules
    from barlake.streaming import live

    table = pq.read_table(f"{sf001}/kline_payloads.parquet").sort_by("fetched_at")
    source = tempfile.mkdtemp(prefix="landing-klines-")
    for k in range(table.num_rows):
        pq.write_table(table.slice(k, 1), os.path.join(source, f"part-{k:03d}.parquet"))
    ind = indicator_table(_closed_polled(spark, sf001))
    key = ["venue", "symbol", "ts"]
    for strategy, cols in (("strategy34", rules.strategy34(rules.relaxed_rules())), ("strategy25", rules.strategy25())):
        out = tempfile.mkdtemp(prefix=f"live-{strategy}-")
        live.run_live(spark, source, out, strategy, files_per_batch=2)
        live.run_live(spark, source, out, strategy, files_per_batch=2)
        got = _sorted(spark.read.parquet(f"{out}/signal_log").drop("batch"), key)
        exp = _sorted(ind.withColumns(cols).where(F.col("signal") == 1)
                      .select(*key, F.lit("bullish").alias("type"), F.col("close").alias("price"), "trigger"), key)
        pd.testing.assert_frame_equal(got[exp.columns], exp, check_dtype=False)


def test_live_job_stopped_before_its_signals_writes_them_on_restart(spark, sf001, monkeypatch):
    from barlake.streaming import live

    source = tempfile.mkdtemp(prefix="landing-klines-")
    pq.write_table(pq.read_table(f"{sf001}/kline_payloads.parquet"), os.path.join(source, "part-0.parquet"))
    whole, stopped = tempfile.mkdtemp(prefix="live-whole-"), tempfile.mkdtemp(prefix="live-stopped-")
    live.run_live(spark, source, whole, "strategy25")

    def stop_before_signals(df, table, batch_id):
        if table.endswith("signal_log"):
            raise RuntimeError("stopped")
        write_batch(df, table, batch_id)

    write_batch = live.write_batch
    monkeypatch.setattr(live, "write_batch", stop_before_signals)
    with pytest.raises(Exception, match="stopped"):
        live.run_live(spark, source, stopped, "strategy25")
    monkeypatch.setattr(live, "write_batch", write_batch)
    live.run_live(spark, source, stopped, "strategy25")
    key = ["venue", "symbol", "ts"]
    got, exp = (_sorted(spark.read.parquet(f"{out}/signal_log").drop("batch"), key) for out in (stopped, whole))
    assert len(exp) > 0
    pd.testing.assert_frame_equal(got, exp)


def test_live_job_starts_again_after_a_failure():
    from pyspark.errors import StreamingQueryException

    from barlake.streaming.live import keep_live

    class Query:
        failures = 2

        def awaitTermination(self):
            if Query.failures:
                Query.failures -= 1
                raise StreamingQueryException("poll failed")

    keep_live(Query, pause=0)
    assert Query.failures == 0
