"""Indicators kept current on a stream of closed bars.

Per series, a bar is accepted only if it is later than every bar accepted before. The
stream keeps a small state for each series: its last ``CONTEXT`` bars, and the position,
averages and running sums with which they begin. A micro-batch gets the new bars together
with these, so the code of the batch jobs continues the series exactly, and no stored
history is read, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from barlake.functions import scan
from barlake.operators.indicators import OHLCV, STARTS, indicator_table
from barlake.operators.sequence import DEFAULT_BACK
from barlake.streaming.sinks import write_batch

CONTEXT = DEFAULT_BACK
BAR = ["venue", "symbol", "ts", "open", "high", "low", "close", "volume"]
STREAM_COLUMNS = ["rsi", "atr", "mean_atr", "volume_ma20", "macd", "macd_signal", "macd_hist", "lower",
                  "obv", "ad", "adosc", "mfi", "bop"]

#: ``at`` holds times in microseconds, so that no time zone is involved.
VALUES = ["at", *OHLCV]
STATE = "first_i long, obv_start double, ad_start double, averages array<double>, bars array<array<double>>"
CONTINUED = (f"venue string, symbol string, at long, {', '.join(f'{c} double' for c in [*OHLCV, *STARTS])}, "
             "first_i long, obv_start double, ad_start double, fresh boolean")


def _sums(bars: pd.DataFrame, first_i: int, obv_start: float, ad_start: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each bar's A/D term, OBV and A/D line, from their values before the first bar."""
    high, low, close, volume = (bars[c].to_numpy() for c in ("high", "low", "close", "volume"))
    width = np.where(high == low, 1.0, high - low)
    term = np.where(high == low, 0.0, ((close - low) - (high - close)) / width) * volume
    moved = np.sign(np.diff(close, prepend=close[0])) * volume
    if first_i == 0:
        moved[0] = volume[0]
    return term, obv_start + np.cumsum(moved), ad_start + np.cumsum(term)


def _continue(order: Sequence[str]) -> Callable:
    """The step that accepts new bars of a series; of several versions of a bar the last by ``order`` counts."""
    def step(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first_i, obv_start, ad_start, averages, stored = state.get if state.exists else (0, 0.0, 0.0, [np.nan] * len(STARTS), [])
        stored = pd.DataFrame([list(row) for row in stored], columns=VALUES, dtype=float)
        new = pd.concat(frames).sort_values(["at", *order, *OHLCV]).drop_duplicates("at", keep="last")
        new = new[new["at"] > (stored["at"].iloc[-1] if len(stored) else -np.inf)]
        if new.empty:
            return
        bars = pd.concat([stored, new[VALUES].astype(float)], ignore_index=True) if len(stored) else new[VALUES].astype(float).reset_index(drop=True)
        begin = {"first_i": first_i, "obv_start": obv_start, "ad_start": ad_start, **dict(zip(STARTS, averages))}
        yield bars.assign(venue=key[0], symbol=key[1], at=bars["at"].astype("int64"), fresh=bars.index >= len(stored), **begin)

        term, obv, ad = _sums(bars, first_i, obv_start, ad_start)
        at = scan.scan_frame(bars.assign(i=first_i + np.arange(len(bars)), ad_term=term, **dict(zip(STARTS, averages))))
        cut = len(bars) - CONTEXT
        if first_i + cut >= scan.WARM_UP and cut > 0:
            first_i, obv_start, ad_start = first_i + cut, float(obv[cut]), float(ad[cut] - term[cut])
            averages, bars = at.loc[cut, list(scan.AVERAGES)].astype(float).tolist(), bars.iloc[cut:]
        state.update((first_i, obv_start, ad_start, [float(a) for a in averages], bars.astype(float).to_numpy().tolist()))

    return step


def continued_bars(closed: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Stream of the accepted bars of a stream of closed bars, each batch with the end of its series before it.

    ``fresh`` tells the accepted bars from those. ``order`` names further columns of
    ``closed`` that decide which version of a bar counts if one batch has several.
    """
    bars = closed.select("venue", "symbol", F.unix_micros("ts").alias("at"), *[F.col(c).cast("double") for c in OHLCV], *order)
    rows = bars.groupBy("venue", "symbol").applyInPandasWithState(_continue(order), CONTINUED, STATE, "append", "NoTimeout")
    return rows.withColumn("ts", F.timestamp_micros("at"))


def accepted_indicators(batch: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Indicator rows of the accepted bars in a batch of ``continued_bars``; store the batch first, it is read several times."""
    own = ["fresh", "obv_start", "ad_start"]
    rows = indicator_table(batch, keep=[*keep, *own], store=False).where("fresh")
    sums = {c: F.col(c) + F.col(f"{c}_start") for c in ("obv", "ad") if c in keep}
    return rows.withColumns(sums).drop(*own)


def run_stream_indicators(spark, source: str, table: str, checkpoint: str, once: bool = True,
                          files_per_batch: int | None = None):
    """Keep the indicator table of a closed-bar stream (parquet files) current."""
    from barlake.streaming.bars import trigger_options

    reader = spark.readStream.schema(f"venue string, symbol string, ts timestamp, {', '.join(f'{c} double' for c in OHLCV)}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = accepted_indicators(batch, ["lower", "volume_ma20", "obv", "ad", "mfi", "bop"])
        write_batch(rows.select(*BAR, "i", *STREAM_COLUMNS), table, batch_id)
        batch.unpersist()

    q = (continued_bars(reader.parquet(source)).writeStream.foreachBatch(step)
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(once)).start())
    if once:
        q.awaitTermination()
    return q
