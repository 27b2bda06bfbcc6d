"""Raw 1-minute bars: validation, quarantine and the curated (clean) bar table.

Landed rows arrive out of order, re-delivered, as early snapshots of a bar still
forming and as later corrections. The clean table keeps, per
``(venue, symbol, ts)``, the valid row with the latest ``ingested_at`` (ties: the
greater volume, then the greater close). The choice is an associative,
commutative reduction, so it runs as a partial (map-side) aggregate with
``max_by`` and gives the same table however the input is split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barlake.schemas import MINUTE_BARS, read_table

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
RAW_COLUMNS = [f.name for f in MINUTE_BARS.fields]

#: Most files that a write adds to a day of the curated table.
DAY_FILES = 8

#: All characters that count as white space, line ends and no-break spaces included.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def read_minute_bars(spark, data_dir: str) -> DataFrame:
    """Landed minute bars, read with the declared schema."""
    return read_table(spark, data_dir, "minute_bars", MINUTE_BARS)


def normalize_symbol(df: DataFrame) -> DataFrame:
    """Symbols are upper-cased and stripped of surrounding white space."""
    return df.withColumn("symbol", F.upper(F.trim(F.col("symbol"), F.lit(WHITE_SPACE))))


def _missing(name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c)


def rejection_reason() -> Column:
    """The first failed validation test of a row, or NULL for a valid row."""
    misaligned = (F.unix_micros(F.col("ts")) % F.lit(60_000_000)) != 0
    missing = F.lit(False)
    for name in VALUE_COLUMNS:
        missing = missing | _missing(name)
    nonpositive = F.lit(False)
    for name in PRICE_COLUMNS:
        nonpositive = nonpositive | (F.col(name) <= 0)
    negative_volume = F.col("volume") < 0
    inconsistent = ((F.col("high") < F.greatest("open", "close"))
                    | (F.col("low") > F.least("open", "close")))
    return (F.when(F.col("ts").isNull() | misaligned, F.lit("misaligned_ts"))
            .when(missing, F.lit("missing_value"))
            .when(nonpositive, F.lit("nonpositive_price"))
            .when(negative_volume, F.lit("negative_volume"))
            .when(inconsistent, F.lit("inconsistent_range")))


def with_reason(raw: DataFrame) -> DataFrame:
    return normalize_symbol(raw).withColumn("reason", rejection_reason())


def quarantine(raw: DataFrame) -> DataFrame:
    """Every failing raw row (repeats kept) with the first reason it fails."""
    return with_reason(raw).where(F.col("reason").isNotNull())


def valid_rows(raw: DataFrame) -> DataFrame:
    return with_reason(raw).where(F.col("reason").isNull()).drop("reason")


def latest_versions(valid: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per (venue, symbol, ts): the latest ingested version.

    ``max_by`` over a struct ordering key is a partial aggregate, so each map
    task first reduces its own repeats and only one row per key and task is
    shuffled. The key includes ``ts``, so a hot symbol spreads over all tasks.
    Only ``columns`` travel.
    """
    rest = [c for c in columns if c not in ("venue", "symbol", "ts")]
    order = F.struct(F.col("ingested_at"), F.col("volume"), F.col("close"))
    picked = (valid.groupBy("venue", "symbol", "ts")
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_v")))
    return picked.select("venue", "symbol", "ts", *[F.col(f"_v.{c}").alias(c) for c in rest])


def clean_bars(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Validated, de-duplicated minute bars: the curated bar table, or some of its columns."""
    return latest_versions(valid_rows(raw), columns).select(*columns)


def write_curated(clean: DataFrame, path: str) -> str:
    """Write the curated table partitioned by day of ``ts``.

    The content depends only on the input rows, so a rerun over the same input
    writes the same table. Rows are clustered by day and share of the series before
    the write, so each day has few files and no task writes a whole day.
    """
    (clean.withColumn("day", F.to_date(F.col("ts")))
     .repartition("day", F.pmod(F.xxhash64("venue", "symbol"), F.lit(DAY_FILES)))
     .sortWithinPartitions("venue", "symbol", "ts")
     .write.mode("errorifexists").partitionBy("day").parquet(path))
    return path


def write_quarantine(bad: DataFrame, path: str) -> str:
    bad.write.mode("errorifexists").parquet(path)
    return path


def read_curated(spark, path: str) -> DataFrame:
    """Read the curated table back; partition pruning applies to ``day``."""
    schema = StructType([*MINUTE_BARS.fields, StructField("day", DateType())])
    return spark.read.schema(schema).parquet(path).select(*RAW_COLUMNS)
