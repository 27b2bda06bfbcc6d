"""Declared schemas of the landed tables and of the tables the jobs write.

Every read names its schema; nothing is inferred.
"""

from pyspark.sql import types as T

MINUTE_BARS = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("trades", T.LongType()),
    T.StructField("taker_buy_base", T.DoubleType()),
    T.StructField("taker_buy_quote", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BAR_COLUMNS = ["venue", "symbol", "ts", "open", "high", "low", "close", "volume"]

KLINE_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("requested_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

SIGNAL_LOG_RAW = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("signal_time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("trigger", T.StringType()),
])

SIGNAL_LOG = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("writes", T.LongType()),
])

PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("close_now", T.DoubleType()),
    T.StructField("close_prev", T.DoubleType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("return", T.DoubleType()),
    T.StructField("hit", T.IntegerType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("price_decimals", T.IntegerType()),
    T.StructField("qty_decimals", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("delisted_at", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark, data_dir: str, name: str, schema: T.StructType):
    """Read a landed parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
