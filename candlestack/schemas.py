"""Column lists and schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Value columns of a minute bar in stored order; ``amount`` is an extra vendor column.
PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "amount")
# Columns that identify or annotate a stored line and are never treated as values.
BOOKKEEPING_COLUMNS = ("symbol", "line_no", "ts", "load_run", "seq")

# Stored minute table: one row per line of a symbol's minute file.
MINUTE_BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("line_no", LongType()),
        StructField("ts", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("amount", DoubleType()),
        StructField("load_run", LongType()),
    ]
)
MINUTE_BAR_COLUMNS = tuple(f.name for f in MINUTE_BAR_SCHEMA.fields)

DAILY_OHLCV_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume")
SMA_PERIODS = (5, 10, 20, 60)
EMA_SPANS = (5, 10, 20, 60)
DAILY_BAR_COLUMNS = (
    DAILY_OHLCV_COLUMNS
    + tuple(f"sma{n}" for n in SMA_PERIODS)
    + tuple(f"ema{n}" for n in EMA_SPANS)
)
