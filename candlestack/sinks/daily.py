"""Writing daily bars, one partition per symbol in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from candlestack.schemas import DAILY_BAR_COLUMNS

DAILY_BAR_SCHEMA = StructType(
    [StructField("symbol", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, DoubleType()) for c in ("open", "high", "low", "close")]
    + [StructField("volume", LongType())]
    + [StructField(c, DoubleType()) for c in DAILY_BAR_COLUMNS[7:]]
)
# Header names of a daily CSV file, in column order after ``symbol``.
DAILY_CSV_HEADER = (
    "ts", "Open", "High", "Low", "Close", "Volume",
    "SMA5", "SMA10", "SMA20", "SMA60", "EMA5", "EMA10", "EMA20", "EMA60",
)


def _by_symbol_in_date_order(daily: DataFrame) -> DataFrame:
    # A symbol's daily history is bounded by the trading calendar, so one task per symbol is fine.
    return daily.repartition("symbol").sortWithinPartitions("symbol", "trade_date")


def write_daily_bars(daily: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the daily bars of every symbol in ``daily``; other symbols stay.

    Partitioned by symbol, rows in date order within each symbol.  ``fmt="csv"``
    writes the original headers with ISO dates and empty fields for nulls.
    """
    rows = _by_symbol_in_date_order(daily.select(*DAILY_BAR_COLUMNS))
    writer_rows = rows
    if fmt == "csv":
        writer_rows = rows.select(
            "symbol",
            *[F.col(c).alias(h) for c, h in zip(DAILY_BAR_COLUMNS[1:], DAILY_CSV_HEADER)],
        )
    writer = (
        writer_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
    )
    if fmt == "csv":
        writer.option("header", "true").option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option(
            "emptyValue", ""
        ).csv(path)
    else:
        writer.parquet(path)


def read_daily_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily bars written by :func:`write_daily_bars`, with ``symbol`` as text."""
    if fmt == "csv":
        schema = StructType(
            [StructField(h, f.dataType) for h, f in zip(DAILY_CSV_HEADER, DAILY_BAR_SCHEMA.fields[1:])]
            + [StructField("symbol", StringType())]
        )
        df = spark.read.schema(schema).option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
        return df.select(
            "symbol", *[F.col(h).alias(c) for c, h in zip(DAILY_BAR_COLUMNS[1:], DAILY_CSV_HEADER)]
        )
    return spark.read.schema(DAILY_BAR_SCHEMA).parquet(path).select(*DAILY_BAR_COLUMNS)
