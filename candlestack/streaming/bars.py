"""Streaming daily bars, moving averages, invalid counts and high-water marks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlestack.functions import parse_bar_timestamp
from candlestack.operators.incremental import batch_status, explode_batches
from candlestack.operators.quality import clean_minute_bars, flag_invalid_bars
from candlestack.operators.rollup import daily_ohlcv, drop_incomplete_days
from candlestack.plans.daily import add_moving_averages
from candlestack.schemas import DAILY_BAR_COLUMNS, DAILY_OHLCV_COLUMNS, MINUTE_BAR_SCHEMA
from candlestack.sinks.store import stage
from candlestack.streaming.changelog import ChangelogTable

OHLCV_SCHEMA = "symbol string, trade_date date, open double, high double, low double, close double, volume bigint"
DAILY_BAR_SCHEMA = f"{OHLCV_SCHEMA}, " + ", ".join(f"{c} double" for c in DAILY_BAR_COLUMNS[len(DAILY_OHLCV_COLUMNS) :])


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stored minute lines arriving as Parquet files in ``path``, oldest file first."""
    return spark.readStream.schema(MINUTE_BAR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def daily_ohlcv_updates(lines: DataFrame) -> DataFrame:
    """Streaming daily OHLCV of clean lines; in update mode each changed day is re-emitted.

    There is no watermark: a line arriving days late still updates its day,
    so the state holds one row per symbol-day (bounded by the calendar).
    """
    return daily_ohlcv(clean_minute_bars(lines))


def _run(query_df: DataFrame, handler, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = query_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _daily_table(path: str) -> ChangelogTable:
    return ChangelogTable(path, ["symbol", "trade_date"])


def stream_daily_ohlcv(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep daily OHLCV bars in a changelog table at ``out_path``."""
    return _run(daily_ohlcv_updates(lines), _daily_table(out_path).write_batch, checkpoint)


def current_daily_ohlcv(spark: SparkSession, out_path: str) -> DataFrame:
    """Current daily OHLCV bars kept by :func:`stream_daily_ohlcv`."""
    return _daily_table(out_path).current(spark, OHLCV_SCHEMA).select(*DAILY_OHLCV_COLUMNS)


class DailyBarsSink:
    """foreachBatch handler that keeps daily bars with averages current.

    A micro-batch's changed OHLCV days are added to one changelog table.  The
    averages of the symbols it touched are recomputed over their whole history, and
    each of their daily bars from the first changed day on gets a new version in a
    second one; earlier bars can't have changed.  So a micro-batch writes a few
    files, however many symbols it touches, and mostly rows that are new.
    """

    def __init__(self, ohlcv_path: str, daily_path: str, work_dir: str):
        self.ohlcv = _daily_table(ohlcv_path)
        self.daily = _daily_table(daily_path)
        self.work_dir = work_dir

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.ohlcv.write_batch(updates.select(*DAILY_OHLCV_COLUMNS), batch_id)
        changed = self.ohlcv.batch(spark, batch_id, OHLCV_SCHEMA)
        since = changed.groupBy(F.col("symbol").alias("_touched")).agg(F.min("trade_date").alias("_since"))
        since = stage(since, f"{self.work_dir}/since-{batch_id}-{uuid.uuid4().hex}")
        history = self.ohlcv.current(spark, OHLCV_SCHEMA).join(since, F.col("symbol").eqNullSafe(F.col("_touched")))
        daily = add_moving_averages(drop_incomplete_days(history))
        self.daily.write_batch(daily.filter("trade_date >= _since").select(*DAILY_BAR_COLUMNS), batch_id)


def stream_minute_to_daily(lines: DataFrame, ohlcv_path: str, daily_path: str, checkpoint: str, work_dir: str) -> StreamingQuery:
    """Keep daily bars and their moving averages current as minute lines arrive."""
    return _run(daily_ohlcv_updates(lines), DailyBarsSink(ohlcv_path, daily_path, work_dir), checkpoint)


def current_daily_bars(spark: SparkSession, daily_path: str) -> DataFrame:
    """Current daily bars with averages kept by :func:`stream_minute_to_daily`."""
    return _daily_table(daily_path).current(spark, DAILY_BAR_SCHEMA).select(*DAILY_BAR_COLUMNS)


def stream_invalid_counts(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running count of invalid rows per symbol; every copy of a repeated line counts."""
    counts = (
        flag_invalid_bars(lines).filter(F.col("is_invalid")).groupBy("symbol").agg(F.count(F.lit(1)).alias("bad_count"))
    )
    return _run(counts, ChangelogTable(out_path, ["symbol"]).write_batch, checkpoint)


def current_invalid_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current invalid-row counts kept by :func:`stream_invalid_counts`."""
    return ChangelogTable(out_path, ["symbol"]).current(spark, "symbol string, bad_count bigint")


def bar_times_of_lines(lines: DataFrame) -> DataFrame:
    """Symbol and parsed bar time of stored lines."""
    return lines.select("symbol", parse_bar_timestamp("ts").alias("bar_ts"))


def bar_times_of_batches(batches: DataFrame) -> DataFrame:
    """Symbol and bar time of every bar of usable vendor responses."""
    ok = batches.filter(batch_status() == "ok")
    return explode_batches(ok).select("symbol", "bar_ts")


def stream_high_water_marks(lines: DataFrame, batches: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Latest known bar time per symbol from stored lines and usable vendor responses.

    A maximum never moves backwards, so late or repeated deliveries cannot
    lower a mark.
    """
    times = bar_times_of_lines(lines).unionByName(bar_times_of_batches(batches)).filter(F.col("bar_ts").isNotNull())
    marks = times.groupBy("symbol").agg(F.max("bar_ts").alias("last_ts"))
    return _run(marks, ChangelogTable(out_path, ["symbol"]).write_batch, checkpoint)


def current_high_water_marks(spark: SparkSession, out_path: str) -> DataFrame:
    """Current latest bar time per symbol kept by :func:`stream_high_water_marks`."""
    return ChangelogTable(out_path, ["symbol"]).current(spark, "symbol string, last_ts timestamp_ntz")
