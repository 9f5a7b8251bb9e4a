"""Streaming jobs on made-up line files: the final state equals the batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from candlestack.operators.quality import clean_minute_bars, invalid_bar_report
from candlestack.operators.rollup import daily_ohlcv
from candlestack.plans.daily import minute_to_daily
from candlestack.session import local_path, new_work_dir
from candlestack.streaming import bars as SB
from tests.test_golden import BARS_SCHEMA, golden_bars


def _stage(spark, df, chunks):
    """Write ``df`` as one file per chunk of line numbers, oldest first."""
    folder = new_work_dir(spark, "line-stream")
    for i, (lo, hi) in enumerate(chunks):
        part = f"{folder}/chunk={i:03d}"
        df.filter(F.col("line_no").between(lo, hi)).coalesce(1).write.parquet(part)
        for name in os.listdir(local_path(part)):
            if name.endswith(".parquet"):
                t = 1_700_000_000 + i
                os.utime(os.path.join(local_path(part), name), (t, t))
    return f"{folder}/chunk=*/*.parquet"


def _late_lines(spark):
    # Made-up lines: the golden series plus a late line for its first day, loaded last.
    late = spark.createDataFrame(
        [("0050", 99, "2024-01-02 08:59:00", 9.80, 10.60, 9.70, 10.00, 4, 40.0, 2)], BARS_SCHEMA
    )
    return golden_bars(spark).unionByName(late)


def test_stream_daily_ohlcv_equals_batch(spark):
    lines = _late_lines(spark)
    source = _stage(spark, lines, [(0, 5), (6, 10), (11, 20), (21, 100)])
    out, ckpt = new_work_dir(spark, "ohlcv"), new_work_dir(spark, "ckpt")
    SB.stream_daily_ohlcv(SB.read_line_stream(spark, source), out, ckpt).awaitTermination()
    got = sorted(SB.current_daily_ohlcv(spark, out).collect())
    assert got == sorted(daily_ohlcv(clean_minute_bars(lines)).collect())
    first = [r for r in got if r.trade_date == dt.date(2024, 1, 2)][0]
    assert (first.open, first.high, first.low, first.volume) == (9.80, 10.60, 9.70, 39)


def test_stream_minute_to_daily_and_invalid_counts_equal_batch(spark):
    lines = _late_lines(spark)
    source = _stage(spark, lines, [(0, 7), (8, 100)])
    ohlcv, daily = new_work_dir(spark, "ohlcv"), new_work_dir(spark, "daily")
    SB.stream_minute_to_daily(
        SB.read_line_stream(spark, source), ohlcv, daily, new_work_dir(spark, "ckpt"), new_work_dir(spark, "work")
    ).awaitTermination()
    assert sorted(SB.current_daily_bars(spark, daily).collect()) == sorted(minute_to_daily(lines).collect())
    counts = new_work_dir(spark, "invalid")
    SB.stream_invalid_counts(SB.read_line_stream(spark, source), counts, new_work_dir(spark, "ckpt")).awaitTermination()
    want = [(r.symbol, r.bad_count) for r in invalid_bar_report(lines).collect()]
    assert [tuple(r) for r in SB.current_invalid_counts(spark, counts).collect()] == want


def test_stored_daily_bars_grow_with_changed_days_not_with_symbols(spark):
    # Made-up lines: 60 symbols with one bar a day for six days; the second micro-batch brings the last two days.
    symbols = spark.range(60).select(F.format_string("%04d", "id").alias("symbol"))
    days = spark.range(1, 7).select(F.col("id").alias("line_no"), F.format_string("2024-01-%02d 09:01:00", "id").alias("ts"))
    prices = [F.lit(v).alias(c) for c, v in (("open", 10.0), ("high", 12.0), ("low", 9.0), ("close", 11.0))]
    rest = [F.lit(5).cast("bigint").alias("volume"), F.lit(50.0).alias("amount"), F.lit(1).cast("bigint").alias("load_run")]
    lines = symbols.crossJoin(days).select("symbol", "line_no", "ts", *prices, *rest)
    ohlcv, daily = new_work_dir(spark, "ohlcv"), new_work_dir(spark, "daily")
    SB.stream_minute_to_daily(
        SB.read_line_stream(spark, _stage(spark, lines, [(1, 4), (5, 6)])), ohlcv, daily, new_work_dir(spark, "ckpt"), new_work_dir(spark, "work")
    ).awaitTermination()
    assert sorted(SB.current_daily_bars(spark, daily).collect()) == sorted(minute_to_daily(lines).collect())
    for table in (ohlcv, daily):
        files = [n for _, _, names in os.walk(local_path(table)) for n in names if n.endswith(".parquet")]
        assert len(files) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.read.parquet(table).count() == 60 * 6  # no bar before the first changed day is stored again
