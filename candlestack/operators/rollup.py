"""Roll clean minute bars up to daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Line numbers below this fit into a short place, beside the 86,400 seconds of a day.
_SHORT_LINES = 2**40


def _place_in_day(ts_col: str = "bar_ts", line_col: str = "line_no") -> Column:
    """Where a line stands in its day: time of day, then line number (null first), as one exact number.

    Spark aggregates by hash as long as all it keeps has a fixed size.  With a
    struct as key it would sort all minute rows first.
    """
    ts = F.col(ts_col)
    micros = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    line = F.coalesce(F.col(line_col).cast("decimal(20,0)"), F.lit("-1e19").cast("decimal(20,0)"))
    return micros.cast("decimal(11,0)") * F.lit("1e20").cast("decimal(21,0)") + line


def _short_place(ts_col: str, line_col: str) -> Column:
    """The same place as a BIGINT, which is far cheaper to compare, or null if it doesn't fit.

    It fits if the time has whole seconds and the line number is from 0 to 2^40 - 1.
    """
    ts, line = F.col(ts_col), F.col(line_col)
    second = F.extract(F.lit("SECOND"), ts)
    whole = second.cast("int")
    fits = (second == whole) & line.between(0, _SHORT_LINES - 1)
    return F.when(fits, (F.hour(ts) * 3600 + F.minute(ts) * 60 + whole).cast("bigint") * _SHORT_LINES + line)


def _full_place(short: Column) -> Column:
    """The exact number of :func:`_place_in_day` for a short place."""
    second, line = F.call_function("div", short, F.lit(_SHORT_LINES)), short % _SHORT_LINES
    return (second * 1_000_000).cast("decimal(11,0)") * F.lit("1e20").cast("decimal(21,0)") + line.cast("decimal(20,0)")


def daily_ohlcv(
    clean: DataFrame,
    ts_col: str = "bar_ts",
    line_col: str = "line_no",
    also: Sequence[Column] = (),
) -> DataFrame:
    """One open/high/low/close/volume bar per symbol and calendar day.

    Days run midnight to midnight on the naive bar time.  ``open`` is the open
    of the first row (by time, then ``line_col``) whose open is non-null, ``close``
    the close of the last row whose close is non-null; every row adds to
    ``volume``.  ``also`` are further aggregates of the same rows, each with its
    alias, so that they need no second pass.  The aggregate is partial on the map side, so only one row per
    symbol-day and task crosses the shuffle.
    """
    short = clean.withColumn("_short", _short_place(ts_col, line_col))
    placed = short.withColumn("_place", F.when(F.col("_short").isNull(), _place_in_day(ts_col, line_col)))
    known = lambda value, place: F.when(F.col(value).isNotNull(), F.col(place))
    ends = []
    for value, end, end_by in (("open", F.min, F.min_by), ("close", F.max, F.max_by)):
        for place in ("_short", "_place"):
            ends += [end_by(value, known(value, place)).alias(f"{value}{place}"), end(known(value, place)).alias(f"_{value}{place}")]
    # Of the rows with a short place and those without, the earlier open and the later close count.
    opened, closed = _full_place(F.col("_open_short")), _full_place(F.col("_close_short"))
    first_is_short = F.col("_open_place").isNull() | (opened < F.col("_open_place"))
    last_is_short = F.col("_close_place").isNull() | (closed > F.col("_close_place"))
    # Rows without a time form one null-date group per symbol that is dropped after the aggregate.  It is told
    # by its count of times: Spark would move a filter on the date before the aggregate and parse each time twice.
    days = placed.groupBy("symbol", F.to_date(ts_col).alias("trade_date")).agg(
        *ends,
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
        *also,
        F.count(ts_col).alias("_timed"),
    )
    added = days.columns[days.columns.index("volume") + 1 : -1]
    return days.filter("_timed > 0").select(
        "symbol",
        "trade_date",
        F.when(first_is_short, F.col("open_short")).otherwise(F.col("open_place")).alias("open"),
        "high",
        "low",
        F.when(last_is_short, F.col("close_short")).otherwise(F.col("close_place")).alias("close"),
        "volume",
        *added,
    )


def drop_incomplete_days(daily: DataFrame) -> DataFrame:
    """Remove days that lack any of open, high, low, close or volume."""
    return daily.dropna(subset=["open", "high", "low", "close", "volume"])


def daily_versions(clean: DataFrame) -> DataFrame:
    """Every state of each daily bar, one for each run that wrote lines of its day.

    The result is ``symbol, trade_date, load_run, version, next_run`` and the
    prices and volume of :func:`daily_ohlcv` over the lines written up to that
    run.  What was known after run R is the version with ``load_run <= R`` and
    no ``next_run`` up to R.  Lines are summed up for each run before they are
    shuffled; a day then has one row for each of its runs.
    """
    known = lambda value: F.when(F.col(value).isNotNull(), F.col("_place"))
    runs = clean.withColumn("_place", _place_in_day()).groupBy("symbol", F.to_date("bar_ts").alias("trade_date"), "load_run").agg(
        F.min_by("open", known("open")).alias("open"), F.min(known("open")).alias("opened"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"), F.max(known("close")).alias("closed"),
        F.sum("volume").alias("volume"), F.count("bar_ts").alias("timed"),
    ).filter("timed > 0")  # as in daily_ohlcv, not a filter on the date
    w = Window.partitionBy("symbol", "trade_date").orderBy("load_run")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select(
        "symbol", "trade_date", "load_run",
        F.row_number().over(w).cast("bigint").alias("version"),
        F.lead("load_run").over(w).alias("next_run"),
        F.min_by("open", "opened").over(so_far).alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max_by("close", "closed").over(so_far).alias("close"),
        F.coalesce(F.sum("volume").over(so_far), F.lit(0)).cast("bigint").alias("volume"),
    )
