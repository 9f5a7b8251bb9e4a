"""Cleaning rules for stored minute bars and the reports built on them.

A bar is dropped as a *zero bar* when any value column equals zero (one zero
is enough: a no-trade minute with real prices goes too).  Of the rest, a bar is
*invalid* when its prices contradict each other or its volume is negative.
Missing values never remove a bar: NaN is turned into null on entry and every
comparison with null is false.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from candlestack.functions import format_bar_locator, parse_bar_timestamp
from candlestack.schemas import BOOKKEEPING_COLUMNS


def value_columns(bars: DataFrame) -> list[str]:
    """Numeric columns that carry bar values, extras included."""
    return [
        f.name
        for f in bars.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in BOOKKEEPING_COLUMNS
    ]


def _nan_to_null_columns(bars: DataFrame) -> list[Column]:
    cols = []
    for f in bars.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def nan_to_null(bars: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    return bars.select(*_nan_to_null_columns(bars))


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def is_zero_bar(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` equals zero (0.0 and -0.0); null never counts."""
    return _any([F.coalesce(F.col(c) == 0, F.lit(False)) for c in cols])


def is_invalid_bar() -> Column:
    """Strict price and volume consistency rules; a null or NaN operand never flags."""
    o, h, l, c, v = (F.nanvl(F.col(n), F.lit(None)) if n != "volume" else F.col(n)
                     for n in ("open", "high", "low", "close", "volume"))
    rules = [h < o, h < c, h < l, l > o, l > c, v < 0]
    return _any([F.coalesce(r, F.lit(False)) for r in rules])


def drop_zero_bars(bars: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove bars in which any value column is zero; NaN comes back as null."""
    cols = list(cols) if cols is not None else value_columns(bars)
    return nan_to_null(bars).filter(~is_zero_bar(cols))


def flag_invalid_bars(bars: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-zero bars with an ``is_invalid`` flag."""
    return drop_zero_bars(bars, cols).withColumn("is_invalid", is_invalid_bar())


def classify_bars(bars: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every bar with ``bar_class``: ``zero``, ``invalid`` or ``valid``, and ``bar_ts``."""
    cols = list(cols) if cols is not None else value_columns(bars)
    clean = nan_to_null(bars)
    return clean.withColumn(
        "bar_class",
        F.when(is_zero_bar(cols), F.lit("zero"))
        .when(is_invalid_bar(), F.lit("invalid"))
        .otherwise(F.lit("valid")),
    ).withColumn("bar_ts", parse_bar_timestamp("ts"))


def clean_minute_bars(bars: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Bars that are neither zero nor invalid, with ``bar_ts`` parsed from ``ts``.

    Repeated lines stay repeated; unreadable times are kept with a null ``bar_ts``.
    Built as one projection, one filter and one projection, which keeps the
    plan small to analyse.
    """
    cols = list(cols) if cols is not None else value_columns(bars)
    kept = nan_to_null(bars).filter(~is_zero_bar(cols) & ~is_invalid_bar())
    out = [c for c in kept.columns if c != "ts"]
    pos = out.index("line_no") + 1 if "line_no" in out else 1
    projected = [F.col(c) for c in out[:pos]] + [parse_bar_timestamp("ts").alias("bar_ts")] + [
        F.col(c) for c in out[pos:]
    ]
    return kept.select(*projected)


def invalid_rows(bars: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows flagged invalid, each copy of a repeated line counted, with ``bar_ts``."""
    return (
        flag_invalid_bars(bars, cols)
        .filter(F.col("is_invalid"))
        .withColumn("bar_ts", parse_bar_timestamp("ts"))
    )


def first_invalid_bars(
    bars: DataFrame, k: int = 2, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """The first ``k`` invalid rows of each symbol, ranked 1..k in ``order_by`` order.

    ``row_number() <= k`` is planned as a group limit, so each task keeps at
    most ``k`` rows per symbol before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(*order_by)
    return (
        invalid_rows(bars)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("symbol", F.col("rank").cast("int").alias("rank"), "line_no", "bar_ts")
    )


def invalid_bar_report(bars: DataFrame, k: int = 2) -> DataFrame:
    """Per symbol with invalid rows: their count and the first ``k`` located.

    ``samples`` joins the locators of the first ``k`` invalid rows (in line
    order) whose time parses, with ``...`` appended when there are more than
    ``k`` invalid rows.  Only ``k`` rows per symbol are ever gathered.
    """
    flagged = invalid_rows(bars)
    counts = flagged.groupBy("symbol").agg(F.count(F.lit(1)).alias("bad_count"))
    w = Window.partitionBy("symbol").orderBy("line_no")
    firsts = (
        flagged.filter(F.col("bar_ts").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .groupBy("symbol")
        .agg(
            F.array_sort(F.collect_list(F.struct("_rank", format_bar_locator("bar_ts").alias("loc")))).alias("_s")
        )
        .select("symbol", F.array_join(F.col("_s.loc"), ", ").alias("_samples"))
    )
    return (
        counts.join(firsts, "symbol", "left")
        .select(
            "symbol",
            "bad_count",
            F.concat(
                F.coalesce(F.col("_samples"), F.lit("")),
                F.when(F.col("bad_count") > k, F.lit("...")).otherwise(F.lit("")),
            ).alias("samples"),
            (F.col("bad_count") > k).alias("truncated"),
        )
    )


def bar_quality_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: rows split into zero, invalid and valid, plus unreadable times."""
    c = classify_bars(bars)
    return c.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bar_class") == "zero", 1)).alias("zero_rows"),
        F.count(F.when(F.col("bar_class") == "invalid", 1)).alias("invalid_rows"),
        F.count(F.when(F.col("bar_class") == "valid", 1)).alias("valid_rows"),
        F.count(F.when(F.col("bar_ts").isNull(), 1)).alias("null_ts_rows"),
    )
