"""Minute bars to clean daily bars with eight moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators.indicators import ema, sma_columns
from candlestack.operators.quality import clean_minute_bars
from candlestack.operators.rollup import daily_ohlcv, drop_incomplete_days
from candlestack.schemas import DAILY_BAR_COLUMNS, EMA_SPANS, SMA_PERIODS


def add_moving_averages(
    daily: DataFrame,
    periods: Sequence[int] = SMA_PERIODS,
    spans: Sequence[int] = EMA_SPANS,
) -> DataFrame:
    """Add ``sma{n}`` and ``ema{s}`` of the close to complete daily bars."""
    with_sma = daily.withColumns(sma_columns(periods))
    return ema(with_sma, spans)


def minute_to_daily(
    bars: DataFrame,
    periods: Sequence[int] = SMA_PERIODS,
    spans: Sequence[int] = EMA_SPANS,
) -> DataFrame:
    """Clean daily bars with moving averages for every symbol, as one lazy plan.

    Zero and invalid bars are removed, the rest is rolled up per calendar day,
    incomplete days are dropped and the averages are added per symbol.  The
    minute rows are aggregated map-side, so both shuffles (by symbol-day, then
    by symbol) carry daily rows only.
    """
    daily = drop_incomplete_days(daily_ohlcv(clean_minute_bars(bars)))
    out = add_moving_averages(daily, periods, spans)
    cols = list(DAILY_BAR_COLUMNS[:7]) + [f"sma{n}" for n in periods] + [f"ema{s}" for s in spans]
    return out.select(*cols)


def daily_bars_for_symbols(daily: DataFrame, symbols: DataFrame, code_col: str = "code") -> DataFrame:
    """Daily bars whose symbol is one of the codes in ``symbols`` (compared exactly)."""
    codes = symbols.select(F.col(code_col).alias("symbol")).distinct()
    return daily.join(codes, "symbol", "left_semi")

