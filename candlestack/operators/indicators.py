"""Moving averages over each symbol's surviving daily bars.

Positions count rows, not calendar days: weekends, halts and removed days take
no place in a window and cause no decay.  Values are rounded to cents at the
end and never fed back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import round_indicator
from candlestack.schemas import EMA_SPANS, SMA_PERIODS

# Blocks are so long that their first row weighs exp(-40) of their last one.
_BLOCK_LOG_WEIGHT = 40.0
# Keep exp(j * -ln d) inside double range for every position j of a block.
_MAX_LOG_SCALE = 650.0


def _by_symbol(order_col: str) -> Window:
    return Window.partitionBy("symbol").orderBy(order_col)


def sma_columns(
    periods: Sequence[int] = SMA_PERIODS,
    col: str = "close",
    order_col: str = "trade_date",
    row_col: str | None = None,
    rounded: bool = True,
) -> dict[str, Column]:
    """``sma{n}``: mean of the last ``n`` values including the current one, null before."""
    w = _by_symbol(order_col)
    row = F.col(row_col) if row_col else F.row_number().over(w)
    out = {}
    for n in periods:
        frame = w.rowsBetween(1 - n, Window.currentRow)
        value = F.when(row >= n, F.avg(col).over(frame))
        out[f"sma{n}"] = round_indicator(value) if rounded else value
    return out


def sma(
    daily: DataFrame,
    periods: Sequence[int] = SMA_PERIODS,
    col: str = "close",
    order_col: str = "trade_date",
) -> DataFrame:
    """Add rounded simple moving averages ``sma{n}`` of ``col``."""
    return daily.withColumns(sma_columns(periods, col, order_col))


def _decay(span: int) -> float:
    return (span - 1) / (span + 1)


def _fading(weight: float) -> Callable[[Column, Column], Column]:
    """Add the next block's total to the earlier ones, which fade by ``weight``."""
    return lambda total, block: total * F.lit(weight) + block


def _block_size(spans: Sequence[int]) -> int | None:
    """One block length that is safe for every span, or None if there is none."""
    lams = [-math.log(_decay(s)) for s in spans if s > 1]
    if not lams:
        return None
    size = max(math.ceil(_BLOCK_LOG_WEIGHT / lam) for lam in lams)
    if all(lam * size <= _MAX_LOG_SCALE for lam in lams):
        return size
    return None


def ema(
    daily: DataFrame,
    spans: Sequence[int] = EMA_SPANS,
    col: str = "close",
    order_col: str = "trade_date",
    rounded: bool = True,
) -> DataFrame:
    """Add adjusted exponential moving averages ``ema{s}`` of ``col``, rounded unless told not to.

    With ``d = (s - 1) / (s + 1)`` and values ``x_1..x_n`` the result is
    ``sum(d^(n-i) x_i) / sum(d^(n-i))`` over the whole history, defined from
    the first row.  A single running sum of ``x d^-i`` would overflow after a
    few thousand rows, and a self-join is quadratic, so the history is cut
    into blocks of ``B`` rows: within a block a running sum rescaled by
    ``d^j`` stays in range, and the totals of all earlier blocks, folded into one
    value, are carried forward with weight ``d^(j+1)``.  Only window functions
    over the symbol's rows are used: one shuffle by symbol and local sorts.  Requires non-null
    values in ``col``.
    """
    w = _by_symbol(order_col)
    spans = list(spans)
    shared = _block_size(spans)
    groups: dict[int, list[int]] = {}
    for s in spans:
        if s > 1:
            size = shared if shared is not None else _block_size([s])
            groups.setdefault(size, []).append(s)

    base = daily.columns
    n = F.col("_n")
    df = daily.select("*", (F.row_number().over(w) - 1).alias("_n"))
    blocks = []
    for size in groups:
        blocks += [F.floor(n / size).alias(f"_b{size}"), (n % size).alias(f"_j{size}")]
    df = df.select("*", *blocks)

    locals_ = []
    for size, members in groups.items():
        j = F.col(f"_j{size}")
        wb = Window.partitionBy("symbol", f"_b{size}").orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for s in members:
            d = F.lit(_decay(s))
            locals_.append((F.pow(d, j) * F.sum(F.col(col) * F.pow(d, -j)).over(wb)).alias(f"_local{s}"))
    df = df.select("*", *locals_)

    before = w.rowsBetween(Window.unboundedPreceding, -1)
    carries = []
    for size, members in groups.items():
        j = F.col(f"_j{size}")
        for s in members:
            block_end = F.when(j == size - 1, F.col(f"_local{s}"))
            folded = F.aggregate(F.collect_list(block_end).over(before), F.lit(0.0), _fading(_decay(s) ** size))
            carries.append(folded.alias(f"_carry{s}"))
    df = df.select("*", *carries)

    results = {}
    for size, members in groups.items():
        j = F.col(f"_j{size}")
        for s in members:
            d = _decay(s)
            total = F.col(f"_local{s}") + F.pow(F.lit(d), j + 1) * F.col(f"_carry{s}")
            weight = (F.lit(1.0) - F.pow(F.lit(d), n + 1)) / F.lit(1.0 - d)
            results[s] = total / weight
    for s in spans:
        if s <= 1:
            results[s] = F.col(col)
    finished = [(round_indicator(results[s]) if rounded else results[s]).alias(f"ema{s}") for s in spans]
    return df.select(*base, *finished)
