"""How prices move from day to day: returns, market beta, correlations and a backtest.

All work on complete daily bars.  A symbol's previous day is its previous bar,
however long ago.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKET_INDEX = "001"


def _history() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def growth(close: str = "close") -> Column:
    """Close over the previous bar's close; null on a symbol's first bar."""
    return F.try_divide(F.col(close), F.lag(close).over(_history()))


def _finite(value: Column) -> Column:
    """Null in place of NaN and infinities."""
    return F.when(F.abs(value) < float("inf"), value)


def daily_returns(daily: DataFrame) -> DataFrame:
    """``symbol, trade_date, close, simple_return, log_return`` for every daily bar."""
    moved = daily.select("symbol", "trade_date", "close", growth().alias("growth"))
    logarithm = F.when(F.col("growth") > 0, F.ln("growth"))
    return moved.select(
        "symbol", "trade_date", "close", _finite(F.col("growth") - 1).alias("simple_return"), _finite(logarithm).alias("log_return")
    )


def market_beta(daily: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """``symbol, returns, beta, correlation`` of every other symbol against the index.

    Both get a return from each day that both have to the next such day, so
    every pair of returns spans the same period.
    """
    closes = daily.select("symbol", "trade_date", "close")
    market = closes.filter(F.col("symbol") == index).select("trade_date", F.col("close").alias("market"))
    # The index has at most one row for each calendar day.
    shared = closes.filter(F.col("symbol") != index).join(F.broadcast(market), "trade_date")
    pairs = shared.select("symbol", (growth() - 1).alias("own"), (growth("market") - 1).alias("market"))
    moves = lambda c: F.min(c) < F.max(c)
    correlation = F.try_divide(F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market"))
    return pairs.groupBy("symbol").agg(
        F.count("own").alias("returns"),
        F.when(moves("market"), F.try_divide(F.covar_samp("own", "market"), F.var_samp("market"))).alias("beta"),
        F.when(moves("market") & moves("own"), correlation).alias("correlation"),
    )


def pair_correlations(daily: DataFrame, blocks: int = 16) -> DataFrame:
    """``symbol_a, symbol_b, returns, correlation`` of every two symbols with two or more shared returns.

    Returns are shared if they span the same two days.  Symbols are spread over
    ``blocks``, and every two blocks meet in a partition of their own, where all
    days of their pairs are compared: each return is sent ``blocks`` times, and
    nothing is shuffled for each pair.  The work of a partition grows with the
    square of its symbols, so give many thousands of symbols more blocks.
    """
    previous = F.lag("trade_date").over(_history())
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    moves = daily.select("symbol", previous.alias("since"), "trade_date", (growth() - 1).alias("move"), block.alias("block")).filter("since is not null")
    sent = moves.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "since", "trade_date",
        F.struct("symbol", "move", "block").alias("one"),
    )
    meeting = sent.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high", "since", "trade_date")
    # One day of two blocks: at most one return for each of their symbols.
    together = meeting.agg(F.collect_list("one").alias("all"))
    both = together.select("low", "high", "all", F.explode("all").alias("a")).select("low", "high", "a", F.explode("all").alias("b"))
    # Two symbols of one block meet where the block meets itself.
    once = (F.col("a.symbol") < F.col("b.symbol")) & ((F.col("low") == F.col("high")) | (F.col("a.block") != F.col("b.block")))
    shared = both.filter(once).select("low", "high", F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b"), F.col("a.move").alias("a"), F.col("b.move").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = shared.groupBy("low", "high", "symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("returns"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation")
    )
    return pairs.filter("returns >= 2").select("symbol_a", "symbol_b", "returns", "correlation")


def backtest_crossover(daily: DataFrame, fast: str = "sma5", slow: str = "sma20") -> DataFrame:
    """What each symbol would have earned, held only while its fast average is above the slow one.

    The averages of the previous bar decide, so no position uses prices of its
    own day.  The result has ``days, invested_days, entries, strategy_growth,
    hold_growth, max_drawdown`` per symbol; ``max_drawdown`` is the largest fall
    of the strategy's value from an earlier peak, its start included.
    """
    w = _history()
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = F.coalesce(F.col(fast) > F.col(slow), F.lit(False))
    held = daily.select(
        "symbol", "trade_date", "close", growth().alias("growth"), F.lag(above, 1, False).over(w).alias("invested")
    )
    valued = held.withColumns({
        "entry": F.col("invested") & ~F.lag("invested", 1, False).over(w),
        "value": F.product(F.when(F.col("invested"), F.col("growth")).otherwise(1.0)).over(so_far),
    }).withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(so_far)))
    return valued.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("invested").alias("invested_days"),
        F.count_if("entry").alias("entries"),
        F.max_by("value", "trade_date").alias("strategy_growth"),
        F.try_divide(F.max_by("close", "trade_date"), F.min_by("close", "trade_date")).alias("hold_growth"),
        F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"),
    )
