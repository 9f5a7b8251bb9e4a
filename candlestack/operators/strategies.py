"""Choosing stocks and trading rules from daily bars, and testing the choice on later days."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.returns import MARKET_INDEX, growth
from candlestack.schemas import SMA_PERIODS

YEAR_OF_BARS = 250
VOLUME_BARS = 20


def screen(daily: DataFrame, names: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """The latest day of every stock: fresh crossings, distance from the year's high, unusual volume.

    ``daily`` has the moving averages and includes the index, whose days tell
    how far a stock's data is behind; ``names`` has one ``code, name`` for each
    stock to report.  The result is ``symbol, name, trade_date, close,
    days_behind, cross, high_ratio, volume_ratio``.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    before = w.rowsBetween(-VOLUME_BARS, -1)
    above, was_above = F.col("sma5") - F.col("sma20"), F.lag(F.col("sma5") - F.col("sma20")).over(w)
    cross = F.when((above > 0) & (was_above <= 0), "up").when((above < 0) & (was_above >= 0), "down").otherwise("none")
    usual = F.when(F.count("volume").over(before) == VOLUME_BARS, F.avg("volume").over(before))
    stocks = daily.join(names.filter(F.col("code") != index).withColumnRenamed("code", "symbol"), "symbol")
    latest = stocks.select(
        "symbol", "name", "trade_date", "close", cross.alias("cross"),
        F.try_divide("close", F.max("high").over(w.rowsBetween(1 - YEAR_OF_BARS, 0))).alias("high_ratio"),
        F.try_divide("volume", usual).alias("volume_ratio"),
        F.lead("trade_date").over(w).isNull().alias("last"),
    ).filter("last")
    # One array with the index's days, at most one for each calendar day.
    days = daily.filter(F.col("symbol") == index).agg(F.collect_list("trade_date")).scalar()
    behind = F.size(F.filter(F.col("index_days"), lambda day: day > F.col("trade_date"))).cast("bigint")
    return latest.withColumn("index_days", days).select(
        "symbol", "name", "trade_date", "close", behind.alias("days_behind"), "cross", "high_ratio", "volume_ratio"
    )


def _month_ends(daily: DataFrame, index: str) -> DataFrame:
    """``symbol, month, close, traded`` for every month from a symbol's first one to the stocks' last one.

    Months without a bar keep the close before them.
    """
    closes = daily.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(F.max_by("close", "trade_date").alias("close"))
    last = closes.agg(F.max(F.when(F.col("symbol") != index, F.col("month")))).scalar()
    known = closes.withColumn("last", last).filter("month <= last")
    following = F.lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("last"))
    spans = known.select("symbol", "close", F.col("month").alias("first"), until.alias("until"))
    months = F.explode(F.sequence("first", "until", F.expr("interval 1 month")))
    return spans.select("symbol", "close", "first", months.alias("month")).select(
        "symbol", "month", "close", (F.col("month") == F.col("first")).alias("traded")
    )


def backtest_momentum(daily: DataFrame, index: str = MARKET_INDEX, parts: int = 5) -> DataFrame:
    """Hold, each month, the ``1 / parts`` of all stocks that rose most over the past year.

    The rise counts from twelve months ago to one month ago.  A stock takes part
    if it traded in the month of the choice and has a price from a year before.
    The result has one row for each month of holding: ``month, eligible, held,
    growth, all_growth, index_growth, total_growth``.
    """
    by_month = Window.partitionBy("symbol").orderBy("month")
    price = lambda months: F.lag("close", months).over(by_month)
    choices = _month_ends(daily, index).select(
        "symbol", "month",
        (F.lead("close").over(by_month) / F.col("close")).alias("growth"),
        F.when(F.col("traded") & (F.col("symbol") != index), price(1) / price(12)).alias("score"),
    ).filter((F.col("score").isNotNull() | (F.col("symbol") == index)) & F.col("growth").isNotNull())
    # A month has one row for each stock.
    best_first = Window.partitionBy("month").orderBy(F.desc_nulls_last("score"), "symbol")
    taking_part = F.count("score").over(Window.partitionBy("month"))
    ranked = choices.withColumn("held", F.col("score").isNotNull() & (F.row_number().over(best_first) <= F.ceil(taking_part / parts)))
    months = ranked.groupBy(F.add_months("month", 1).alias("month")).agg(
        F.count("score").alias("eligible"),
        F.count_if("held").alias("held"),
        F.avg(F.when(F.col("held"), F.col("growth"))).alias("growth"),
        F.avg(F.when(F.col("score").isNotNull(), F.col("growth"))).alias("all_growth"),
        F.max(F.when(F.col("symbol") == index, F.col("growth"))).alias("index_growth"),
    ).filter("eligible > 0")
    return months.withColumn("total_growth", F.product("growth").over(Window.orderBy("month")))  # one row for each month


def walk_forward(daily: DataFrame, periods: Sequence[int] = SMA_PERIODS) -> DataFrame:
    """Trade each year by the pair of averages that had earned most before it.

    A pair holds the symbol on days whose previous bar has the fast average
    above the slow one.  The result is ``symbol, year, fast, slow, past_growth,
    year_growth, best_growth, hold_growth`` for every year but a symbol's first;
    of pairs that did equally well, the one with the smaller periods is chosen.
    """
    pairs = list(combinations(sorted(periods), 2))
    history = Window.partitionBy("symbol").orderBy("trade_date")
    name = lambda pair: f"held_{pair[0]}_{pair[1]}"
    held = lambda pair: F.lag(F.col(f"sma{pair[0]}") > F.col(f"sma{pair[1]}")).over(history)
    days = daily.select(
        "symbol", "trade_date", "close", F.year("trade_date").alias("year"), growth().alias("growth"), *(held(p).alias(name(p)) for p in pairs)
    )
    years = days.groupBy("symbol", "year").agg(
        F.max_by("close", "trade_date").alias("close"),
        *(F.product(F.when(F.col(name(p)), F.col("growth")).otherwise(1.0)).alias(name(p)) for p in pairs),
    )
    by_year = Window.partitionBy("symbol").orderBy("year")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)

    def result(pair: tuple[int, int]) -> Column:
        past = F.product(name(pair)).over(earlier)
        return F.struct(F.lit(pair[0]).alias("fast"), F.lit(pair[1]).alias("slow"), past.alias("past"), F.col(name(pair)).alias("now"))

    results = years.select(
        "symbol", "year", (F.col("close") / F.lag("close").over(by_year)).alias("hold_growth"), F.array(*map(result, pairs)).alias("results")
    ).filter("hold_growth is not null").withColumn("most", F.array_max("results.past"))
    as_good = F.filter("results", lambda r: r["past"] >= F.col("most") - 1e-9 * F.abs("most"))
    return results.withColumn("chosen", as_good[0]).select(
        "symbol", "year", "chosen.fast", "chosen.slow", F.col("chosen.past").alias("past_growth"), F.col("chosen.now").alias("year_growth"),
        F.array_max("results.now").alias("best_growth"), "hold_growth",
    )
