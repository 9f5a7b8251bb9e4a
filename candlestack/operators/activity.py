"""When and where trading happens: missing days, the day's volume profile, industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.quality import classify_bars, clean_minute_bars
from candlestack.operators.returns import MARKET_INDEX, growth
from candlestack.operators.rollup import daily_ohlcv, drop_incomplete_days


def _trading_calendar(bars: DataFrame, index: str) -> DataFrame:
    """Every date between the index's first and last day: ``day, trading, number``.

    ``number`` counts the trading days up to and including the date.
    """
    days = bars.filter(F.col("symbol") == index).select(F.to_date("bar_ts").alias("day")).distinct().filter("day is not null")
    dates = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    dates = dates.select(F.explode(F.sequence("first", "last")).alias("day")).join(days.withColumn("trading", F.lit(True)), "day", "left")
    number = F.count("trading").over(Window.orderBy("day"))  # one row for each calendar day
    return dates.select("day", F.coalesce("trading", F.lit(False)).alias("trading"), number.alias("number"))


def gap_days(bars: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """Trading days without a clean bar: ``symbol, trade_date, has_stored_bars, gap_start, gap_days``.

    A trading day is one on which the index has a stored bar.  Each symbol is
    judged from its first stored day to the last trading day.  ``gap_start`` and
    ``gap_days`` describe the unbroken run of trading days that a day belongs to;
    ``has_stored_bars`` tells a day with nothing but rejected bars from a day
    without any.
    """
    rows = classify_bars(bars).select("symbol", "bar_ts", (F.col("bar_class") == "valid").alias("clean"))
    calendar = _trading_calendar(rows, index)
    last, total = calendar.agg(F.max("day"), F.coalesce(F.max("number"), F.lit(0))).first()
    stored = rows.groupBy("symbol", F.to_date("bar_ts").alias("day")).agg(F.max("clean").alias("clean")).filter(F.col("day") <= F.lit(last))
    # The calendar has one row for each date, and so at most has each symbol.
    placed = stored.join(F.broadcast(calendar), "day", "left")
    before = F.coalesce(F.col("number") - F.col("trading").cast("int"), F.lit(0))
    on = lambda wanted: F.collect_set(F.when(F.col("trading") & wanted, F.col("number")))
    per_symbol = placed.groupBy("symbol").agg(
        F.min(before).alias("start"), F.sort_array(on(F.col("clean"))).alias("clean"), on(~F.col("clean")).alias("rejected")
    )
    # Gaps lie between neighbours among the start, the clean days and the end.
    fixed = per_symbol.select("symbol", "rejected", F.concat(F.array("start"), "clean", F.array(F.lit(total + 1))).alias("fixed"))
    gap = F.transform("fixed", lambda n, i: F.struct((n + 1).alias("first"), (F.get("fixed", i + 1) - 1).alias("last")))
    gaps = fixed.select("symbol", "rejected", F.explode(F.filter(gap, lambda g: g["last"] >= g["first"])).alias("gap"))
    numbered = gaps.select(
        "symbol",
        "rejected",
        F.explode(F.sequence("gap.first", "gap.last")).alias("number"),
        F.col("gap.first").alias("first"),
        (F.col("gap.last") - F.col("gap.first") + 1).alias("gap_days"),
    )
    date_of = lambda number, name: F.broadcast(calendar.filter("trading").select(F.col("number").alias(number), F.col("day").alias(name)))
    return numbered.join(date_of("number", "trade_date"), "number").join(date_of("first", "gap_start"), "first").select(
        "symbol", "trade_date", F.array_contains("rejected", F.col("number")).alias("has_stored_bars"), "gap_start", "gap_days"
    )


def volume_profile(bars: DataFrame) -> DataFrame:
    """How each symbol's volume spreads over the day: ``symbol, minute, days, volume, share, cumulative_share``."""
    clean = clean_minute_bars(bars).filter("bar_ts is not null and volume is not null")
    minute = F.substring(F.col("bar_ts").cast("string"), 12, 5)
    daily = clean.groupBy("symbol", minute.alias("minute"), F.to_date("bar_ts").alias("day")).agg(F.sum("volume").alias("volume"))
    minutes = daily.groupBy("symbol", "minute").agg(F.count(F.lit(1)).alias("days"), F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    so_far = F.sum("volume").over(Window.partitionBy("symbol").orderBy("minute"))
    return minutes.withColumns({"share": F.col("volume") / total, "cumulative_share": so_far / total})


def stock_sectors(universe: DataFrame, categories: DataFrame, index: str = MARKET_INDEX) -> DataFrame:
    """The one industry of every tracked stock: ``symbol, exchange, category, category_name``.

    A code that is listed more than once takes its listing of the highest rank,
    then the latest.
    """
    latest = F.max_by(F.struct("exchange", "category"), F.struct("source_rank", "listing_seq", "listing_id"))
    stocks = universe.filter(F.col("code") != index).groupBy(F.col("code").alias("symbol")).agg(latest.alias("sector"))
    # The categories come from one small document.
    return stocks.select("symbol", "sector.*").join(F.broadcast(categories), ["exchange", "category"], "left").select(
        "symbol", "exchange", "category", "category_name"
    )


def sector_summary(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Market breadth and traded value per industry and day, for stocks with a complete daily bar.

    ``sectors`` has one row per ``symbol``, as :func:`stock_sectors` gives.
    """
    daily = drop_incomplete_days(daily_ohlcv(clean_minute_bars(bars), also=[F.sum("amount").alias("amount")]))
    moved = daily.select("symbol", "trade_date", "amount", growth().alias("growth"))
    return moved.join(sectors, "symbol").groupBy("exchange", "category", "trade_date", "category_name").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("growth") > 1).alias("advancers"),
        F.count_if(F.col("growth") < 1).alias("decliners"),
        F.avg("growth").alias("mean_growth"),
        F.sum("amount").alias("traded_value"),
    ).select("exchange", "category", "trade_date", "category_name", "symbols", "advancers", "decliners", "mean_growth", "traded_value")
