"""How much prices move within a day, and what that says about the next day.

Minute bars are reduced to one price for each five minutes before anything is
shuffled by day, so later steps carry a fraction of the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_SECONDS = 300
# Trading days over which a forecast looks back: a day, a week and a month.
WEEK, MONTH = 5, 22
MIN_FITTED_ROWS = 100
# Share of an input's length that the other inputs must leave unexplained; less is rounding noise.
INDEPENDENT = 1e-10


def _interval(ts: str, seconds: int) -> Column:
    """Number of the interval of its day that holds a time; an interval includes its end but not its start."""
    second = F.ceil(F.extract(F.lit("SECOND"), F.col(ts)))
    return F.ceil((F.hour(ts) * 3600 + F.minute(ts) * 60 + second) / seconds)


def realized_volatility(clean: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """``symbol, trade_date, intervals, variance, volatility`` from clean minute bars.

    The last close of every interval is its price.  ``variance`` adds up the
    squared logarithmic moves between neighbouring prices of one day; intervals
    without a bar are passed over, and a day with one price has none.  Bars
    without a time or with a close of zero or less are left out.
    """
    usable = clean.filter("bar_ts is not null and close > 0")
    prices = usable.groupBy("symbol", F.to_date("bar_ts").alias("trade_date"), _interval("bar_ts", seconds).alias("interval")).agg(
        F.max_by("close", F.struct("bar_ts", "line_no")).alias("price")
    )
    day = Window.partitionBy("symbol", "trade_date").orderBy("interval")
    move = F.ln(F.col("price") / F.lag("price").over(day))
    days = prices.select("symbol", "trade_date", move.alias("move")).groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("intervals"), F.coalesce(F.sum(F.col("move") * F.col("move")), F.lit(0.0)).alias("variance")
    )
    return days.withColumn("volatility", F.sqrt("variance"))


def forecast_volatility(realized: DataFrame, min_rows: int = MIN_FITTED_ROWS) -> DataFrame:
    """Each symbol's volatility on its next trading day: ``symbol, last_date, fitted_rows, rmse, forecast``.

    The next day's variance is fitted by least squares to a constant, the day's
    own variance and its means over a week and a month.  The inputs are made
    independent one after the other, and what each explains is taken out of the
    target; on the last day, whose target is unknown and set to zero, exactly
    the forecast is left, negated.  ``rmse`` is the error over the fitted days.
    Both are null with fewer than ``min_rows`` of them, or if the inputs depend
    on each other.
    """
    history = Window.partitionBy("symbol").orderBy("trade_date")
    whole = Window.partitionBy("symbol")
    mean = lambda days: F.avg("variance").over(history.rowsBetween(1 - days, 0))
    rows = realized.select(
        "symbol", "trade_date", F.row_number().over(history).alias("row"), F.lead("variance").over(history).alias("next"),
        F.col("variance").alias("x0"), mean(WEEK).alias("x1"), mean(MONTH).alias("x2"),
    ).withColumn("fitted", (F.col("row") >= MONTH) & F.col("next").isNotNull())
    inputs, target = ["x0", "x1", "x2"], "y"
    over_fitted = lambda aggregate, value: aggregate(F.when(F.col("fitted"), value)).over(whole)
    product = lambda a, b: over_fitted(F.sum, F.col(a) * F.col(b))
    rows = rows.withColumn(target, F.coalesce("next", F.lit(0.0))).withColumns({f"size_{x}": product(x, x) for x in inputs})
    rows = rows.withColumns({c: F.col(c) - over_fitted(F.avg, F.col(c)) for c in (*inputs, target)})
    for i, x in enumerate(inputs):
        left = (*inputs[i + 1:], target)
        rows = rows.withColumn(f"left_{x}", product(x, x))
        rows = rows.withColumns({c: F.col(c) - F.col(x) * F.try_divide(product(x, c), F.col(f"left_{x}")) for c in left})
    unique = F.lit(True)
    for x in inputs:
        unique &= F.col(f"left_{x}") > INDEPENDENT**2 * F.col(f"size_{x}")
    result = rows.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"),
        F.count_if("fitted").alias("fitted_rows"),
        F.sqrt(F.avg(F.when(F.col("fitted"), F.col(target) * F.col(target)))).alias("rmse"),
        F.sqrt(F.greatest(F.lit(0.0), -F.max_by(target, "trade_date"))).alias("forecast"),
        F.coalesce(F.bool_and(unique), F.lit(False)).alias("unique"),
    )
    known = F.col("unique") & (F.col("fitted_rows") >= min_rows)
    return result.select("symbol", "last_date", "fitted_rows", *(F.when(known, F.col(c)).alias(c) for c in ("rmse", "forecast")))
