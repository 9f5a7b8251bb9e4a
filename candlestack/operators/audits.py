"""Reports on the stored minute table: time formats, checkpoints, duplicates, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import parse_bar_timestamp, timestamp_format
from candlestack.operators.joins import broadcast_if_small
from candlestack.operators.quality import classify_bars, nan_to_null

# Lines per bucket for running maxima in file order: every bucket is one bounded window group.
LINE_BUCKET = 1 << 20


def timestamp_format_audit(bars: DataFrame) -> DataFrame:
    """Per symbol and written format of ``ts``: line count and unreadable lines."""
    rows = bars.select(
        "symbol", timestamp_format("ts").alias("format"), parse_bar_timestamp("ts").isNull().alias("_bad")
    )
    return rows.groupBy("symbol", "format").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_bad"), 1)).alias("unreadable")
    )


def checkpoint_mismatch(bars: DataFrame) -> DataFrame:
    """Symbols whose last stored line does not hold their latest bar time.

    ``max_by`` on the line number finds the last line in the same partial
    aggregate that finds the latest time, so the table is read once.
    """
    parsed = bars.select("symbol", "line_no", parse_bar_timestamp("ts").alias("bar_ts"))
    per_symbol = parsed.groupBy("symbol").agg(
        F.max("line_no").alias("last_line_no"),
        F.max_by("bar_ts", "line_no").alias("last_line_ts"),
        F.max("bar_ts").alias("max_ts"),
    )
    differs = F.col("last_line_ts").isNull() | ~F.col("last_line_ts").eqNullSafe(F.col("max_ts"))
    return per_symbol.filter(differs)


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Bar times held by more than one distinct line of a symbol, and how many versions.

    A cheap first aggregate (smallest and largest line number per minute)
    finds the minutes with more than one line; only their rows go through the
    exact distinct counts.  Copies of one line share its number and values,
    so they never make a minute a duplicate.
    """
    rows = nan_to_null(bars).withColumn("bar_ts", parse_bar_timestamp("ts")).filter(F.col("bar_ts").isNotNull())
    shared = (
        rows.groupBy("symbol", "bar_ts")
        .agg(F.min("line_no").alias("_lo"), F.max("line_no").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("symbol", "bar_ts")
    )
    values = F.struct("open", "high", "low", "close", "volume", "amount")
    return (
        rows.join(shared, ["symbol", "bar_ts"], "left_semi")
        .groupBy("symbol", "bar_ts")
        .agg(F.countDistinct("line_no").alias("lines"), F.countDistinct(values).alias("versions"))
    )


def late_bar_report(bars: DataFrame) -> DataFrame:
    """Lines whose bar time is earlier than the latest time of an earlier line.

    The running maximum in line order is computed per bucket of
    ``LINE_BUCKET`` lines, and the maxima of all earlier buckets come from a
    small per-bucket table, so no symbol's history is ever one window group.
    The window frame ends before the current line number, so copies of a
    line never count as earlier lines, and only the late rows are
    de-duplicated.
    """
    rows = bars.select(
        "symbol", "line_no", parse_bar_timestamp("ts").alias("bar_ts"), "load_run"
    ).withColumn("_bucket", F.floor(F.col("line_no") / LINE_BUCKET))
    per_bucket = rows.groupBy("symbol", "_bucket").agg(F.max("bar_ts").alias("_bucket_max"))
    earlier = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("symbol", "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("symbol", "_bucket").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("_within", F.max("bar_ts").over(within))
    prior = F.greatest(F.col("_within"), F.col("_carry"))
    return (
        running.join(carried, ["symbol", "_bucket"])
        .withColumn("prior_max_ts", prior)
        .filter(F.col("bar_ts") < F.col("prior_max_ts"))
        .select("symbol", "line_no", "bar_ts", "prior_max_ts", "load_run")
        .dropDuplicates(["symbol", "line_no"])
    )


def history_coverage(bars: DataFrame) -> DataFrame:
    """Per stored symbol: span, distinct days and count of its clean, timed bars."""
    c = classify_bars(bars)
    ok = (F.col("bar_class") == "valid") & F.col("bar_ts").isNotNull()
    ts = F.when(ok, F.col("bar_ts"))
    return c.groupBy("symbol").agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.countDistinct(F.to_date(ts)).alias("days"),
        F.count(ts).alias("bars"),
    )


def _clean_timed(bars: DataFrame) -> DataFrame:
    c = classify_bars(bars)
    return c.filter((F.col("bar_class") == "valid") & F.col("bar_ts").isNotNull())


def approx_active_symbols_per_day(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with clean bars per calendar day (HyperLogLog++).

    Sketches are merged map-side, so the shuffle carries one sketch per day and task.
    """
    rows = _clean_timed(bars)
    return rows.groupBy(F.to_date("bar_ts").alias("trade_date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")
    )


def approx_minute_volume_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 0.5, 0.9, 0.99 quantiles of clean minute volume per symbol.

    ``percentile_approx`` keeps a mergeable summary per symbol and task, so a
    very large symbol is never sorted in one place.
    """
    rows = classify_bars(bars).filter((F.col("bar_class") == "valid") & F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol",
        "n",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )


def redelivered_bars(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered bars whose minute is already stored, with whether a stored line agrees.

    Only stored lines of delivered minutes take part in the exchanges.  They are
    first reduced to line counts per minute and to the
    distinct value tuples per minute (copies collapse in partial aggregates),
    so each delivered bar meets at most one row of each and no copy pairs
    are formed.
    """
    value_cols = ("open", "high", "low", "close", "volume", "amount")
    s = nan_to_null(stored).withColumn("bar_ts", parse_bar_timestamp("ts")).filter(F.col("bar_ts").isNotNull())
    minutes, _ = broadcast_if_small(delivered.select("symbol", "bar_ts").distinct())
    s = s.join(minutes, ["symbol", "bar_ts"], "left_semi")
    per_minute = s.groupBy("symbol", "bar_ts").agg(F.countDistinct("line_no").alias("stored_lines"))
    versions = s.select("symbol", "bar_ts", *value_cols).distinct()
    renamed = versions.select(*[F.col(c).alias(f"_s_{c}") for c in ("symbol", "bar_ts", *value_cols)])
    cond = [delivered[c].eqNullSafe(renamed[f"_s_{c}"]) for c in ("symbol", "bar_ts", *value_cols)]
    flagged = delivered.join(renamed.withColumn("_same", F.lit(True)), cond, "left").select(
        "batch_id", "pos", "symbol", "bar_ts", F.coalesce(F.col("_same"), F.lit(False)).alias("same_values")
    )
    return flagged.join(per_minute, ["symbol", "bar_ts"]).select(
        "batch_id", "pos", "symbol", "bar_ts", "stored_lines", "same_values"
    )


def dedupe_repeated_lines(bars: DataFrame) -> DataFrame:
    """One row per distinct (symbol, line_no); ``removed`` = copies dropped for the symbol."""
    counts = bars.groupBy("symbol").agg(
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("removed")
    )
    # Copies are identical rows, so a plain distinct (a hash aggregate) keeps one of each.
    return bars.distinct().join(counts, "symbol")
