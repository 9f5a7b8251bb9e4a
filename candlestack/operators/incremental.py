"""Planning and preparing one incremental load of vendor responses.

The stored minute table itself is the checkpoint: each symbol resumes at 08:00
on the day after its latest stored bar.  Vendor responses arrive column-wise,
one row per requested symbol with one array per value column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import nanos_to_timestamp, parse_bar_timestamp, resume_point
from candlestack.functions.timestamps import DEFAULT_START
from candlestack.operators.sequence import with_sequence

BATCH_VALUE_COLUMNS = ("ts", "open", "high", "low", "close", "volume", "amount")
STORED_COLUMNS = ("ts", "open", "high", "low", "close", "volume", "amount")
STORED_LINE_COLUMNS = ("symbol", "line_no", "ts", "open", "high", "low", "close", "volume", "amount", "load_run")
# Runs of the daily job that the vendor responses belong to start on this day.
RESPONSES_START = dt.datetime(2026, 12, 17)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date").cast("timestamp_ntz")


def high_water_marks(bars: DataFrame) -> DataFrame:
    """Per stored symbol: the latest readable bar time, line count and largest line number.

    Computed from uncleaned rows: zero, invalid and repeated lines all count.
    One partial aggregate, so only one row per symbol and task is shuffled.
    """
    return bars.groupBy("symbol").agg(
        F.max(parse_bar_timestamp("ts")).alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
    )


def resume_points(
    marks: DataFrame, listings: DataFrame, default_start: dt.date = DEFAULT_START
) -> DataFrame:
    """Every known code (listed or stored) with its last bar time and resume moment."""
    codes = listings.select(F.col("code").alias("symbol")).union(marks.select("symbol")).distinct()
    return codes.join(marks.select("symbol", "last_ts"), "symbol", "left").select(
        "symbol", "last_ts", resume_point("last_ts", default_start).alias("resume_at")
    )


def plan_incremental_fetch(
    codes: DataFrame,
    marks: DataFrame,
    as_of: dt.datetime,
    default_start: dt.date = DEFAULT_START,
) -> DataFrame:
    """A fetch range and an action for each distinct code.

    ``full`` without a readable stored bar, ``skip`` when the resume moment is
    not before ``as_of``, otherwise ``append``; append is chosen whenever
    history exists.  Both range ends are inclusive.
    """
    now = ntz_literal(as_of)
    symbols = codes.select("symbol").distinct()
    resumed = symbols.join(marks.select("symbol", "last_ts"), "symbol", "left").withColumn(
        "_resume_at", resume_point("last_ts", default_start)
    )
    action = (
        F.when(F.col("last_ts").isNull(), F.lit("full"))
        .when(F.col("_resume_at") >= now, F.lit("skip"))
        .otherwise(F.lit("append"))
    )
    return resumed.select(
        "symbol",
        F.to_date("_resume_at").alias("start_date"),
        F.to_date(now).alias("end_date"),
        action.alias("action"),
    )


def with_reloads(plan: DataFrame, reloads: DataFrame, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """The plan with a ``reload`` flag: marked symbols are fetched in full, whatever they have stored.

    ``reloads`` has one row for each marked ``symbol``.
    """
    flagged = plan.join(reloads.withColumn("reload", F.lit(True)), "symbol", "left")
    return flagged.select(
        "symbol",
        F.when(F.col("reload"), F.lit(default_start)).otherwise(F.col("start_date")).alias("start_date"),
        "end_date",
        F.when(F.col("reload"), F.lit("full")).otherwise(F.col("action")).alias("action"),
        F.coalesce(F.col("reload"), F.lit(False)).alias("reload"),
    )


def answers_reload(batches: DataFrame, plan: DataFrame) -> DataFrame:
    """``batches`` without responses that cover only a part of a symbol's reload.

    A reload replaces all that a symbol has stored, so it needs a response to a
    request for the whole planned range.
    """
    short = plan.filter("reload").select("symbol", "start_date")
    partial = (batches["symbol"] == short["symbol"]) & (batches["requested_start"] > short["start_date"])
    return batches.join(short, partial, "left_anti")


def _lengths_equal() -> Column:
    """All value arrays as long as ``ts``; ``amount`` only when it is present."""
    n = F.size("ts")
    equal = F.lit(True)
    for c in ("open", "high", "low", "close", "volume"):
        equal = equal & (F.size(c) == n)
    return equal & (F.col("amount").isNull() | (F.size("amount") == n))


def batch_status() -> Column:
    """``unequal_lengths``, ``empty``, ``missing_column`` or ``ok``; the first match wins."""
    return (
        F.when(~F.coalesce(_lengths_equal(), F.lit(False)), F.lit("unequal_lengths"))
        .when(F.size("ts") == 0, F.lit("empty"))
        .when(F.col("amount").isNull(), F.lit("missing_column"))
        .otherwise(F.lit("ok"))
    )


def content_digest() -> Column:
    """SHA-256 of a response's run, symbol and arrays; equal responses (nulls equal) share it."""
    return F.sha2(F.to_json(F.struct("run_id", "symbol", *BATCH_VALUE_COLUMNS)), 256)


def batch_validation(batches: DataFrame) -> DataFrame:
    """Every response with its bar count, status and repeated-delivery flag.

    A delivery is a repeat when an identical response (same run, symbol and
    arrays, nulls equal) was received earlier, or at the same time with a
    lower ``batch_id``.  The first delivery of each content is found with a
    partial aggregate on the content digest, so a response delivered very
    many times never becomes one window group.
    """
    keyed = batches.withColumn("_digest", content_digest())
    firsts = keyed.groupBy("_digest").agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))
    arrival = F.struct("received_at", "batch_id")
    return keyed.join(firsts, "_digest").select(
        "batch_id",
        "run_id",
        "symbol",
        F.size("ts").cast("bigint").alias("bars"),
        batch_status().alias("status"),
        (arrival != F.col("_first")).alias("duplicate"),
        "received_at",
        "requested_start",
        "requested_end",
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per delivered bar of every response whose arrays have equal lengths.

    ``arrays_zip`` builds each response's rows in one pass; a missing
    ``amount`` column becomes null values.  NaN becomes null.
    """
    usable = batches.filter(F.coalesce(_lengths_equal(), F.lit(False)))
    amount = F.coalesce(F.col("amount"), F.array_repeat(F.lit(None).cast("double"), F.size("ts")))
    zipped = F.arrays_zip(
        F.col("ts").alias("ts"),
        F.col("open").alias("open"),
        F.col("high").alias("high"),
        F.col("low").alias("low"),
        F.col("close").alias("close"),
        F.col("volume").alias("volume"),
        amount.alias("amount"),
    )
    rows = usable.select(
        "batch_id", "run_id", "symbol", F.col("amount").isNull().alias("amount_missing"),
        F.posexplode(zipped).alias("pos", "_bar"),
    )
    def val(name: str) -> Column:
        c = F.col(f"_bar.{name}")
        return F.nanvl(c, F.lit(None).cast("double")).alias(name)

    return rows.select(
        "batch_id",
        F.col("pos").cast("bigint").alias("pos"),
        "run_id",
        "symbol",
        F.col("_bar.ts").alias("ts_nanos"),
        nanos_to_timestamp(F.col("_bar.ts")).alias("bar_ts"),
        val("open"),
        val("high"),
        val("low"),
        val("close"),
        F.col("_bar.volume").alias("volume"),
        val("amount"),
        "amount_missing",
    )


UNNESTED_COLUMNS = ("batch_id", "pos", "run_id", "symbol", "bar_ts", "open", "high", "low", "close", "volume", "amount")


def unnest_bar_batches(batches: DataFrame) -> DataFrame:
    """Delivered bars, one per array position of each usable response."""
    return explode_batches(batches).select(*UNNESTED_COLUMNS)


def conform_to_stored_schema(
    batches: DataFrame, stored_columns: Sequence[str] = STORED_COLUMNS
) -> DataFrame:
    """Delivered bars in stored column order; responses lacking a stored column are refused.

    A refused response gives no rows: nothing is filled in for it.  ``ts`` is
    the epoch-nanosecond count as digits, the notation new lines are stored in.
    """
    missing = [F.col(c).isNull() for c in stored_columns if c in batches.columns and c != "ts"]
    refused = missing[0]
    for m in missing[1:]:
        refused = refused | m
    complete = batches.filter(~refused)
    rows = explode_batches(complete).withColumn("ts", F.col("ts_nanos").cast("string"))
    return rows.select("batch_id", "pos", "symbol", *stored_columns)


def select_run(fetch_runs: DataFrame, run_id: int | None = None, after: dt.datetime = RESPONSES_START) -> tuple[int, dt.datetime]:
    """``(run_id, started_at)`` of the given run, or of the earliest run started at or after ``after``."""
    runs = fetch_runs.select("run_id", "started_at")
    if run_id is not None:
        row = runs.filter(F.col("run_id") == run_id).first()
    else:
        row = runs.filter(F.col("started_at") >= ntz_literal(after)).orderBy("started_at", "run_id").first()
    if row is None:
        raise ValueError("no matching fetch run")
    return int(row["run_id"]), row["started_at"]


def chosen_batches(batches: DataFrame, run_id: int) -> DataFrame:
    """Per symbol, the run's earliest usable response (then lowest ``batch_id``).

    The choice is made on the responses' small key columns; the arrays are
    only carried by the final semi join.
    """
    run = batches.filter(F.col("run_id") == run_id)
    meta = run.select("batch_id", "symbol", "received_at", batch_status().alias("status")).filter(
        F.col("status") == "ok"
    )
    first = Window.partitionBy("symbol").orderBy("received_at", "batch_id")
    winners = meta.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1).select("batch_id")
    return run.join(winners, "batch_id", "left_semi")


def select_planned_bars(batches: DataFrame, plan: DataFrame, run_id: int) -> DataFrame:
    """Bars of the run's chosen responses inside each symbol's planned range.

    Symbols planned ``skip`` and symbols without a plan row give nothing.
    """
    active = plan.filter(F.col("action") != "skip").select("symbol", "start_date", "end_date", "action")
    bars = explode_batches(chosen_batches(batches, run_id))
    day = F.to_date("bar_ts")
    return bars.join(active, "symbol").filter(day.between(F.col("start_date"), F.col("end_date")))


SELECTED_COLUMNS = ("batch_id", "pos", "symbol", "bar_ts", "open", "high", "low", "close", "volume", "amount")


def new_stored_lines(selected: DataFrame, marks: DataFrame, run_id: int) -> DataFrame:
    """Stored lines for the selected bars of one run.

    ``append`` symbols continue after their largest stored line number, ``full``
    symbols start again at line 2 (line 1 is the file header); lines follow
    (bar time, position) order and carry the run as ``load_run``.
    """
    base = selected.join(marks.select("symbol", "max_line_no"), "symbol", "left").withColumn(
        "_start",
        F.when(F.col("action") == "append", F.coalesce(F.col("max_line_no"), F.lit(1)) + 1).otherwise(F.lit(2)),
    )
    numbered = with_sequence(
        base,
        ["bar_ts", "pos", "batch_id"],
        "line_no",
        partition_by=["symbol"],
        start="_start",
        bucket=F.to_date("bar_ts"),
    )
    return numbered.select(
        "symbol",
        "line_no",
        F.col("ts_nanos").cast("string").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "amount",
        F.lit(run_id).cast("bigint").alias("load_run"),
        "action",
    )


def delivered_days(batches: DataFrame, marks: DataFrame) -> DataFrame:
    """Stored lines for every delivered symbol and day, as the day's latest usable response has it.

    Of responses received at the same time the one with the higher ``batch_id``
    wins.  Lines continue after the symbol's largest stored line number, in (bar
    time, position) order over all its days.
    """
    usable = batches.filter(batch_status() == "ok")
    bars = explode_batches(usable).withColumn("day", F.to_date("bar_ts")).filter("day is not null")
    arrival = usable.select("batch_id", "received_at")
    days = bars.select("batch_id", "symbol", "day").distinct().join(arrival, "batch_id")
    latest = days.groupBy("symbol", "day").agg(F.max(F.struct("received_at", "batch_id"))["batch_id"].alias("batch_id"))
    chosen = bars.join(latest, ["symbol", "day", "batch_id"]).join(marks.select("symbol", "max_line_no"), "symbol", "left")
    based = chosen.withColumn("_start", F.coalesce(F.col("max_line_no"), F.lit(1)) + 1)
    numbered = with_sequence(based, ["bar_ts", "pos"], "line_no", partition_by=["symbol"], start="_start", bucket=F.col("day"))
    return numbered.withColumns({"ts": F.col("ts_nanos").cast("string"), "load_run": F.col("run_id")}).select(*STORED_LINE_COLUMNS)


def update_summary(plan: DataFrame, selected: DataFrame) -> DataFrame:
    """Symbols and stored bars per outcome: current, no_data, appended or created."""
    counts = selected.groupBy("symbol").agg(F.count(F.lit(1)).alias("_bars"))
    joined = plan.join(counts, "symbol", "left").withColumn("_bars", F.coalesce(F.col("_bars"), F.lit(0)))
    outcome = (
        F.when(F.col("action") == "skip", F.lit("current"))
        .when(F.col("_bars") == 0, F.lit("no_data"))
        .when(F.col("action") == "append", F.lit("appended"))
        .otherwise(F.lit("created"))
    )
    stored = F.when(outcome.isin("current", "no_data"), F.lit(0)).otherwise(F.col("_bars"))
    return (
        joined.select(outcome.alias("outcome"), stored.alias("_stored"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("symbols"), F.sum("_stored").cast("bigint").alias("bars"))
    )
