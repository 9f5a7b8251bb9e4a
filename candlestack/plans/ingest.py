"""One run of the daily job: plan, take delivered bars, store them, rebuild daily bars."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.functions.timestamps import DEFAULT_START
from candlestack.operators.incremental import (
    RESPONSES_START,
    ntz_literal,
    plan_incremental_fetch,
    high_water_marks,
    new_stored_lines,
    select_planned_bars,
    answers_reload,
    delivered_days,
    update_summary,
    with_reloads,
)
from candlestack.operators.quality import invalid_bar_report
from candlestack.operators.universe import symbol_name_map, tracked_codes, universe_rows
from candlestack.plans.daily import minute_to_daily
from candlestack.schemas import MINUTE_BAR_COLUMNS
from candlestack.sinks.daily import read_daily_bars, write_daily_bars
from candlestack.sinks.exports import export_symbol_map
from candlestack.sinks.store import MinuteStore, stage
from candlestack.sources.category_doc import scan_category_doc


@dataclass
class IngestResult:
    """What one run planned and wrote."""

    run_id: int
    as_of: dt.datetime
    plan: DataFrame
    lines: DataFrame
    summary: DataFrame
    symbol_map: DataFrame | None
    marks: DataFrame


def plan_run(
    store: MinuteStore,
    listings: DataFrame,
    category_docs: DataFrame,
    as_of: dt.datetime,
    default_start: dt.date = DEFAULT_START,
    marks: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(marks, plan)`` for the tracked codes against the store as it is now.

    Pass already computed ``marks`` to plan from them instead of re-reading the store.
    """
    universe = universe_rows(listings, scan_category_doc(category_docs))
    if marks is None:
        marks = high_water_marks(store.read())
    plan = plan_incremental_fetch(tracked_codes(universe), marks, as_of, default_start)
    return marks, with_reloads(plan, store.reloads(), default_start)


@dataclass
class PreparedRun:
    """A run's plan and new lines, staged before the store is changed."""

    run_id: int
    as_of: dt.datetime
    plan: DataFrame
    lines: DataFrame
    marks: DataFrame

    @property
    def marks_after(self) -> DataFrame:
        """High-water marks of the store once it holds the new lines."""
        kept = self.marks.join(self.created.select("symbol").distinct(), "symbol", "left_anti")
        return kept.unionByName(high_water_marks(self.lines)).groupBy("symbol").agg(
            F.max("last_ts").alias("last_ts"), F.sum("lines").alias("lines"), F.max("max_line_no").alias("max_line_no")
        )

    @property
    def created(self) -> DataFrame:
        """New lines of symbols planned ``full``: their whole new history."""
        return self.lines.filter(F.col("action") == "full").select(*MINUTE_BAR_COLUMNS)

    @property
    def appended(self) -> DataFrame:
        """New lines of symbols planned ``append``."""
        return self.lines.filter(F.col("action") == "append").select(*MINUTE_BAR_COLUMNS)


def prepare_run(
    store: MinuteStore,
    batches: DataFrame,
    listings: DataFrame,
    category_docs: DataFrame,
    run_id: int,
    as_of: dt.datetime,
    work_dir: str,
    default_start: dt.date = DEFAULT_START,
    marks: DataFrame | None = None,
) -> PreparedRun:
    """Plan the run and number its new lines, staged under ``work_dir``.

    Both are computed from the store they will change, so they are written
    out before anything touches the store.  Pass the store's ``marks`` if they are known.
    """
    marks = stage(high_water_marks(store.read()) if marks is None else marks, f"{work_dir}/marks")
    _, plan = plan_run(store, listings, category_docs, as_of, default_start, marks=marks)
    plan = stage(plan, f"{work_dir}/plan")
    selected = select_planned_bars(answers_reload(batches, plan), plan, run_id)
    lines = stage(new_stored_lines(selected, marks, run_id), f"{work_dir}/lines")
    return PreparedRun(run_id, as_of, plan, lines, marks)


def apply_created(store: MinuteStore, run: PreparedRun) -> None:
    """Replace the history of the run's ``full`` symbols with their new lines."""
    created = run.created
    if not created.isEmpty():
        store.replace_symbols(created)


def apply_appended(store: MinuteStore, run: PreparedRun) -> None:
    """Add the run's new lines after the stored lines of its ``append`` symbols."""
    appended = run.appended
    if not appended.isEmpty():
        store.append(appended)


def ingest_minute_bars(
    store: MinuteStore,
    batches: DataFrame,
    listings: DataFrame,
    category_docs: DataFrame,
    run_id: int,
    as_of: dt.datetime,
    work_dir: str,
    symbol_map_path: str | None = None,
    default_start: dt.date = DEFAULT_START,
    marks: DataFrame | None = None,
) -> IngestResult:
    """Apply one run's delivered bars to the store.

    Writes the code-to-name document (when a path is given), then replaces
    the history of symbols planned ``full`` and appends to symbols planned
    ``append``.  All lines of the run appear in one step, so a stopped run leaves
    the store as it was.  Planning from the store makes a repeated run write
    nothing twice: a symbol that already received its lines is then current or
    has no bars in range.  The result has the store's high-water ``marks`` after the
    run; given to the next run, they save it a pass over the stored lines.
    """
    symbol_map = None
    if symbol_map_path is not None:
        symbol_map = export_symbol_map(symbol_name_map(listings), symbol_map_path)
    run = prepare_run(store, batches, listings, category_docs, run_id, as_of, work_dir, default_start, marks)
    summary = stage(update_summary(run.plan, run.lines.select("symbol")), f"{work_dir}/summary")
    if not run.lines.isEmpty():
        store.write(added=run.appended, history=run.created)
    return IngestResult(run_id, as_of, run.plan, run.lines.select(*MINUTE_BAR_COLUMNS), summary, symbol_map, run.marks_after)


def upsert_delivered_days(store: MinuteStore, batches: DataFrame, work_dir: str) -> DataFrame:
    """Replace every delivered day in the store with its latest delivery; the written lines.

    Late corrections and days that were cut off are repaired, and days without a
    delivery stay as they are.  Merging the same responses again changes no bar.
    """
    lines = stage(delivered_days(batches, high_water_marks(store.read())), f"{work_dir}/lines")
    if not lines.isEmpty():
        store.write(days=lines)
    return store.read().join(lines.select("symbol", "line_no"), ["symbol", "line_no"], "left_semi")


def rebuild_daily(store: MinuteStore, daily_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily bars for every stored symbol (listed or not) and the invalid-bar report."""
    bars = store.read()
    daily = minute_to_daily(bars)
    if daily_path is not None:
        write_daily_bars(daily, daily_path)
        daily = read_daily_bars(store.spark, daily_path)
    return daily, invalid_bar_report(bars)


def refresh_daily(store: MinuteStore, result: IngestResult, daily_path: str) -> DataFrame:
    """Recompute and replace the stored daily bars of symbols that received lines.

    Only those symbols' minute rows are read (a semi join on the symbol
    partition column), and dynamic partition overwrite replaces only their
    daily partitions.  Returns the whole daily table afterwards.
    """
    changed = result.lines.select("symbol").distinct()
    bars = store.read().join(changed, "symbol", "left_semi")
    if not changed.isEmpty():
        write_daily_bars(minute_to_daily(bars), daily_path)
    return read_daily_bars(store.spark, daily_path)


def replay_runs(
    store: MinuteStore,
    batches: DataFrame,
    listings: DataFrame,
    category_docs: DataFrame,
    fetch_runs: DataFrame,
    work_dir: str,
    after: dt.datetime = RESPONSES_START,
) -> list[int]:
    """Apply every run started at or after ``after`` (except failed ones) in start order.

    Each run plans from the store the previous one left, so a symbol whose
    response was broken or empty is caught up by a later run's range.  The
    loop is over run ids only; each run is one distributed ingest.  The stored
    lines are read once: each run hands its high-water marks on to the next.
    """
    runs = (
        fetch_runs.filter((F.col("started_at") >= ntz_literal(after)) & (F.col("status") != "failed"))
        .select("run_id", "started_at")
        .orderBy("started_at", "run_id")
        .collect()
    )
    done, marks = [], None
    for r in runs:
        marks = ingest_minute_bars(
            store, batches, listings, category_docs, int(r["run_id"]), r["started_at"], f"{work_dir}/{r['run_id']}", marks=marks
        ).marks
        done.append(int(r["run_id"]))
    return done


def daily_update(
    store: MinuteStore,
    batches: DataFrame,
    listings: DataFrame,
    category_docs: DataFrame,
    run_id: int,
    as_of: dt.datetime,
    work_dir: str,
    daily_path: str,
    symbol_map_path: str | None = None,
) -> tuple[DataFrame, DataFrame, IngestResult | None]:
    """Ingest one run, then rebuild the daily bars of every stored symbol.

    The rebuild runs even when the ingest fails; the ingest error is raised
    after it.  The counts per outcome and the invalid bars are written to
    ``summary`` and ``invalid_bars`` under ``work_dir``.  Returns ``(daily bars,
    invalid-bar report, ingest result)``.
    """
    error: Exception | None = None
    result = None
    try:
        result = ingest_minute_bars(
            store, batches, listings, category_docs, run_id, as_of, work_dir, symbol_map_path
        )
    except Exception as exc:
        error = exc
    try:
        daily, report = rebuild_daily(store, daily_path)
        report = stage(report, f"{work_dir}/invalid_bars")
    except Exception as exc:
        raise (error or exc) from exc
    if error is not None:
        raise error
    return daily, report, result


__all__ = [
    "IngestResult",
    "plan_run",
    "ingest_minute_bars",
    "PreparedRun",
    "prepare_run",
    "apply_created",
    "apply_appended",
    "upsert_delivered_days",
    "rebuild_daily",
    "daily_update",
    "refresh_daily",
    "replay_runs",
]
