"""Jobs of the incremental load: checkpoints, plans, vendor responses and store updates.

Jobs that change the stored minute table do so in a fresh store under the
session's working folder.  It reads ``minute_bars`` in place and holds only new
lines, so the input tables are neither copied nor modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.jobs.sql_parts import (
    BAR_TS_SQL,
    DAILY_FROM_CLASSIFIED_CTE,
    MINUTE_FILE_LINES_CTE,
    RUN_CTE,
    batch_status_sql,
    classified_cte,
    run_cte,
    unnest_sql,
)
from candlestack.operators import incremental as I
from candlestack.operators.universe import tracked_codes, universe_rows
from candlestack.plans import ingest as P
from candlestack.session import new_work_dir
from candlestack.sinks.store import MinuteStore, lines_of_run
from candlestack.sources.category_doc import scan_category_doc
from candlestack.sources.minute_csv import quarantine_corrupt_symbols, scan_minute_csv
from candlestack.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def store_on_tables(spark: SparkSession, tables_dir: str) -> MinuteStore:
    """A new store under the working folder that starts with the rows of ``minute_bars``."""
    return MinuteStore(spark, new_work_dir(spark, "minute-store")).adopt(f"{tables_dir.rstrip('/')}/minute_bars.parquet")


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored bar time and line count per symbol, from uncleaned history."""
    return I.high_water_marks(_t(spark, tables_dir, "minute_bars")).select("symbol", "last_ts", "lines")


HIGH_WATER_MARKS_SQL = f"""
SELECT symbol, max({BAR_TS_SQL}) AS last_ts, count(*) AS lines FROM minute_bars GROUP BY symbol
"""


def resume_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed or stored code, the moment new bars are fetched from."""
    marks = I.high_water_marks(_t(spark, tables_dir, "minute_bars"))
    return I.resume_points(marks, _t(spark, tables_dir, "listings"))


RESUME_POINT_SQL = f"""
WITH m AS (SELECT symbol, max({BAR_TS_SQL}) AS last_ts FROM minute_bars GROUP BY symbol),
codes AS (SELECT code AS symbol FROM listings UNION SELECT symbol FROM minute_bars)
SELECT c.symbol, m.last_ts,
  coalesce(CAST(CAST(m.last_ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 8 HOUR, TIMESTAMP '2018-12-07 00:00:00') AS resume_at
FROM codes c LEFT JOIN m USING (symbol)
"""


def _default_run(spark: SparkSession, tables_dir: str):
    return I.select_run(_t(spark, tables_dir, "fetch_runs"))


def plan_incremental_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch range and action per tracked code for the first run from 2026-12-17."""
    _, as_of = _default_run(spark, tables_dir)
    universe = universe_rows(_t(spark, tables_dir, "listings"), scan_category_doc(_t(spark, tables_dir, "category_docs")))
    marks = I.high_water_marks(_t(spark, tables_dir, "minute_bars"))
    return I.plan_incremental_fetch(tracked_codes(universe), marks, as_of)


PLAN_INCREMENTAL_FETCH_SQL = f"WITH {RUN_CTE} SELECT symbol, start_date, end_date, action FROM plan"


def unnest_bar_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor responses as one row per delivered bar."""
    return I.unnest_bar_batches(_t(spark, tables_dir, "fetch_batches"))


UNNEST_BAR_BATCHES_SQL = f"""
SELECT batch_id, pos, run_id, symbol, bar_ts, open, high, low, close, volume, amount
FROM ({unnest_sql('fetch_batches')})
"""


def batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor response classified, with its repeated-delivery flag."""
    return I.batch_validation(_t(spark, tables_dir, "fetch_batches")).select(
        "batch_id", "run_id", "symbol", "bars", "status", "duplicate"
    )


BATCH_VALIDATION_SQL = f"""
SELECT batch_id, run_id, symbol, CAST(len(ts) AS BIGINT) AS bars, {batch_status_sql()} AS status,
  row_number() OVER (PARTITION BY run_id, symbol, ts, open, high, low, close, volume, amount
                     ORDER BY received_at, batch_id) > 1 AS duplicate
FROM fetch_batches
"""


def conform_to_stored_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars in stored column order; responses without ``amount`` refused."""
    return I.conform_to_stored_schema(_t(spark, tables_dir, "fetch_batches"))


CONFORM_TO_STORED_SCHEMA_SQL = f"""
SELECT batch_id, pos, symbol, CAST(ts_nanos AS VARCHAR) AS ts, open, high, low, close, volume, amount
FROM ({unnest_sql('(SELECT * FROM fetch_batches WHERE amount IS NOT NULL)')})
"""


def _plan_and_marks(spark: SparkSession, tables_dir: str):
    run_id, as_of = _default_run(spark, tables_dir)
    universe = universe_rows(_t(spark, tables_dir, "listings"), scan_category_doc(_t(spark, tables_dir, "category_docs")))
    marks = I.high_water_marks(_t(spark, tables_dir, "minute_bars"))
    return run_id, marks, I.plan_incremental_fetch(tracked_codes(universe), marks, as_of)


def select_planned_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run's delivered bars that fall inside each symbol's planned range."""
    run_id, _, plan = _plan_and_marks(spark, tables_dir)
    return I.select_planned_bars(_t(spark, tables_dir, "fetch_batches"), plan, run_id).select(*I.SELECTED_COLUMNS)


SELECT_PLANNED_BARS_SQL = f"""
WITH {RUN_CTE}
SELECT batch_id, pos, symbol, bar_ts, open, high, low, close, volume, amount FROM selected
"""


def update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols and stored bars of the default run per outcome."""
    run_id, _, plan = _plan_and_marks(spark, tables_dir)
    selected = I.select_planned_bars(_t(spark, tables_dir, "fetch_batches"), plan, run_id)
    return I.update_summary(plan, selected)


UPDATE_SUMMARY_SQL = f"""
WITH {RUN_CTE}, counts AS (SELECT symbol, count(*) AS n FROM selected GROUP BY symbol),
o AS (
  SELECT CASE WHEN p.action = 'skip' THEN 'current' WHEN coalesce(c.n, 0) = 0 THEN 'no_data'
              WHEN p.action = 'append' THEN 'appended' ELSE 'created' END AS outcome,
         coalesce(c.n, 0) AS n
  FROM plan p LEFT JOIN counts c USING (symbol)
)
SELECT outcome, count(*) AS symbols,
  CAST(sum(CASE WHEN outcome IN ('current', 'no_data') THEN 0 ELSE n END) AS BIGINT) AS bars
FROM o GROUP BY outcome
"""


def _prepare(spark: SparkSession, tables_dir: str):
    store = store_on_tables(spark, tables_dir)
    run_id, as_of = _default_run(spark, tables_dir)
    run = P.prepare_run(
        store,
        _t(spark, tables_dir, "fetch_batches"),
        _t(spark, tables_dir, "listings"),
        _t(spark, tables_dir, "category_docs"),
        run_id,
        as_of,
        new_work_dir(spark, "run"),
    )
    return store, run


def append_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the default run's new lines to symbols with history; return the added lines."""
    store, run = _prepare(spark, tables_dir)
    P.apply_appended(store, run)
    appended = run.appended.select("symbol").distinct()
    return lines_of_run(store, run.run_id).join(appended, "symbol", "left_semi")


APPEND_MINUTE_BARS_SQL = f"""
WITH {RUN_CTE}
SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM new_lines WHERE action = 'append'
"""


def replace_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the history of symbols planned for a full load; return their new lines."""
    store, run = _prepare(spark, tables_dir)
    P.apply_created(store, run)
    created = run.created.select("symbol").distinct()
    return store.read().join(created, "symbol", "left_semi")


REPLACE_SYMBOL_HISTORY_SQL = f"""
WITH {RUN_CTE}
SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM new_lines WHERE action = 'full'
"""


def _ingest(spark: SparkSession, tables_dir: str, store: MinuteStore | None = None):
    store = store or store_on_tables(spark, tables_dir)
    run_id, as_of = _default_run(spark, tables_dir)
    result = P.ingest_minute_bars(
        store,
        _t(spark, tables_dir, "fetch_batches"),
        _t(spark, tables_dir, "listings"),
        _t(spark, tables_dir, "category_docs"),
        run_id,
        as_of,
        new_work_dir(spark, "run"),
        symbol_map_path=new_work_dir(spark, "symbol-map"),
    )
    return store, result


def ingest_minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the download job; every line it wrote."""
    store, result = _ingest(spark, tables_dir)
    return lines_of_run(store, result.run_id)


INGEST_MINUTE_BARS_SQL = f"""
WITH {RUN_CTE}
SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM new_lines
"""


def daily_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run: ingest, then daily bars rebuilt for every stored symbol."""
    store = store_on_tables(spark, tables_dir)
    run_id, as_of = _default_run(spark, tables_dir)
    daily, _, _ = P.daily_update(
        store,
        _t(spark, tables_dir, "fetch_batches"),
        _t(spark, tables_dir, "listings"),
        _t(spark, tables_dir, "category_docs"),
        run_id,
        as_of,
        new_work_dir(spark, "run"),
        new_work_dir(spark, "daily"),
        symbol_map_path=new_work_dir(spark, "symbol-map"),
    )
    return daily


DAILY_UPDATE_SQL = f"""
WITH {RUN_CTE}, {classified_cte('updated')}, {DAILY_FROM_CLASSIFIED_CTE}
SELECT symbol, trade_date, open, high, low, close, volume,
  sma5, sma10, sma20, sma60, ema5, ema10, ema20, ema60
FROM daily_bars
"""


def plan_fetch_with_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run's plan after the legacy minute files were checked.

    Corrupt files are set aside and their symbols marked, so that they are fetched
    again in full; the readable files count as stored history.
    """
    store, files = store_on_tables(spark, tables_dir), _t(spark, tables_dir, "minute_files")
    store.mark_reloads(quarantine_corrupt_symbols(files, new_work_dir(spark, "quarantine")))
    stored = store.read().select("symbol", "line_no", "ts").unionByName(scan_minute_csv(files).select("symbol", "line_no", "ts"))
    _, as_of = _default_run(spark, tables_dir)
    listings, docs = _t(spark, tables_dir, "listings"), _t(spark, tables_dir, "category_docs")
    return P.plan_run(store, listings, docs, as_of, marks=I.high_water_marks(stored))[1]


PLAN_FETCH_WITH_RELOADS_SQL = f"""
WITH {MINUTE_FILE_LINES_CTE}, both_stored AS (
  SELECT symbol, line_no, ts FROM minute_bars UNION ALL SELECT symbol, line_no, ts FROM scanned
), {run_cte(store='both_stored')}
SELECT p.symbol, CASE WHEN c.symbol IS NULL THEN p.start_date ELSE DATE '2018-12-07' END AS start_date, p.end_date,
  CASE WHEN c.symbol IS NULL THEN p.action ELSE 'full' END AS action, c.symbol IS NOT NULL AS reload
FROM plan p LEFT JOIN (SELECT DISTINCT symbol FROM mf_corrupt) c ON c.symbol = p.symbol
"""


def upsert_delivered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all vendor responses into the store, the latest delivery of a day winning; the written lines."""
    batches = _t(spark, tables_dir, "fetch_batches")
    return P.upsert_delivered_days(store_on_tables(spark, tables_dir), batches, new_work_dir(spark, "merge"))


UPSERT_DELIVERED_DAYS_SQL = f"""
WITH d AS ({unnest_sql(f"(SELECT * FROM fetch_batches WHERE {batch_status_sql()} = 'ok')")}),
latest AS (
  SELECT DISTINCT d.symbol, CAST(d.bar_ts AS DATE) AS day,
    first_value(d.batch_id) OVER (PARTITION BY d.symbol, CAST(d.bar_ts AS DATE) ORDER BY b.received_at DESC, b.batch_id DESC) AS batch_id
  FROM d JOIN fetch_batches b USING (batch_id)
),
top AS (SELECT symbol, max(line_no) AS line_no FROM minute_bars GROUP BY symbol)
SELECT d.symbol, coalesce(top.line_no, 1) + row_number() OVER (PARTITION BY d.symbol ORDER BY d.bar_ts, d.pos) AS line_no,
  CAST(d.ts_nanos AS VARCHAR) AS ts, d.open, d.high, d.low, d.close, d.volume, d.amount, d.run_id AS load_run
FROM d JOIN latest l ON l.symbol = d.symbol AND l.batch_id = d.batch_id AND l.day = CAST(d.bar_ts AS DATE)
LEFT JOIN top ON top.symbol = d.symbol
"""


def refresh_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily table after a run, recomputing only symbols that received lines."""
    store = store_on_tables(spark, tables_dir)
    daily_path = new_work_dir(spark, "daily")
    P.rebuild_daily(store, daily_path)
    _, result = _ingest(spark, tables_dir, store)
    return P.refresh_daily(store, result, daily_path)


REFRESH_DAILY_BARS_SQL = DAILY_UPDATE_SQL


def replay_fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily run from 2026-12-17 applied in order; all lines they added."""
    store = store_on_tables(spark, tables_dir)
    runs = P.replay_runs(
        store,
        _t(spark, tables_dir, "fetch_batches"),
        _t(spark, tables_dir, "listings"),
        _t(spark, tables_dir, "category_docs"),
        _t(spark, tables_dir, "fetch_runs"),
        new_work_dir(spark, "replay"),
    )
    return store.read().filter(F.col("load_run").isin(runs))


def lines_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines and symbols written by each fetch run."""
    bars = _t(spark, tables_dir, "minute_bars")
    per_run = bars.groupBy(F.col("load_run").alias("run_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("symbol").alias("symbols")
    )
    runs = _t(spark, tables_dir, "fetch_runs").select("run_id", "started_at", "status")
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "started_at",
        "status",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("symbols"), F.lit(0)).alias("symbols"),
    )


LINES_PER_RUN_SQL = """
SELECT r.run_id, r.started_at, r.status, coalesce(b.lines, 0) AS lines, coalesce(b.symbols, 0) AS symbols
FROM fetch_runs r LEFT JOIN (
  SELECT load_run, count(*) AS lines, count(DISTINCT symbol) AS symbols FROM minute_bars GROUP BY load_run
) b ON b.load_run = r.run_id
"""


def redelivered_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars repeating a stored minute, and whether the values still agree."""
    from candlestack.operators.audits import redelivered_bars as _redelivered

    return _redelivered(I.unnest_bar_batches(_t(spark, tables_dir, "fetch_batches")), _t(spark, tables_dir, "minute_bars"))


REDELIVERED_BARS_SQL = f"""
WITH d AS ({unnest_sql('fetch_batches')}),
s AS (
  SELECT DISTINCT symbol, line_no, {BAR_TS_SQL} AS bar_ts,
    CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
    volume,
    CASE WHEN lower(CAST(amount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE amount END AS amount
  FROM minute_bars
)
SELECT d.batch_id, d.pos, d.symbol, d.bar_ts, count(DISTINCT s.line_no) AS stored_lines,
  bool_or(d.open IS NOT DISTINCT FROM s.open AND d.high IS NOT DISTINCT FROM s.high
          AND d.low IS NOT DISTINCT FROM s.low AND d.close IS NOT DISTINCT FROM s.close
          AND d.volume IS NOT DISTINCT FROM s.volume AND d.amount IS NOT DISTINCT FROM s.amount) AS same_values
FROM d JOIN s ON s.symbol = d.symbol AND s.bar_ts = d.bar_ts
GROUP BY d.batch_id, d.pos, d.symbol, d.bar_ts
"""


# Latest bar time per symbol over stored lines and usable responses.
STREAM_HIGH_WATER_MARKS_SQL = f"""
WITH d AS ({unnest_sql('(SELECT * FROM fetch_batches WHERE amount IS NOT NULL AND len(ts) > 0)')}),
t AS (
  SELECT symbol, {BAR_TS_SQL} AS bar_ts FROM minute_bars
  UNION ALL SELECT symbol, bar_ts FROM d
)
SELECT symbol, max(bar_ts) AS last_ts FROM t WHERE bar_ts IS NOT NULL GROUP BY symbol
"""

# Bars of first deliveries of usable responses inside their requested range.
STREAM_INGEST_BATCHES_SQL = f"""
WITH v AS (
  SELECT *, {batch_status_sql()} AS status,
    row_number() OVER (PARTITION BY run_id, symbol, ts, open, high, low, close, volume, amount
                       ORDER BY received_at, batch_id) > 1 AS duplicate
  FROM fetch_batches
), firsts AS (SELECT * FROM v WHERE status = 'ok' AND NOT duplicate),
d AS ({unnest_sql('firsts')})
SELECT d.batch_id, d.pos, d.run_id, d.symbol, d.bar_ts, d.open, d.high, d.low, d.close, d.volume, d.amount
FROM d JOIN firsts f USING (batch_id)
WHERE CAST(d.bar_ts AS DATE) BETWEEN f.requested_start AND f.requested_end
"""
