"""Store maintenance jobs: compaction, repair of repeated lines, snapshots and restores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.jobs.ingest import store_on_tables
from candlestack.operators.audits import dedupe_repeated_lines as _dedupe
from candlestack.schemas import MINUTE_BAR_COLUMNS
from candlestack.session import new_work_dir
from candlestack.sinks import snapshots
from candlestack.sinks.store import stage
from candlestack.sources.tables import TABLE_NAMES, read_table


def compact_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the store into fewer files; the rows stay the same."""
    store = store_on_tables(spark, tables_dir)
    store.compact()
    return store.read()


COMPACT_SYMBOL_HISTORY_SQL = """
SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM minute_bars
"""


def dedupe_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the store: one row per line; affected symbols are replaced whole."""
    store = store_on_tables(spark, tables_dir)
    repaired = stage(_dedupe(store.read()), new_work_dir(spark, "dedupe"))
    affected = repaired.filter(F.col("removed") > 0)
    if not affected.isEmpty():
        store.rewrite(affected.select(*MINUTE_BAR_COLUMNS))
    removed = repaired.select("symbol", "removed").distinct()
    return store.read().join(removed, "symbol")


DEDUPE_REPEATED_LINES_SQL = """
WITH r AS (SELECT symbol, count(*) - count(DISTINCT line_no) AS removed FROM minute_bars GROUP BY symbol)
SELECT DISTINCT m.symbol, m.line_no, m.ts, m.open, m.high, m.low, m.close, m.volume, m.amount, m.load_run, r.removed
FROM minute_bars m JOIN r USING (symbol)
"""


def _snapshot_as_of(spark: SparkSession, tables_dir: str):
    runs = read_table(spark, tables_dir, "fetch_runs")
    return runs.agg(F.max("started_at")).first()[0]


def snapshot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dated, compressed copy of all six tables under the working folder; its manifest."""
    tables = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
    return snapshots.snapshot_tables(tables, new_work_dir(spark, "snapshots"), _snapshot_as_of(spark, tables_dir))


SNAPSHOT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLE_NAMES
)


def restore_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the tables, restore them, and compare restored counts with the manifest."""
    root = new_work_dir(spark, "snapshots")
    as_of = _snapshot_as_of(spark, tables_dir)
    tables = {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
    snapshots.snapshot_tables(tables, root, as_of)
    folder = f"{root}/{snapshots.snapshot_name(as_of)}"
    return snapshots.restore_snapshot(spark, folder, new_work_dir(spark, "restored"))


RESTORE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS manifest_rows, count(*) AS restored_rows FROM {t}" for t in TABLE_NAMES
)
