"""Writers: partition replacement, compression, and a daily run whose ingest fails."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from candlestack.operators.incremental import select_run
from candlestack.plans.daily import minute_to_daily
from candlestack.plans.ingest import daily_update
from candlestack.session import local_path, new_work_dir
from candlestack.sinks.daily import read_daily_bars, write_daily_bars
from candlestack.sinks.snapshots import snapshot_tables
from candlestack.sinks.store import MinuteStore
from candlestack.sources.tables import read_table
from tests.support import data_dir, rows_of_spark


def test_daily_write_replaces_only_written_symbols(spark):
    d = data_dir("sf0.001")
    daily = minute_to_daily(read_table(spark, d, "minute_bars")).cache()
    path = new_work_dir(spark, "daily")
    write_daily_bars(daily, path)
    symbols = sorted(r.symbol for r in daily.select("symbol").distinct().collect())
    first, rest = symbols[0], symbols[1:]
    changed = daily.filter(F.col("symbol") == first).limit(3)
    write_daily_bars(changed, path)
    back = read_daily_bars(spark, path)
    assert back.filter(F.col("symbol") == first).count() == 3
    for s in rest:
        assert back.filter(F.col("symbol") == s).count() == daily.filter(F.col("symbol") == s).count()


def test_daily_csv_form_has_the_file_header(spark):
    d = data_dir("sf0.001")
    daily = minute_to_daily(read_table(spark, d, "minute_bars"))
    path = new_work_dir(spark, "daily-csv")
    write_daily_bars(daily, path, fmt="csv")
    files = glob.glob(os.path.join(local_path(path), "symbol=*", "*.csv"))
    assert files
    with open(files[0], encoding="utf-8") as f:
        assert f.readline().strip() == "ts,Open,High,Low,Close,Volume,SMA5,SMA10,SMA20,SMA60,EMA5,EMA10,EMA20,EMA60"
    assert read_daily_bars(spark, path, fmt="csv").count() == daily.count()


def test_snapshot_copies_are_zstd_compressed(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    import datetime as dt

    root = new_work_dir(spark, "snapshots")
    manifest = snapshot_tables({"t": df}, root, dt.datetime(2026, 12, 31, 15, 32, 13))
    assert [tuple(r) for r in manifest.collect()] == [("t", 1)]
    parts = glob.glob(os.path.join(local_path(root), "20261231_153213", "t", "*.parquet"))
    assert parts and all(".zstd." in p for p in parts)


def test_rebuild_runs_when_ingest_fails(spark):
    d = data_dir("sf0.001")
    store = MinuteStore(spark, new_work_dir(spark, "store")).create(read_table(spark, d, "minute_bars"))
    run_id, as_of = select_run(read_table(spark, d, "fetch_runs"))
    broken = read_table(spark, d, "fetch_batches").withColumn(
        "ts", F.when(F.lit(True), F.raise_error(F.lit("response store unavailable"))).cast("array<bigint>")
    )
    daily_path = new_work_dir(spark, "daily")
    with pytest.raises(Exception, match="response store unavailable"):
        daily_update(
            store, broken, read_table(spark, d, "listings"), read_table(spark, d, "category_docs"),
            run_id, as_of, new_work_dir(spark, "run"), daily_path,
        )
    assert read_daily_bars(spark, daily_path).count() == minute_to_daily(store.read()).count() > 0


def test_symbol_map_document_is_sorted_unescaped_json(spark):
    import json

    from candlestack.operators.universe import symbol_name_map
    from candlestack.sinks.exports import export_symbol_map

    d = data_dir("sf0.001")
    names = symbol_name_map(read_table(spark, d, "listings"))
    path = new_work_dir(spark, "symbol-map")
    back = export_symbol_map(names, path)
    parts = glob.glob(os.path.join(local_path(path), "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        text = f.read()
    doc = json.loads(text)
    assert list(doc) == sorted(doc)
    assert doc == {r.code: r.name for r in names.collect()}
    assert "\\u" not in text and any(ord(ch) > 127 for ch in text)
    assert sorted(tuple(r) for r in back.collect()) == sorted(doc.items())


def test_refresh_rewrites_only_symbols_that_received_lines(spark):
    from candlestack.plans import ingest as P

    d = data_dir("sf0.001")
    store = MinuteStore(spark, new_work_dir(spark, "store")).create(read_table(spark, d, "minute_bars"))
    daily_path = new_work_dir(spark, "daily")
    P.rebuild_daily(store, daily_path)

    def files_by_symbol():
        out = {}
        for part in glob.glob(os.path.join(local_path(daily_path), "symbol=*")):
            out[os.path.basename(part)] = sorted(os.listdir(part))
        return out

    before = files_by_symbol()
    run_id, as_of = select_run(read_table(spark, d, "fetch_runs"))
    result = P.ingest_minute_bars(
        store, read_table(spark, d, "fetch_batches"), read_table(spark, d, "listings"),
        read_table(spark, d, "category_docs"), run_id, as_of, new_work_dir(spark, "run"),
    )
    changed = {f"symbol={r.symbol}" for r in result.lines.select("symbol").distinct().collect()}
    refreshed = P.refresh_daily(store, result, daily_path)
    after = files_by_symbol()
    assert changed and set(before) - changed
    for part in set(before) - changed:
        assert after[part] == before[part]
    for part in changed:
        assert after[part] != before.get(part)
    assert sorted(refreshed.collect()) == sorted(minute_to_daily(store.read()).collect())


def test_failed_snapshot_leaves_no_manifest(spark):
    import datetime as dt

    from candlestack.sinks.snapshots import restore_snapshot

    good = spark.createDataFrame([(1,)], "x int")
    bad = good.select(F.when(F.lit(True), F.raise_error(F.lit("disk full"))).cast("int").alias("x"))
    root = new_work_dir(spark, "snapshots")
    when = dt.datetime(2026, 12, 31, 15, 32, 13)
    with pytest.raises(Exception, match="disk full"):
        snapshot_tables({"a": good, "b": bad}, root, when)
    folder = f"{root}/20261231_153213"
    assert not os.path.exists(os.path.join(local_path(folder), "_manifest"))
    with pytest.raises(ValueError):
        restore_snapshot(spark, folder, new_work_dir(spark, "restored"))
