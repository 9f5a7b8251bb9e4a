"""The stored minute table: one-step writes, replaced lines, compaction and reload marks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from candlestack.functions.timestamps import DEFAULT_START
from candlestack.operators.incremental import select_run
from candlestack.plans import ingest as P
from candlestack.schemas import MINUTE_BAR_SCHEMA
from candlestack.session import local_path, new_work_dir
from candlestack.sinks.store import MinuteStore
from candlestack.sources.tables import read_table
from tests.support import data_dir, rows_of_spark

MINUTE = 60_000_000_000
START = 1_704_186_060_000_000_000  # 2024-01-02 09:01


def lines(spark, *rows):
    """Invented stored lines from (symbol, line number, minutes after the start, price)."""
    full = [(s, n, None if at is None else str(START + at * MINUTE), p, p, p, p, 1, p, 7) for s, n, at, p in rows]
    return spark.createDataFrame(full, MINUTE_BAR_SCHEMA)


def held(store):
    return sorted((r.symbol, r.line_no, r.open) for r in store.read().collect())


def files(store):
    root = local_path(store.path)
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/lines/**/*.parquet", recursive=True)}


@pytest.fixture
def store(spark):
    base = new_work_dir(spark, "base")
    lines(spark, ("0050", 2, 0, 1.0), ("0050", 3, 1, 2.0), ("0050", 4, None, 3.0), ("1101", 2, 0, 4.0)).write.parquet(base)
    return MinuteStore(spark, new_work_dir(spark, "store")).adopt(base)


BASE = [("0050", 2, 1.0), ("0050", 3, 2.0), ("0050", 4, 3.0), ("1101", 2, 4.0)]


def test_writes_add_files_and_replace_what_they_cover(spark, store):
    assert held(store) == BASE and not files(store)
    store.append(lines(spark, ("0050", 5, 24 * 60, 5.0), ("2330", 2, 0, 6.0)))
    before = files(store)
    assert held(store) == sorted(BASE + [("0050", 5, 5.0), ("2330", 2, 6.0)])
    # the first day of 0050 is delivered anew; its other day and the line without a time stay
    store.write(days=lines(spark, ("0050", 6, 3, 7.0)))
    assert held(store) == [("0050", 4, 3.0), ("0050", 5, 5.0), ("0050", 6, 7.0), ("1101", 2, 4.0), ("2330", 2, 6.0)]
    store.write(history=lines(spark, ("0050", 2, 9, 8.0)), added=lines(spark, ("1101", 3, 1, 9.0)))
    assert held(store) == [("0050", 2, 8.0), ("1101", 2, 4.0), ("1101", 3, 9.0), ("2330", 2, 6.0)]
    assert before.items() <= files(store).items()


@pytest.mark.parametrize("kind", ["added", "history", "days"])
def test_a_write_that_stops_half_way_changes_nothing(spark, store, monkeypatch, kind):
    new = lines(spark, ("0050", 5, 0, 5.0), ("2330", 2, 0, 6.0))
    breaks = F.when(F.col("symbol") == "2330", F.raise_error(F.lit("executor lost"))).otherwise(F.col("open"))
    with pytest.raises(Exception, match="executor lost"):
        store.write(**{kind: new.withColumn("open", breaks.cast("double"))})
    assert held(store) == BASE

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(MinuteStore, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            store.write(**{kind: new})
    assert files(store) and held(store) == BASE
    store.write(**{kind: new})
    kept = {"added": BASE, "history": BASE[3:], "days": BASE[2:]}[kind]
    assert held(store) == sorted(kept + [("0050", 5, 5.0), ("2330", 2, 6.0)])


def test_a_named_write_is_stored_once(spark, store):
    for price in (5.0, 6.0):
        store.write(added=lines(spark, ("1101", 3, 1, price)), name="batch 1")
        assert held(store) == [*BASE, ("1101", 3, 5.0)]
    store.compact()
    store.write(added=lines(spark, ("1101", 3, 1, 6.0)), name="batch 1")
    assert held(store) == [*BASE, ("1101", 3, 5.0)]
    with pytest.raises(ValueError):
        store.create(lines(spark))


def test_compaction_changes_no_row_and_splits_only_large_symbols(spark, store, monkeypatch):
    block = 1 << 20
    store.append(lines(spark, ("1101", block - 1, 1, 5.0), ("1101", block, 2, 6.0), ("1101", block, 2, 6.0)))
    before = held(store)
    for symbols, expected in ((spark.createDataFrame([("1101",)], "symbol string"), {"1101": 1}), (None, {"0050": 1, "1101": 1})):
        old = set(files(store))
        store.compact(symbols)
        new = [p.split("symbol=")[1][:4] for p in files(store) if p not in old]
        assert {s: new.count(s) for s in new} == expected
        assert held(store) == before
    monkeypatch.setattr("candlestack.sinks.store.MAX_ROWS_PER_FILE", 2)
    old = set(files(store))
    store.compact(spark.createDataFrame([("0050",)], "symbol string"))
    assert len(set(files(store)) - old) == 2 and held(store) == before


def test_a_reload_mark_lasts_until_a_new_history_is_stored(spark, store):
    marked = lambda: sorted(r.symbol for r in store.reloads().collect())
    assert marked() == []
    store.mark_reloads(spark.createDataFrame([("0050",), ("9999",), ("0050",)], "symbol string"))
    store.append(lines(spark, ("0050", 5, 5, 5.0)))
    store.rewrite(lines(spark, ("0050", 2, 5, 5.0)))
    store.compact()
    assert marked() == ["0050", "9999"]
    store.replace_symbols(lines(spark, ("0050", 2, 0, 6.0)))
    assert marked() == ["9999"]
    store.mark_reloads(spark.createDataFrame([("0050",)], "symbol string"))
    assert marked() == ["0050", "9999"]


def test_only_a_full_response_answers_a_reload(spark):
    d = data_dir("sf0.001")
    listings, docs, runs, batches = (read_table(spark, d, n) for n in ("listings", "category_docs", "fetch_runs", "fetch_batches"))
    run_id, as_of = select_run(runs)
    store = MinuteStore(spark, new_work_dir(spark, "store")).adopt(f"{d}/minute_bars.parquet")
    plain = P.prepare_run(store, batches, listings, docs, run_id, as_of, new_work_dir(spark, "run"))
    symbol = plain.appended.first()["symbol"]
    stored = store.read().filter(F.col("symbol") == symbol)
    before = stored.count()
    store.mark_reloads(spark.createDataFrame([(symbol,)], "symbol string"))
    ingest = lambda responses: P.ingest_minute_bars(store, responses, listings, docs, run_id, as_of, new_work_dir(spark, "run"))
    planned = lambda result: result.plan.filter(F.col("symbol") == symbol).select("action", "reload", "start_date").first()

    result = ingest(batches)  # only the last days were asked for
    assert tuple(planned(result)) == ("full", True, DEFAULT_START)
    assert result.lines.filter(F.col("symbol") == symbol).isEmpty()
    assert store.read().filter(F.col("symbol") == symbol).count() == before
    # the same response to a request for the whole history
    result = ingest(batches.withColumn("requested_start", F.lit(DEFAULT_START)))
    new = result.lines.filter(F.col("symbol") == symbol)
    assert planned(result)["reload"] and new.agg(F.min("line_no")).first()[0] == 2
    assert sorted(rows_of_spark(store.read().filter(F.col("symbol") == symbol))) == sorted(rows_of_spark(new))
    assert not planned(ingest(batches))["reload"]


def test_merging_the_same_deliveries_again_changes_no_bar(spark):
    schema = read_table(spark, data_dir("sf0.001"), "fetch_batches").schema
    t = lambda *minutes: [START + m * MINUTE for m in minutes]

    def batch(batch_id, received, times, price, amount=True):
        """An invented response with one price throughout."""
        import datetime as dt

        day, values = dt.date(2024, 1, 2), [price] * len(times)
        return (batch_id, 5, "0050", day, day, dt.datetime(2024, 1, 5, received), times, values, values, values, values, [1] * len(times), values if amount else None)

    # 0050 has two bars on the first day and, on the second, one that a later delivery corrects
    batches = spark.createDataFrame([
        batch(1, 9, t(3, 1440), 10.0), batch(2, 8, t(0, 1, 2), 20.0), batch(3, 10, t(1441), 30.0), batch(4, 11, t(0), 40.0, amount=False), batch(5, 12, [], 50.0),
    ], schema)
    base = new_work_dir(spark, "base")
    lines(spark, ("0050", 2, 0, 1.0), ("0050", 3, 1, 2.0), ("0050", 4, 2880, 3.0), ("0050", 9, None, 4.0), ("1101", 2, 0, 5.0)).write.parquet(base)
    store = MinuteStore(spark, new_work_dir(spark, "store")).adopt(base)
    for first in (10, 12):
        written = P.upsert_delivered_days(store, batches, new_work_dir(spark, "merge"))
        assert sorted((r.line_no, r.ts, r.open) for r in written.collect()) == [(first, str(t(3)[0]), 10.0), (first + 1, str(t(1441)[0]), 30.0)]
        assert held(store) == [("0050", 4, 3.0), ("0050", 9, 4.0), ("0050", first, 10.0), ("0050", first + 1, 30.0), ("1101", 2, 5.0)]
