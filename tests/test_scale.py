"""Steps that have to stay cheap on large tables: hash aggregates, shared scans, few shuffles."""

import datetime as dt

import pytest

from candlestack.functions.timestamps import DEFAULT_START
from candlestack.jobs import research
from candlestack.operators import rollup, strategies
from candlestack.operators.incremental import high_water_marks
from candlestack.operators.quality import clean_minute_bars
from candlestack.plans import ingest
from candlestack.schemas import MINUTE_BAR_SCHEMA
from candlestack.sinks.exports import minute_csv_lines
from candlestack.sinks.store import MinuteStore
from candlestack.session import new_work_dir
from candlestack.sources.tables import read_table
from tests.support import data_dir, rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_bars_and_versions_need_no_sort_of_minute_rows(spark):
    clean = clean_minute_bars(read_table(spark, data_dir("sf0.001"), "minute_bars"))
    for daily in (rollup.daily_ohlcv(clean), rollup.daily_versions(clean)):
        assert "SortAggregate" not in _plan(daily)


def test_open_and_close_follow_time_then_line_number(spark):
    # Made-up lines: the hour that clocks skip in spring, microseconds, and line numbers of 63 bits.
    big = 2**63 - 1
    line = lambda n, time, price: ("0050", n, f"2024-03-10 {time}", price, price, price, price, 1, 1.0, 1)
    lines = spark.createDataFrame(
        [line(2, "03:15:00", 9.0), line(3, "02:30:00.000002", 8.0), line(big, "02:30:00.000001", 7.0), line(big - 1, "02:30:00.000001", 6.0),
         line(big - 1, "03:15:00", 5.0), line(big, "03:15:00", 4.0)],
        MINUTE_BAR_SCHEMA,
    )
    clean = clean_minute_bars(lines)
    assert [tuple(r) for r in rollup.daily_ohlcv(clean).collect()] == [("0050", dt.date(2024, 3, 10), 6.0, 9.0, 4.0, 4.0, 6)]
    assert [(r.open, r.close) for r in rollup.daily_versions(clean).collect()] == [(6.0, 4.0)]


def test_momentum_reads_the_bars_once(spark):
    # Needed for one pass, but no proof of it: Spark may still run the rollup twice.
    daily = rollup.drop_incomplete_days(rollup.daily_ohlcv(clean_minute_bars(read_table(spark, data_dir("sf0.001"), "minute_bars"))))
    plan = _plan(strategies.backtest_momentum(daily))
    assert "EqualTo(symbol,001)" not in plan and "(symbol#" not in "".join(x for x in plan.splitlines() if "FileScan" in x).split("DataFilters")[-1]


def test_marks_handed_to_the_next_run_are_those_of_the_store(spark):
    d = data_dir("sf0.001")
    store = MinuteStore(spark, new_work_dir(spark, "store")).adopt(f"{d}/minute_bars.parquet")
    tables = [read_table(spark, d, t) for t in ("fetch_batches", "listings", "category_docs")]
    runs = read_table(spark, d, "fetch_runs").where("started_at >= timestamp_ntz'2026-12-17' and status <> 'failed'").orderBy("started_at").take(2)
    marks = None
    for r in runs:
        marks = ingest.ingest_minute_bars(store, *tables, r.run_id, r.started_at, new_work_dir(spark, "run"), None, DEFAULT_START, marks).marks
        assert sorted(rows_of_spark(marks)) == sorted(rows_of_spark(high_water_marks(store.read())))


def test_exported_lines_are_shuffled_once(spark):
    bars = read_table(spark, data_dir("sf0.001"), "minute_bars")
    plan = _plan(minute_csv_lines(bars))
    assert sum("Exchange hashpartitioning" in x and "close#" in x for x in plan.splitlines()) == 0
    assert plan.count("REPARTITION_BY_COL") <= 2  # the lines, and the same shuffle again for their counts


@pytest.mark.parametrize("job", [research.daily_stock_screen, research.walk_forward_sma_crossover])
def test_research_on_daily_bars_needs_no_sort_of_minute_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [x for x in plan.splitlines() if "SortAggregate" in x and "min_by(open" in x]


def test_times_are_parsed_once_for_each_line(spark):
    clean = clean_minute_bars(read_table(spark, data_dir("sf0.001"), "minute_bars"))
    for daily in (rollup.daily_ohlcv(clean), rollup.daily_versions(clean)):
        assert _plan(daily).count("transform(") == 1
