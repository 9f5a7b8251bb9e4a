"""Hand-made cases for cleaning, rollup, averages, rounding, timestamps and planning.

All bars and listings here are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlestack.functions import format_bar_locator, parse_bar_timestamp, resume_point, round_indicator
from candlestack.operators.incremental import plan_incremental_fetch
from candlestack.operators.indicators import ema
from candlestack.operators.quality import invalid_bar_report
from candlestack.plans.daily import minute_to_daily

# One symbol in file order: (time, open, high, low, close, volume, amount).
GOLDEN = [
    ("2024-01-02 09:02:00", 10.10, 10.40, 10.00, 10.30, 20, 206.0),
    ("2024-01-02 09:01:00", 10.00, 10.20, 9.90, 10.10, 10, 101.0),
    ("2024-01-02 09:03:00", 10.30, 99.00, 10.30, 10.30, 0, 1.0),
    ("2024-01-02 09:04:00", 10.30, 10.50, 10.20, None, 5, 52.0),
    ("2024-01-03 09:03:00", 10.50, 10.40, 10.20, 10.30, 7, 72.0),
    ("2024-01-03 09:01:00", 10.20, 10.60, 10.30, 10.50, 7, 73.0),
    ("2024-01-03 09:02:00", 10.20, 10.60, 10.10, 10.50, -3, 31.0),
    ("2024-01-04 09:01:00", None, 10.80, 10.50, 10.60, 4, 42.0),
    ("2024-01-04 09:02:00", 10.60, 10.70, 10.40, 10.70, 6, 64.0),
    ("2024-01-04 09:03:00", 10.70, 12.00, 10.70, 11.90, 9, 0.0),
    ("2024-01-05 09:01:00", 10.70, 10.90, 10.60, None, 3, 32.0),
    ("2024-01-08 09:01:00", 11.00, 11.00, 11.00, 11.00, 1, 11.0),
    ("2024-01-09 09:01:00", 11.00, 11.30, 10.90, 11.20, 2, 22.0),
    ("2024-01-10 09:01:00", 11.20, 11.20, 10.70, 10.80, 8, 86.0),
]
BARS_SCHEMA = (
    "symbol string, line_no bigint, ts string, open double, high double, low double, close double, "
    "volume bigint, amount double, load_run bigint"
)
EXPECTED = [
    ("2024-01-02", 10.00, 10.50, 9.90, 10.30, 35, None, 10.30, 10.30, 10.30, 10.30),
    ("2024-01-04", 10.60, 10.80, 10.40, 10.70, 10, None, 10.54, 10.52, 10.51, 10.50),
    ("2024-01-08", 11.00, 11.00, 11.00, 11.00, 1, None, 10.76, 10.71, 10.69, 10.67),
    ("2024-01-09", 11.00, 11.30, 10.90, 11.20, 2, None, 10.94, 10.87, 10.84, 10.81),
    ("2024-01-10", 11.20, 11.20, 10.70, 10.80, 8, 10.80, 10.89, 10.85, 10.83, 10.81),
]


def _nanos(text):
    t = dt.datetime.fromisoformat(text)
    return str(int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000_000)


def golden_bars(spark, as_nanos=False):
    rows = [
        ("0050", i + 2, _nanos(r[0]) if as_nanos else r[0], *r[1:], 1) for i, r in enumerate(GOLDEN)
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


@pytest.mark.parametrize("as_nanos", [False, True])
def test_golden_daily_bars(spark, as_nanos):
    got = minute_to_daily(golden_bars(spark, as_nanos)).orderBy("trade_date").collect()
    assert [r.symbol for r in got] == ["0050"] * 5
    for r, e in zip(got, EXPECTED):
        assert r.trade_date.isoformat() == e[0]
        assert (r.open, r.high, r.low, r.close, r.volume) == e[1:6]
        assert r.sma5 == e[6] and r.sma10 is None and r.sma20 is None and r.sma60 is None
        assert (r.ema5, r.ema10, r.ema20, r.ema60) == e[7:]


def test_golden_invalid_report(spark):
    r = invalid_bar_report(golden_bars(spark)).collect()
    assert len(r) == 1
    assert r[0].bad_count == 3 and r[0].truncated
    assert r[0].samples.startswith("2024-01-03 09:03 (TS=") and ", 2024-01-03 09:01 (TS=" in r[0].samples
    assert r[0].samples.endswith(")...")


def test_timestamps_read_alike(spark):
    texts = ["1704186060000000000", "1.70418606e+18", "2024-01-02 09:01:00", " 1704186060000000000 "]
    bad = ["junk", "NaT", "", "12345678901234567890123", "2024-02-30 09:01:00", "-1704186060000000000", None]
    df = spark.createDataFrame([(t,) for t in texts + bad], "ts string")
    got = [r.t for r in df.select(parse_bar_timestamp("ts").alias("t")).collect()]
    assert got[: len(texts)] == [dt.datetime(2024, 1, 2, 9, 1)] * len(texts)
    assert got[len(texts):] == [None] * len(bad)
    small = spark.createDataFrame([("17041",)], "ts string").select(parse_bar_timestamp("ts").alias("t")).first().t
    assert small == dt.datetime(1970, 1, 1, 0, 0, 0, 17)


def test_locator_text(spark):
    df = spark.createDataFrame([("1704186060000000000",)], "ts string")
    loc = df.select(format_bar_locator(parse_bar_timestamp("ts")).alias("l")).first().l
    assert loc == "2024-01-02 09:01 (TS=1704186060000000000)"


def test_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (10.005,), (10.075,), (-0.125,)], "x double")
    snapped = [r.v for r in df.select(round_indicator("x").alias("v")).collect()]
    plain = [r.v for r in df.select(round_indicator("x", snap=False).alias("v")).collect()]
    assert snapped == [0.12, 1.02, 10.00, 10.08, -0.12]
    assert plain[:3] == [0.12, 1.01, 10.01]


def _series(spark, closes, symbol="9999"):
    start = dt.date(2000, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_ema_constant_series_has_no_overflow(spark):
    out = ema(_series(spark, [37.25] * 3000)).collect()
    assert all(r[f"ema{s}"] == 37.25 for r in out for s in (5, 10, 20, 60))


def test_ema_matches_direct_weighted_sum(spark):
    rng = np.random.default_rng(7)
    closes = np.round(50 + np.cumsum(rng.normal(0, 1, 2600)), 2)
    got = {r.trade_date: r for r in ema(_series(spark, closes), rounded=False).collect()}
    start = dt.date(2000, 1, 1)
    for s in (5, 10, 20, 60):
        d = (s - 1) / (s + 1)
        num = den = 0.0
        for i, x in enumerate(closes):
            num = num * d + x
            den = den * d + 1.0
            value = got[start + dt.timedelta(days=i)][f"ema{s}"]
            assert math.isclose(value, num / den, rel_tol=1e-11), (s, i)


def test_result_ignores_partitioning_and_time_zone(spark):
    bars = golden_bars(spark, as_nanos=True)
    base = sorted(minute_to_daily(bars).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert sorted(minute_to_daily(bars.repartition(7)).collect()) == base
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert sorted(minute_to_daily(bars.coalesce(1)).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


PLANNER_CASES = [
    (None, dt.datetime(2024, 1, 10, 15, 0), dt.date(2018, 12, 7), "full"),
    ("2024-01-05 13:30:00", dt.datetime(2024, 1, 10, 15, 0), dt.date(2024, 1, 6), "append"),
    ("2024-01-09 13:30:00", dt.datetime(2024, 1, 10, 8, 0), dt.date(2024, 1, 10), "skip"),
    ("2024-01-09 13:30:00", dt.datetime(2024, 1, 10, 8, 1), dt.date(2024, 1, 10), "append"),
    ("2024-01-10 10:00:00", dt.datetime(2024, 1, 10, 15, 0), dt.date(2024, 1, 11), "skip"),
    ("2018-12-06 13:30:00", dt.datetime(2024, 1, 10, 15, 0), dt.date(2018, 12, 7), "append"),
]


@pytest.mark.parametrize("last,as_of,start,action", PLANNER_CASES)
def test_planner_cases(spark, last, as_of, start, action):
    codes = spark.createDataFrame([("1101",), ("1101",)], "symbol string")
    marks = spark.createDataFrame(
        [("1101", last)] if last else [("9998", "2020-01-01 09:01:00")], "symbol string, last_ts string"
    ).withColumn("last_ts", F.col("last_ts").cast("timestamp_ntz"))
    rows = plan_incremental_fetch(codes, marks, as_of).collect()
    assert len(rows) == 1
    assert (rows[0].start_date, rows[0].end_date, rows[0].action) == (start, as_of.date(), action)


def test_resume_point_default(spark):
    df = spark.createDataFrame([(None,), ("2024-01-05 13:30:00",)], "t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    got = [r.r for r in df.select(resume_point("t").alias("r")).collect()]
    assert got == [dt.datetime(2018, 12, 7), dt.datetime(2024, 1, 6, 8, 0)]


def test_redelivered_bars_counts_lines_and_matches_values(spark):
    from candlestack.operators.audits import redelivered_bars

    stored = spark.createDataFrame(
        [
            ("1101", 2, "2024-01-02 09:01:00", 10.0, 10.5, 9.5, 10.2, 3, 30.6, 1),
            ("1101", 2, "2024-01-02 09:01:00", 10.0, 10.5, 9.5, 10.2, 3, 30.6, 1),
            ("1101", 3, "2024-01-02 09:01:00", 10.0, 10.6, 9.5, 10.2, 3, None, 1),
            ("1101", 4, "2024-01-02 09:02:00", 10.2, 10.4, 10.1, 10.3, 5, 51.5, 1),
            ("1102", 2, "junk", 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1),
        ],
        BARS_SCHEMA,
    )
    delivered = spark.createDataFrame(
        [
            (7, 0, "1101", dt.datetime(2024, 1, 2, 9, 1), 10.0, 10.6, 9.5, 10.2, 3, None),
            (7, 1, "1101", dt.datetime(2024, 1, 2, 9, 2), 10.2, 10.4, 10.1, 10.3, 6, 51.5),
            (7, 2, "1101", dt.datetime(2024, 1, 2, 9, 3), 10.2, 10.4, 10.1, 10.3, 6, 51.5),
        ],
        "batch_id bigint, pos bigint, symbol string, bar_ts timestamp_ntz, open double, high double, "
        "low double, close double, volume bigint, amount double",
    )
    got = sorted((r.pos, r.stored_lines, r.same_values) for r in redelivered_bars(delivered, stored).collect())
    assert got == [(0, 2, True), (1, 1, False)]


def test_batch_validation_flags_later_copies(spark):
    from candlestack.operators.incremental import batch_validation

    t0 = dt.datetime(2026, 12, 17, 15, 10)
    rows = [
        (1, 100, "1101", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0, [1, 2], [1.0, None], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1, 2], [1.0, 2.0]),
        (2, 100, "1101", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0 + dt.timedelta(hours=3), [1, 2], [1.0, None], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1, 2], [1.0, 2.0]),
        (0, 100, "1101", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0 + dt.timedelta(hours=3), [1, 2], [1.0, None], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1, 2], [1.0, 2.0]),
        (3, 100, "1102", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0, [1], [1.0, 2.0], [1.0], [1.0], [1.0], [1], None),
        (4, 100, "1103", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0, [], [], [], [], [], [], []),
        (5, 100, "1104", dt.date(2026, 12, 17), dt.date(2026, 12, 17), t0, [1], [1.0], [1.0], [1.0], [1.0], [1], None),
    ]
    schema = (
        "batch_id bigint, run_id bigint, symbol string, requested_start date, requested_end date, "
        "received_at timestamp_ntz, ts array<bigint>, open array<double>, high array<double>, low array<double>, "
        "close array<double>, volume array<bigint>, amount array<double>"
    )
    got = {r.batch_id: (r.status, r.duplicate) for r in batch_validation(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        1: ("ok", False),
        2: ("ok", True),
        0: ("ok", True),
        3: ("unequal_lengths", False),
        4: ("empty", False),
        5: ("missing_column", False),
    }


LISTING_SCHEMA = (
    "listing_id bigint, exchange string, kind string, code string, name string, category string, "
    "listing_seq bigint, update_date string, reference double"
)
# Made-up listings: an ETF with leading zeros, a lettered code, a code on both exchanges,
# an option category, an unknown category, and two indexes.
LISTINGS = [
    (1, "TSE", "stock", "0050", "ETF fifty", "00", 0, "2026/12/31", None),
    (2, "TSE", "stock", "2881A", "lettered", "17", 1, "2026/12/31", None),
    (3, "TSE", "stock", "1101", "cement TSE", "01", 2, "2026/12/31", None),
    (4, "OTC", "stock", "1101", "cement OTC", "01", 3, "2026/12/31", None),
    (5, "OTC", "stock", "1201", "unknown category", "99", 4, "2026/12/31", None),
    (6, "OTC", "stock", "1301", "otc option", "80", 5, "2026/12/31", None),
    (7, "TSE", "stock", "1401", "tse 80 is fine", "80", 6, "2026/12/31", None),
    (8, "TSE", "index", "001", "market index", "00", 7, "2026/12/31", None),
    (9, "TSE", "index", "015", "sector index", "00", 8, "2026/12/31", None),
]
CATEGORY_DOC = """// category code -> category name, per exchange
{
    "TSE": {"00": "期權", "01": "cement", "91": "期權 ",},
    "OTC": {"00": "期權", "01": "-", "80": "期權",},
}
"""


def _universe_inputs(spark, with_doc=True):
    listings = spark.createDataFrame(LISTINGS, LISTING_SCHEMA)
    docs = [(1, "stock_category.json5", dt.datetime(2024, 3, 4), CATEGORY_DOC)] if with_doc else []
    docs.append((2, "stock_category.json5.bak", dt.datetime(2022, 1, 1), '{"TSE": {"01": "期權"}}'))
    doc_df = spark.createDataFrame(docs, "doc_id bigint, file_name string, saved_at timestamp_ntz, body string")
    return listings, doc_df


def test_universe_rules(spark):
    from candlestack.operators.universe import build_universe, symbol_name_map
    from candlestack.sources.category_doc import scan_category_doc

    listings, docs = _universe_inputs(spark)
    got = [(r.position, r.code, r.exchange) for r in build_universe(listings, scan_category_doc(docs)).collect()]
    assert sorted(got) == [(1, "001", "TSE"), (2, "1101", "TSE"), (3, "1101", "OTC"), (4, "1201", "OTC"), (5, "1401", "TSE")]
    names = dict((r.code, r.name) for r in symbol_name_map(listings).collect())
    assert names["1101"] == "cement OTC" and names["2881A"] == "lettered" and "015" not in names


def test_missing_category_document_excludes_nothing(spark):
    from candlestack.operators.universe import build_universe
    from candlestack.sources.category_doc import scan_category_doc

    listings, docs = _universe_inputs(spark, with_doc=False)
    codes = sorted(r.code for r in build_universe(listings, scan_category_doc(docs)).collect())
    assert codes == ["001", "0050", "1101", "1101", "1201", "1301", "1401"]


def test_unparsable_category_document_is_an_error(spark):
    from candlestack.sources.category_doc import scan_category_doc

    bad = spark.createDataFrame(
        [(1, "stock_category.json5", dt.datetime(2024, 1, 1), '{"TSE": {"00": ')],
        "doc_id bigint, file_name string, saved_at timestamp_ntz, body string",
    )
    with pytest.raises(Exception):
        scan_category_doc(bad).collect()
