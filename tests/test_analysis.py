"""Analyses of stored bars, checked against SQL and small invented histories."""

import datetime as dt

import pytest

from candlestack.jobs import analysis
from candlestack.operators import activity, returns
from candlestack.schemas import MINUTE_BAR_SCHEMA
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (analysis.daily_returns, analysis.DAILY_RETURNS_SQL),
    (analysis.market_beta, analysis.MARKET_BETA_SQL),
    (analysis.backtest_sma_crossover, analysis.BACKTEST_SMA_CROSSOVER_SQL),
    (analysis.gap_days_report, analysis.GAP_DAYS_REPORT_SQL),
    (analysis.intraday_volume_profile, analysis.INTRADAY_VOLUME_PROFILE_SQL),
    (analysis.sector_daily_summary, analysis.SECTOR_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def day(n):
    return dt.date(2024, 1, n)


def daily(spark, closes, **averages):
    """Invented daily bars from {symbol: {day of January 2024: close}}."""
    rows = [(s, day(n), c, *(v.get(n) for v in averages.values())) for s, own in closes.items() for n, c in own.items()]
    columns = "".join(f", {name} double" for name in averages)
    return spark.createDataFrame(rows, f"symbol string, trade_date date, close double{columns}")


def bars(spark, rows):
    """Invented stored lines from (symbol, time, close, volume); high below low makes a bar invalid."""
    full = [(s, i, t, c, c, -c if v < 0 else c, c, v, 2.0 * c, 1) for i, (s, t, c, v) in enumerate(rows)]
    return spark.createDataFrame(full, MINUTE_BAR_SCHEMA)


def test_returns_span_breaks_and_odd_prices_give_none(spark):
    found = returns.daily_returns(daily(spark, {"0050": {2: 100.0, 9: 110.0, 10: -11.0, 11: 0.0, 12: 5.0}})).collect()
    moves = {r.trade_date.day: (r.simple_return, r.log_return) for r in found}
    assert moves == {
        2: (None, None), 9: (pytest.approx(0.1), pytest.approx(0.0953102)), 10: (pytest.approx(-1.1), None), 11: (-1.0, None), 12: (None, None),
    }


def test_beta_uses_days_that_both_have(spark):
    index = {2: 100.0, 3: 50.0, 4: 110.0, 5: 99.0}
    own = {1: 7.0, 2: 10.0, 4: 12.0, 5: 9.6, 6: 1.0}  # twice the index's moves over the shared days
    flat = {2: 3.0, 4: 3.0, 5: 3.0}
    found = returns.market_beta(daily(spark, {"001": index, "0050": own, "1101": flat, "2330": {2: 1.0, 3: 2.0}, "9999": {20: 1.0}}))
    assert sorted(map(tuple, found.collect())) == [
        ("0050", 2, pytest.approx(2.0), pytest.approx(1.0)), ("1101", 2, 0.0, None), ("2330", 1, None, None),
    ]


def test_positions_follow_the_averages_of_the_day_before(spark):
    closes = {2: 10.0, 3: 20.0, 4: 10.0, 5: 15.0, 8: 3.0, 9: 6.0}
    fast, slow = {2: None, 3: 2.0, 4: 2.0, 5: 1.0, 8: 2.0, 9: 9.0}, {n: 1.0 for n in closes}
    # held on the 4th, 5th and 9th: 0.5, then 0.75, then 1.5; the crash of the 8th is missed
    found = returns.backtest_crossover(daily(spark, {"0050": closes}, sma5=fast, sma20=slow)).collect()
    assert [tuple(r) for r in found] == [("0050", 6, 3, 2, 1.5, 0.6, 0.5)]


def test_gaps_are_runs_of_trading_days(spark):
    at = lambda n, time="09:01:00": f"2024-01-{n:02} {time}"
    index = [("001", at(n), 1.0, -5 if n == 4 else 5) for n in (2, 3, 4, 5, 8, 9)]
    stock = [("0050", at(1), 1.0, 5), ("0050", at(3), 1.0, -5), ("0050", at(5), 1.0, 5), ("0050", at(6), 1.0, 5), ("0050", "junk", 1.0, 5), ("0050", at(12), 1.0, 5)]
    late = [("1101", at(9), 1.0, 5), ("2330", at(10), 1.0, 5)]
    found = {tuple(r) for r in activity.gap_days(bars(spark, index + stock + late)).collect()}
    assert found == {
        ("001", day(4), True, day(4), 1),
        ("0050", day(2), False, day(2), 3), ("0050", day(3), True, day(2), 3), ("0050", day(4), False, day(2), 3),
        ("0050", day(8), False, day(8), 2), ("0050", day(9), False, day(8), 2),
    }
    assert activity.gap_days(bars(spark, stock)).count() == 0


def test_volume_shares_add_up(spark):
    rows = [("0050", "2024-03-10 02:30:15", 1.0, 6), ("0050", "2024-03-11 02:30:00", 1.0, 2), ("0050", "2024-03-10 13:30:00", 1.0, 8), ("0050", "junk", 1.0, 90), ("0050", "2024-03-10 13:31:00", 1.0, -8)]
    found = sorted(tuple(r) for r in activity.volume_profile(bars(spark, rows)).collect())
    assert found == [("0050", "02:30", 2, 8, 0.5, 0.5), ("0050", "13:30", 1, 8, 0.5, 1.0)]


def test_each_stock_counts_in_one_industry(spark):
    listings = [
        (1, "TSE", "stock", "0050", "a", "01", 5, 0), (2, "OTC", "stock", "0050", "a", None, 1, 1), (3, "TSE", "stock", "1101", "b", "01", 6, 0),
        (4, "TSE", "stock", "2330", "c", "01", 7, 0), (5, "TSE", "index", "001", "d", "", 1, 2),
    ]
    universe = spark.createDataFrame(listings, "listing_id int, exchange string, kind string, code string, name string, category string, listing_seq int, source_rank int")
    categories = spark.createDataFrame([("TSE", "01", "cement"), ("OTC", "01", "other")], "exchange string, category string, category_name string")
    t = lambda n: f"2024-01-{n:02} 09:01:00"
    rows = [("0050", t(2), 4.0, 1), ("1101", t(2), 2.0, 1), ("1101", t(3), 3.0, 1), ("1101", t(3), 3.0, 1), ("2330", t(2), 2.0, 1), ("2330", t(3), 1.0, 1), ("001", t(2), 9.0, 1)]
    found = activity.sector_summary(bars(spark, rows), activity.stock_sectors(universe, categories)).collect()
    assert {tuple(r) for r in found} == {
        ("OTC", None, day(2), None, 1, 0, 0, None, 8.0), ("TSE", "01", day(2), "cement", 2, 0, 0, None, 8.0), ("TSE", "01", day(3), "cement", 2, 1, 1, 1.0, 14.0),
    }
