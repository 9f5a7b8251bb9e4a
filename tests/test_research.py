"""Research jobs, checked against SQL, plain calculations and small invented histories."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlestack.jobs import research
from candlestack.operators import returns, rollup, strategies, volatility
from candlestack.operators.quality import clean_minute_bars
from candlestack.schemas import MINUTE_BAR_SCHEMA
from tests.support import assert_same_rows, data_dir, duck, rows_of_spark

CASES = [
    (research.realized_volatility, research.REALIZED_VOLATILITY_SQL),
    (research.pair_correlations, research.PAIR_CORRELATIONS_SQL),
    (research.momentum_portfolio_backtest, research.MOMENTUM_PORTFOLIO_BACKTEST_SQL),
    (research.walk_forward_sma_crossover, research.WALK_FORWARD_SMA_CROSSOVER_SQL),
    (research.daily_stock_screen, research.DAILY_STOCK_SCREEN_SQL),
    (research.point_in_time_daily_bars, research.POINT_IN_TIME_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def lines(spark, rows):
    """Clean bars of invented stored lines (symbol, line_no, time, close, load_run)."""
    return clean_minute_bars(spark.createDataFrame([(s, n, t, c, c, c, c, 5, 1.0, run) for s, n, t, c, run in rows], MINUTE_BAR_SCHEMA))


def closes(spark, prices):
    """Invented daily closes from {symbol: {date: close}}."""
    rows = [(s, dt.date.fromisoformat(d), c) for s, own in prices.items() for d, c in own.items()]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_intervals_include_their_end(spark):
    t = lambda time: f"2024-03-10 {time}"  # the day on which New York skips an hour
    found = volatility.realized_volatility(lines(spark, [
        ("0050", 2, t("00:00:00"), 1.0, 1), ("0050", 3, t("00:00:01"), 2.0, 1),  # midnight stands alone
        ("0050", 5, t("02:05:00"), 4.0, 1), ("0050", 4, t("02:01:00"), 9.0, 1), ("0050", 5, t("02:05:00"), 4.0, 1),  # one interval, read twice
        ("0050", 6, t("02:05:00.5"), 2.0, 1), ("0050", 7, "junk", 7.0, 1),
        ("1101", 2, t("09:01:00"), 3.0, 1),
    ])).collect()
    variance = 3 * math.log(2) ** 2
    day = dt.date(2024, 3, 10)
    assert sorted(map(tuple, found)) == [("0050", day, 4, pytest.approx(variance), pytest.approx(variance**0.5)), ("1101", day, 1, 0.0, 0.0)]


def _plain_forecast(v):
    inputs = [(1, v[i], np.mean(v[i - 4:i + 1]), np.mean(v[i - 21:i + 1])) for i in range(21, len(v))]
    x, y = np.array(inputs[:-1]), np.array(v[22:])
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    return len(y), np.sqrt(np.mean((x @ weights - y) ** 2)), np.sqrt(max(0.0, inputs[-1] @ weights))


def test_forecast_equals_plain_least_squares(spark):
    rng = np.random.default_rng(7)
    series = {
        "noisy": np.exp(rng.normal(-9, 1, 400)), "just enough": np.exp(rng.normal(-9, 1, 122)), "too short": np.exp(rng.normal(-9, 1, 121)),
        "falling": np.linspace(1e-3, 1e-6, 200) ** 2 + 1e-12 * rng.random(200), "constant": np.full(300, 1e-4), "still": np.zeros(300), "one day": np.ones(1),
    }
    start = dt.date(2020, 1, 1)
    rows = [(s, start + dt.timedelta(i), float(x)) for s, v in series.items() for i, x in enumerate(v)]
    found = {r.symbol: r for r in volatility.forecast_volatility(spark.createDataFrame(rows, "symbol string, trade_date date, variance double")).collect()}
    assert found.keys() == series.keys()
    for name, v in series.items():
        assert found[name].last_date == start + dt.timedelta(len(v) - 1)
        if name in ("noisy", "just enough", "falling"):
            assert tuple(found[name][2:]) == pytest.approx(_plain_forecast(v), rel=1e-6)
        else:
            assert tuple(found[name][2:]) == (max(0, len(v) - 22), None, None)


@pytest.mark.parametrize("blocks", [1, 3])
def test_returns_are_shared_if_they_span_the_same_days(spark, blocks):
    d = lambda n: f"2024-01-{n:02}"
    daily = closes(spark, {
        "a": {d(2): 1.0, d(3): 2.0, d(4): 1.0, d(5): 2.0, d(8): 4.0},
        "b": {d(2): 8.0, d(3): 4.0, d(4): 8.0, d(8): 1.0},  # both moves shared with a are opposite
        "c": {d(2): 3.0, d(3): 3.0, d(4): 3.0},
        "d": {d(5): 3.0, d(8): 5.0},  # one shared return is not enough
    })
    found = sorted(map(tuple, returns.pair_correlations(daily, blocks).collect()))
    assert found == [("a", "b", 2, pytest.approx(-1.0)), ("a", "c", 2, None), ("b", "c", 2, None)]


def test_momentum_holds_last_years_winners(spark):
    months = [f"{y}-{m:02}-15" for y in (2022, 2023) for m in range(1, 13)][:15]
    steady = lambda rate: {d: rate**i for i, d in enumerate(months)}
    halted = {d: c for d, c in steady(3.0).items() if d < "2023-02"}  # the best stock stops trading in January 2023
    prices = {"001": {d: 10.0 for d in months[:14]}, "0050": halted, "1101": steady(2.0), "1102": steady(2.0), "1103": {months[14]: 1.0}}
    found = [tuple(r) for r in strategies.backtest_momentum(closes(spark, prices)).orderBy("month").collect()]
    assert found == [
        # chosen at the end of January 2023: the halted stock, which keeps its last price
        (dt.date(2023, 2, 1), 3, 1, 1.0, pytest.approx(5 / 3), 1.0, 1.0),
        # the other two tie, and the smaller code is held
        (dt.date(2023, 3, 1), 2, 1, 2.0, 2.0, 1.0, 2.0),
    ]
    assert strategies.backtest_momentum(closes(spark, {"001": {months[0]: 1.0}})).count() == 0


def test_each_year_uses_the_pair_that_was_best_before(spark):
    # Invented averages: pair (2, 3) holds the symbol on rising days, (1, 2) on falling ones, (1, 3) always.
    rows = [
        ("0050", "2021-12-28", 1.0, 1.0, 9.0, 0.0), ("0050", "2021-12-29", 2.0, 1.0, 0.0, 0.5), ("0050", "2021-12-30", 1.0, 1.0, 9.0, 0.0),
        ("0050", "2022-01-03", 3.0, 1.0, 0.0, 0.5), ("0050", "2022-01-04", 1.5, 1.0, 9.0, 0.0), ("1101", "2022-01-04", 1.5, 1.0, 9.0, 0.0),
    ]
    daily = spark.createDataFrame(rows, "symbol string, day string, close double, sma1 double, sma2 double, sma3 double").withColumn("trade_date", F.to_date("day"))
    found = [tuple(r) for r in strategies.walk_forward(daily, (1, 2, 3)).collect()]
    # Before 2022, (1, 2) halves the money, (1, 3) ends where it began, and (2, 3) doubles it.
    assert found == [("0050", 2022, 2, 3, 2.0, 3.0, 3.0, 1.5)]


def test_screen_reports_the_latest_day(spark):
    start = dt.date(2024, 1, 1)
    on = lambda n: start + dt.timedelta(n)
    row = lambda s, n, high, volume, sma5, sma20: (s, on(n), 5.0, high, volume, sma5, sma20)
    rows = [row("001", n, 9.0, 1, 1.0, 1.0) for n in range(25)]
    rows += [row("0050", n, 10.0 if n == 3 else 6.0, 4, 1.0, 1.0) for n in range(20)] + [row("0050", 20, 6.0, 12, 2.0, 1.0)]
    rows += [row("1101", 23, 5.0, 4, 2.0, 1.0), row("1101", 24, 5.0, 4, 0.5, 1.0), row("1102", 24, 5.0, 4, 0.5, 1.0), row("9999", 24, 5.0, 4, 0.5, 1.0)]
    daily = spark.createDataFrame(rows, "symbol string, trade_date date, close double, high double, volume long, sma5 double, sma20 double")
    names = spark.createDataFrame([("001", "index"), ("0050", "a"), ("1101", "b"), ("1102", None), ("2330", "never traded")], "code string, name string")
    assert sorted(map(tuple, strategies.screen(daily, names).collect())) == [
        ("0050", "a", on(20), 5.0, 4, "up", 0.5, 3.0), ("1101", "b", on(24), 5.0, 0, "down", 1.0, None), ("1102", None, on(24), 5.0, 0, "none", 1.0, None),
    ]


def test_versions_show_what_was_known_after_each_run(spark):
    t = lambda time: f"2024-01-02 {time}"
    clean = lines(spark, [
        ("0050", 2, t("09:02:00"), 2.0, 10), ("0050", 3, t("09:03:00"), None, 20), ("0050", 4, t("09:01:00"), 7.0, 30), ("0050", 5, "2024-01-03 09:01:00", 1.0, 30),
    ])
    found = sorted((r.trade_date.day, r.load_run, r.version, r.next_run, r.open, r.close, r.volume) for r in rollup.daily_versions(clean).collect())
    assert found == [(2, 10, 1, 20, 2.0, 2.0, 5), (2, 20, 2, 30, 2.0, 2.0, 10), (2, 30, 3, None, 7.0, 2.0, 15), (3, 30, 1, None, 1.0, 1.0, 5)]


def test_latest_versions_are_the_daily_bars(spark):
    clean = clean_minute_bars(spark.read.parquet(f"{data_dir('odd')}/minute_bars.parquet"))
    latest = rollup.daily_versions(clean).filter("next_run is null").drop("load_run", "version", "next_run")
    assert sorted(rows_of_spark(latest), key=str) == sorted(rows_of_spark(rollup.daily_ohlcv(clean)), key=str)
