"""Research on the stored bars: volatility, correlations, tested strategies, the evening screen, bar versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.jobs.sql_parts import CLASSIFIED_BARS_CTE, DAILY_FROM_CLASSIFIED_CTE, UNIVERSE_CTE
from candlestack.operators import returns, rollup, strategies, volatility
from candlestack.operators.quality import clean_minute_bars
from candlestack.operators.universe import symbol_name_map, tracked_codes, universe_rows
from candlestack.plans.daily import minute_to_daily
from candlestack.sources.category_doc import scan_category_doc
from candlestack.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_minute_bars(_bars(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.drop_incomplete_days(rollup.daily_ohlcv(_clean(spark, tables_dir)))


_DAILY = f"{CLASSIFIED_BARS_CTE}, {DAILY_FROM_CLASSIFIED_CTE}"


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each symbol's price moved within each day, in steps of five minutes."""
    return volatility.realized_volatility(_clean(spark, tables_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}, prices AS (
  SELECT symbol, CAST(bar_ts AS DATE) AS trade_date,
    (epoch_us(bar_ts) - epoch_us(date_trunc('day', bar_ts)) + 299999999) // 300000000 AS slot,
    last(close ORDER BY bar_ts, line_no) AS price
  FROM classified WHERE bar_class = 'valid' AND bar_ts IS NOT NULL AND close > 0 GROUP BY ALL
), moves AS (
  SELECT *, ln(price) - ln(lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY slot)) AS move FROM prices
)
SELECT symbol, trade_date, count(*) AS intervals, coalesce(sum(move * move), 0) AS variance, sqrt(coalesce(sum(move * move), 0)) AS volatility
FROM moves GROUP BY symbol, trade_date
"""


def forecast_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volatility on its next trading day, from its last day, week and month."""
    return volatility.forecast_volatility(realized_volatility(spark, tables_dir))


def pair_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the daily returns of every two symbols are."""
    return returns.pair_correlations(_daily(spark, tables_dir))


PAIR_CORRELATIONS_SQL = f"""
WITH {_DAILY}, moves AS (
  SELECT symbol, trade_date, lag(trade_date) OVER w AS since, close / lag(close) OVER w - 1 AS move
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS returns,
  CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.since = b.since AND a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
"""


def momentum_portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month, hold the fifth of all stocks that rose most over the past year."""
    return strategies.backtest_momentum(_daily(spark, tables_dir))


MOMENTUM_PORTFOLIO_BACKTEST_SQL = f"""
WITH {_DAILY}, traded AS (
  SELECT symbol, date_trunc('month', trade_date) AS m, arg_max(close, trade_date) AS close FROM daily GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m) FILTER (WHERE symbol <> '001'), INTERVAL 1 MONTH)) AS DATE) AS m FROM traded
), prices AS (
  SELECT s.symbol, months.m, t.close AS p, t.m = months.m AS has_row
  FROM (SELECT DISTINCT symbol FROM traded) s CROSS JOIN months ASOF JOIN traded t ON t.symbol = s.symbol AND months.m >= t.m
), choices AS (
  SELECT a.symbol, a.m, b.p / a.p AS growth, CASE WHEN a.symbol <> '001' AND a.has_row THEN d.p / c.p END AS score
  FROM prices a JOIN prices b ON b.symbol = a.symbol AND b.m = a.m + INTERVAL 1 MONTH
  LEFT JOIN prices c ON c.symbol = a.symbol AND c.m = a.m - INTERVAL 12 MONTH
  LEFT JOIN prices d ON d.symbol = a.symbol AND d.m = a.m - INTERVAL 1 MONTH
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY score DESC NULLS LAST, symbol) <= ceil(count(score) OVER (PARTITION BY m) / 5)
    AND score IS NOT NULL AS held
  FROM choices
), results AS (
  SELECT CAST(m + INTERVAL 1 MONTH AS DATE) AS month, count(score) AS eligible, count(*) FILTER (WHERE held) AS held,
    avg(growth) FILTER (WHERE held) AS growth, avg(growth) FILTER (WHERE score IS NOT NULL) AS all_growth,
    max(growth) FILTER (WHERE symbol = '001') AS index_growth
  FROM ranked GROUP BY m HAVING count(score) > 0
)
SELECT *, product(growth) OVER (ORDER BY month) AS total_growth FROM results
"""


def walk_forward_sma_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the pair of averages that had worked best for a symbol also works in the following year."""
    return strategies.walk_forward(minute_to_daily(_bars(spark, tables_dir)))


WALK_FORWARD_SMA_CROSSOVER_SQL = f"""
WITH {_DAILY}, pairs(fast, slow) AS (VALUES (5, 10), (5, 20), (5, 60), (10, 20), (10, 60), (20, 60)),
long AS (
  SELECT symbol, trade_date, close, fast, slow,
    CASE fast WHEN 5 THEN sma5 WHEN 10 THEN sma10 ELSE sma20 END > CASE slow WHEN 10 THEN sma10 WHEN 20 THEN sma20 ELSE sma60 END AS above
  FROM daily_bars CROSS JOIN pairs
), days AS (
  SELECT *, year(trade_date) AS year, CASE WHEN lag(above) OVER w THEN close / lag(close) OVER w ELSE 1 END AS earned
  FROM long WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY trade_date)
), years AS (
  SELECT symbol, year(trade_date) AS year, arg_max(close, trade_date) AS close FROM daily GROUP BY ALL
), results AS (
  SELECT y.symbol, y.year, d.fast, d.slow, product(earned) FILTER (WHERE d.year < y.year) AS past, coalesce(product(earned) FILTER (WHERE d.year = y.year), 1) AS now
  FROM years y JOIN days d ON d.symbol = y.symbol AND d.year <= y.year GROUP BY ALL
), judged AS (
  SELECT *, max(past) OVER w AS most, max(now) OVER w AS best_growth FROM results WHERE past IS NOT NULL WINDOW w AS (PARTITION BY symbol, year)
), chosen AS (
  SELECT * FROM judged WHERE past >= most * (1 - 1e-9) QUALIFY row_number() OVER (PARTITION BY symbol, year ORDER BY fast, slow) = 1
), held AS (SELECT symbol, year, close / lag(close) OVER (PARTITION BY symbol ORDER BY year) AS hold_growth FROM years)
SELECT symbol, year, fast, slow, past AS past_growth, now AS year_growth, best_growth, hold_growth FROM chosen JOIN held USING (symbol, year)
"""


def daily_stock_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings, distance from the year's high and unusual volume on each tracked stock's latest day."""
    listings = read_table(spark, tables_dir, "listings")
    tracked = tracked_codes(universe_rows(listings, scan_category_doc(read_table(spark, tables_dir, "category_docs"))))
    names = symbol_name_map(listings).join(tracked.withColumnRenamed("symbol", "code"), "code", "left_semi")
    return strategies.screen(minute_to_daily(_bars(spark, tables_dir)), names)


DAILY_STOCK_SCREEN_SQL = f"""
WITH {UNIVERSE_CTE}, {_DAILY}, names AS (
  SELECT code, name FROM unioned WHERE source_rank IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_rank DESC, listing_seq DESC, listing_id DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS back FROM daily_bars
), highs AS (
  SELECT symbol, max(high) AS high, avg(volume) FILTER (WHERE back BETWEEN 2 AND 21) AS usual, count(*) FILTER (WHERE back BETWEEN 2 AND 21) AS n
  FROM numbered WHERE back <= 250 GROUP BY symbol
)
SELECT a.symbol, name, a.trade_date, a.close,
  (SELECT count(*) FROM daily_bars i WHERE i.symbol = '001' AND i.trade_date > a.trade_date) AS days_behind,
  CASE WHEN a.sma5 > a.sma20 AND b.sma5 <= b.sma20 THEN 'up' WHEN a.sma5 < a.sma20 AND b.sma5 >= b.sma20 THEN 'down' ELSE 'none' END AS cross,
  a.close / h.high AS high_ratio, CASE WHEN n = 20 AND usual <> 0 THEN a.volume / usual END AS volume_ratio
FROM numbered a JOIN highs h USING (symbol) LEFT JOIN numbered b ON b.symbol = a.symbol AND b.back = 2 JOIN names ON code = a.symbol
WHERE a.back = 1 AND a.symbol <> '001' AND a.symbol IN (SELECT code FROM universe)
"""


def point_in_time_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each daily bar, so that a test on old days sees only what was known then."""
    return rollup.daily_versions(_clean(spark, tables_dir))


POINT_IN_TIME_DAILY_BARS_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}, clean AS (
  SELECT *, CAST(bar_ts AS DATE) AS trade_date FROM classified WHERE bar_class = 'valid' AND bar_ts IS NOT NULL
), runs AS (SELECT DISTINCT symbol, trade_date, load_run FROM clean), versions AS (
  SELECT *, row_number() OVER w AS version, lead(load_run) OVER w AS next_run FROM runs WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY load_run)
)
SELECT v.symbol, v.trade_date, v.load_run, v.version, v.next_run,
  first(open ORDER BY bar_ts, line_no) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY bar_ts, line_no) FILTER (WHERE close IS NOT NULL) AS close, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
FROM versions v JOIN clean c ON c.symbol = v.symbol AND c.trade_date = v.trade_date AND c.load_run <= v.load_run
GROUP BY ALL
"""
