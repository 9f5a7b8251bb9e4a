"""Analyses of the stored bars: returns, market beta, a backtest, gaps, volume over the day, industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.jobs.sql_parts import CLASSIFIED_BARS_CTE, DAILY_FROM_CLASSIFIED_CTE, UNIVERSE_CTE
from candlestack.operators import activity, returns
from candlestack.operators.quality import clean_minute_bars
from candlestack.operators.rollup import daily_ohlcv, drop_incomplete_days
from candlestack.operators.universe import universe_rows
from candlestack.plans.daily import minute_to_daily
from candlestack.sources.category_doc import scan_category_doc
from candlestack.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete_days(daily_ohlcv(clean_minute_bars(_bars(spark, tables_dir))))


_DAILY = f"{CLASSIFIED_BARS_CTE}, {DAILY_FROM_CLASSIFIED_CTE}"


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return and log return of every symbol from its previous daily bar."""
    return returns.daily_returns(_daily(spark, tables_dir))


DAILY_RETURNS_SQL = f"""
WITH {_DAILY}, moved AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth FROM daily
)
SELECT symbol, trade_date, close, growth - 1 AS simple_return, CASE WHEN growth > 0 THEN ln(growth) END AS log_return FROM moved
"""


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each symbol follows the market index."""
    return returns.market_beta(_daily(spark, tables_dir))


MARKET_BETA_SQL = f"""
WITH {_DAILY}, pairs AS (
  SELECT a.symbol, a.close / lag(a.close) OVER w - 1 AS own, m.close / lag(m.close) OVER w - 1 AS market
  FROM daily a JOIN daily m ON m.symbol = '001' AND m.trade_date = a.trade_date AND a.symbol <> '001'
  WINDOW w AS (PARTITION BY a.symbol ORDER BY a.trade_date)
)
SELECT symbol, count(own) AS returns,
  CASE WHEN min(market) < max(market) THEN covar_samp(own, market) / var_samp(market) END AS beta,
  CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM pairs GROUP BY symbol
"""


def backtest_sma_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol held only while its 5-day average is above its 20-day average, against holding it throughout."""
    return returns.backtest_crossover(minute_to_daily(_bars(spark, tables_dir)))


BACKTEST_SMA_CROSSOVER_SQL = f"""
WITH {_DAILY}, held AS (
  SELECT symbol, trade_date, close, close / lag(close) OVER w AS growth, coalesce(lag(sma5 > sma20) OVER w, false) AS invested
  FROM daily_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), valued AS (
  SELECT *, invested AND NOT coalesce(lag(invested) OVER w, false) AS entry,
    product(CASE WHEN invested THEN growth ELSE 1 END) OVER w AS value
  FROM held WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), peaks AS (
  SELECT *, greatest(1, max(value) OVER (PARTITION BY symbol ORDER BY trade_date)) AS peak FROM valued
)
SELECT symbol, count(*) AS days, count(*) FILTER (WHERE invested) AS invested_days, count(*) FILTER (WHERE entry) AS entries,
  arg_max(value, trade_date) AS strategy_growth, arg_max(close, trade_date) / arg_min(close, trade_date) AS hold_growth,
  max(1 - value / peak) AS max_drawdown
FROM peaks GROUP BY symbol
"""


def gap_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days on which a symbol has no clean bar."""
    return activity.gap_days(_bars(spark, tables_dir))


GAP_DAYS_REPORT_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}, stored AS (
  SELECT symbol, CAST(bar_ts AS DATE) AS day, bool_or(bar_class = 'valid') AS clean
  FROM classified WHERE bar_ts IS NOT NULL GROUP BY ALL
), trading AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM stored WHERE symbol = '001'),
missing AS (
  SELECT f.symbol, t.day, t.n, s.day IS NOT NULL AS has_stored_bars,
    t.n - row_number() OVER (PARTITION BY f.symbol ORDER BY t.n) AS island
  FROM (SELECT symbol, min(day) AS first FROM stored GROUP BY symbol) f JOIN trading t ON t.day >= f.first
  LEFT JOIN stored s ON s.symbol = f.symbol AND s.day = t.day
  WHERE NOT coalesce(s.clean, false)
)
SELECT symbol, day AS trade_date, has_stored_bars, min(day) OVER w AS gap_start, count(*) OVER w AS gap_days
FROM missing WINDOW w AS (PARTITION BY symbol, island)
"""


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each symbol's volume in every minute of the day."""
    return activity.volume_profile(_bars(spark, tables_dir))


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}, minutes AS (
  SELECT symbol, strftime(bar_ts, '%H:%M') AS minute, count(DISTINCT CAST(bar_ts AS DATE)) AS days, CAST(sum(volume) AS BIGINT) AS volume
  FROM classified WHERE bar_class = 'valid' AND bar_ts IS NOT NULL AND volume IS NOT NULL GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol) AS share,
  sum(volume) OVER (PARTITION BY symbol ORDER BY minute) / sum(volume) OVER (PARTITION BY symbol) AS cumulative_share
FROM minutes
"""


def sector_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market breadth, average move and traded value per industry and day."""
    categories = scan_category_doc(read_table(spark, tables_dir, "category_docs"))
    universe = universe_rows(read_table(spark, tables_dir, "listings"), categories)
    return activity.sector_summary(_bars(spark, tables_dir), activity.stock_sectors(universe, categories))


SECTOR_DAILY_SUMMARY_SQL = f"""
WITH {_DAILY}, {UNIVERSE_CTE}, sectors AS (
  SELECT code AS symbol, exchange, category FROM universe WHERE code <> '001'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_rank DESC, listing_seq DESC, listing_id DESC) = 1
), moved AS (
  SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth FROM daily
), traded AS (
  SELECT symbol, CAST(bar_ts AS DATE) AS trade_date, sum(amount) AS amount FROM classified WHERE bar_class = 'valid' GROUP BY ALL
)
SELECT s.exchange, s.category, m.trade_date, any_value(c.category_name) AS category_name, count(*) AS symbols,
  count(*) FILTER (WHERE growth > 1) AS advancers, count(*) FILTER (WHERE growth < 1) AS decliners,
  avg(growth) AS mean_growth, sum(t.amount) AS traded_value
FROM moved m JOIN sectors s USING (symbol) JOIN traded t ON t.symbol = m.symbol AND t.trade_date = m.trade_date
LEFT JOIN categories c ON c.exchange = s.exchange AND c.category = s.category
GROUP BY s.exchange, s.category, m.trade_date
"""
