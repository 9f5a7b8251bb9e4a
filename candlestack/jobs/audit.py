"""Data-quality and coverage reports over the stored minute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.jobs.sql_parts import BAR_TS_SQL, CLASSIFIED_BARS_CTE
from candlestack.operators import audits as A
from candlestack.sources.tables import read_table


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def timestamp_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each symbol's stored times are written, and how many cannot be read."""
    return A.timestamp_format_audit(_bars(spark, tables_dir))


TIMESTAMP_FORMAT_AUDIT_SQL = rf"""
WITH f AS (
  SELECT symbol,
    CASE WHEN ts IS NULL THEN 'null'
         WHEN regexp_full_match(trim(ts), '[0-9]+') THEN 'digits'
         WHEN regexp_full_match(trim(ts), '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN 'float'
         WHEN regexp_full_match(trim(ts), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?') THEN 'datetime'
         ELSE 'other' END AS format,
    {BAR_TS_SQL} AS bar_ts
  FROM minute_bars
)
SELECT symbol, format, count(*) AS lines, count(*) FILTER (WHERE bar_ts IS NULL) AS unreadable
FROM f GROUP BY symbol, format
"""


def checkpoint_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose last stored line is not their latest bar."""
    return A.checkpoint_mismatch(_bars(spark, tables_dir))


CHECKPOINT_MISMATCH_SQL = f"""
WITH p AS (SELECT symbol, line_no, {BAR_TS_SQL} AS bar_ts FROM minute_bars),
s AS (SELECT symbol, max(line_no) AS last_line_no, max(bar_ts) AS max_ts FROM p GROUP BY symbol),
l AS (SELECT DISTINCT p.symbol, p.bar_ts AS last_line_ts FROM p JOIN s ON p.symbol = s.symbol AND p.line_no = s.last_line_no)
SELECT s.symbol, s.last_line_no, l.last_line_ts, s.max_ts FROM s JOIN l USING (symbol)
WHERE l.last_line_ts IS NULL OR l.last_line_ts IS DISTINCT FROM s.max_ts
"""


def duplicate_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes held by more than one stored line of a symbol, and whether they disagree."""
    return A.duplicate_bar_report(_bars(spark, tables_dir))


DUPLICATE_BAR_REPORT_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}, d AS (
  SELECT DISTINCT symbol, line_no, bar_ts, open, high, low, close, volume, amount FROM classified WHERE bar_ts IS NOT NULL
)
SELECT symbol, bar_ts, count(DISTINCT line_no) AS lines,
  count(DISTINCT (open, high, low, close, volume, amount)) AS versions
FROM d GROUP BY symbol, bar_ts HAVING count(DISTINCT line_no) > 1
"""


def late_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines that arrived after a later bar of the same symbol."""
    return A.late_bar_report(_bars(spark, tables_dir))


LATE_BAR_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT symbol, line_no, {BAR_TS_SQL} AS bar_ts, load_run FROM minute_bars),
r AS (
  SELECT *, max(bar_ts) OVER (PARTITION BY symbol ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM p
)
SELECT symbol, line_no, bar_ts, prior_max_ts, load_run FROM r WHERE bar_ts < prior_max_ts
"""


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and density of each stored symbol's clean minute history."""
    return A.history_coverage(_bars(spark, tables_dir))


HISTORY_COVERAGE_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}
SELECT symbol,
  min(bar_ts) FILTER (WHERE bar_class = 'valid') AS first_ts,
  max(bar_ts) FILTER (WHERE bar_class = 'valid') AS last_ts,
  count(DISTINCT CAST(bar_ts AS DATE)) FILTER (WHERE bar_class = 'valid') AS days,
  count(bar_ts) FILTER (WHERE bar_class = 'valid') AS bars
FROM classified GROUP BY symbol
"""


def approx_active_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of symbols with clean bars on each calendar day."""
    return A.approx_active_symbols_per_day(_bars(spark, tables_dir))


def approx_minute_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of clean minute volume per symbol."""
    return A.approx_minute_volume_quantiles(_bars(spark, tables_dir))


# Exact counterparts of the approximate reports, used to bound their error.
EXACT_ACTIVE_SYMBOLS_PER_DAY_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}
SELECT CAST(bar_ts AS DATE) AS trade_date, count(DISTINCT symbol) AS symbols
FROM classified WHERE bar_class = 'valid' AND bar_ts IS NOT NULL GROUP BY 1
"""

CLEAN_VOLUMES_SQL = f"""
WITH {CLASSIFIED_BARS_CTE}
SELECT symbol, volume FROM classified WHERE bar_class = 'valid' AND volume IS NOT NULL
"""
