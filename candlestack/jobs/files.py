"""Jobs over minute CSV files and written tables: scans, conversions, exports, daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions import symbol_from_path as _symbol_from_path
from candlestack.jobs.sql_parts import DAILY_FROM_CLASSIFIED_CTE, MINUTE_FILE_LINES_CTE, classified_cte
from candlestack.plans.daily import minute_to_daily as _minute_to_daily
from candlestack.plans.files import convert_minute_lines, import_minute_lines
from candlestack.session import new_work_dir
from candlestack.sinks.daily import read_daily_bars
from candlestack.sinks.daily import write_daily_bars as _write_daily_bars
from candlestack.sinks.exports import daily_csv_lines, minute_csv_lines, write_text_files
from candlestack.sinks.store import MinuteStore
from candlestack.sources import minute_csv
from candlestack.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_files")


def symbol_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file name with the symbol it holds, or null for other files."""
    names = _files(spark, tables_dir).select("file_name").distinct()
    return names.withColumn("symbol", _symbol_from_path("file_name"))


SYMBOL_FROM_PATH_SQL = """
SELECT DISTINCT file_name,
  CASE WHEN suffix(file_name, '_min.csv') THEN left(file_name, length(file_name) - 8) END AS symbol
FROM minute_files
"""


def scan_minute_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the readable minute files, bound by header name."""
    return minute_csv.scan_minute_csv(_files(spark, tables_dir))


SCAN_MINUTE_CSV_SQL = f"""
WITH {MINUTE_FILE_LINES_CTE}
SELECT symbol, line_no, ts, open, high, low, close, volume, amount FROM scanned
"""


def quarantine_corrupt_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable minute files, set aside under the working folder, one row per symbol."""
    return minute_csv.quarantine_corrupt_symbols(_files(spark, tables_dir), new_work_dir(spark, "quarantine"))


QUARANTINE_CORRUPT_SYMBOLS_SQL = f"""
WITH {MINUTE_FILE_LINES_CTE}
SELECT symbol, CAST(bad_lines AS BIGINT) AS bad_lines, first_bad_line FROM mf_corrupt
"""


def convert_minute_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars with averages from every readable minute file, written per symbol."""
    daily_path = new_work_dir(spark, "converted-daily")
    daily, _warnings = convert_minute_lines(_files(spark, tables_dir), daily_path, new_work_dir(spark, "conversion"))
    return daily


CONVERT_MINUTE_FOLDER_SQL = f"""
WITH {MINUTE_FILE_LINES_CTE}, {classified_cte('scanned')}, {DAILY_FROM_CLASSIFIED_CTE}
SELECT symbol, trade_date, open, high, low, close, volume,
  sma5, sma10, sma20, sma60, ema5, ema10, ema20, ema60
FROM daily_bars
"""


def import_minute_csv_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the legacy minute files into a new stored table; loading again replaces them."""
    store = MinuteStore(spark, new_work_dir(spark, "imported-store"))
    files = _files(spark, tables_dir)
    import_minute_lines(files, store)
    import_minute_lines(files, store)
    return store.read()


IMPORT_MINUTE_CSV_STORE_SQL = f"""
WITH {MINUTE_FILE_LINES_CTE}
SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM scanned
"""


def export_minute_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute history written back as one CSV text per symbol; its lines."""
    lines = minute_csv_lines(read_table(spark, tables_dir, "minute_bars"))
    path = new_work_dir(spark, "minute-csv")
    write_text_files(lines, path)
    written = spark.read.schema("value string, file_name string").text(path)
    return minute_csv.number_lines(written, F.col("file_name"))


def write_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars written per symbol in date order, read back."""
    path = new_work_dir(spark, "daily")
    _write_daily_bars(_minute_to_daily(read_table(spark, tables_dir, "minute_bars")), path)
    return read_daily_bars(spark, path)


def export_daily_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars with averages written as one ``{symbol}_day.csv`` text per symbol; its lines."""
    lines = daily_csv_lines(_minute_to_daily(read_table(spark, tables_dir, "minute_bars")))
    path = new_work_dir(spark, "daily-csv")
    write_text_files(lines, path)
    written = spark.read.schema("value string, file_name string").text(path)
    return minute_csv.number_lines(written, F.col("file_name"))
