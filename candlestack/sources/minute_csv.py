"""Minute CSV files, one ``{code}_min.csv`` per symbol, as a table of lines.

Headers name the columns in any order (``ts, Open, High, Low, Close, Volume``
plus vendor extras such as ``Amount``), so every file is bound by its own
header rather than by position.  Work is on a table of
``(file_name, line_no, line)``: it can come from a folder of files
(:func:`read_minute_folder`) or from a table that already holds the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.functions import parse_bar_timestamp, symbol_from_path
from candlestack.operators.joins import broadcast_if_small
from candlestack.operators.sequence import with_sequence

# Header names of the columns a minute file can hold, and their stored names.
CSV_COLUMNS = {
    "ts": "ts",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Amount": "amount",
}
DOUBLE_COLUMNS = ("Open", "High", "Low", "Close", "Amount")
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_lines(text: DataFrame, file_col: Column) -> DataFrame:
    """Number the lines of a ``spark.read.text`` result per file, from 1, in file order.

    A line's order is its split's start offset, then its position within the
    split, so each split is one numbering bucket and a large file is numbered
    by many tasks.
    """
    raw = text.select(
        file_col.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    numbered = with_sequence(
        raw, ["_block", "_rid"], "line_no", partition_by=["file_name"], start=1, bucket=F.col("_block")
    )
    return numbered.select("file_name", "line_no", "line")


def read_minute_folder(spark: SparkSession, path: str, pattern: str = "*_min.csv") -> DataFrame:
    """Lines of the files in ``path`` (not recursive) as ``(file_name, line_no, line)``."""
    text = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "false").text(path)
    return number_lines(text, F.col("_metadata.file_name"))


def clean_lines(files: DataFrame) -> DataFrame:
    """Lines of minute files only, with the symbol, and without BOM or trailing CR."""
    line = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    return (
        files.withColumn("symbol", symbol_from_path("file_name"))
        .filter(F.col("symbol").isNotNull())
        .select("file_name", "symbol", "line_no", line.alias("line"))
    )


def _bound_lines(files: DataFrame) -> tuple[DataFrame, bool]:
    """Data lines joined to their file's header, each known field picked by name.

    There is one header per file, so the header side is broadcast once its
    count shows it is small; a file with a third of all lines then causes no
    skewed shuffle.  Returns the bound lines and whether the headers were
    small, which bounds every per-file table as well.
    """
    lines = clean_lines(files)
    headers, small = broadcast_if_small(
        lines.filter(F.col("line_no") == 1).select("file_name", F.split(F.col("line"), ",", -1).alias("header"))
    )
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "symbol", "line_no", F.split(F.col("line"), ",", -1).alias("fields")
    )
    bound = data.join(headers, "file_name", "left")
    for name in CSV_COLUMNS:
        idx = F.array_position(F.col("header"), name)
        raw = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
        bound = bound.withColumn(f"_f_{name}", raw)
    return bound, small


def _is_number(c: Column) -> Column:
    return c.rlike(NUMBER)


def _whole(c: Column) -> Column:
    """A number without a fraction as BIGINT, exact to the last digit."""
    return c.try_cast("decimal(38,9)").try_cast("bigint")


def _line_problems(bound: DataFrame) -> Column:
    """True for a data line that makes its file unreadable."""
    has_ts = F.array_contains(F.col("header"), "ts")
    bad = F.size("fields") != F.size("header")
    for name in DOUBLE_COLUMNS:
        f = F.col(f"_f_{name}")
        bad = bad | (F.coalesce(f != "", F.lit(False)) & ~F.coalesce(_is_number(f), F.lit(False)))
    vol = F.col("_f_Volume")
    vol_num = vol.try_cast("double")
    whole = _is_number(vol) & (vol_num == F.floor(vol_num)) & (vol.try_cast("decimal(38,9)") == _whole(vol))
    bad = bad | (F.coalesce(vol != "", F.lit(False)) & ~F.coalesce(whole, F.lit(False)))
    bad = bad | (has_ts & parse_bar_timestamp(F.col("_f_ts")).isNull())
    return F.coalesce(bad, F.lit(True))


def quarantine_report(files: DataFrame) -> DataFrame:
    """One row per unreadable minute file: its symbol, offending line count and first one.

    A file is unreadable when its header has no ``ts`` column or a data line
    has the wrong field count, a price or amount that is not a number, a
    volume that is not a whole number, or an unreadable time.  Files without
    data lines are never unreadable.
    """
    bound, _ = _bound_lines(files)
    return _report(bound)


def _report(bound: DataFrame) -> DataFrame:
    bound = bound.withColumn("_bad", _line_problems(bound))
    per_file = bound.groupBy("file_name", "symbol").agg(
        F.count(F.when(F.col("_bad"), 1)).alias("bad_lines"),
        F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("first_bad_line"),
        F.max(F.array_contains(F.col("header"), "ts").cast("int")).alias("_has_ts"),
    )
    corrupt = (F.col("bad_lines") > 0) | (F.coalesce(F.col("_has_ts"), F.lit(0)) == 0)
    return per_file.filter(corrupt).select("symbol", F.col("bad_lines").cast("bigint"), "first_bad_line")


def scan_minute_csv(files: DataFrame) -> DataFrame:
    """Bars of every readable minute file, values bound by header name.

    ``ts`` stays text; prices and amount are DOUBLE, volume BIGINT (``3.0``
    reads as 3).  Empty fields and columns missing from a header are null.
    Unreadable files (see :func:`quarantine_report`) give no rows.
    """
    bound, small = _bound_lines(files)
    corrupt = _report(bound).select("symbol")
    # At most one row per file, so small whenever the headers were.
    readable = bound.join(F.broadcast(corrupt) if small else corrupt, "symbol", "left_anti")

    def num(name: str) -> Column:
        return F.nullif(F.col(f"_f_{name}"), F.lit("")).try_cast("double")

    return readable.select(
        "symbol",
        "line_no",
        F.nullif(F.col("_f_ts"), F.lit("")).alias("ts"),
        num("Open").alias("open"),
        num("High").alias("high"),
        num("Low").alias("low"),
        num("Close").alias("close"),
        _whole(F.nullif(F.col("_f_Volume"), F.lit(""))).alias("volume"),
        num("Amount").alias("amount"),
    )


def corrupt_file_lines(files: DataFrame) -> DataFrame:
    """All lines of the unreadable files, unchanged, to be set aside."""
    corrupt = quarantine_report(files).select("symbol")
    tagged = files.withColumn("symbol", symbol_from_path("file_name"))
    return tagged.join(corrupt, "symbol", "left_semi").drop("symbol")


def scan_minute_folder(spark: SparkSession, path: str) -> DataFrame:
    """Bars of every readable ``*_min.csv`` file in a folder (see :func:`scan_minute_csv`)."""
    return scan_minute_csv(read_minute_folder(spark, path))


def quarantine_corrupt_symbols(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Set the unreadable files' lines aside under ``quarantine_path`` and report them.

    The files' symbols get no stored rows from this load, so the next plan
    gives them a full reload; all other symbols carry on.
    """
    corrupt_file_lines(files).write.mode("errorifexists").parquet(quarantine_path)
    return quarantine_report(files)
