"""Jobs over folders of minute CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators.quality import invalid_bar_report
from candlestack.plans.daily import minute_to_daily
from candlestack.sinks.daily import read_daily_bars, write_daily_bars
from candlestack.sinks.store import MinuteStore, stage
from candlestack.sources.minute_csv import scan_minute_csv


def convert_minute_lines(files: DataFrame, daily_path: str, work_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Daily bars of every readable minute file, written per symbol, and invalid-bar warnings.

    Unreadable files give no rows and do not stop the others.  The lines are
    parsed once and kept under ``work_dir``, as are the per-symbol warnings.
    Returns the written daily bars read back and the warnings.
    """
    bars = stage(scan_minute_csv(files), f"{work_dir}/bars")
    write_daily_bars(minute_to_daily(bars), daily_path, fmt)
    return read_daily_bars(files.sparkSession, daily_path, fmt), stage(invalid_bar_report(bars), f"{work_dir}/warnings")


def import_minute_lines(files: DataFrame, store: MinuteStore) -> None:
    """Load readable minute files into the store, replacing the symbols they hold.

    ``ts`` is kept as written and ``load_run`` is null, since no fetch run
    wrote these lines.  Loading the same files again replaces rather than
    duplicates them.
    """
    bars = scan_minute_csv(files).withColumn("load_run", F.lit(None).cast("bigint"))
    store.replace_symbols(bars)
