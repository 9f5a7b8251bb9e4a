"""Minute CSV files and written tables, checked against SQL and by round trip."""

import math

import pytest

from candlestack.jobs import files
from tests.support import data_dir, duck


def _fmt(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ""
    return repr(float(v)) if isinstance(v, float) else str(v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_minute_csv_round_trip(spark, scale):
    d = data_dir(scale)
    rows = duck(d).execute(
        "SELECT DISTINCT symbol, line_no, ts, open, high, low, close, volume, amount FROM minute_bars"
    ).fetchall()
    by_symbol = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_symbol.setdefault(r[0], []).append(r)
    want = set()
    for sym, lines in by_symbol.items():
        name = f"{sym}_min.csv"
        want.add((name, 1, "ts,Open,High,Low,Close,Volume,Amount"))
        for i, r in enumerate(lines, start=2):
            fields = [r[2] or ""] + [_fmt(v) for v in r[3:7]] + [_fmt(r[7]), _fmt(r[8])]
            want.add((name, i, ",".join(fields)))
    got = {(r.file_name, r.line_no, r.line) for r in files.export_minute_csv(spark, d).collect()}
    assert got == want


def test_symbol_from_path_cases(spark):
    from pyspark.sql import functions as F

    from candlestack.functions import symbol_from_path

    names = ["1106_min.csv", "0050_min.csv", "1110_day.csv", "1101_min.csv.bak", "1101_min.txt", "1101_MIN.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = dict(df.select("file_name", symbol_from_path(F.col("file_name")).alias("s")).collect())
    assert got == {
        "1106_min.csv": "1106",
        "0050_min.csv": "0050",
        "1110_day.csv": None,
        "1101_min.csv.bak": None,
        "1101_min.txt": None,
        "1101_MIN.csv": None,
    }
