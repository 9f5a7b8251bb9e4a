"""Minute CSV edge cases on made-up files: header binding, junk files and unreadable lines."""

import os
import tempfile

from candlestack.sources.minute_csv import quarantine_report, read_minute_folder, scan_minute_csv

# Made-up minute files: name -> text.
FILES = {
    "0050_min.csv": "\ufeffts,Open,High,Low,Close,Volume,Amount\r\n"
    "1704186060000000000,10.0,10.5,9.5,10.2,3.0,30.6\r\n"
    "2024-01-02 09:02:00,10.2,10.6,10.1,10.4,,41.6\r\n",
    "1101_min.csv": "ts,Close,Open,High,Low,Amount,Volume,Ticks\n"
    "1.70418606e+18,20.0,19.5,20.5,19.0,400.0,20,7\n",
    "1102_min.csv": "ts,Open,High,Low,Close,Volume,Amount\n",
    "1103_min.csv": "",
    "1104_min.csv": "time,Open,High,Low,Close,Volume,Amount\n1704186060000000000,1,1,1,1,1,1\n",
    "1105_min.csv": "ts,Open,High,Low,Close,Volume,Amount\n"
    "1704186060000000000,1.0,1.5,0.5,1.2,5,6.0\n"
    "1704186120000000000,1.0,1.5x,0.5,1.2,5,6.0\n"
    "1704186180000000000,1.0,1.5\n",
    "1106_min.csv": "ts,Open,High,Low,Close,Volume,Amount\n,1.0,1.5,0.5,1.2,5,6.0\n",
    "1107_min.csv": "ts,Open,High,Low,Close,Volume,Amount\n1704186060000000000,1.0,1.5,0.5,1.2,2.5,6.0\n",
    "1110_day.csv": "ts,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\n",
    "1101_min.csv.bak": "ts,Open\n1,2\n",
    "1101_min.txt": "ts,Open\n1,2\n",
}


def _folder():
    d = tempfile.mkdtemp(prefix="minute-csv-")
    for name, text in FILES.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return d


def test_folder_scan_binds_by_header(spark):
    lines = read_minute_folder(spark, _folder())
    rows = {(r.symbol, r.line_no): r for r in scan_minute_csv(lines).collect()}
    assert set(rows) == {("0050", 2), ("0050", 3), ("1101", 2)}
    a = rows[("0050", 2)]
    assert (a.ts, a.open, a.high, a.low, a.close, a.volume, a.amount) == (
        "1704186060000000000", 10.0, 10.5, 9.5, 10.2, 3, 30.6,
    )
    assert rows[("0050", 3)].volume is None and rows[("0050", 3)].ts == "2024-01-02 09:02:00"
    b = rows[("1101", 2)]
    assert (b.open, b.high, b.low, b.close, b.volume, b.amount) == (19.5, 20.5, 19.0, 20.0, 20, 400.0)


def test_unreadable_files_are_reported(spark):
    lines = read_minute_folder(spark, _folder())
    got = {r.symbol: (r.bad_lines, r.first_bad_line) for r in quarantine_report(lines).collect()}
    assert got == {"1104": (0, None), "1105": (2, 3), "1106": (1, 2), "1107": (1, 2)}


def test_line_numbers_follow_file_order(spark):
    lines = read_minute_folder(spark, _folder()).filter("file_name = '1105_min.csv'")
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert [n for n, _ in got] == [1, 2, 3, 4]
    assert got[0][1].startswith("ts,Open")
