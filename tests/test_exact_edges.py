"""Odd text, very large numbers and failures at the edges of the market operators; all inputs are invented."""

import pytest
from pyspark.sql import functions as F

from candlestack.functions import parse_bar_timestamp
from candlestack.functions.timestamps import _other_notation, timestamp_format
from candlestack.operators import rollup
from candlestack.operators.indicators import ema
from candlestack.operators.universe import filter_numeric_codes
from candlestack.plans import ingest as P
from candlestack.session import new_work_dir
from candlestack.sinks.store import MinuteStore
from candlestack.sources.minute_csv import quarantine_report, scan_minute_csv


def test_times_with_other_white_space_are_unreadable(spark):
    nanos = "1704186060000000000"
    good = [nanos, f" {nanos} ", "1.70418606e18", "2024-01-02 09:01:00"]
    bad = [f"\t{nanos}", f"{nanos}\n", f"{nanos}\r", "1.70418606e18\n", "2024-01-02 09:01:00\n", f"+{nanos}", f"-{nanos}", "17:04", ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "ts string")
    found = {r.ts: (r.at is not None, r.format) for r in rows.select("ts", parse_bar_timestamp("ts").alias("at"), timestamp_format("ts").alias("format")).collect()}
    assert all(found[t][0] and found[t][1] != "other" for t in good)
    assert all(found[t] == (False, "other") for t in bad)


def test_codes_are_digits_to_the_end(spark):
    rows = [("stock", c) for c in ("0050", "0050\n", "1101\r\n", "٣٤", "", "12A")]
    assert [r.code for r in filter_numeric_codes(spark.createDataFrame(rows, "kind string, code string")).collect()] == ["0050"]


def test_volumes_keep_all_digits(spark):
    head = "ts,Volume"
    volumes = {"a": ["9007199254740993", "9223372036854775807", "3.0", "1e3", ""], "b": ["9223372036854775808"], "c": ["9007199254740993.5"]}
    lines = [(f"{name}_min.csv", 1, head) for name in volumes]
    lines += [(f"{name}_min.csv", i, f"1704186060000000000,{v}") for name, own in volumes.items() for i, v in enumerate(own, 2)]
    files = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = {r.line_no: r.volume for r in scan_minute_csv(files).collect()}
    assert found == {2: 9007199254740993, 3: 9223372036854775807, 4: 3, 5: 1000, 6: None}
    assert sorted(r.symbol for r in quarantine_report(files).collect()) == ["b", "c"]


@pytest.mark.parametrize("span,rows", [(5, 330), (60, 3700)])
def test_the_ema_reaches_back_over_all_blocks(spark, span, rows):
    # three blocks or more; the first close is so large that it outweighs all later ones for good
    closes = [1e250, *(100.0 + i % 7 for i in range(rows))]
    daily = spark.createDataFrame([("0050", i, c) for i, c in enumerate(closes)], "symbol string, trade_date int, close double")
    found = [r[f"ema{span}"] for r in ema(daily, [span], rounded=False).orderBy("trade_date").collect()]
    decay, total, weight = (span - 1) / (span + 1), 0.0, 0.0
    for close, value in zip(closes, found):
        total, weight = total * decay + close, weight * decay + 1
        assert value == pytest.approx(total / weight, rel=1e-9)


def test_the_ingest_error_outlives_a_failed_rebuild(spark, monkeypatch):
    def fails(what):
        def stop(*args, **kwargs):
            raise RuntimeError(what)

        return stop

    monkeypatch.setattr(P, "ingest_minute_bars", fails("no responses"))
    monkeypatch.setattr(P, "rebuild_daily", fails("no daily table"))
    store = MinuteStore(spark, new_work_dir(spark, "store"))
    with pytest.raises(RuntimeError, match="no responses") as caught:
        P.daily_update(store, None, None, None, 1, None, "unused", "unused")
    assert str(caught.value.__cause__) == "no daily table"


def test_usual_notations_read_like_the_general_rules(spark):
    # Made-up times, most of them just beside a usual notation.
    texts = [
        "1.70418606e+18", "1.7e+18", "1.e+18", "9.9e+18", "1.704186060000001999e+18", "1.7041860600000019999e+18", "0.5e+18", "1.70418606E+18",
        "1.70 18606e+18", "1.70418606 e+18", "1.-5e+18", "1.+5e+18", "1,70418606e+18", "1.7.4e+18", "1.7x4e+18", "-1.7e+18", "17.0e+17", ".5e+18",
        "2024-01-02 09:01:00", "2024-01-02T09:01:00", "2024-02-30 09:01:00", "2024-01-02 24:01:00", "2024-01-02 09:01:0Z", "2024-01-02 09:01:+1",
        "2024-01-02 09:01: 1", "2024-01-02 0a:01:00", "2024-01-02 09:01:00.5", "2024-1-02 09:01:000", "20-4-01-02 09:01:00", "2024-01-02", "1704-18606", "17041",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "ts string")
    found = rows.select("ts", parse_bar_timestamp("ts").alias("fast"), _other_notation(F.trim("ts")).alias("general")).collect()
    assert [r.ts for r in found if r.fast != r.general] == []
    assert {r.ts for r in found if r.fast is not None} >= {"1.70418606e+18", "1.704186060000001999e+18", "2024-01-02 09:01:00", "17041"}


def test_open_and_close_of_bars_with_odd_times_and_line_numbers(spark):
    # Made-up bars: the first three days mix bars whose place fits into a BIGINT with others.
    rows = [
        ("A", "2024-01-02 09:00:00.5", 1, 1.0), ("A", "2024-01-02 09:00:00", 7, 2.0), ("A", "2024-01-02 09:00:00", 5, 3.0),
        ("A", "2024-01-02 13:30:00", 8, 4.0), ("A", "2024-01-02 13:30:00.000001", 2, 5.0),
        ("A", "2024-01-03 09:00:00", None, 6.0), ("A", "2024-01-03 09:00:00", 0, 7.0), ("A", "2024-01-03 09:00:00", 2**40, 8.0),
        ("A", "2024-01-04 09:00:00", -1, 9.0), ("A", "2024-01-04 09:00:00", 3, 10.0), ("A", "2024-01-04 09:00:01", 2, 11.0),
        ("A", "2024-01-05 09:00:00.25", 2, 12.0), ("A", "2024-01-05 09:00:00.75", 1, 13.0),
    ]
    bars = spark.createDataFrame(rows, "symbol string, ts string, line_no bigint, price double").selectExpr(
        "symbol", "cast(ts as timestamp_ntz) as bar_ts", "line_no", "price as open", "price as high", "price as low", "price as close", "1L as volume"
    )
    got = {r.trade_date.day: (r.open, r.close) for r in rollup.daily_ohlcv(bars).collect()}
    assert got == {2: (3.0, 5.0), 3: (6.0, 8.0), 4: (9.0, 11.0), 5: (12.0, 13.0)}
    short = bars.select("open", rollup._short_place("bar_ts", "line_no").alias("place")).filter("place is not null")
    assert sorted(r.open for r in short.collect()) == [2.0, 3.0, 4.0, 7.0, 10.0, 11.0]
