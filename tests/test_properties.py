"""Laws and plan shape: counts add up, replays equal run-by-run SQL, no Python in the plan."""

import contextlib
import io

import pytest

from candlestack.jobs import ingest
from candlestack.jobs.sql_parts import run_cte
from candlestack.plans.daily import minute_to_daily
from candlestack.sources.tables import read_table
from tests.support import data_dir, duck, rows_of_spark, rows_of_sql


def test_flagship_plan_stays_in_the_jvm(spark):
    d = data_dir("sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        minute_to_daily(read_table(spark, d, "minute_bars")).explain()
    plan = out.getvalue()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(symbol" in line, line


def _replay_with_sql(d: str) -> list[tuple]:
    con = duck(d)
    con.execute("CREATE TABLE st AS SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run FROM minute_bars")
    runs = con.execute(
        "SELECT run_id FROM fetch_runs WHERE started_at >= TIMESTAMP '2026-12-17 00:00:00' AND status <> 'failed' "
        "ORDER BY started_at, run_id"
    ).fetchall()
    added = []
    for (run_id,) in runs:
        cte = run_cte(f"SELECT run_id, started_at FROM fetch_runs WHERE run_id = {run_id}", "st")
        new = con.execute(
            f"WITH {cte} SELECT symbol, line_no, ts, open, high, low, close, volume, amount, load_run, action FROM new_lines"
        ).fetchall()
        full = sorted({r[0] for r in new if r[10] == "full"})
        for sym in full:
            con.execute("DELETE FROM st WHERE symbol = ?", [sym])
        for r in new:
            con.execute("INSERT INTO st VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", list(r[:10]))
        added.extend(tuple(r[:10]) for r in new)
    con.execute("CREATE TABLE added AS SELECT * FROM st WHERE false")
    for r in added:
        con.execute("INSERT INTO added VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", list(r))
    return rows_of_sql(con, "SELECT * FROM added")


def test_replay_equals_runs_applied_one_by_one_in_sql(spark):
    d = data_dir("sf0.001")
    got = sorted(rows_of_spark(ingest.replay_fetch_runs(spark, d)))
    assert got == sorted(_replay_with_sql(d))


def test_bucketed_numbering_equals_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from candlestack.operators.sequence import with_sequence

    lines = read_table(spark, data_dir("odd"), "minute_bars").select("symbol", "line_no").distinct()
    numbered = with_sequence(
        lines, ["line_no"], "seq", partition_by=["symbol"], start=5, bucket=F.floor(F.col("line_no") / 13)
    )
    ref = lines.withColumn("seq", (F.row_number().over(Window.partitionBy("symbol").orderBy("line_no")) + 4).cast("bigint"))
    assert sorted(rows_of_spark(numbered)) == sorted(rows_of_spark(ref))
