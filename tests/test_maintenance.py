"""Store maintenance and snapshots, checked against SQL and by failure cases."""

import datetime as dt

import pytest

from candlestack.jobs import maintenance
from candlestack.session import new_work_dir
from candlestack.sinks import snapshots
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (maintenance.compact_symbol_history, maintenance.COMPACT_SYMBOL_HISTORY_SQL),
    (maintenance.dedupe_repeated_lines, maintenance.DEDUPE_REPEATED_LINES_SQL),
    (maintenance.snapshot_tables, maintenance.SNAPSHOT_TABLES_SQL),
    (maintenance.restore_snapshot, maintenance.RESTORE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_snapshot_name_is_never_reused(spark):
    df = spark.createDataFrame([(1,)], "x int")
    root = new_work_dir(spark, "snapshots")
    when = dt.datetime(2026, 12, 31, 15, 32, 13)
    snapshots.snapshot_tables({"t": df}, root, when)
    with pytest.raises(Exception):
        snapshots.snapshot_tables({"t": df}, root, when)


def test_snapshot_without_manifest_is_refused(spark):
    df = spark.createDataFrame([(1,)], "x int")
    root = new_work_dir(spark, "snapshots")
    folder = f"{root}/20261231_000000"
    df.write.parquet(f"{folder}/t")
    with pytest.raises(ValueError):
        snapshots.restore_snapshot(spark, folder, new_work_dir(spark, "restored"))
