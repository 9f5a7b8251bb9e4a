"""Reports over the stored minute table, checked against SQL or exact counterparts."""

import math
from collections import defaultdict

import pytest

from candlestack.jobs import audit
from tests.support import assert_same_rows, data_dir, duck, rows_of_sql

CASES = [
    (audit.timestamp_format_audit, audit.TIMESTAMP_FORMAT_AUDIT_SQL),
    (audit.checkpoint_mismatch, audit.CHECKPOINT_MISMATCH_SQL),
    (audit.duplicate_bar_report, audit.DUPLICATE_BAR_REPORT_SQL),
    (audit.late_bar_report, audit.LATE_BAR_REPORT_SQL),
    (audit.history_coverage, audit.HISTORY_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_symbols_within_error(spark, scale):
    d = data_dir(scale)
    exact = dict(rows_of_sql(duck(d), audit.EXACT_ACTIVE_SYMBOLS_PER_DAY_SQL))
    got = {r.trade_date.isoformat(): r.symbols for r in audit.approx_active_symbols_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= round(0.05 * v) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_volume_quantiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    volumes = defaultdict(list)
    for sym, vol in rows_of_sql(duck(d), audit.CLEAN_VOLUMES_SQL):
        volumes[sym].append(vol)
    got = {r.symbol: r for r in audit.approx_minute_volume_quantiles(spark, d).collect()}
    assert set(got) == set(volumes)
    for sym, vals in volumes.items():
        vals.sort()
        n = len(vals)
        assert got[sym].n == n
        for q, value in ((0.5, got[sym].q50), (0.9, got[sym].q90), (0.99, got[sym].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (sym, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (sym, q)


def test_late_bars_across_many_buckets(spark, monkeypatch):
    from candlestack.operators import audits

    monkeypatch.setattr(audits, "LINE_BUCKET", 7)
    d = data_dir("odd")
    assert_same_rows(audit.late_bar_report(spark, d), duck(d), audit.LATE_BAR_REPORT_SQL)
