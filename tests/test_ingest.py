"""Incremental load: checkpoints, plans, vendor responses and store updates, checked against SQL."""

import pytest

from candlestack.jobs import ingest
from tests.support import assert_same_rows, data_dir, duck

CASES = [
    (ingest.high_water_marks, ingest.HIGH_WATER_MARKS_SQL),
    (ingest.resume_point, ingest.RESUME_POINT_SQL),
    (ingest.plan_incremental_fetch, ingest.PLAN_INCREMENTAL_FETCH_SQL),
    (ingest.unnest_bar_batches, ingest.UNNEST_BAR_BATCHES_SQL),
    (ingest.batch_validation, ingest.BATCH_VALIDATION_SQL),
    (ingest.conform_to_stored_schema, ingest.CONFORM_TO_STORED_SCHEMA_SQL),
    (ingest.select_planned_bars, ingest.SELECT_PLANNED_BARS_SQL),
    (ingest.update_summary, ingest.UPDATE_SUMMARY_SQL),
    (ingest.append_minute_bars, ingest.APPEND_MINUTE_BARS_SQL),
    (ingest.replace_symbol_history, ingest.REPLACE_SYMBOL_HISTORY_SQL),
    (ingest.ingest_minute_bars, ingest.INGEST_MINUTE_BARS_SQL),
    (ingest.daily_update, ingest.DAILY_UPDATE_SQL),
    (ingest.refresh_daily_bars, ingest.REFRESH_DAILY_BARS_SQL),
    (ingest.plan_fetch_with_reloads, ingest.PLAN_FETCH_WITH_RELOADS_SQL),
    (ingest.upsert_delivered_days, ingest.UPSERT_DELIVERED_DAYS_SQL),
    (ingest.lines_per_run, ingest.LINES_PER_RUN_SQL),
    (ingest.redelivered_bars, ingest.REDELIVERED_BARS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)
