"""Physical plans: filters and columns reach the Parquet scan, and no Python runs per row."""

from __future__ import annotations

import re

from stridelake.operators import rollups
from stridelake.plans import ingest, quality, reports
from stridelake.sources.tables import read_activities


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_pruning_reach_the_scan(spark, sf_small):
    df = rollups.weekly_kudos_totals(read_activities(spark, sf_small), 2022)
    plan = _plan(df)
    assert "EqualTo(type,Run), GreaterThanOrEqual(start_date,2022-01" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scanned.split(",")) == [
        "kudos_count", "start_date", "type", "workout_type"]


def test_no_python_evaluation_in_jobs(spark, sf_small):
    jobs = [reports.monthly_statistics(spark, sf_small),
            reports.kudos_by_time_and_place(spark, sf_small),
            quality.validate_staged_batch(spark, sf_small),
            quality.weekly_anomaly_backtest(spark, sf_small),
            ingest.flatten_activity_pages(spark, sf_small),
            ingest.load_staging_batch(spark, sf_small)]
    for df in jobs:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rollups_aggregate_partially_before_the_shuffle(spark, sf_small):
    plan = _plan(rollups.monthly_summary(read_activities(spark, sf_small), by=["athlete_id"]))
    assert "partial_sum" in plan and "partial_avg" in plan
