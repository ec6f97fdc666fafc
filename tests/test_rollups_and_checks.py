"""Rollups and checks on small invented inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from stridelake.operators import checks, rollups
from tests.rows import facts


def test_monthly_summary_single_run(spark):
    df = facts(spark, [{"distance": 4022.5, "kudos_count": 7, "moving_time": 1800.0,
                        "athlete_count": 1, "total_elevation_gain": 10}])
    r = rollups.monthly_summary(df).collect()[0]
    assert r.activity_month == dt.date(2022, 3, 1)
    assert r.total_miles_ran == 3 and r.avg_kudos == 7.0 and r.std_kudos is None
    assert r.total_running_time_hours == 1  # 0.5 rounds half away from zero


def test_only_exact_run_type_counts(spark):
    df = facts(spark, [{"type": "Run", "distance": 1609.0}, {"type": "run", "distance": 1609.0},
                       {"type": "Run ", "distance": 1609.0}, {"type": "Ride", "distance": 1609.0}])
    assert rollups.monthly_statistics(df).collect()[0].total_miles_ran == 1


def test_week_52_and_week_by_date(spark):
    df = facts(spark, [{"start_date": dt.datetime(2022, 1, 1, 9), "kudos_count": 3},
                       {"start_date": dt.datetime(2022, 12, 27, 9), "kudos_count": 4}])
    totals = rollups.weekly_kudos_totals(df, 2022).collect()
    assert [(r.week_of_year, r.total_kudos) for r in totals] == [(52, 7)]
    by_date = rollups.weekly_kudos_change_by_date(df, 2022).orderBy("week_of_year").collect()
    assert [r.week_of_year for r in by_date] == [dt.date(2021, 12, 27), dt.date(2022, 12, 26)]


def test_percent_change_example(spark):
    weeks = {1: 10, 2: 15, 5: 6, 6: 0, 7: 5}
    rows = [{"start_date": dt.datetime(2022, 1, 3) + dt.timedelta(weeks=w - 1), "kudos_count": k,
             "workout_type": "1"} for w, k in weeks.items()]
    out = rollups.weekly_kudos_change(facts(spark, rows), 2022).orderBy("week_of_year").collect()
    assert [r.week_of_year for r in out] == [1, 2, 5, 6, 7]
    assert [r.percent_kudos_change for r in out] == [0, 50, -60, -100, 0]
    assert out[0].previous_week_total_kudos is None


def test_dashboard_cells(spark):
    df = facts(spark, [{"lat": -0.4, "lng": 2.9, "kudos_count": None},
                       {"lat": None, "lng": None, "kudos_count": 3}])
    out = {(r.lat_cell, r.lng_cell): r for r in rollups.kudos_by_time_and_place(df).collect()}
    assert out[(-1, 2)].total_kudos is None and out[(-1, 2)].activity_count == 1
    assert out[(None, None)].avg_kudos == 3.0


def test_duplicate_check_counts_keys(spark):
    df = facts(spark, [{"id": i} for i in ["1", "1", "1", "2", None, None]])
    r = checks.duplicate_check(df).collect()[0]
    assert (r.duplicate_key_count, r.passed, r.severity) == (2, False, "warn")


def _weeks(counts, kudos=None):
    rows = []
    for w, n in enumerate(counts):
        for i in range(n):
            k = kudos[w][i] if kudos else 1
            rows.append({"start_date": dt.datetime(2022, 1, 3) + dt.timedelta(weeks=w), "kudos_count": k})
    return rows


@pytest.mark.parametrize("batch,z,passed", [(5, 0.5, True), (8, 2.0, False)])
def test_count_zscore(spark, batch, z, passed):
    history = facts(spark, _weeks([2, 4, 6]))
    staged = facts(spark, [{}] * batch)
    r = checks.activity_count_zscore(history, staged).collect()[0]
    assert r.two_sized_zscore == pytest.approx(z) and r.passed is passed


def test_count_zscore_without_spread_fails(spark):
    for history in ([{}], _weeks([3, 3])):
        r = checks.activity_count_zscore(facts(spark, history), facts(spark, [{}])).collect()[0]
        assert r.two_sized_zscore is None and r.passed is False


def test_kudos_zscore(spark):
    history = facts(spark, _weeks([1, 3, 1], [[10], [20, 20, 20], [30]]))
    staged = facts(spark, [{"kudos_count": 35}])
    r = checks.kudos_avg_zscore(history, staged).collect()[0]
    assert r.two_sized_zscore == pytest.approx(1.5) and r.passed is True


@pytest.mark.parametrize("comparator,left,right,expected", [
    ("equals", None, None, True), ("equals", 1, None, False), ("not_equal", 1, 2, True),
    ("not_equals", 1, 1, False), ("greater", None, 1, False), ("greater_equals", 2, 2, True),
    ("less", 1, 2, True), ("less_equals", 3, 2, False)])
def test_compare_scalars(spark, comparator, left, right, expected):
    lq = spark.sql(f"SELECT CAST({'NULL' if left is None else left} AS INT) AS v")
    rq = spark.sql(f"SELECT CAST({'NULL' if right is None else right} AS INT) AS v")
    assert checks.compare_scalars(spark, lq, rq, comparator).collect()[0].passed is expected


def test_compare_scalars_empty_and_unknown(spark):
    empty = spark.sql("SELECT 1 AS v WHERE false")
    assert checks.compare_scalars(spark, empty, "SELECT NULL", "equals").collect()[0].passed
    with pytest.raises(ValueError):
        checks.compare_scalars(spark, "SELECT 1", "SELECT 1", "bigger")


def test_severity_gate(spark):
    def gate(rows):
        df = spark.createDataFrame(rows, "passed boolean, severity string")
        r = checks.severity_gate(df).collect()[0]
        return r.failed_checks, r.halt
    assert gate([(True, "halt")]) == (0, False)
    assert gate([(False, "warn")]) == (1, False)
    assert gate([(False, "halt"), (True, "warn")]) == (1, True)


def test_validation_report_shape(spark):
    history = facts(spark, _weeks([2, 4, 6]))
    report = checks.validate_staged_batch(spark, history, facts(spark, [{}] * 5)).collect()
    assert [r.check_name for r in report] == list(checks.DEFAULT_CHECKS)
    assert all(r.severity == "warn" and r.message for r in report)


def test_backtest_first_weeks_have_no_score(spark):
    out = checks.weekly_anomaly_backtest(facts(spark, _weeks([2, 4, 6, 4]))).collect()
    assert [r.count_zscore for r in out[:2]] == [None, None]
    assert out[2].count_zscore == pytest.approx(abs(6 - 3) / (2 ** 0.5))
    assert out[0].count_passed is False
