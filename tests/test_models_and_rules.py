"""Models that read one another, rules on staged rows, and time recorded twice."""

from __future__ import annotations

import datetime as dt

import pytest

from stridelake.operators.rollups import double_recorded_time
from stridelake.plans import quality, reports
from stridelake.sources.storage import VersionedTable, list_dir, new_work_dir
from tests.rows import facts


def test_models_replace_their_tables_and_read_new_rows(spark, sf_small, tmp_path):
    root = new_work_dir(spark, "models")
    first = {"b": "SELECT n + 1 AS n FROM a", "a": "SELECT 1 AS n"}
    assert reports.build_models(spark, sf_small, first, root)["b"].first()[0] == 2
    (tmp_path / "a.sql").write_text("SELECT 10 AS n")
    again = reports.build_models(spark, sf_small, first | {"a": str(tmp_path / "a.sql")}, root)
    assert [r[0] for r in again["b"].collect()] == [11]
    assert VersionedTable(spark, f"{root}/b").read().count() == 1


@pytest.mark.parametrize("models", [
    {"ok": "SELECT 1 AS n", "a": "SELECT count(*) AS n FROM b", "b": "SELECT count(*) AS n FROM a"},
    {"ok": "SELECT 1 AS n", "a": "SELECT * FROM nobody_has_this"},
    {"a": "SELECT count(*) AS n FROM a"}])
def test_models_that_cannot_be_built_write_nothing(spark, sf_small, models):
    root = new_work_dir(spark, "models")
    with pytest.raises(ValueError):
        reports.build_models(spark, sf_small, models, root)
    assert list_dir(spark, root) == []


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_rows_that_break_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    day = quality.read_export_rows(spark, data_dir).selectExpr("max(export_date)").first()[0]
    end = dt.datetime.combine(day, dt.time())

    def broken(r):
        slow = None in (r.average_speed, r.max_speed) or r.average_speed <= r.max_speed
        this_week = r.start_date is None or end - dt.timedelta(7) <= r.start_date < end
        held = {"has_id": r.id is not None, "has_country": r.location_country is not None,
                "started_this_week": this_week, "speeds_fit": slow}
        return [name for name, ok in held.items() if not ok]

    expected = [(*r, broken(r)) for r in quality.staged_batch(spark, data_dir).collect() if broken(r)]
    root = new_work_dir(spark, "rules")
    found = [tuple(r) for r in quality.check_staged_rows(spark, data_dir, work_root=root).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    counts = dict(map(tuple, VersionedTable(spark, f"{root}/broken_rule_counts").read().collect()))
    assert counts == {name: sum(name in r[-1] for r in expected) for name in quality.STAGED_ROW_RULES}


def test_time_recorded_twice(spark):
    def row(athlete, day, hour, minute, seconds):
        return {"athlete_id": athlete, "start_date": dt.datetime(2022, 1, day, hour, minute), "elapsed_time": seconds}

    rows = [row(1, 3, 8, 0, 3600.0), row(1, 3, 8, 30, 900.0), row(1, 3, 8, 50, 2400.0), row(1, 3, 10, 0, 600.0),
            row(2, 3, 8, 0, None), row(2, 3, 8, 0, float("nan")), row(2, 3, 8, 0, -5.0),
            # Runs on into February, where another row lies inside it.
            row(3, 31, 23, 0, 7200.0), {"athlete_id": 3, "start_date": dt.datetime(2022, 2, 1, 0, 30), "elapsed_time": 3600.0}]
    found = {r[0]: tuple(r)[1:] for r in double_recorded_time(facts(spark, rows)).collect()}
    assert found == {1: (7500.0, 6000.0), 2: (0.0, 0.0), 3: (10800.0, 9000.0)}
