"""Upsert semantics, and reruns of the weekly load."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.operators.merge import delete_matching_keys, upsert
from stridelake.plans.weekly_load import WeeklyLoad
from stridelake.schemas import LOG_SCHEMA
from stridelake.sources.storage import new_work_dir
from tests.rows import facts, pages


def _ids(df):
    return sorted((r.id is None, r.id or "") for r in df.collect())


def test_upsert_example(spark):
    target = facts(spark, [{"id": "1", "kudos_count": 1}, {"id": "1", "kudos_count": 2},
                           {"id": "2"}, {"id": None}])
    staged = facts(spark, [{"id": "1", "kudos_count": 9, "name": None}, {"id": "3"}, {"id": "3"},
                           {"id": None}])
    out = upsert(target, staged)
    assert _ids(out) == [(False, "1"), (False, "2"), (False, "3"), (False, "3"), (True, ""), (True, "")]
    assert [r.kudos_count for r in out.where("id = '1'").collect()] == [9]
    assert delete_matching_keys(target, staged).count() == 2


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["1", "2", "3", "4"]), max_size=6),
       st.lists(st.sampled_from(["2", "3", "5"]), max_size=4))
def test_upsert_is_idempotent_for_non_null_keys(spark, target_ids, staged_ids):
    target = facts(spark, [{"id": i} for i in target_ids])
    staged = facts(spark, [{"id": i, "kudos_count": 5} for i in staged_ids])
    once = upsert(target, staged)
    assert _ids(upsert(once, staged)) == _ids(once)


def _setup(spark, severities=None):
    root = new_work_dir(spark, "test-weekly")
    fact_path, log_path = f"{root}/in/activities", f"{root}/in/log"
    facts(spark, [{"id": "1", "start_date": dt.datetime(2025, 12, 1), "kudos_count": 1},
                  {"id": "2", "start_date": dt.datetime(2025, 12, 8), "kudos_count": 2},
                  {"id": "3", "start_date": dt.datetime(2025, 12, 15), "kudos_count": 3}]) \
        .write.parquet(fact_path)
    spark.createDataFrame([(dt.datetime(2025, 12, 28),)], LOG_SCHEMA).write.parquet(log_path)
    # Invented pages: a new activity, a refetch before the watermark, one on the watermark.
    body = json.dumps([
        {"id": 4, "start_date": "2026-01-02T10:00:00Z", "type": "Run", "kudos_count": 4},
        {"id": 3, "start_date": "2025-12-15T00:00:00Z", "type": "Run", "kudos_count": 30},
        {"id": 5, "start_date": "2025-12-28T00:00:00Z", "type": "Run", "kudos_count": 5}])
    late = json.dumps([{"id": 6, "start_date": "2026-01-03T10:00:00Z", "type": "Run"}])
    pg = pages(spark, [(1, 9, dt.datetime(2026, 1, 3), body), (2, 9, dt.datetime(2026, 1, 9), late)])
    return WeeklyLoad(spark, f"{root}/work", pg, fact_path, log_path, severities)


def test_weekly_load_rerun_equals_clean_run(spark):
    clean = sorted(r.id for r in _setup(spark).run("2026-01-11 00:00:00").collect())
    load = _setup(spark)
    load.run("2026-01-11 00:00:00", validate_only=True)
    assert sorted(r.id for r in load.fact.read().collect()) == ["1", "2", "3"]
    second = sorted(r.id for r in load.run("2026-01-11 00:00:00").collect())
    third = sorted(r.id for r in load.run("2026-01-11 00:00:00").collect())
    assert clean == second == third == ["1", "2", "3", "4", "6"]
    assert load.log.read().count() == 2
    assert load.reports.read().count() == 3
    staged, _ = load.exports.read("2026-01-11")
    assert staged.count() == 2


def test_catch_up_sees_only_landed_pages(spark):
    load = _setup(spark)
    first = sorted(r.id for r in load.run("2026-01-04 00:00:00").collect())
    assert first == ["1", "2", "3", "4"]
    second = sorted(r.id for r in load.run("2026-01-11 00:00:00").collect())
    assert second == ["1", "2", "3", "4"]  # page 2 starts before the first run's watermark
    assert load.log.read().count() == 2


def test_failed_halt_check_stops_merge_and_watermark(spark):
    load = _setup(spark, severities={"duplicate_check": "halt"})
    before = load.fact.read().count()
    # Make the fact table fail the duplicate check by starting from duplicated keys.
    load.fact.write(load.fact.read().unionByName(load.fact.read()))
    out = load.run("2026-01-11 00:00:00")
    assert out.count() == 2 * before
    assert load.log.read().count() == 1
