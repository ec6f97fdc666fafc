"""Audits and approximate reports on invented inputs, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from stridelake.operators import audit, checks, rollups
from stridelake.plans import reports
from stridelake.schemas import FACT_COLUMNS
from stridelake.sources.exports import parse_export_records
from stridelake.sources.pages import flatten_pages
from tests.helpers import optimized_plan
from tests.rows import facts, pages

DAY = dt.datetime(2026, 1, 5, 6)


def test_rejects_are_counted_once_by_day_and_reason(spark):
    later = DAY + dt.timedelta(days=1)
    landed = pages(spark, [
        (1, 7, DAY, "oops"), (1, 7, DAY, "oops"), (2, 7, DAY, ""), (3, 7, DAY, None), (4, 7, later, '{"message": "no"}'),
        (5, 7, later, '[{"id": 1}, {"id": "x"}, {"name": "n"}, 5, {"id": 2, "kudos_count": "3"}]'), (6, 7, later, "[]")])
    records = [(DAY.date(), 7, i, r) for i, r in enumerate(["a|b", '"open' + "|" * 23, "1|n|far" + "|" * 21, "1" + "|" * 23])]
    exports = spark.createDataFrame(records + records[:1], "export_date date, athlete_id long, line_no int, record string")
    rejects = flatten_pages(landed, dedupe=False)[1].unionByName(parse_export_records(exports)[1])
    got = {(str(r.reject_date), r.source, r.reason): r.rejected_count for r in audit.rejects_by_reason(rejects).collect()}
    assert got == {("2026-01-05", "page", "not json"): 3, ("2026-01-06", "page", "not an array"): 1,
                   ("2026-01-06", "element", "wrong type"): 2, ("2026-01-06", "element", "no key"): 2,
                   ("2026-01-05", "record", "field count"): 2, ("2026-01-05", "record", "bad value"): 1}


def test_kudos_history_follows_landing_order(spark):
    def body(*kudos):
        return "[" + ",".join(f'{{"id": 1, "start_date": "2026-01-05T04:30:00Z", "kudos_count": {k}}}' for k in kudos) + "]"
    landed = [(9, 7, DAY, body("null", 3, 8)), (4, 7, DAY + dt.timedelta(hours=1), body(2)), (5, 7, DAY + dt.timedelta(hours=1), body(2)),
              (6, 7, DAY, body("null"))]
    rows, _ = flatten_pages(pages(spark, landed + landed[:2]), dedupe=False)
    got = [(r.page_id, r.hours_after_start, r.kudos_count, r.previous_kudos_count, r.kudos_change)
           for r in audit.kudos_history(rows).orderBy("landed_at", "page_id").collect()]
    assert got == [(9, 1.5, 3, None, None), (4, 2.5, 2, 3, -1), (5, 2.5, 2, 2, 0)]


def test_exports_are_compared_by_value_and_newest_date(spark):
    def exported(day, **values):
        return facts(spark, [values]).withColumn("export_date", F.lit(day).cast("date"))
    known = facts(spark, [{"id": "1", "name": None, "kudos_count": 3}, {"id": "2", "name": "a", "kudos_count": 1},
                          {"id": "2", "name": "b", "kudos_count": 2}, {"id": "3", "athlete_id": 5}, {"id": "9"}, {"id": None}])
    staged = [exported("2026-01-04", id="1", kudos_count=9), exported("2026-01-11", id="1", name="", kudos_count=3),
              exported("2026-01-11", id="2", name="b", kudos_count=1), exported("2026-01-11", id="3", name="x", athlete_id=6),
              exported("2026-01-04", id="4"), exported("2026-01-04", id="4"), exported("2026-01-04", id=None)]
    both = staged[0]
    for s in staged[1:]:
        both = both.unionByName(s)
    got = {r.id: (str(r.export_date), r.missing, r.differing_fields) for r in audit.reconcile_exports(both, known).collect()}
    assert got == {"3": ("2026-01-11", False, ["name", "athlete_id"]), "4": ("2026-01-04", True, None)}
    assert FACT_COLUMNS[-1] == "athlete_id"


def test_late_rows_are_those_at_or_before_the_watermark(spark):
    body = '[{"id": 1, "start_date": "2026-01-05T06:00:00Z"}, {"id": 2, "start_date": "2026-01-04T06:00:00Z"}, {"id": 3, "start_date": "2026-01-05T06:00:01Z"}, {"id": 4}]'
    log = spark.createDataFrame([(DAY,), (DAY - dt.timedelta(days=7),)], "last_updated timestamp_ntz")
    late = audit.late_rows_missed_by_watermark(flatten_pages(pages(spark, [(1, 7, DAY, body)]))[0], log, facts(spark, [{"id": "2"}, {"id": "2"}]))
    assert {(r.id, r.known_id) for r in late.collect()} == {("1", False), ("2", True)} and late.count() == 2


def test_approximate_reports_stay_near_the_exact_values(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/activities.parquet")
    athletes, kudos = defaultdict(set), defaultdict(list)
    for r in rows.select("start_date", "athlete_id", "type", "workout_type", "kudos_count").collect():
        athletes[r.start_date and r.start_date.date().replace(day=1)].add(r.athlete_id)
        if r.type == "Run" and r.kudos_count is not None:
            kudos[r.workout_type].append(r.kudos_count)
    months = rollups.approx_active_athletes_by_month(rows).collect()
    assert [m.activity_month for m in months] == sorted(athletes, key=lambda m: (m is not None, m))
    assert all(abs(m.active_athletes - len(athletes[m.activity_month] - {None})) <= 1 + 0.05 * m.active_athletes for m in months)
    for r in rollups.approx_kudos_quantiles_by_workout(rows).collect():
        values = sorted(kudos.pop(r.workout_type))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert values[max(0, int(q * len(values)) - 2)] <= got <= values[min(len(values) - 1, int(q * len(values)) + 2)]
    assert not kudos


def test_athlete_checks_use_their_own_history(spark):
    def week(n, athlete, count, kudos):
        return [{"athlete_id": athlete, "start_date": dt.datetime(2022, 1, 3) + dt.timedelta(weeks=n), "kudos_count": kudos}] * count
    history = facts(spark, week(0, 1, 2, 10) + week(1, 1, 4, 20) + week(2, 1, 6, 30) + week(0, 2, 1, 5))
    staged = facts(spark, [{"athlete_id": 1, "kudos_count": 40}] * 5 + [{"athlete_id": 2, "kudos_count": 5}])
    got = {r.athlete_id: r for r in checks.validation_checks_by_athlete(history, staged).collect()}
    assert (got[1].count_zscore, got[1].kudos_zscore, got[1].count_passed, got[1].kudos_passed) == (0.5, 2.0, True, False)
    assert (got[2].count_zscore, got[2].kudos_zscore, got[2].count_passed) == (None, None, False)


def test_rebuilt_models_hold_the_reports(spark, sf_small):
    models = {r.model: r for r in reports.rebuild_all_models(spark, sf_small).collect()}
    expected = reports.reporting_models(spark.read.parquet(f"{sf_small}/activities.parquet"))
    assert set(models) == set(expected)
    for name, model in expected.items():
        assert models[name].rows == model.count() == spark.read.parquet(models[name].path).count()


def test_reports_come_in_order(spark, sf_small):
    for report, keys in ((reports.monthly_statistics, None), (reports.build_monthly_summary, ["activity_month"]),
                         (reports.approx_active_athletes_by_month, ["activity_month"])):
        df = report(spark, sf_small)
        rows = [tuple(r[k] for k in keys or df.columns[:1]) for r in df.collect()]
        assert rows and rows == sorted(rows), report.__name__


def test_late_rows_are_found_with_pages_parsed_once(spark):
    body = '[{"id": 1, "start_date": "2026-01-03T00:00:00Z"}, {"id": 2, "start_date": "2026-01-04T00:00:00Z"}, {"id": 3, "start_date": "2026-01-04T00:00:01Z"}]'
    rows, _ = flatten_pages(pages(spark, [(1, 7, DAY, body), (1, 7, DAY, body)]))
    log = spark.createDataFrame([(dt.datetime(2026, 1, 4),)], "last_updated timestamp_ntz")
    late = audit.late_rows_missed_by_watermark(rows, log, facts(spark, [{"id": "1"}, {"id": "1"}, {"id": None}]))
    assert sorted((r.id, r.known_id) for r in late.collect()) == [("1", True), ("2", False)]
    assert "body" not in optimized_plan(late)
