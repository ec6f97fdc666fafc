"""Staging pipe-delimited records, and writing and reading export files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stridelake.schemas import EXPORT_ROWS_SCHEMA
from stridelake.sources.exports import (
    DatedExportStore,
    load_staging,
    read_pipe_files,
    write_pipe_files,
)
from stridelake.sources.storage import new_work_dir
from tests.helpers import optimized_plan
from tests.rows import facts

GOOD = ("9000000001|Café loop|10000.5|3000|3200|451.7|Run|2|France|1|12|0|2|3.333|5.1|84.5|18|"
        "141.2|170.0|35.0|2022-03-06 08:15:00|Europe/Paris|48.5|2.25")


def _stage(spark, records, day=dt.date(2026, 1, 4)):
    rows = [(day, 5, i + 1, r) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA)
    staged, rejects = load_staging(df)
    return staged.collect(), rejects.collect()


def test_good_record_types_and_rounding(spark):
    staged, rejects = _stage(spark, [GOOD, GOOD + "\r"])
    assert rejects == []
    r = staged[0]
    assert r.id == "9000000001" and r.total_elevation_gain == Decimal(452)
    assert r.max_heartrate == 170 and r.suffer_score == 35 and r.kudos_count == 12
    assert r.start_date == dt.datetime(2022, 3, 6, 8, 15) and r.athlete_id == 5
    assert staged[1] == r


def test_quoted_fields_and_empty_fields(spark):
    parts = GOOD.split("|")
    parts[1] = '" a|b ""q""\nline "'
    parts[7] = ""
    parts[0] = ""
    staged, rejects = _stage(spark, ["|".join(parts)])
    assert rejects == []
    assert staged[0].name == ' a|b "q"\nline '
    assert staged[0].workout_type is None and staged[0].id is None


def test_bad_records_go_to_rejects(spark):
    parts = GOOD.split("|")
    short = "|".join(parts[:23])
    long = GOOD + "|x"
    abc = "|".join(parts[:10] + ["abc"] + parts[11:])
    iso = "|".join(parts[:20] + ["2022-03-06T08:15:00Z"] + parts[21:])
    staged, rejects = _stage(spark, [short, long, abc, iso, GOOD])
    assert len(staged) == 1
    assert sorted(r.line_no for r in rejects) == [1, 2, 3, 4]
    assert {r.raw for r in rejects} == {short, long, abc, iso}


def test_only_the_newest_date_and_copies_once(spark):
    rows = [(dt.date(2026, 1, 4), 5, 1, GOOD), (dt.date(2026, 1, 4), 5, 1, GOOD),
            (dt.date(2025, 12, 28), 5, 1, GOOD)]
    staged, _ = load_staging(spark.createDataFrame(rows, EXPORT_ROWS_SCHEMA))
    assert staged.count() == 1


def test_file_round_trip_keeps_awkward_names(spark):
    names = ["a|b", 'say "hi"', "two\nlines", "  outer spaces  ", "emoji 🏃", "", None]
    df = facts(spark, [{"id": str(i), "name": n, "distance": 1.0e7, "athlete_id": i % 2}
                       for i, n in enumerate(names)])
    path = f"{new_work_dir(spark, 'test-export')}/files"
    write_pipe_files(df, path)
    back, rejects = read_pipe_files(spark, path)
    assert rejects.count() == 0
    got = {r.id: r.name for r in back.collect()}
    assert got == {str(i): (None if n == "" else n) for i, n in enumerate(names)}
    assert {r.distance for r in back.collect()} == {1.0e7}


def test_dated_store_replaces_a_date(spark):
    store = DatedExportStore(spark, f"{new_work_dir(spark, 'test-dated')}/exports")
    first = facts(spark, [{"id": "1"}, {"id": "2"}])
    second = facts(spark, [{"id": "3"}])
    store.write(first, "2026-01-11")
    store.write(first, "2026-01-04")
    store.write(second, "2026-01-11")
    rows, _ = store.read("2026-01-11")
    assert [r.id for r in rows.collect()] == ["3"]
    older, _ = store.read("2026-01-04")
    assert sorted(r.id for r in older.collect()) == ["1", "2"]


def test_open_quotes_are_rejected(spark):
    parts = GOOD.split("|")
    # Made-up names with a quote that never closes, in the middle and in the last field.
    inside = "|".join([parts[0], '"Café loop', *parts[2:]])
    last = "|".join([*parts[:23], '"2.25'])
    closed = "|".join([parts[0], '"Café ""loop"""', *parts[2:]])
    staged, rejects = _stage(spark, [inside, last, closed])
    assert [r.name for r in staged] == ['Café "loop"']
    assert {r.raw for r in rejects} == {inside, last}
    assert {r.reason for r in rejects} == {"a quote is left open"}


def test_files_keep_carriage_returns_and_non_finite_numbers(spark):
    names = ["a\rb", "a\r\nb", "a\nb", "\r", "x\r\n"]
    speeds = [float("nan"), float("inf"), float("-inf"), 1.5, None]
    df = facts(spark, [{"id": str(i), "name": n, "average_speed": v}
                       for i, (n, v) in enumerate(zip(names, speeds))])
    path = f"{new_work_dir(spark, 'test-export')}/files"
    write_pipe_files(df, path)
    back, rejects = read_pipe_files(spark, path)
    assert rejects.count() == 0
    rows = sorted(back.collect(), key=lambda r: r.id)
    assert [r.name for r in rows] == names
    assert [str(r.average_speed) for r in rows] == [str(v) for v in speeds]


def test_folders_are_listed_by_few_tasks_and_read_once(spark):
    df = facts(spark, [{"id": str(i), "athlete_id": i} for i in range(60)])
    path = f"{new_work_dir(spark, 'test-export')}/files"
    write_pipe_files(df, path, partitions=2)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "listing")
    rows, rejects = read_pipe_files(spark, path, save=True)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert all(f.endswith(".parquet") for f in rows.inputFiles() + rejects.inputFiles())
    assert rows.count() == 60 and rejects.count() == 0


def test_choosing_records_does_not_parse_them_again(spark):
    rows = spark.createDataFrame([(dt.date(2026, 1, 4), 5, 1, GOOD)], EXPORT_ROWS_SCHEMA)
    for part in load_staging(rows):
        filters = [line for line in optimized_plan(part).splitlines() if "Filter" in line]
        assert filters and not any("regexp_replace" in line for line in filters)
