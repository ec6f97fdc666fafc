"""Halted loads that go on, loads taken back, and reports kept current from changed rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stridelake.operators.checks import validate_staged_batch, weekly_metrics
from stridelake.operators.merge import changed_rows, upsert
from stridelake.operators.rollups import kudos_by_time_and_place, monthly_summary
from stridelake.plans import incremental, merges
from stridelake.plans.quality import staged_batch
from stridelake.sources.storage import new_work_dir
from stridelake.sources.tables import read_activities, read_pages
from tests.helpers import assert_same_bag

RUN, WEEK_BEFORE = "2026-01-11 00:00:00", "2026-01-04 00:00:00"


def _bag(df) -> Counter:
    return Counter(str(tuple(r)) for r in df.collect())


def test_released_weekly_load_merges_like_a_clean_run(spark, sf_small):
    rows = incremental.resume_halted_weekly_load(spark, sf_small).collect()
    assert Counter((r.attempt, r.halted) for r in rows) == Counter({(1, True): 4, (2, False): 4})
    first, second = ({r.check_name: r for r in rows if r.attempt == n} for n in (1, 2))
    assert all(first[name].left_value == second[name].left_value for name in first)
    assert [first["batch_released"].severity, second["batch_released"].severity] == ["halt", "warn"]
    clean = incremental.run_weekly_incremental_load(spark, sf_small)
    assert first["batch_released"].fact_rows == read_activities(spark, sf_small).count()
    assert second["batch_released"].fact_rows == clean.count()
    assert str(first["batch_released"].watermark) < RUN == str(second["batch_released"].watermark)


def test_pages_are_parsed_by_one_run_only(spark, sf_small):
    root = new_work_dir(spark, "test-archive")
    load = incremental.weekly_load(spark, sf_small, "archive", work_root=root)
    load.run(WEEK_BEFORE)
    load.run(RUN)
    first, second = (load.archive.taken.read_tag(t).select("page_id") for t in ("20260104000000", "20260111000000"))
    assert first.count() and second.count() and first.intersect(second).isEmpty()
    landed = read_pages(spark, sf_small).where(F.col("landed_at") <= F.lit(RUN).cast("timestamp_ntz"))
    assert first.count() + second.count() == landed.select("page_id").distinct().count()


def test_change_feed_turns_the_old_table_into_the_new_one(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        root = new_work_dir(spark, "test-changes")
        changes = merges.merge_change_feed(spark, data_dir, root)
        before, after = read_activities(spark, data_dir), merges.upsert_staging_into_fact(spark, data_dir)
        assert _bag(changes) == _bag(changed_rows(before, after))
        assert_same_bag(spark.read.parquet(f"{root}/monthly_summary/*").collect(), monthly_summary(after).collect())
        assert _bag(after) == _bag(upsert(before, staged_batch(spark, data_dir)))
