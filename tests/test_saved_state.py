"""Jobs that leave tables behind: side outputs, SQL models, repairs, and loads that continue."""

from __future__ import annotations

from collections import Counter

from stridelake.plans import incremental, ingest, merges, quality, reports
from stridelake.sources.exports import load_staging
from stridelake.sources.pages import flatten_pages
from stridelake.sources.storage import new_work_dir
from stridelake.sources.tables import read_activities, read_export_rows, read_pages
from tests.helpers import assert_same_bag
from tests.rows import facts


def _bag(df) -> Counter:
    return Counter(str(tuple(r)) for r in df.collect())


def test_separate_weekly_calls_equal_the_catch_up(spark, sf_small):
    expected = _bag(incremental.catch_up_missed_runs(spark, sf_small))
    assert _bag(incremental.continue_weekly_load(spark, sf_small)) == expected


def test_rejects_and_reports_are_kept(spark, odd_dir):
    root = new_work_dir(spark, "test-side")
    ingest.flatten_activity_pages(spark, odd_dir, f"{root}/pages")
    ingest.load_staging_batch(spark, odd_dir, work_root=f"{root}/exports")
    report = quality.validate_staged_batch(spark, odd_dir, root)
    _, page_rejects = flatten_pages(read_pages(spark, odd_dir))
    _, export_rejects = load_staging(read_export_rows(spark, odd_dir))
    assert spark.read.parquet(f"{root}/pages/rejects/*").count() == page_rejects.count()
    assert spark.read.parquet(f"{root}/exports/rejects/*").count() == export_rejects.count()
    assert _bag(spark.read.parquet(f"{root}/validation_reports/*")) == _bag(report)


def test_sql_model_replaces_its_table(spark, sf_small):
    root = new_work_dir(spark, "test-model")
    query = "SELECT type, count(*) AS n FROM activities GROUP BY type"
    first = reports.build_sql_model(spark, sf_small, "types", query, root)
    spark.createDataFrame([(query + " HAVING count(*) > 5",)], "value string").coalesce(1).write.text(f"{root}/m.sql")
    second = reports.build_sql_model(spark, sf_small, "types", f"{root}/m.sql", root)
    assert _bag(second) == _bag(first.where("n > 5"))


def test_repair_keeps_the_row_with_most_kudos(spark):
    root = new_work_dir(spark, "test-repair")
    rows = [("1", 4), ("1", 6), ("1", 6), ("2", None), (None, 3), (None, 3)]
    facts(spark, [{"id": i, "kudos_count": k} for i, k in rows]).write.parquet(f"{root}/in/activities.parquet")
    fixed = merges.repair_duplicate_activities(spark, f"{root}/in", f"{root}/out")
    assert Counter((r.id, r.kudos_count) for r in fixed.collect()) == Counter(
        [("1", 6), ("2", None), (None, 3), (None, 3)])
    surplus = spark.read.parquet(f"{root}/out/surplus/*")
    assert _bag(fixed.unionByName(surplus)) == _bag(read_activities(spark, f"{root}/in"))


def test_field_gaps_count_nulls_and_empty_text(spark, odd_dir):
    fact = read_activities(spark, odd_dir).toPandas()
    staged = quality.staged_batch(spark, odd_dir).toPandas()
    got = quality.staged_field_gaps(spark, odd_dir).collect()
    assert len(got) == 24
    for r in got:
        # pandas takes NaN for missing, so only fields without numbers with a fraction are compared.
        if fact[r.field].dtype == object:
            missing = [int((t[r.field].isna() | (t[r.field] == "")).sum()) for t in (staged, fact)]
            assert [r.staged_missing, r.fact_missing] == missing, r.field
            assert_same_bag([(r.staged_missing_share, r.fact_missing_share)],
                            [(missing[0] / len(staged), missing[1] / len(fact))])
