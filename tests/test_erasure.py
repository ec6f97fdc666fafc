"""Erasing an athlete from saved state, against state that never held them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stridelake.plans.erasure import CLUB_ACCOUNT, AthleteRecords, erase_athlete
from stridelake.plans.incremental import run_weekly_incremental_load
from stridelake.plans.ingest import DEFAULT_RUN_TS
from stridelake.plans.reports import build_monthly_summary
from stridelake.sources.storage import new_work_dir
from stridelake.sources.tables import SCHEMAS, read_table, table_path
from tests.helpers import assert_same_bag


def folders_naming(root: str, athlete_id: int) -> list[str]:
    """Folders of exported rows of the athlete below ``root``."""
    return [path for path, _, _ in os.walk(root.removeprefix("file:")) if path.endswith(f"/athlete_id={athlete_id}")]


def test_erased_athlete_stays_away(spark, sf_small, tmp_path):
    for name in SCHEMAS:
        rows = read_table(spark, sf_small, name)
        rows = rows.where(F.col("athlete_id") != CLUB_ACCOUNT) if "athlete_id" in rows.columns else rows
        rows.write.parquet(table_path(str(tmp_path), name))
    expected = run_weekly_incremental_load(spark, str(tmp_path))

    root = new_work_dir(spark, "erasure-test")
    fact = erase_athlete(spark, sf_small, work_root=root)
    assert fact.where(F.col("athlete_id") == CLUB_ACCOUNT).isEmpty()
    rows = fact.collect()
    assert_same_bag(rows, expected.collect())

    # Another athlete goes after a load, in a later run that didn't write the state itself.
    records = AthleteRecords(spark, root)
    assert records.superseded() == []
    exported = records.load().exports.read(DEFAULT_RUN_TS[:10])[0]
    other = exported.groupBy("athlete_id").count().orderBy(F.desc("count"), "athlete_id").first()["athlete_id"]
    old = records.edition()
    assert folders_naming(old, other)
    assert records.erase(other) == [old]
    new = records.edition()
    for name in ("activities", "activity_pages", "export_rows", "athletes"):
        held = {r[0] for r in records.table(name).read().select("athlete_id").distinct().collect()}
        assert held and not held & {other, CLUB_ACCOUNT}
    assert not folders_naming(new, other)
    left = [r for r in rows if r["athlete_id"] != other]
    assert_same_bag(records.load().fact.read().collect(), left)

    # Once more, and someone unknown: nothing changes. The finished run stays finished.
    records.erase(other)
    assert records.edition() == new
    assert_same_bag(records.run(DEFAULT_RUN_TS).collect(), left)
    assert records.erase(-1) == [old]
    assert_same_bag(records.load().fact.read().collect(), left)

    records.load().fact.read().write.parquet(table_path(str(tmp_path / "left"), "activities"))
    assert_same_bag(records.report("activity_summary_monthly").read().collect(),
                    build_monthly_summary(spark, str(tmp_path / "left")).collect())
