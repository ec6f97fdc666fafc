"""Whole jobs over the real tables, checked against straightforward restatements
of their rules (pandas or a closed-form Spark query)."""

from __future__ import annotations

import collections

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from stridelake.plans import incremental, merges
from stridelake.schemas import FACT_COLUMNS
from stridelake.sources.exports import parse_export_records
from stridelake.sources.pages import flatten_pages
from stridelake.sources.tables import read_activities, read_export_rows, read_log, read_pages

TEXT = ["id", "name", "type", "workout_type", "location_country", "timezone"]


def _bag(pdf):
    return collections.Counter(
        (r.id, None if pd.isna(r.kudos_count) else int(r.kudos_count), r.name, str(r.start_date))
        for r in pdf.itertuples())


def _run(fact, flat, watermark, run_ts):
    batch = flat[(flat["landed_at"] <= pd.Timestamp(run_ts)) & (flat["start_date"] > watermark)]
    batch = batch[FACT_COLUMNS].copy()
    for c in TEXT:
        batch[c] = batch[c].where(batch[c] != "", None)
    keys = set(batch["id"].dropna())
    return pd.concat([fact[~fact["id"].isin(keys)], batch]), len(batch) > 0


def test_weekly_load_and_catch_up(spark, sf_small):
    flat = flatten_pages(read_pages(spark, sf_small))[0].toPandas()
    base = read_activities(spark, sf_small).toPandas()
    watermark = read_log(spark, sf_small).toPandas()["last_updated"].max()
    expected, _ = _run(base, flat, watermark, "2026-01-11 00:00:00")
    got = incremental.run_weekly_incremental_load(spark, sf_small).toPandas()
    assert _bag(got) == _bag(expected)
    first, nonempty = _run(base, flat, watermark, "2026-01-04 00:00:00")
    second, _ = _run(first, flat, pd.Timestamp("2026-01-04") if nonempty else watermark,
                     "2026-01-11 00:00:00")
    assert _bag(incremental.catch_up_missed_runs(spark, sf_small).toPandas()) == _bag(second)


def test_rebuild_keeps_each_ids_latest_export(spark, sf_small):
    rows = read_export_rows(spark, sf_small).dropDuplicates(["export_date", "athlete_id", "line_no"])
    staged, _ = parse_export_records(rows)
    latest = F.max("export_date").over(Window.partitionBy("id"))
    expected = (staged.withColumn("_latest", latest)
                .where(F.col("id").isNull() | (F.col("export_date") == F.col("_latest")))
                .select(*FACT_COLUMNS))
    got = merges.rebuild_fact_from_exports(spark, sf_small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
