"""Appends after a crash, and streams over tables of one or several files."""

import os

from pyspark.sql import functions as F

from stridelake.functions.columns import clean_timezone, text_to_int
from stridelake.operators.checks import weekly_anomaly_backtest
from stridelake.sources.storage import AppendOnlyTable


def test_append_passes_over_a_half_written_part(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    os.makedirs(f"{tmp_path}/t/part-run1/_temporary")
    table = AppendOnlyTable(spark, f"{tmp_path}/t", df.schema)
    assert not table.has("run1") and table.append(df, "run1") and not table.append(df, "run1")
    assert sorted(r.n for r in table.read().collect()) == [1, 2] == sorted(r.n for r in table.read_tag("run1").collect())


def test_backtest_scores_large_counts_with_a_small_spread(spark):
    weeks = spark.createDataFrame([("2025-01-06", 1_000_000), ("2025-01-13", 1_000_001), ("2025-01-20", 1_000_004)], "day string, n long")
    rows = weeks.select(F.explode(F.sequence(F.lit(1), "n")).alias("id"),
                        F.col("day").cast("timestamp_ntz").alias("start_date"), F.lit(1).alias("kudos_count"))
    got = weekly_anomaly_backtest(rows).collect()
    assert [r.count_zscore for r in got][:2] == [None, None] and abs(got[2].count_zscore - 4.9497) < 1e-3


def test_brackets_close_with_their_own_kind_and_text_is_rounded_once(spark):
    row = spark.range(1).select(clean_timezone(F.lit("(a] b) X/Y")), text_to_int(F.lit("35.4999999999999")), text_to_int(F.lit("1.5E1"))).first()
    assert tuple(row) == ("X/Y", 35, 15)
