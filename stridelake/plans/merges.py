"""Merge jobs: upsert, append and delete of the staged batch, and a full rebuild of the
fact table from every landed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators import merge
from stridelake.operators.running_sums import MONTHLY, monthly_summary_of
from stridelake.plans.quality import staged_batch
from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, REJECTS_SCHEMA
from stridelake.sources.exports import parse_export_records
from stridelake.sources.range_table import RangeTable
from stridelake.sources.storage import AppendOnlyTable, VersionedTable, new_work_dir, settle
from stridelake.sources.tables import read_activities, read_export_rows, table_path


STAGING_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("export_date", T.DateType())])


def _fact_table(spark: SparkSession, data_dir: str, name: str) -> RangeTable:
    return RangeTable(spark, f"{new_work_dir(spark, name)}/activities", FACT_SCHEMA,
                      base=table_path(data_dir, "activities"))


def upsert_staging_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge task: staged rows replace fact rows with the same key, as a new version."""
    fact = _fact_table(spark, data_dir, "upsert")
    fact.merge(settle(staged_batch(spark, data_dir), "staged"))
    return fact.read()


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staged rows to the fact table, as a new version that writes only them."""
    fact = _fact_table(spark, data_dir, "append")
    fact.append(staged_batch(spark, data_dir))
    return fact.read()


def delete_matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose key is not in the staged batch."""
    return merge.delete_matching_keys(read_activities(spark, data_dir), staged_batch(spark, data_dir))


def merge_change_feed(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """The rows that merging the staged batch takes out of the fact table and brings in.

    They are written as ``changes`` below ``work_root`` (default: a fresh work folder), beside
    ``monthly_summary``, which is brought up to date from them alone.
    """
    root = work_root or new_work_dir(spark, "changes")
    fact = _fact_table(spark, data_dir, "changes")
    staged = settle(staged_batch(spark, data_dir), "staged")
    table = VersionedTable(spark, f"{root}/changes")
    changes = table.read_path(table.write(merge.changed_rows(fact.matching(staged), staged)))
    sums = MONTHLY.apply(MONTHLY.of(fact.read()), changes)
    VersionedTable(spark, f"{root}/monthly_summary").write(monthly_summary_of(sums))
    return changes


def repair_duplicate_activities(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Keep one row per activity id, the one with most kudos, as a new fact-table version.

    The surplus rows go to the ``surplus`` table below ``work_root`` (default: a fresh
    work folder).
    """
    root = work_root or new_work_dir(spark, "repair")
    ranked = merge.rank_copies(read_activities(spark, data_dir), [F.desc_nulls_last("kudos_count")])
    # Ties are settled once: both tables come from the same written ranks.
    ranks = VersionedTable(spark, f"{root}/ranked")
    ranked = ranks.read_path(ranks.write(ranked))
    fact = VersionedTable(spark, f"{root}/activities", schema=FACT_SCHEMA)
    fact.write(ranked.where("_rank = 1").select(*FACT_COLUMNS))
    VersionedTable(spark, f"{root}/surplus").write(ranked.where("_rank > 1").select(*FACT_COLUMNS))
    return fact.read()


def rebuild_fact_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from scratch by replaying every export in date order.

    All records are parsed in one pass and written as a staging table partitioned by
    export date (rejects go to a side table). Each date is then merged into the
    previous version, read back from storage, so every date leaves one committed
    version and no lineage grows across dates.
    """
    root = new_work_dir(spark, "rebuild")
    rows = (read_export_rows(spark, data_dir)
            .dropDuplicates(["export_date", "athlete_id", "line_no"]))
    staged, rejects = parse_export_records(rows)
    AppendOnlyTable(spark, f"{root}/rejects", REJECTS_SCHEMA).append(rejects, "all")
    staging_path = f"{root}/staging"
    staged.select(*FACT_COLUMNS, "export_date").write.partitionBy("export_date") \
        .mode("errorifexists").parquet(staging_path)
    staging = spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
    dates = [r[0] for r in staging.select("export_date").distinct().orderBy("export_date").collect()]
    fact = RangeTable(spark, f"{root}/activities", FACT_SCHEMA)
    for d in dates:
        batch = staging.where(F.col("export_date") == F.lit(d)).select(*FACT_COLUMNS)
        fact.merge(batch, tag=str(d).replace("-", ""))
    return fact.read()
