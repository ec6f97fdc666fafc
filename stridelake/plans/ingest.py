"""Ingest jobs: flatten pages, extract new activities, stage exports, write and land
delimited files, create tables, and the extraction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.audit import kudos_history, rejects_by_reason
from stridelake.operators.audit import late_rows_missed_by_watermark as _late_rows
from stridelake.operators.audit import watermark_run_audit as _run_audit
from stridelake.plans.weekly_load import extract_new_activities as _extract
from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, REJECTS_SCHEMA
from stridelake.sources.exports import (
    DatedExportStore,
    load_staging,
    parse_export_records,
    read_pipe_files,
    write_pipe_files,
)
from stridelake.sources.pages import FLAT_COLUMNS, flatten_pages
from stridelake.sources.storage import AppendOnlyTable, new_work_dir, path_exists, safe_tag
from stridelake.sources.tables import (
    read_activities,
    read_export_rows,
    read_log,
    read_pages,
    table_path,
)
from stridelake.sources.watermark import ExtractionLog, read_watermark as _read_watermark
from stridelake.sources.watermark import watermark_text

# Run time of the next weekly run after the newest logged extraction.
DEFAULT_RUN_TS = "2026-01-11 00:00:00"


def _keep_rejects(spark: SparkSession, rejects: DataFrame, name: str, work_root: str | None) -> None:
    """Write rejects, with their raw text, below ``work_root`` (default: a fresh work folder)."""
    root = work_root or new_work_dir(spark, name)
    AppendOnlyTable(spark, f"{root}/rejects", REJECTS_SCHEMA).append(rejects, name)


def flatten_activity_pages(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Typed activity rows from the landed pages (copies of a page count once).

    Rejected pages and elements go to the ``rejects`` table below ``work_root``.
    """
    rows, rejects = flatten_pages(read_pages(spark, data_dir), save=True)
    _keep_rejects(spark, rejects, "flatten", work_root)
    return rows.select(*FLAT_COLUMNS)


def extract_batch(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS,
                  dedupe: bool = True, save: bool = False) -> tuple[DataFrame, DataFrame]:
    """The extract step's batch and rejects, against the given log's watermark."""
    watermark = watermark_text(read_log(spark, data_dir))
    return _extract(read_pages(spark, data_dir), watermark, run_ts, dedupe, save)


def extract_new_activities(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS
                           ) -> DataFrame:
    """The extract task: new activities landed by ``run_ts``.

    Writes the batch as the dated delimited export for the run date, logs the run
    when the batch is not empty, and keeps rejects as a side output, all below a
    fresh work folder; returns the batch.
    """
    root = new_work_dir(spark, "extract")
    tag = safe_tag(run_ts)
    batch, rejects = extract_batch(spark, data_dir, run_ts, save=True)
    rejects.write.mode("errorifexists").parquet(f"{root}/rejects")
    batch.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(f"{root}/batch")
    batch = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/batch")
    DatedExportStore(spark, f"{root}/exports").write(batch, run_ts[:10], tag=tag)
    log = ExtractionLog(spark, f"{root}/last_extracted", base=table_path(data_dir, "last_extracted"))
    if not batch.isEmpty():
        log.append_run(run_ts, tag)
    return batch


def load_staging_batch(spark: SparkSession, data_dir: str, export_date=None,
                       work_root: str | None = None) -> DataFrame:
    """The stage task: the newest (or given) export date's records as typed rows.

    Rejected records go to the ``rejects`` table below ``work_root``.
    """
    staged, rejects = load_staging(read_export_rows(spark, data_dir), export_date)
    _keep_rejects(spark, rejects, "staging", work_root)
    return staged


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected page, page element and newest-export record, with its raw text."""
    _, page_rejects = flatten_pages(read_pages(spark, data_dir))
    _, export_rejects = load_staging(read_export_rows(spark, data_dir))
    return page_rejects.unionByName(export_rejects)


def rejected_records_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected pages, elements and export records of all dates, counted by day and reason."""
    _, page_rejects = flatten_pages(read_pages(spark, data_dir), dedupe=False)
    _, export_rejects = parse_export_records(read_export_rows(spark, data_dir))
    return rejects_by_reason(page_rejects.unionByName(export_rejects))


def activity_kudos_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the kudos of each activity changed from one landed page to the next."""
    rows, _ = flatten_pages(read_pages(spark, data_dir), dedupe=False)
    return kudos_history(rows)


def export_pipe_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as delimited files, one folder per athlete; read them back."""
    path = f"{new_work_dir(spark, 'export')}/activities"
    write_pipe_files(read_activities(spark, data_dir), path)
    rows, _ = read_pipe_files(spark, path)
    return rows


def land_dated_batch(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS
                     ) -> DataFrame:
    """File the extract batch under its run date, twice; read that date back.

    The second write replaces the first for every reader.
    """
    store = DatedExportStore(spark, f"{new_work_dir(spark, 'landing')}/exports")
    batch, _ = extract_batch(spark, data_dir, run_ts)
    path = f"{store.root}/_batch"
    batch.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(path)
    batch = spark.read.schema(FACT_SCHEMA).parquet(path)
    store.write(batch, run_ts[:10])
    store.write(batch, run_ts[:10])
    rows, _ = store.read(run_ts[:10])
    return rows


def create_table(spark: SparkSession, path: str, schema=FACT_SCHEMA) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists there.

    Returns True when created. Existing data is never touched.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def create_staging_clone(spark: SparkSession, fact_path: str, staging_path: str) -> None:
    """Create an empty staging table with the fact table's schema."""
    fact = spark.read.parquet(fact_path)
    fact.limit(0).write.mode("errorifexists").parquet(staging_path)


def create_activity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table if absent and an empty staging clone; return the fact rows."""
    fact_path = table_path(data_dir, "activities")
    create_table(spark, fact_path, FACT_SCHEMA)
    create_staging_clone(spark, fact_path, f"{new_work_dir(spark, 'tables')}/staging")
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path)


def read_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest logged extraction time."""
    return _read_watermark(read_log(spark, data_dir))


def advance_watermark(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS
                      ) -> DataFrame:
    """Log ``run_ts`` when the extract batch is not empty; return the whole log."""
    root = new_work_dir(spark, "log")
    log = ExtractionLog(spark, f"{root}/last_extracted", base=table_path(data_dir, "last_extracted"))
    # Copies do not matter here, and without their removal the first row found ends the search.
    batch, _ = extract_batch(spark, data_dir, run_ts, dedupe=False)
    if not batch.isEmpty():
        log.append_run(run_ts, safe_tag(run_ts))
    return log.read()


def watermark_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct logged run with the gap since the previous one."""
    return _run_audit(read_log(spark, data_dir))


def late_rows_missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed activities that the strict watermark filter drops."""
    rows, _ = flatten_pages(read_pages(spark, data_dir))
    return _late_rows(rows, read_log(spark, data_dir), read_activities(spark, data_dir))



# -- reference SQL (DuckDB dialect) over tables registered under their own names ------

READ_WATERMARK_SQL = """
SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01 00:00:00') AS watermark
FROM last_extracted
"""

WATERMARK_RUN_AUDIT_SQL = """
WITH d AS (
  SELECT last_updated AS run_at, count(*) AS times_logged
  FROM last_extracted WHERE last_updated IS NOT NULL GROUP BY 1),
p AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run_at, times_logged FROM d)
SELECT run_at, previous_run_at,
       (epoch_us(run_at) - epoch_us(previous_run_at)) / 3600000000.0 AS gap_hours, times_logged
FROM p ORDER BY run_at
"""

CREATE_ACTIVITY_TABLES_SQL = "SELECT * FROM activities"

REFERENCE_SQL = {
    "read_watermark": READ_WATERMARK_SQL,
    "watermark_run_audit": WATERMARK_RUN_AUDIT_SQL,
    "create_activity_tables": CREATE_ACTIVITY_TABLES_SQL,
}
