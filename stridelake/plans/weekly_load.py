"""The weekly incremental load as one Spark job.

extract -> export -> stage -> validate -> gate -> upsert -> rebuild summary -> log

Every step writes to a committed, versioned folder tagged with the run time, so a
run that stops anywhere can be started again with the same run time: finished
steps are found and reused, and the outcome equals one clean run. A run stopped by a
failed ``halt`` check is judged anew at its next start, by a report of its own. Only
scalars (the watermark, the gate's verdict, an emptiness test) reach the driver.

Each landed page is parsed by one run only, and the merge writes only the folders of the
fact table that hold ids of the batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.columns import timestamp_literal
from stridelake.operators.checks import custom_checks, severity_gate, validate_staged_batch
from stridelake.operators.merge import changed_rows
from stridelake.operators.running_sums import MONTHLY, WEEKLY, monthly_summary_of, weekly_metrics_of
from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, LOG_SCHEMA, REJECTS_SCHEMA, REPORT_SCHEMA
from stridelake.sources.exports import DatedExportStore
from stridelake.sources.page_archive import PageArchive
from stridelake.sources.pages import flatten_pages
from stridelake.sources.range_table import RangeTable
from stridelake.sources.reports import AttemptReports
from stridelake.sources.storage import AppendOnlyTable, VersionedTable, safe_tag
from stridelake.sources.watermark import ExtractionLog, watermark_text

CHANGES_SCHEMA = T.StructType([T.StructField("change", T.StringType()), *FACT_SCHEMA.fields])
REPORT_RUN_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("run_ts", T.TimestampNTZType())])


def extract_new_activities(pages: DataFrame, watermark: str, run_ts: str, dedupe: bool = True,
                           save: bool = False) -> tuple[DataFrame, DataFrame]:
    """Flatten pages landed by ``run_ts``; keep rows starting strictly after ``watermark``.

    Returns ``(batch, rejects)``. A row exactly on the watermark, or with no start
    date, is dropped. An activity present in two distinct pages gives two rows.
    ``dedupe`` and ``save`` work as in :func:`flatten_pages`.
    """
    landed = pages.where(F.col("landed_at") <= timestamp_literal(run_ts))
    return flatten_pages(landed, dedupe, F.col("start_date") > timestamp_literal(watermark), save)


class WeeklyLoad:
    """State and steps of the recurring load below one work folder.

    ``fact_base`` and ``log_base`` name existing tables that serve as the starting
    fact table and extraction log; they are read, never written. ``more_checks`` are
    checked beside the default ones, as in :func:`custom_checks`. ``pages`` may be left
    out where nothing is to be loaded.
    """

    def __init__(self, spark: SparkSession, work_root: str, pages: DataFrame | None = None,
                 fact_base: str | None = None, log_base: str | None = None,
                 severities: Mapping[str, str] | None = None, more_checks: Mapping[str, tuple] | None = None):
        self.spark = spark
        self.pages = pages
        self.severities = dict(severities or {})
        self.more_checks = dict(more_checks or {})
        root = work_root.rstrip("/")
        self.fact = RangeTable(spark, f"{root}/activities", FACT_SCHEMA, base=fact_base)
        self.archive = PageArchive(spark, f"{root}/pages")
        self.exports = DatedExportStore(spark, f"{root}/exports")
        self.reports = AttemptReports(spark, f"{root}/validation_reports", REPORT_RUN_SCHEMA)
        self.rejects = AppendOnlyTable(spark, f"{root}/rejects", REJECTS_SCHEMA)
        self.changes = VersionedTable(spark, f"{root}/activity_changes", schema=CHANGES_SCHEMA)
        self.sums = VersionedTable(spark, f"{root}/monthly_sums")
        self.weekly_sums = VersionedTable(spark, f"{root}/weekly_sums")
        self.summary = VersionedTable(spark, f"{root}/activity_summary_monthly")
        self.log = ExtractionLog(spark, f"{root}/last_extracted", base=log_base)
        self.extracted = VersionedTable(spark, f"{root}/extracted", schema=FACT_SCHEMA)
        self.staging = VersionedTable(spark, f"{root}/staging", schema=FACT_SCHEMA)
        self.undone = AppendOnlyTable(spark, f"{root}/undone_loads", LOG_SCHEMA)

    def _tag(self, run_ts: str) -> str:
        """Names what a run writes. A run loaded again after it was undone gets a new one."""
        tag = safe_tag(run_ts)
        while self.undone.has(tag):
            tag += "r"
        return tag

    # -- steps --------------------------------------------------------------------
    def extract_and_export(self, run_ts: str) -> str:
        """Extract the batch and file it under the run date (replacing that date)."""
        tag = self._tag(run_ts)
        watermark = watermark_text(self.log.read())
        self.archive.take_landed(self.pages, timestamp_literal(run_ts), tag)
        batch = self.archive.rows.read().where((F.col("start_date") > timestamp_literal(watermark))
                                               & (F.col("landed_at") <= timestamp_literal(run_ts)))
        # The batch is written once; the export and every later step read that copy.
        batch = self.extracted.read_path(self.extracted.write(batch.select(*FACT_COLUMNS), tag=tag))
        return self.exports.write(batch, run_ts[:10], tag=tag)

    def stage(self, run_ts: str) -> DataFrame:
        """The staged batch: the run date's export read back by the staging rules,
        kept as a staging table for the checks and the merge."""
        tag = self._tag(run_ts)
        done = self.staging.tagged_path(tag)
        if done is None:
            staged, rejects = self.exports.read(run_ts[:10], save=True)
            self.rejects.append(rejects, f"{tag}-export")
            done = self.staging.write(staged, tag=tag)
        return self.staging.read_path(done)

    def validate(self, run_ts: str, staged: DataFrame) -> DataFrame:
        """Write the validation report of this start before any merge; return it.

        A start that follows a halted one gets a new report, any other one finds the last.
        """
        def report() -> DataFrame:
            if not self.weekly_sums.has_data():
                self.weekly_sums.write(WEEKLY.of(self.fact.read()), tag="start")
            rows = validate_staged_batch(self.spark, self.fact.read(), staged, self.severities,
                                         weekly=weekly_metrics_of(self.weekly_sums.read()))
            rows = rows.unionByName(custom_checks(self.spark, self.more_checks, self.severities))
            return rows.withColumn("run_ts", timestamp_literal(run_ts))

        return self.reports.judge(self._tag(run_ts), report).drop("run_ts")

    def run(self, run_ts: str, validate_only: bool = False) -> DataFrame:
        """Run the load for ``run_ts`` and return the fact table after it.

        With ``validate_only`` the run stops after the export and the validation
        report, before anything is merged; starting it again completes it. A failed
        ``halt`` check stops the merge and the watermark; release the batch by starting
        the run again with another severity.
        """
        tag = self._tag(run_ts)
        if not self.fact.has(tag) and self.summary.tagged_path(tag) is None:
            if self.exports._table(run_ts[:10]).tagged_path(tag) is None:
                self.extract_and_export(run_ts)
            staged = self.stage(run_ts)
            report = self.validate(run_ts, staged)
            if validate_only:
                return self.fact.read()
            if severity_gate(report).first()["halt"]:
                return self.fact.read()
            if not self.sums.has_data():
                self.sums.write(MONTHLY.of(self.fact.read()), tag="start")
            if not staged.isEmpty():
                # Written before the merge, after which the old rows could not be told.
                self.changes.write(changed_rows(self.fact.matching(staged), staged), tag=tag)
                self.fact.merge(staged, tag=tag)
        self._summarize(tag, self.changes.tagged_path(tag))
        if not self.stage(run_ts).isEmpty():
            self.log.append_run(run_ts, tag)
        return self.fact.read()

    def _summarize(self, tag: str, changes: str | None, undo: bool = False) -> None:
        """Bring the monthly summary and the weekly history up to date from the changed rows in a folder."""
        for table, sums in ((self.sums, MONTHLY), (self.weekly_sums, WEEKLY)):
            if changes is not None and table.has_data() and table.tagged_path(tag) is None:
                table.write(sums.apply(table.read(), self.changes.read_path(changes), undo), tag=tag)
        self.summary.write(monthly_summary_of(self.sums.read()), tag=tag)

    def undo_last(self) -> DataFrame:
        """Take back the latest finished load and return the fact table as it was before.

        Nothing is rewritten: the fact table lists its former folders again, the log hides
        the run's entry and the monthly summary takes the changes back. An undo that stopped half-way
        is finished by calling again. Does nothing where no load is left.
        """
        loads = [tag for _, tag, _ in self.summary.committed() if not tag.startswith("undo")]
        loads = [tag for tag in loads if not self.undone.has(tag)]
        if loads:
            tag = loads[-1]
            if self.fact.has(tag):
                self.fact.restore(before=tag, tag=f"undo{tag}")
            self._summarize(f"undo{tag}", self.changes.tagged_path(tag), undo=True)
            entry = self.log.read_tag(tag)
            self.log.withdraw(tag)
            self.undone.append(entry, tag)
        return self.fact.read()
