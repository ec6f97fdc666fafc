"""The weekly incremental load as jobs: one run, a restart after a failure, and a
catch-up of missed runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.checks import RELEASE_CHECK, severity_gate
from stridelake.plans.ingest import DEFAULT_RUN_TS
from stridelake.plans.weekly_load import WeeklyLoad
from stridelake.sources.storage import new_work_dir, safe_tag
from stridelake.sources.tables import read_pages, table_path
from stridelake.sources.watermark import watermark_value

# The Sundays after the newest logged run, as replayed by the catch-up job.
CATCH_UP_RUN_TIMES = ("2026-01-04 00:00:00", "2026-01-11 00:00:00")


def weekly_load(spark: SparkSession, data_dir: str, name: str, severities=None,
                work_root: str | None = None, more_checks=None) -> WeeklyLoad:
    """A weekly load that keeps its tables below ``work_root`` (default: a fresh work folder).

    It starts from the given tables where that folder holds no fact table yet, and goes on
    from what the last load left there otherwise.
    """
    return WeeklyLoad(spark, work_root or new_work_dir(spark, name), read_pages(spark, data_dir),
                      fact_base=table_path(data_dir, "activities"),
                      log_base=table_path(data_dir, "last_extracted"),
                      severities=severities, more_checks=more_checks)


def run_weekly_incremental_load(spark: SparkSession, data_dir: str,
                                run_ts: str = DEFAULT_RUN_TS, work_root: str | None = None) -> DataFrame:
    """Extract, stage, check, upsert and summarize one weekly run.

    Give each week's call the same ``work_root`` to continue from the fact table and the
    extraction log that the week before left. Calling again for a finished run changes nothing.
    """
    return weekly_load(spark, data_dir, "weekly", work_root=work_root).run(run_ts)


def continue_weekly_load(spark: SparkSession, data_dir: str,
                         run_times: Sequence[str] = CATCH_UP_RUN_TIMES) -> DataFrame:
    """Weekly runs as separate calls over saved state, the last of them called twice."""
    root = new_work_dir(spark, "continued")
    for run_ts in [*run_times, run_times[-1]]:
        fact = run_weekly_incremental_load(spark, data_dir, run_ts, root)
    return fact


def rerun_weekly_load_after_failure(spark: SparkSession, data_dir: str,
                                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """A run stopped after export and validation, then started again (twice).

    The second start finishes the run; the third finds every step done.
    """
    load = weekly_load(spark, data_dir, "rerun")
    load.run(run_ts, validate_only=True)
    load.run(run_ts)
    return load.run(run_ts)


def catch_up_missed_runs(spark: SparkSession, data_dir: str,
                         run_times: Sequence[str] = CATCH_UP_RUN_TIMES) -> DataFrame:
    """Replay missed weekly runs in order; each sees only pages landed by its run time."""
    load = weekly_load(spark, data_dir, "catch_up")
    out = None
    for run_ts in sorted(run_times):
        out = load.run(run_ts)
    return out


def resume_halted_weekly_load(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """A run held back by a failed check, then released and started again.

    One row per start and check, with what the start left behind: whether it was halted, the
    rows of the fact table and the watermark.
    """
    root = new_work_dir(spark, "released")
    out = None
    for attempt, severity in enumerate(("halt", "warn"), 1):
        load = weekly_load(spark, data_dir, "released", {"batch_released": severity}, root, RELEASE_CHECK)
        fact = load.run(run_ts)
        report = load.reports.attempts(safe_tag(run_ts))[attempt - 1]
        halted = severity_gate(report).select("halt").scalar()
        rows = report.select(F.lit(attempt).alias("attempt"), "check_name", "left_value", "right_value", "severity",
                             "passed", halted.alias("halted"), F.lit(fact.count()).alias("fact_rows"),
                             watermark_value(load.log.read()).alias("watermark"))
        out = rows if out is None else out.unionByName(rows)
    return out


def undo_last_weekly_load(spark: SparkSession, data_dir: str,
                          run_times: Sequence[str] = CATCH_UP_RUN_TIMES) -> DataFrame:
    """Weekly runs over saved state, the latest of which is then taken back."""
    root = new_work_dir(spark, "undone")
    for run_ts in run_times:
        run_weekly_incremental_load(spark, data_dir, run_ts, root)
    return weekly_load(spark, data_dir, "undone", work_root=root).undo_last()
