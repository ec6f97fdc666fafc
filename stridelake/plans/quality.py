"""Data-quality jobs: checks on the fact table and on the newest staged export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import checks
from stridelake.operators.audit import reconcile_exports
from stridelake.schemas import REPORT_SCHEMA
from stridelake.sources.exports import latest_export_date, load_staging, parse_export_records
from stridelake.sources.storage import AppendOnlyTable, VersionedTable, new_work_dir
from stridelake.sources.tables import read_activities, read_export_rows


# Conditions that every staged row should meet, over its columns and its export date.
STAGED_ROW_RULES = {
    "has_id": "id IS NOT NULL",
    "has_country": "location_country IS NOT NULL",
    "started_this_week": "start_date >= export_date - 7 AND start_date < export_date",
    "speeds_fit": "average_speed <= max_speed",
}


def staged_batch(spark: SparkSession, data_dir: str, export_date=None) -> DataFrame:
    """The staged batch: the newest (or given) export date's accepted records."""
    staged, _ = load_staging(read_export_rows(spark, data_dir), export_date)
    return staged


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of fact-table keys that occur more than once; expected zero."""
    return checks.duplicate_check(read_activities(spark, data_dir))


def staging_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate check over the staged batch, whose repeats survive the merge."""
    return checks.duplicate_check(staged_batch(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table's duplicated keys with their row counts."""
    return checks.duplicate_keys(read_activities(spark, data_dir))


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly row count and mean kudos of the fact table."""
    return checks.weekly_metrics(read_activities(spark, data_dir)).orderBy("activity_week")


def weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the weekly metrics."""
    return checks.weekly_baseline(checks.weekly_metrics(read_activities(spark, data_dir)))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean kudos of the staged batch."""
    return checks.batch_metrics(staged_batch(spark, data_dir))


def activity_count_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the staged batch's size usual against weekly history?"""
    return checks.activity_count_zscore(read_activities(spark, data_dir), staged_batch(spark, data_dir))


def kudos_avg_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the staged batch's mean kudos usual against weekly history?"""
    return checks.kudos_avg_zscore(read_activities(spark, data_dir), staged_batch(spark, data_dir))


def validate_staged_batch(spark: SparkSession, data_dir: str, work_root: str | None = None,
                          tag: str = "report") -> DataFrame:
    """The three default checks on the staged batch, as a report.

    The report is appended once per ``tag`` to the ``validation_reports`` table below
    ``work_root`` (default: a fresh work folder) and read back from there.
    """
    root = work_root or new_work_dir(spark, "validation")
    reports = AppendOnlyTable(spark, f"{root}/validation_reports", REPORT_SCHEMA)
    reports.append(checks.validate_staged_batch(spark, read_activities(spark, data_dir),
                                                staged_batch(spark, data_dir)), tag)
    return reports.read_tag(tag)


def severity_gate(spark: SparkSession, data_dir: str, severities=None) -> DataFrame:
    """Whether the staged batch may be merged, from its validation report."""
    report = checks.validate_staged_batch(spark, read_activities(spark, data_dir),
                                          staged_batch(spark, data_dir), severities)
    return checks.severity_gate(report)


def staged_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per field in the staged batch and in the fact table."""
    return checks.field_gaps(read_activities(spark, data_dir), staged_batch(spark, data_dir))


def check_staged_rows(spark: SparkSession, data_dir: str, rules: Mapping[str, str] = STAGED_ROW_RULES,
                      work_root: str | None = None) -> DataFrame:
    """Staged rows that break any of the rules, with the names of those rules.

    They are written to ``broken_rows`` below ``work_root`` (default: a fresh work folder), and
    the number of broken rows of every rule to ``broken_rule_counts``.
    """
    root = work_root or new_work_dir(spark, "staged-rules")
    export_date = latest_export_date(read_export_rows(spark, data_dir))
    rows = staged_batch(spark, data_dir).withColumn("export_date", export_date)
    table = VersionedTable(spark, f"{root}/broken_rows")
    broken = table.read_path(table.write(checks.broken_rules(rows, rules).drop("export_date")))
    VersionedTable(spark, f"{root}/broken_rule_counts").write(checks.broken_rule_counts(broken, rules))
    return broken


def compare_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """A custom check written as two SQL queries: the staged batch must not be larger
    than the fact table it is merged into."""
    left = spark.sql("SELECT count(*) FROM {staged}", staged=staged_batch(spark, data_dir))
    right = spark.sql("SELECT count(*) FROM {fact}", fact=read_activities(spark, data_dir))
    return checks.compare_scalars(spark, left, right, "less_equals",
                                  check_name="batch_not_larger_than_fact")


def reconcile_exports_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported activities that the fact table lacks or holds with other values."""
    staged, _ = parse_export_records(read_export_rows(spark, data_dir))
    return reconcile_exports(staged, read_activities(spark, data_dir))


def validation_checks_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both anomaly checks per athlete against the athlete's own weekly history."""
    return checks.validation_checks_by_athlete(read_activities(spark, data_dir),
                                               staged_batch(spark, data_dir))


def weekly_anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week scored against all weeks before it."""
    return checks.weekly_anomaly_backtest(read_activities(spark, data_dir))


# -- reference SQL (DuckDB dialect) over tables registered under their own names ------

DUPLICATE_KEYS_SQL = """
SELECT id, count(*) AS count FROM activities GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_CHECK_SQL = f"""
SELECT count(*) AS duplicate_key_count, count(*) = 0 AS passed, 'warn' AS severity
FROM ({DUPLICATE_KEYS_SQL}) d
"""

WEEKLY_METRICS_SQL = """
SELECT CAST(date_trunc('week', start_date) AS DATE) AS activity_week,
       count(*) AS activity_count, avg(kudos_count) AS avg_weekly_kudos
FROM activities GROUP BY 1 ORDER BY 1
"""

WEEKLY_BASELINE_SQL = f"""
SELECT avg(activity_count) AS avg_activities_per_week,
       stddev_samp(activity_count) AS std_activities_per_week,
       avg(avg_weekly_kudos) AS avg_weekly_kudos,
       stddev_samp(avg_weekly_kudos) AS std_weekly_kudos
FROM ({WEEKLY_METRICS_SQL}) w
"""

WEEKLY_ANOMALY_BACKTEST_SQL = f"""
WITH w AS ({WEEKLY_METRICS_SQL}),
s AS (
  SELECT *, avg(activity_count) OVER p AS cm, stddev_samp(activity_count) OVER p AS cs,
         avg(avg_weekly_kudos) OVER p AS km, stddev_samp(avg_weekly_kudos) OVER p AS ks
  FROM w WINDOW p AS (ORDER BY activity_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
z AS (
  SELECT activity_week, activity_count,
         abs((activity_count - cm) / NULLIF(cs, 0)) AS count_zscore, avg_weekly_kudos,
         CASE WHEN avg_weekly_kudos IS NOT NULL
              THEN abs((avg_weekly_kudos - km) / NULLIF(ks, 0)) END AS kudos_zscore
  FROM s)
SELECT *, coalesce(count_zscore <= 1.645, false) AS count_passed,
       coalesce(kudos_zscore <= 1.645, false) AS kudos_passed
FROM z ORDER BY activity_week
"""

REFERENCE_SQL = {
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "duplicate_check": DUPLICATE_CHECK_SQL,
    "weekly_metrics": WEEKLY_METRICS_SQL,
    "weekly_baseline": WEEKLY_BASELINE_SQL,
    "weekly_anomaly_backtest": WEEKLY_ANOMALY_BACKTEST_SQL,
}
