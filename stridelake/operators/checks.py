"""Data-quality checks on a staged batch and on the fact table.

A check compares a left value with a right value using a named comparator and
carries a severity: ``warn`` lets a failing batch through, ``halt`` stops it
before the merge. The anomaly checks score a batch against the weekly history of
the fact table (each week weighing the same) with a two-sided z-score.

One-row results are combined with scalar subqueries, never with joins, so no
check multiplies rows or moves a large table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.columns import week_start
from stridelake.schemas import REPORT_SCHEMA, WAREHOUSE_COLUMNS

# Two-sided z threshold at the 90% level.
Z_THRESHOLD_90 = 1.645

COMPARATORS: dict[str, Callable[[Column, Column], Column]] = {
    "equals": lambda a, b: a.eqNullSafe(b),
    "not_equal": lambda a, b: ~a.eqNullSafe(b),
    "not_equals": lambda a, b: ~a.eqNullSafe(b),
    "greater": lambda a, b: F.coalesce(a > b, F.lit(False)),
    "greater_equals": lambda a, b: F.coalesce(a >= b, F.lit(False)),
    "less": lambda a, b: F.coalesce(a < b, F.lit(False)),
    "less_equals": lambda a, b: F.coalesce(a <= b, F.lit(False)),
}


def compare(left: Column, right: Column, comparator: str) -> Column:
    """Outcome of ``left <comparator> right``.

    Equality is NULL-safe (two NULLs are equal); an ordering with a NULL side fails.
    """
    try:
        return COMPARATORS[comparator](left, right)
    except KeyError:
        raise ValueError(f"unknown comparator {comparator!r}; "
                         f"expected one of {sorted(COMPARATORS)}") from None


# -- duplicates ----------------------------------------------------------------------

def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by more than one row, with their row counts.

    All NULL keys form one group. The count is a partial aggregate, so a hot key
    is summed map-side before the shuffle.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def duplicate_check(df: DataFrame, key: str = "id", severity: str = "warn") -> DataFrame:
    """One row: number of duplicated keys (not surplus rows), pass flag and severity."""
    return (duplicate_keys(df, key)
            .agg(F.count(F.lit(1)).alias("duplicate_key_count"))
            .select("duplicate_key_count",
                    (F.col("duplicate_key_count") == 0).alias("passed"),
                    F.lit(severity).alias("severity")))


# -- weekly history and batch metrics ------------------------------------------------------

def weekly_metrics(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and mean kudos per Monday-start week; weeks without rows are absent."""
    return (activities
            .groupBy(*by, week_start("start_date").alias("activity_week"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.avg("kudos_count").alias("avg_weekly_kudos")))


def weekly_baseline(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample deviation of the weekly values; every week weighs the same."""
    return weekly.groupBy(*by).agg(
        F.avg("activity_count").alias("avg_activities_per_week"),
        F.stddev_samp("activity_count").alias("std_activities_per_week"),
        F.avg("avg_weekly_kudos").alias("avg_weekly_kudos"),
        F.stddev_samp("avg_weekly_kudos").alias("std_weekly_kudos"))


def batch_metrics(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count and mean kudos of the whole staged batch."""
    return staged.groupBy(*by).agg(F.count(F.lit(1)).alias("staging_table_count"),
                                   F.avg("kudos_count").alias("staging_avg_kudos"))


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """``|value - mean| / std``; NULL when the deviation is NULL or 0."""
    return F.abs(F.try_divide(value - mean, std))


def _anomaly_check(weekly: DataFrame, staged: DataFrame, value: str, mean: str, std: str,
                   threshold: float, comparator: str) -> DataFrame:
    baseline = weekly_baseline(weekly)
    base = baseline.select(F.struct(mean, std).alias("b")).scalar()
    out = batch_metrics(staged).select(
        F.col(value), base[mean].alias(mean), base[std].alias(std))
    z = zscore(F.col(value).cast("double"), F.col(mean), F.col(std))
    return (out.withColumn("two_sized_zscore", z)
            .withColumn("threshold", F.lit(float(threshold)))
            .withColumn("passed", compare(F.col("two_sized_zscore"), F.col("threshold"), comparator)))


def activity_count_zscore(history: DataFrame, staged: DataFrame,
                          threshold: float = Z_THRESHOLD_90,
                          comparator: str = "less_equals", weekly: DataFrame | None = None) -> DataFrame:
    """Is the batch's row count usual against the weekly counts of the history?

    ``weekly`` gives the history's weekly metrics where they are at hand.
    """
    return _anomaly_check(weekly_metrics(history) if weekly is None else weekly, staged, "staging_table_count", "avg_activities_per_week",
                          "std_activities_per_week", threshold, comparator)


def kudos_avg_zscore(history: DataFrame, staged: DataFrame,
                     threshold: float = Z_THRESHOLD_90,
                     comparator: str = "less_equals", weekly: DataFrame | None = None) -> DataFrame:
    """Is the batch's mean kudos usual against the weekly kudos means of the history?

    ``weekly`` gives the history's weekly metrics where they are at hand.
    """
    return _anomaly_check(weekly_metrics(history) if weekly is None else weekly, staged, "staging_avg_kudos", "avg_weekly_kudos",
                          "std_weekly_kudos", threshold, comparator)


# -- generic scalar checks -----------------------------------------------------------

def first_cell(spark: SparkSession, query) -> Column:
    """First cell of a one-row query (a DataFrame or Spark SQL text) as a scalar.

    No rows gives NULL; more than one row fails the query at run time.
    """
    df = spark.sql(query) if isinstance(query, str) else query
    return df.select(df.columns[0]).scalar()


def compare_scalars(spark: SparkSession, left, right, comparator: str,
                    check_name: str = "custom_check", severity: str = "warn") -> DataFrame:
    """A reusable check: compare the first cells of two one-row queries.

    Returns one report row (see :func:`report_row`).
    """
    return report_row(spark, check_name, first_cell(spark, left), first_cell(spark, right),
                      comparator, severity)


def report_row(spark: SparkSession, check_name: str, left: Column, right: Column,
               comparator: str, severity: str) -> DataFrame:
    """One validation-report row for ``left <comparator> right``."""
    compare(F.lit(0), F.lit(0), comparator)
    row = spark.range(1).select(
        F.lit(check_name).alias("check_name"),
        left.cast("double").alias("left_value"),
        right.cast("double").alias("right_value"),
        F.lit(comparator).alias("comparator"),
        F.lit(severity).alias("severity"))
    passed = compare(F.col("left_value"), F.col("right_value"), comparator)
    message = F.format_string(
        "%s (%s): %s %s %s -> %s", F.col("check_name"), F.col("severity"),
        F.coalesce(F.col("left_value").cast("string"), F.lit("NULL")), F.col("comparator"),
        F.coalesce(F.col("right_value").cast("string"), F.lit("NULL")),
        F.when(F.col("passed"), F.lit("passed")).otherwise(F.lit("FAILED")))
    return row.withColumn("passed", passed).withColumn("message", message)


# A check that always fails: at severity ``halt`` it holds a batch back until someone starts
# the load again with ``warn``.
RELEASE_CHECK = {"batch_released": ("SELECT 0", "SELECT 1", "equals")}
DEFAULT_CHECKS = ("duplicate_check", "activity_count_zscore", "kudos_avg_zscore")


def validate_staged_batch(spark: SparkSession, history: DataFrame, staged: DataFrame,
                          severities: Mapping[str, str] | None = None,
                          threshold: float = Z_THRESHOLD_90,
                          zscore_comparator: str = "less_equals", weekly: DataFrame | None = None) -> DataFrame:
    """The three default checks as a validation report, one row per check.

    ``history`` is the fact table before the merge. The duplicate check reads its ids; the
    anomaly checks score the staged batch against its weekly metrics. Give those as ``weekly``
    where they are saved, and nothing else of the fact table is read.
    """
    sev = {name: "warn" for name in DEFAULT_CHECKS}
    sev.update(severities or {})
    dup = duplicate_check(history).select("duplicate_key_count").scalar()
    count_z = activity_count_zscore(history, staged, threshold, weekly=weekly).select("two_sized_zscore").scalar()
    kudos_z = kudos_avg_zscore(history, staged, threshold, weekly=weekly).select("two_sized_zscore").scalar()
    rows = [
        report_row(spark, "duplicate_check", dup, F.lit(0), "equals", sev["duplicate_check"]),
        report_row(spark, "activity_count_zscore", count_z, F.lit(threshold), zscore_comparator,
                   sev["activity_count_zscore"]),
        report_row(spark, "kudos_avg_zscore", kudos_z, F.lit(threshold), zscore_comparator,
                   sev["kudos_avg_zscore"]),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def custom_checks(spark: SparkSession, checks: Mapping[str, tuple],
                  severities: Mapping[str, str] | None = None) -> DataFrame:
    """Report rows for user-written checks, given by name as (left query, right query, comparator).

    The queries and comparators are those of :func:`compare_scalars`; severities default to
    ``warn``. No checks give no rows.
    """
    rows = spark.createDataFrame([], REPORT_SCHEMA)
    for name, (left, right, comparator) in checks.items():
        rows = rows.unionByName(compare_scalars(spark, left, right, comparator, name,
                                                (severities or {}).get(name, "warn")))
    return rows


def severity_gate(report: DataFrame) -> DataFrame:
    """One row: number of failed checks, and whether a failed ``halt`` check stops the merge."""
    failed = ~F.col("passed")
    return report.agg(
        F.count(F.when(failed, F.lit(1))).alias("failed_checks"),
        F.coalesce(F.bool_or(failed & (F.col("severity") == "halt")), F.lit(False)).alias("halt"))


# -- per-athlete checks --------------------------------------------------------------

def validation_checks_by_athlete(history: DataFrame, staged: DataFrame,
                                 threshold: float = Z_THRESHOLD_90) -> DataFrame:
    """Both anomaly checks per athlete, each against that athlete's own weekly history.

    Weekly history and batch are aggregated per athlete before the join, so the
    join moves one row per athlete on each side.
    """
    baseline = weekly_baseline(weekly_metrics(history, by=["athlete_id"]), by=["athlete_id"])
    batch = batch_metrics(staged, by=["athlete_id"])
    joined = batch.join(baseline, "athlete_id", "left")
    count_z = zscore(F.col("staging_table_count").cast("double"), F.col("avg_activities_per_week"),
                     F.col("std_activities_per_week"))
    kudos_z = zscore(F.col("staging_avg_kudos"), F.col("avg_weekly_kudos"), F.col("std_weekly_kudos"))
    thr = F.lit(float(threshold))
    return joined.select(
        "athlete_id",
        F.col("staging_table_count").alias("staging_count"),
        count_z.alias("count_zscore"),
        "staging_avg_kudos",
        kudos_z.alias("kudos_zscore"),
        compare(count_z, thr, "less_equals").alias("count_passed"),
        compare(kudos_z, thr, "less_equals").alias("kudos_passed"))


# -- backtest ------------------------------------------------------------------------

def _prior_moments(df: DataFrame, order_col: str, bucket: Column, values: Mapping[str, Column],
                   exact: Sequence[str] = ()) -> DataFrame:
    """Count, sum and sum of squares of each value over all rows strictly before each
    row in ``order_col`` order.

    A two-level prefix sum: running sums inside each bucket (a window partitioned by
    the bucket), plus the totals of all earlier buckets (a window over one row per
    bucket). No window ever holds the whole table in one partition. Names listed in
    ``exact`` are summed as DECIMAL(38,0) so their variance is exact.
    """
    cols = []
    for name, v in values.items():
        v = v.cast("decimal(38,0)") if name in exact else v.cast("double")
        cols += [v.alias(f"_{name}_x")]
    base = df.withColumn("_bucket", bucket).select("*", *cols)
    inner = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals_aggs, prior_cols = [], []
    for name in values:
        x = F.col(f"_{name}_x")
        totals_aggs += [F.count(x).alias(f"_{name}_bn"), F.sum(x).alias(f"_{name}_bs"),
                        F.sum(x * x).alias(f"_{name}_bq")]
    totals = base.groupBy("_bucket").agg(*totals_aggs)
    for name in values:
        for k in ("n", "s", "q"):
            totals = totals.withColumn(f"_{name}_p{k}", F.sum(f"_{name}_b{k}").over(outer))
    totals = totals.select("_bucket", *[f"_{name}_p{k}" for name in values for k in ("n", "s", "q")])
    for name in values:
        x = F.col(f"_{name}_x")
        base = (base.withColumn(f"_{name}_in", F.count(x).over(inner))
                .withColumn(f"_{name}_is", F.sum(x).over(inner))
                .withColumn(f"_{name}_iq", F.sum(x * x).over(inner)))
    # One row per bucket (a calendar year of weeks): a size bounded by the time span.
    joined = base.join(F.broadcast(totals), "_bucket", "left")
    for name in values:
        zero = F.lit(0).cast("decimal(38,0)") if name in exact else F.lit(0.0)
        n = F.col(f"_{name}_in") + F.coalesce(F.col(f"_{name}_pn"), F.lit(0))
        s = F.coalesce(F.col(f"_{name}_is"), zero) + F.coalesce(F.col(f"_{name}_ps"), zero)
        q = F.coalesce(F.col(f"_{name}_iq"), zero) + F.coalesce(F.col(f"_{name}_pq"), zero)
        prior_cols += [n.alias(f"{name}_n"), s.alias(f"{name}_s"), q.alias(f"{name}_q")]
    return joined.select(*df.columns, *prior_cols)


def _prior_zscore(x: Column, n: Column, s: Column, q: Column, shift: Column | None = None) -> Column:
    """|x - mean| / sample deviation from prior count, sum and sum of squares.

    NULL with fewer than two prior values or a deviation of 0. The sums of counts are
    exact; those of means (with ``shift``) are not, so a variance within their rounding
    error counts as 0.
    """
    mean = F.try_divide(s.cast("double"), n.cast("double"))
    var = F.try_divide((n * q - s * s).cast("double"), (n * (n - 1)).cast("double"))
    if shift is not None:
        x = x - shift
    tiny = F.lit(0.0) if shift is None else F.abs(F.try_divide(q.cast("double"), n)) * F.lit(1e-12)
    std = F.when((n >= 2) & (var > tiny), F.sqrt(var))
    return F.abs(F.try_divide(x.cast("double") - mean, std))


def weekly_anomaly_backtest(activities: DataFrame, threshold: float = Z_THRESHOLD_90) -> DataFrame:
    """Score every week's count and mean kudos against all weeks before it."""
    weekly = weekly_metrics(activities)
    # Kudos means are shifted by their overall mean before squaring, which keeps the
    # running sums well conditioned.
    shift = weekly.agg(F.avg("avg_weekly_kudos")).scalar()
    moments = _prior_moments(
        weekly, "activity_week", F.year("activity_week"),
        {"c": F.col("activity_count"), "k": F.col("avg_weekly_kudos") - shift},
        exact=["c"])
    count_z = _prior_zscore(F.col("activity_count"), F.col("c_n"), F.col("c_s"), F.col("c_q"))
    kudos_z = _prior_zscore(F.col("avg_weekly_kudos"), F.col("k_n"), F.col("k_s"), F.col("k_q"),
                            shift=shift)
    kudos_z = F.when(F.col("avg_weekly_kudos").isNotNull(), kudos_z)
    thr = F.lit(float(threshold))
    return moments.select(
        "activity_week", "activity_count", count_z.alias("count_zscore"), "avg_weekly_kudos",
        kudos_z.alias("kudos_zscore"),
        compare(count_z, thr, "less_equals").alias("count_passed"),
        compare(kudos_z, thr, "less_equals").alias("kudos_passed")).orderBy("activity_week")


def _missing_by_field(rows: DataFrame, name: str) -> DataFrame:
    """One row per fact field: how many of ``rows`` have no value in it, and their share."""
    missing = [F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")) for c in WAREHOUSE_COLUMNS]
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*missing).alias("missing"))
    fields = F.array(*[F.lit(c) for c in WAREHOUSE_COLUMNS])
    return (counts.select("rows", F.explode(F.arrays_zip(fields.alias("field"), "missing")).alias("f"))
            .select("f.field", F.col("f.missing").alias(f"{name}_missing"),
                    F.try_divide("f.missing", "rows").alias(f"{name}_missing_share")))


def field_gaps(activities: DataFrame, staged: DataFrame) -> DataFrame:
    """Missing values (NULL or empty text) per field, in the staged batch and in the fact table.

    A field that the source stopped sending arrives as NULL without an error; its share
    of missing values shows the loss. Shares are NULL when there are no rows.
    """
    return _missing_by_field(staged, "staged").join(_missing_by_field(activities, "fact"), "field")


def broken_rules(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """The rows that break any rule, with the names of all they break in ``broken_rules``.

    A rule is a SQL condition over the columns of one row. It is broken where it is
    false; where it comes out as NULL it is not.
    """
    broken = F.array(*[F.when(~F.expr(condition), F.lit(name)) for name, condition in rules.items()])
    return rows.withColumn("broken_rules", F.array_compact(broken)).where(F.size("broken_rules") > 0)


def broken_rule_counts(broken: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """(rule, broken_rows) for every rule, those that no row breaks included."""
    counts = [F.count_if(F.array_contains("broken_rules", name)).alias(f"n{i}") for i, name in enumerate(rules)]
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"n{i}").alias("broken_rows"))
                      for i, name in enumerate(rules)])
    return broken.agg(*counts).select(F.inline(pairs))
