"""Reporting rollups over the fact table.

Each rollup is one ``groupBy`` with partial (map-side) aggregation, so the shuffle
carries one row per group and task, whatever the data volume; a hot athlete or
country costs no more than a cold one. Measures are rounded after aggregating.
All rollups take ``by=`` columns (such as ``athlete_id``) to compute the same
report per athlete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.columns import month_start, round_whole, week_start, year_range

# Metres in the mile used by the running reports.
METRES_PER_MILE = 1609
SECONDS_PER_HOUR = 3600
DEFAULT_TYPE = "Run"
DEFAULT_YEAR = 2022


def runs_only(activities: DataFrame, activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """Rows whose ``type`` equals ``activity_type`` exactly (case and spaces matter)."""
    return activities.where(F.col("type") == F.lit(activity_type))


def filter_activities(activities: DataFrame, activity_type: str | None = DEFAULT_TYPE,
                      year: int | None = None) -> DataFrame:
    """Rows of one type and optionally one calendar year (as a pushed-down range)."""
    out = activities if activity_type is None else runs_only(activities, activity_type)
    if year is not None:
        out = out.where(year_range("start_date", year))
    return out


def _running_measures(average_name: str) -> list[Column]:
    return [
        round_whole(F.sum("distance") / METRES_PER_MILE).alias("total_miles_ran"),
        round_whole(F.sum("moving_time") / SECONDS_PER_HOUR).alias("total_running_time_hours"),
        round_whole(F.sum("total_elevation_gain")).alias("total_elevation_gain_meters"),
        F.sum("athlete_count").cast("bigint").alias("total_people_ran_with"),
        round_whole(F.avg("athlete_count")).alias(average_name),
    ]


def _by(by: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in by]


def monthly_statistics(activities: DataFrame, by: Sequence[str] = (),
                       activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """Miles, hours, elevation and company of runs per calendar month."""
    out = (runs_only(activities, activity_type)
           .groupBy(*_by(by), month_start("start_date").alias("activity_month"))
           .agg(*_running_measures("average_people_ran_with")))
    return out.orderBy(*by, "activity_month")


def yearly_statistics(activities: DataFrame, by: Sequence[str] = (),
                      activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """The monthly measures per calendar year."""
    out = (runs_only(activities, activity_type)
           .groupBy(*_by(by), F.year("start_date").alias("activity_year"))
           .agg(*_running_measures("average_people_ran_with")))
    return out.orderBy(*by, "activity_year")


def _summary(activities: DataFrame, by: Sequence[str], activity_type: str, period: Column,
             name: str) -> DataFrame:
    return (runs_only(activities, activity_type)
            .groupBy(*_by(by), period.alias(name))
            .agg(*_running_measures("avg_people_ran_with"),
                 F.round(F.avg("kudos_count"), 1).alias("avg_kudos"),
                 F.round(F.stddev_samp("kudos_count"), 1).alias("std_kudos"))
            .orderBy(*by, name))


def monthly_summary(activities: DataFrame, by: Sequence[str] = (),
                    activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """The scheduled monthly model: the monthly measures plus kudos mean and sample
    deviation, each rounded to one decimal."""
    return _summary(activities, by, activity_type, month_start("start_date"), "activity_month")


def weekly_summary(activities: DataFrame, by: Sequence[str] = (),
                   activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """The measures of the monthly model per week, named by its Monday."""
    return _summary(activities, by, activity_type, week_start("start_date"), "activity_week")


def activity_streaks(activities: DataFrame) -> DataFrame:
    """Each athlete's longest series of weeks in a row with any activity, the earliest of equals.

    The window runs over an athlete's distinct active weeks, about 52 a year, so an
    athlete with many activities costs no more than others.
    """
    weeks = activities.select("athlete_id", week_start("start_date").alias("week")).distinct()
    place = F.row_number().over(Window.partitionBy("athlete_id").orderBy("week"))
    # Weeks in a row keep their distance from the place in line.
    streaks = (weeks.withColumn("origin", F.date_sub("week", place * 7))
               .groupBy("athlete_id", "origin")
               .agg(F.count(F.lit(1)).alias("weeks"), F.min("week").alias("first"), F.max("week").alias("last")))
    best = F.max_by(F.struct("weeks", "first", "last"),
                    F.struct("weeks", (-F.unix_date("first")).alias("earliest")))
    return (streaks.groupBy("athlete_id").agg(best.alias("best"))
            .select("athlete_id", F.col("best.weeks").alias("longest_streak_weeks"),
                    F.col("best.first").alias("first_week"), F.col("best.last").alias("last_week")))


def average_kudos_by_workout(activities: DataFrame, by: Sequence[str] = (),
                             activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """Unrounded mean kudos and mean speed of runs per workout type, highest kudos first."""
    out = (runs_only(activities, activity_type)
           .groupBy(*_by(by), "workout_type")
           .agg(F.avg("kudos_count").alias("average_kudos"),
                F.avg("average_speed").alias("average_speed")))
    return out.orderBy(*_by(by), F.desc_nulls_last("average_kudos"), F.asc_nulls_first("workout_type"))


def weekly_kudos_totals(activities: DataFrame, year: int = DEFAULT_YEAR, by: Sequence[str] = (),
                        activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """Kudos of runs per ISO week number and workout type within one calendar year.

    1-2 January can fall in week 52 or 53 and then share a row with late December.
    """
    return (filter_activities(activities, activity_type, year)
            .groupBy(*_by(by), F.weekofyear("start_date").alias("week_of_year"), "workout_type")
            .agg(F.sum("kudos_count").cast("bigint").alias("total_kudos")))


def weekly_kudos_totals_by_date(activities: DataFrame, year: int = DEFAULT_YEAR,
                                by: Sequence[str] = (),
                                activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """As :func:`weekly_kudos_totals`, with weeks named by their Monday."""
    return (filter_activities(activities, activity_type, year)
            .groupBy(*_by(by), week_start("start_date").alias("week_of_year"), "workout_type")
            .agg(F.sum("kudos_count").cast("bigint").alias("total_kudos")))


def percent_change(current: Column, previous: Column) -> Column:
    """Whole-percent change from ``previous``; 0 when either side is NULL or previous is 0."""
    change = F.try_divide((current - previous) * 100, previous)
    return F.coalesce(round_whole(change), F.lit(0).cast("bigint"))


def add_previous_week_change(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach the previous observed week's total (same workout type) and the change.

    The window runs over weekly aggregates, at most 53 rows per partition and year,
    so a skewed key in the fact table cannot skew it.
    """
    w = Window.partitionBy(*_by(by), "workout_type").orderBy("week_of_year")
    prev = F.lag("total_kudos").over(w)
    return (weekly.withColumn("previous_week_total_kudos", prev)
            .withColumn("percent_kudos_change",
                        percent_change(F.col("total_kudos"), F.col("previous_week_total_kudos"))))


def weekly_kudos_change(activities: DataFrame, year: int = DEFAULT_YEAR,
                        by: Sequence[str] = ()) -> DataFrame:
    """Week-over-week percent change in run kudos, weeks as ISO week numbers."""
    return add_previous_week_change(weekly_kudos_totals(activities, year, by), by)


def weekly_kudos_change_by_date(activities: DataFrame, year: int = DEFAULT_YEAR,
                                by: Sequence[str] = ()) -> DataFrame:
    """Week-over-week percent change in run kudos, weeks named by their Monday."""
    return add_previous_week_change(weekly_kudos_totals_by_date(activities, year, by), by)


def kudos_by_time_and_place(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dashboard table: activities and kudos by month, country and one-degree cell.

    All activity types count. A NULL coordinate gives a NULL cell.
    """
    return (activities
            .groupBy(*_by(by), month_start("start_date").alias("activity_month"),
                     "location_country",
                     F.floor("lat").cast("bigint").alias("lat_cell"),
                     F.floor("lng").cast("bigint").alias("lng_cell"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.sum("kudos_count").cast("bigint").alias("total_kudos"),
                 F.avg("kudos_count").alias("avg_kudos")))


def approx_active_athletes_by_month(activities: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct athletes per month (HyperLogLog++), all activity types.

    Each month's estimate has the given relative standard deviation and costs a
    fixed-size sketch per month and task, however many athletes there are.
    """
    return (activities
            .groupBy(month_start("start_date").alias("activity_month"))
            .agg(F.approx_count_distinct("athlete_id", rsd=relative_error)
                 .cast("bigint").alias("active_athletes"))
            .orderBy("activity_month"))


def approx_kudos_quantiles_by_workout(activities: DataFrame, accuracy: int = 10000,
                                      activity_type: str = DEFAULT_TYPE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of run kudos per workout type.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at
    most 1/accuracy of the group size.
    """
    q = F.percentile_approx("kudos_count", [0.5, 0.9, 0.99], accuracy)
    return (runs_only(activities, activity_type)
            .where(F.col("kudos_count").isNotNull())
            .groupBy("workout_type")
            .agg(q.alias("_q"))
            .select("workout_type",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def double_recorded_time(activities: DataFrame) -> DataFrame:
    """Summed activity time per athlete beside the time that at least one activity covers.

    A row adds what lies beyond the latest end before it. That end is looked up in two
    steps, over the months of an athlete and inside each month, so an athlete with very many
    rows is spread over several tasks. Rows without a start or a positive length cover nothing.
    """
    start = (F.unix_date(F.to_date("start_date")) * 86400 + F.hour("start_date") * 3600
             + F.minute("start_date") * 60 + F.expr("extract(SECOND FROM start_date)")).cast("double")
    length = F.when(~F.isnan("elapsed_time") & (F.col("elapsed_time") > 0) & F.col("start_date").isNotNull(),
                    F.col("elapsed_time"))
    spans = (activities.select("athlete_id", month_start("start_date").alias("month"), start.alias("start"),
                               length.alias("length"))
             .withColumn("end", F.col("start") + F.col("length")))
    months = Window.partitionBy("athlete_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (spans.where("length IS NOT NULL").groupBy("athlete_id", "month").agg(F.max("end").alias("end"))
               .select(F.col("athlete_id").alias("_athlete"), F.col("month").alias("_month"),
                       F.max("end").over(months).alias("end_before_month")))
    rows = (Window.partitionBy("athlete_id", "month").orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest("end_before_month", F.max("end").over(rows))
    added = (F.when(before.isNull() | (before <= F.col("start")), F.col("length"))
             .when(before >= F.col("end"), 0.0)
             .otherwise(F.least(F.col("length"), F.col("end") - before)))
    joined = spans.join(earlier, F.col("athlete_id").eqNullSafe(F.col("_athlete")) & (F.col("month") == F.col("_month")), "left")
    return (joined.select("athlete_id", "length", added.alias("added")).groupBy("athlete_id")
            .agg(F.coalesce(F.sum("length"), F.lit(0.0)).alias("recorded_seconds"),
                 F.coalesce(F.sum("added"), F.lit(0.0)).alias("covered_seconds")))
