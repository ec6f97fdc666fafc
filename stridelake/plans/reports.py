"""Reporting jobs over the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import rollups
from stridelake.sources.storage import VersionedTable, new_work_dir
from stridelake.sources.tables import read_activities, table_path


# A model as SQL text: activity types ranked by their kudos in each year.
KUDOS_RANK_BY_TYPE_SQL = """
WITH yearly AS (
  SELECT EXTRACT(YEAR FROM start_date) AS activity_year, type, SUM(kudos_count) AS total_kudos
  FROM activities GROUP BY EXTRACT(YEAR FROM start_date), type)
SELECT activity_year, type, total_kudos,
       RANK() OVER (PARTITION BY activity_year ORDER BY total_kudos DESC NULLS LAST) AS kudos_rank
FROM yearly
"""

# Models that read one another: each month's kudos beside those of its year.
KUDOS_SHARE_MODELS = {
    "kudos_share": """
SELECT m.activity_year, m.activity_month, m.total_kudos, y.year_kudos
FROM monthly_kudos m JOIN yearly_kudos y ON m.activity_year = y.activity_year
""",
    "yearly_kudos": """
SELECT activity_year, SUM(total_kudos) AS year_kudos FROM monthly_kudos GROUP BY activity_year
""",
    "monthly_kudos": """
SELECT EXTRACT(YEAR FROM start_date) AS activity_year, EXTRACT(MONTH FROM start_date) AS activity_month,
       SUM(kudos_count) AS total_kudos
FROM activities GROUP BY 1, 2
""",
}


def monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly running totals: miles, hours, elevation and company."""
    return rollups.monthly_statistics(read_activities(spark, data_dir))


def yearly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly running totals."""
    return rollups.yearly_statistics(read_activities(spark, data_dir))


def yearly_statistics_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly running totals per athlete."""
    return rollups.yearly_statistics(read_activities(spark, data_dir), by=["athlete_id"])


def monthly_summary_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly running summary per athlete."""
    return rollups.monthly_summary(read_activities(spark, data_dir), by=["athlete_id"])


def weekly_summary_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly running summary per athlete."""
    return rollups.weekly_summary(read_activities(spark, data_dir), by=["athlete_id"])


def athlete_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of consecutive active weeks per athlete."""
    return rollups.activity_streaks(read_activities(spark, data_dir))


def average_kudos_by_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kudos and speed of runs per workout type, highest kudos first."""
    return rollups.average_kudos_by_workout(read_activities(spark, data_dir))


def average_kudos_by_workout_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kudos and speed of runs per athlete and workout type."""
    return rollups.average_kudos_by_workout(read_activities(spark, data_dir), by=["athlete_id"])


def weekly_kudos_totals(spark: SparkSession, data_dir: str, year: int = rollups.DEFAULT_YEAR
                        ) -> DataFrame:
    """Run kudos per ISO week number and workout type in one year."""
    return rollups.weekly_kudos_totals(read_activities(spark, data_dir), year)


def weekly_kudos_change(spark: SparkSession, data_dir: str, year: int = rollups.DEFAULT_YEAR
                        ) -> DataFrame:
    """Week-over-week change in run kudos, weeks by ISO number."""
    return rollups.weekly_kudos_change(read_activities(spark, data_dir), year)


def weekly_kudos_change_by_date(spark: SparkSession, data_dir: str,
                                year: int = rollups.DEFAULT_YEAR) -> DataFrame:
    """Week-over-week change in run kudos, weeks by their Monday."""
    return rollups.weekly_kudos_change_by_date(read_activities(spark, data_dir), year)


def weekly_kudos_change_by_athlete(spark: SparkSession, data_dir: str,
                                   year: int = rollups.DEFAULT_YEAR) -> DataFrame:
    """Week-over-week change in run kudos per athlete, weeks by their Monday."""
    return rollups.weekly_kudos_change_by_date(read_activities(spark, data_dir), year,
                                               by=["athlete_id"])


def kudos_by_time_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table by month, country and one-degree cell."""
    return rollups.kudos_by_time_and_place(read_activities(spark, data_dir))


def kudos_by_time_and_place_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table per athlete."""
    return rollups.kudos_by_time_and_place(read_activities(spark, data_dir), by=["athlete_id"])


def approx_active_athletes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active athletes per month."""
    return rollups.approx_active_athletes_by_month(read_activities(spark, data_dir))


def approx_kudos_quantiles_by_workout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate kudos quantiles of runs per workout type."""
    return rollups.approx_kudos_quantiles_by_workout(read_activities(spark, data_dir))


def materialize_model(spark: SparkSession, model: DataFrame, table_root: str,
                      tag: str | None = None) -> DataFrame:
    """Replace a model table in full (creating it if absent) and return its new state."""
    table = VersionedTable(spark, table_root)
    table.write(model, tag=tag)
    return table.read()


def build_monthly_summary(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """The model task: rebuild ``activity_summary_monthly`` in full from the fact table.

    The table lies below ``work_root`` (default: a fresh work folder); its old rows all go.
    """
    root = work_root or new_work_dir(spark, "models")
    model = rollups.monthly_summary(read_activities(spark, data_dir))
    return materialize_model(spark, model, f"{root}/activity_summary_monthly").orderBy("activity_month")


def _model_text(spark: SparkSession, model: str) -> str:
    """A model's query, which may be given as the path of a ``.sql`` file."""
    return spark.read.text(model, wholetext=True).first()[0] if model.endswith(".sql") else model


def _build_order(session: SparkSession, models: Mapping[str, str]) -> list[str]:
    """The models, each after those it reads, as Spark resolves their names.

    A model not placed yet is a view with one marked column. Who reads it has to wait.
    """
    waiting, order, reason = dict(models), [], None
    for name in waiting:
        session.sql(f"SELECT 1 AS _waiting_model_{name}").createOrReplaceTempView(name)
    while waiting:
        placed = []
        for name, text in waiting.items():
            try:
                model = session.sql(text)
            except AnalysisException as error:
                reason = error
                continue
            if "_waiting_model_" not in model._jdf.queryExecution().analyzed().toString():
                model.createOrReplaceTempView(name)
                placed.append(name)
        if not placed:
            raise ValueError("models that read each other in a circle, or a table nobody provides: "
                             + ", ".join(waiting)) from reason
        order += placed
        waiting = {name: text for name, text in waiting.items() if name not in placed}
    return order


def build_models(spark: SparkSession, data_dir: str, models: Mapping[str, str], work_root: str) -> dict[str, DataFrame]:
    """Replace the table of every model below ``work_root``; returns them by name.

    Models are queries (or paths of ``.sql`` files) over ``activities`` and each other, in any
    order. Each is computed once and read from its new table by the others. Nothing is
    written unless all of them can be built.
    """
    models = {name: _model_text(spark, model) for name, model in models.items()}
    session = spark.newSession()
    read_activities(session, data_dir).createOrReplaceTempView("activities")
    order = _build_order(session, models)
    built = {}
    for name in order:
        table = VersionedTable(session, f"{work_root}/{name}")
        path = table.write(session.sql(models[name]))
        table.read_path(path).createOrReplaceTempView(name)
        built[name] = VersionedTable(spark, f"{work_root}/{name}").read_path(path)
    return built


def build_dependent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's kudos beside its year's, from three models that read one another."""
    return build_models(spark, data_dir, KUDOS_SHARE_MODELS, new_work_dir(spark, "models"))["kudos_share"]


def double_recorded_time_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far an athlete's summed hours overstate the time spent, as activities overlap."""
    return rollups.double_recorded_time(read_activities(spark, data_dir))


def build_sql_model(spark: SparkSession, data_dir: str, table: str, model: str, work_root: str) -> DataFrame:
    """Replace ``table`` below ``work_root`` with the result of a query over ``activities``.

    ``model`` is the query, or the path of a ``.sql`` file that holds it.
    """
    model = _model_text(spark, model)
    # A session of its own keeps the view from hiding one of the caller's.
    session = spark.newSession()
    read_activities(session, data_dir).createOrReplaceTempView("activities")
    path = VersionedTable(session, f"{work_root}/{table}").write(session.sql(model))
    return VersionedTable(spark, f"{work_root}/{table}").read_path(path)


def materialize_sql_model(spark: SparkSession, data_dir: str, table: str = "kudos_rank_by_type",
                          model: str = KUDOS_RANK_BY_TYPE_SQL) -> DataFrame:
    """A reporting table built twice from a model's SQL text; it holds the result once."""
    root = new_work_dir(spark, "models")
    build_sql_model(spark, data_dir, table, model, root)
    return build_sql_model(spark, data_dir, table, model, root)


def reporting_models(activities: DataFrame, year: int = rollups.DEFAULT_YEAR) -> dict[str, DataFrame]:
    """Every reporting model, keyed by table name, from one fact snapshot."""
    return {
        "activity_summary_monthly": rollups.monthly_summary(activities),
        "monthly_statistics": rollups.monthly_statistics(activities),
        "yearly_statistics": rollups.yearly_statistics(activities),
        "average_kudos_by_workout": rollups.average_kudos_by_workout(activities),
        "percentage_weekly_kudos_change": rollups.weekly_kudos_change(activities, year),
        "weekly_kudos_change_by_date": rollups.weekly_kudos_change_by_date(activities, year),
        "kudos_by_time_and_place": rollups.kudos_by_time_and_place(activities),
    }


def rebuild_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every reporting model from one fact snapshot.

    Returns one row per model: its table name, where its new version lives and how
    many rows it holds (counted from the written table).
    """
    root = new_work_dir(spark, "models")
    snapshot = read_activities(spark, data_dir)
    counts = None
    for name, model in reporting_models(snapshot).items():
        table = VersionedTable(spark, f"{root}/{name}")
        path = table.write(model)
        row = (table.read_path(path).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("model"), F.lit(path).alias("path"), "rows"))
        counts = row if counts is None else counts.unionByName(row)
    return counts.withColumn("snapshot", F.lit(table_path(data_dir, "activities")))


# -- reference SQL (DuckDB dialect) over tables registered under their own names ------

_RUNNING_MEASURES_SQL = """
  CAST(round(sum(distance) / 1609) AS BIGINT) AS total_miles_ran,
  CAST(round(sum(moving_time) / 3600) AS BIGINT) AS total_running_time_hours,
  CAST(round(sum(total_elevation_gain)) AS BIGINT) AS total_elevation_gain_meters,
  CAST(sum(athlete_count) AS BIGINT) AS total_people_ran_with,
  CAST(round(avg(athlete_count)) AS BIGINT) AS {avg_name}"""

MONTHLY_STATISTICS_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS activity_month,
{_RUNNING_MEASURES_SQL.format(avg_name="average_people_ran_with")}
FROM activities WHERE type = 'Run' GROUP BY 1 ORDER BY 1
"""

YEARLY_STATISTICS_SQL = f"""
SELECT CAST(year(start_date) AS INTEGER) AS activity_year,
{_RUNNING_MEASURES_SQL.format(avg_name="average_people_ran_with")}
FROM activities WHERE type = 'Run' GROUP BY 1 ORDER BY 1
"""

YEARLY_STATISTICS_BY_ATHLETE_SQL = f"""
SELECT athlete_id, CAST(year(start_date) AS INTEGER) AS activity_year,
{_RUNNING_MEASURES_SQL.format(avg_name="average_people_ran_with")}
FROM activities WHERE type = 'Run' GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS activity_month,
{_RUNNING_MEASURES_SQL.format(avg_name="avg_people_ran_with")},
  round(avg(kudos_count), 1) AS avg_kudos,
  round(stddev_samp(kudos_count), 1) AS std_kudos
FROM activities WHERE type = 'Run' GROUP BY 1 ORDER BY 1
"""

MONTHLY_SUMMARY_BY_ATHLETE_SQL = f"""
SELECT athlete_id, CAST(date_trunc('month', start_date) AS DATE) AS activity_month,
{_RUNNING_MEASURES_SQL.format(avg_name="avg_people_ran_with")},
  round(avg(kudos_count), 1) AS avg_kudos,
  round(stddev_samp(kudos_count), 1) AS std_kudos
FROM activities WHERE type = 'Run' GROUP BY 1, 2 ORDER BY 1, 2
"""

WEEKLY_SUMMARY_BY_ATHLETE_SQL = f"""
SELECT athlete_id, CAST(date_trunc('week', start_date) AS DATE) AS activity_week,
{_RUNNING_MEASURES_SQL.format(avg_name="avg_people_ran_with")},
  round(avg(kudos_count), 1) AS avg_kudos,
  round(stddev_samp(kudos_count), 1) AS std_kudos
FROM activities WHERE type = 'Run' GROUP BY 1, 2 ORDER BY 1, 2
"""

ATHLETE_ACTIVITY_STREAKS_SQL = """
WITH weeks AS (
  SELECT DISTINCT athlete_id, CAST(date_trunc('week', start_date) AS DATE) AS week FROM activities),
starts AS (
  SELECT *, coalesce(week - lag(week) OVER a <> 7, true) AS new_streak
  FROM weeks WINDOW a AS (PARTITION BY athlete_id ORDER BY week)),
numbered AS (
  SELECT *, count(*) FILTER (new_streak) OVER (PARTITION BY athlete_id ORDER BY week) AS streak FROM starts),
streaks AS (
  SELECT athlete_id, count(*) AS longest_streak_weeks, min(week) AS first_week, max(week) AS last_week
  FROM numbered GROUP BY athlete_id, streak)
SELECT * FROM streaks
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY longest_streak_weeks DESC, first_week) = 1
"""

AVERAGE_KUDOS_BY_WORKOUT_SQL = """
SELECT workout_type, avg(kudos_count) AS average_kudos, avg(average_speed) AS average_speed
FROM activities WHERE type = 'Run' GROUP BY 1
ORDER BY average_kudos DESC NULLS LAST, workout_type NULLS FIRST
"""

AVERAGE_KUDOS_BY_WORKOUT_BY_ATHLETE_SQL = """
SELECT athlete_id, workout_type, avg(kudos_count) AS average_kudos,
       avg(average_speed) AS average_speed
FROM activities WHERE type = 'Run' GROUP BY 1, 2
ORDER BY athlete_id, average_kudos DESC NULLS LAST, workout_type NULLS FIRST
"""

_RUNS_2022 = ("type = 'Run' AND start_date >= TIMESTAMP '2022-01-01 00:00:00' "
              "AND start_date < TIMESTAMP '2023-01-01 00:00:00'")

WEEKLY_KUDOS_TOTALS_SQL = f"""
SELECT CAST(weekofyear(start_date) AS INTEGER) AS week_of_year, workout_type,
       CAST(sum(kudos_count) AS BIGINT) AS total_kudos
FROM activities WHERE {_RUNS_2022} GROUP BY 1, 2
"""

_CHANGE_SQL = """
SELECT {keys}, total_kudos,
       lag(total_kudos) OVER (PARTITION BY {part} ORDER BY week_of_year) AS previous_week_total_kudos,
       coalesce(CAST(round((total_kudos - lag(total_kudos) OVER (PARTITION BY {part} ORDER BY week_of_year))
                           * 100.0 / NULLIF(lag(total_kudos) OVER (PARTITION BY {part} ORDER BY week_of_year), 0))
                     AS BIGINT), 0) AS percent_kudos_change
FROM ({inner}) t
"""

WEEKLY_KUDOS_CHANGE_SQL = _CHANGE_SQL.format(
    keys="week_of_year, workout_type", part="workout_type", inner=WEEKLY_KUDOS_TOTALS_SQL)

WEEKLY_KUDOS_CHANGE_BY_DATE_SQL = _CHANGE_SQL.format(
    keys="week_of_year, workout_type", part="workout_type", inner=f"""
SELECT CAST(date_trunc('week', start_date) AS DATE) AS week_of_year, workout_type,
       CAST(sum(kudos_count) AS BIGINT) AS total_kudos
FROM activities WHERE {_RUNS_2022} GROUP BY 1, 2""")

WEEKLY_KUDOS_CHANGE_BY_ATHLETE_SQL = _CHANGE_SQL.format(
    keys="athlete_id, week_of_year, workout_type", part="athlete_id, workout_type", inner=f"""
SELECT athlete_id, CAST(date_trunc('week', start_date) AS DATE) AS week_of_year, workout_type,
       CAST(sum(kudos_count) AS BIGINT) AS total_kudos
FROM activities WHERE {_RUNS_2022} GROUP BY 1, 2, 3""")

_DASHBOARD_SQL = """
SELECT {by}CAST(date_trunc('month', start_date) AS DATE) AS activity_month, location_country,
       CAST(floor(lat) AS BIGINT) AS lat_cell, CAST(floor(lng) AS BIGINT) AS lng_cell,
       count(*) AS activity_count, CAST(sum(kudos_count) AS BIGINT) AS total_kudos,
       avg(kudos_count) AS avg_kudos
FROM activities GROUP BY ALL
"""
KUDOS_BY_TIME_AND_PLACE_SQL = _DASHBOARD_SQL.format(by="")
KUDOS_BY_TIME_AND_PLACE_BY_ATHLETE_SQL = _DASHBOARD_SQL.format(by="athlete_id, ")

KUDOS_SHARE_SQL = """
WITH monthly AS (SELECT CAST(year(start_date) AS INTEGER) AS activity_year, CAST(month(start_date) AS INTEGER) AS activity_month,
                        CAST(sum(kudos_count) AS BIGINT) AS total_kudos FROM activities GROUP BY 1, 2)
SELECT *, CAST(sum(total_kudos) OVER (PARTITION BY activity_year) AS BIGINT) AS year_kudos
FROM monthly WHERE activity_year IS NOT NULL
"""

DOUBLE_RECORDED_TIME_SQL = """
WITH spans AS (SELECT athlete_id, epoch(start_date) AS s, elapsed_time AS n FROM activities
               WHERE elapsed_time > 0 AND NOT isnan(elapsed_time) AND start_date IS NOT NULL),
edges AS (SELECT athlete_id, s AS edge, 1 AS step FROM spans UNION ALL SELECT athlete_id, s + n, -1 FROM spans),
stretches AS (SELECT athlete_id, lead(edge) OVER (PARTITION BY athlete_id ORDER BY edge, step DESC) - edge AS n,
                     sum(step) OVER (PARTITION BY athlete_id ORDER BY edge, step DESC ROWS UNBOUNDED PRECEDING) AS running
              FROM edges),
covered AS (SELECT athlete_id, sum(n) AS n FROM stretches WHERE running > 0 GROUP BY 1),
recorded AS (SELECT athlete_id, sum(n) AS n FROM spans GROUP BY 1)
SELECT a.athlete_id, coalesce(r.n, 0.0) AS recorded_seconds, coalesce(c.n, 0.0) AS covered_seconds
FROM (SELECT DISTINCT athlete_id FROM activities) a
LEFT JOIN recorded r ON a.athlete_id IS NOT DISTINCT FROM r.athlete_id
LEFT JOIN covered c ON a.athlete_id IS NOT DISTINCT FROM c.athlete_id
"""

REFERENCE_SQL = {
    "build_dependent_models": KUDOS_SHARE_SQL,
    "double_recorded_time_by_athlete": DOUBLE_RECORDED_TIME_SQL,
    "monthly_statistics": MONTHLY_STATISTICS_SQL,
    "yearly_statistics": YEARLY_STATISTICS_SQL,
    "yearly_statistics_by_athlete": YEARLY_STATISTICS_BY_ATHLETE_SQL,
    "build_monthly_summary": MONTHLY_SUMMARY_SQL,
    "monthly_summary_by_athlete": MONTHLY_SUMMARY_BY_ATHLETE_SQL,
    "weekly_summary_by_athlete": WEEKLY_SUMMARY_BY_ATHLETE_SQL,
    "athlete_activity_streaks": ATHLETE_ACTIVITY_STREAKS_SQL,
    "materialize_sql_model": KUDOS_RANK_BY_TYPE_SQL,
    "average_kudos_by_workout": AVERAGE_KUDOS_BY_WORKOUT_SQL,
    "average_kudos_by_workout_by_athlete": AVERAGE_KUDOS_BY_WORKOUT_BY_ATHLETE_SQL,
    "weekly_kudos_totals": WEEKLY_KUDOS_TOTALS_SQL,
    "weekly_kudos_change": WEEKLY_KUDOS_CHANGE_SQL,
    "weekly_kudos_change_by_date": WEEKLY_KUDOS_CHANGE_BY_DATE_SQL,
    "weekly_kudos_change_by_athlete": WEEKLY_KUDOS_CHANGE_BY_ATHLETE_SQL,
    "kudos_by_time_and_place": KUDOS_BY_TIME_AND_PLACE_SQL,
    "kudos_by_time_and_place_by_athlete": KUDOS_BY_TIME_AND_PLACE_BY_ATHLETE_SQL,
}
