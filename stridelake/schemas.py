"""Declared schemas of the fact table and of the landed inputs.

The fact table keeps the warehouse's 24 columns in warehouse order; ``athlete_id``
follows because the library serves many athletes, not one.
"""

from pyspark.sql import types as T

# The 24 warehouse columns of the fact table, in warehouse order, with their types.
WAREHOUSE_FIELDS = [
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("distance", T.DoubleType()),
    ("moving_time", T.DoubleType()),
    ("elapsed_time", T.DoubleType()),
    ("total_elevation_gain", T.DecimalType(18, 0)),
    ("type", T.StringType()),
    ("workout_type", T.StringType()),
    ("location_country", T.StringType()),
    ("achievement_count", T.IntegerType()),
    ("kudos_count", T.IntegerType()),
    ("comment_count", T.IntegerType()),
    ("athlete_count", T.IntegerType()),
    ("average_speed", T.DoubleType()),
    ("max_speed", T.DoubleType()),
    ("average_cadence", T.DoubleType()),
    ("average_temp", T.DoubleType()),
    ("average_heartrate", T.DoubleType()),
    ("max_heartrate", T.IntegerType()),
    ("suffer_score", T.IntegerType()),
    ("start_date", T.TimestampNTZType()),
    ("timezone", T.StringType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
]
WAREHOUSE_COLUMNS = [name for name, _ in WAREHOUSE_FIELDS]

FACT_FIELDS = WAREHOUSE_FIELDS + [("athlete_id", T.LongType())]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("athlete_id", T.LongType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

EXPORT_ROWS_SCHEMA = T.StructType([
    T.StructField("export_date", T.DateType(), True),
    T.StructField("athlete_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("record", T.StringType(), True),
])

ATHLETES_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("timezone", T.StringType(), True),
    T.StructField("sex", T.StringType(), True),
    T.StructField("premium", T.BooleanType(), True),
    T.StructField("weight", T.DoubleType(), True),
    T.StructField("follower_count", T.IntegerType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

LOG_SCHEMA = T.StructType([T.StructField("last_updated", T.TimestampNTZType(), True)])

REJECTS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("page_id", T.LongType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("export_date", T.DateType(), True),
    T.StructField("athlete_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("element_index", T.IntegerType(), True),
    T.StructField("raw", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), True),
    T.StructField("left_value", T.DoubleType(), True),
    T.StructField("right_value", T.DoubleType(), True),
    T.StructField("comparator", T.StringType(), True),
    T.StructField("severity", T.StringType(), True),
    T.StructField("passed", T.BooleanType(), True),
    T.StructField("message", T.StringType(), True),
])


def fact_ddl() -> str:
    """The fact schema as a DDL string."""
    return ", ".join(f"{n} {t.simpleString()}" for n, t in FACT_FIELDS)
