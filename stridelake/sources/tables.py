"""Readers for the input tables of a data folder (``<dir>/<name>.parquet``).

Each reader declares the schema instead of inferring it, so a column that drifts
in type fails loudly at the scan rather than silently in an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.schemas import (
    ATHLETES_SCHEMA,
    EXPORT_ROWS_SCHEMA,
    FACT_SCHEMA,
    LOG_SCHEMA,
    PAGES_SCHEMA,
)

SCHEMAS = {
    "activities": FACT_SCHEMA,
    "activity_pages": PAGES_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
    "athletes": ATHLETES_SCHEMA,
    "last_extracted": LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_pages")


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def read_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athletes")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "last_extracted")
