"""The extraction log: an append-only table of run start times.

The newest logged time bounds the next extract. The log is tiny (one row per run)
but is still read and written as a table, so the same code serves a shared store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.columns import timestamp_literal
from stridelake.schemas import LOG_SCHEMA
from stridelake.sources.storage import AppendOnlyTable

# Watermark used when the log is empty: earlier than any activity.
EMPTY_LOG_WATERMARK = "1900-01-01 00:00:00"
# First entry written into a new log, before the first run's own entry.
LOG_SEED = "2016-01-01 00:00:00"


def read_watermark(log: DataFrame) -> DataFrame:
    """One row: ``watermark`` = the newest logged time, or 1900-01-01 when empty.

    Row order, repeated entries and NULL entries do not matter.
    """
    return log.agg(F.coalesce(F.max("last_updated"), timestamp_literal(EMPTY_LOG_WATERMARK))
                   .alias("watermark"))


def watermark_value(log: DataFrame) -> Column:
    """The watermark as a scalar subquery column, evaluated lazily once per query."""
    return read_watermark(log).scalar()


def watermark_text(log: DataFrame) -> str:
    """The watermark as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (one value to the driver)."""
    return read_watermark(log).select(F.col("watermark").cast("string")).first()[0]


class ExtractionLog(AppendOnlyTable):
    """The extraction log: an optional existing log plus one entry folder per run."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        super().__init__(spark, root, LOG_SCHEMA, base=base)

    def append_run(self, run_ts: str, tag: str) -> bool:
        """Log ``run_ts`` once for ``tag``; an empty log is seeded first. True if written."""
        if self.has(tag):
            return False
        times = [run_ts]
        if self.read().isEmpty():
            times = [LOG_SEED, run_ts]
        rows = self.spark.createDataFrame([(t,) for t in times], "t string")
        entry = rows.select(F.col("t").cast("timestamp_ntz").alias("last_updated")).coalesce(1)
        return self.append(entry, tag)


def advance_watermark(log: ExtractionLog, batch: DataFrame, run_ts: str, tag: str) -> bool:
    """Record ``run_ts`` in the log only when ``batch`` has at least one row."""
    if batch.isEmpty():
        return False
    return log.append_run(run_ts, tag)
