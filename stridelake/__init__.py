"""stridelake: incremental ELT and reporting for fitness-activity records on Apache Spark.

The library flattens raw activity API pages, stages pipe-delimited exports, checks
each batch for duplicates and statistical anomalies, upserts it into a versioned
fact table and materializes weekly, monthly and yearly reports. Every step is a
DataFrame transformation built from Spark's own expressions, so Catalyst plans it
and the work scales with the cluster.

Layout:

* ``functions``  column expressions (parsing, rounding, calendar buckets)
* ``sources``    readers and writers: tables, raw pages, pipe-delimited exports,
                 the extraction log and versioned table folders
* ``operators``  DataFrame-in, DataFrame-out transformations: rollups, checks, merges
* ``plans``      end-to-end jobs that read a folder of tables and return a DataFrame
* ``streaming``  the recurring load as a Structured Streaming query
"""

from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA

__all__ = ["FACT_COLUMNS", "FACT_SCHEMA"]
