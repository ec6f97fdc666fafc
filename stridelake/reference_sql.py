"""Reference SQL (DuckDB dialect) of every query whose result SQL can state exactly,
keyed by query name. The statements live beside each job's code; this module only
collects them. Tables are expected as views named after the input tables."""

from stridelake.plans import ingest, quality, reports

ORACLE_SQL: dict[str, str] = {**reports.REFERENCE_SQL, **quality.REFERENCE_SQL,
                              **ingest.REFERENCE_SQL}
