"""Builders for small hand-made inputs. All values are invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stridelake.schemas import FACT_COLUMNS, FACT_SCHEMA, PAGES_SCHEMA


def fact_row(**values) -> tuple:
    defaults = {"type": "Run", "athlete_id": 1, "start_date": dt.datetime(2022, 3, 7, 8, 0, 0)}
    defaults.update(values)
    if "total_elevation_gain" in defaults and defaults["total_elevation_gain"] is not None:
        defaults["total_elevation_gain"] = Decimal(defaults["total_elevation_gain"])
    return tuple(defaults.get(c) for c in FACT_COLUMNS)


def facts(spark, rows: list[dict]):
    return spark.createDataFrame([fact_row(**r) for r in rows], FACT_SCHEMA)


def pages(spark, rows: list[tuple]):
    """Rows of (page_id, athlete_id, landed_at, body)."""
    return spark.createDataFrame(rows, PAGES_SCHEMA)
