"""Column expressions shared by the operators. All are built-in Spark expressions."""

from stridelake.functions.columns import (
    clean_timezone,
    month_start,
    parse_iso_utc,
    parse_plain_timestamp,
    round_whole,
    text_to_decimal,
    text_to_double,
    text_to_int,
    timestamp_literal,
    week_start,
    year_range,
)

__all__ = [
    "clean_timezone",
    "month_start",
    "parse_iso_utc",
    "parse_plain_timestamp",
    "round_whole",
    "text_to_decimal",
    "text_to_double",
    "text_to_int",
    "timestamp_literal",
    "week_start",
    "year_range",
]
