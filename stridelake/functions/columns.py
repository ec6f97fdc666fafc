"""Column expressions: strict parsing, half-away-from-zero rounding and calendar buckets.

Everything here is a composition of ``pyspark.sql.functions`` so it stays inside
whole-stage code generation. Parsers never raise on bad input (ANSI mode is on by
default): they return NULL, and callers decide whether NULL means "absent" or
"reject the record".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bracketed spans removed from a raw zone label, each bracket up to the nearest closing
# one of its own kind: "(GMT+01:00) Europe/Paris" becomes " Europe/Paris".
ZONE_BRACKETS = r"\([^)]*\)|\[[^\]]*\]"

# Plain decimal text as written by exporters: optional sign, digits with an optional
# fraction, optional exponent ("165", "165.0", "-0.5", "1.0E7").
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Such text without fraction and exponent.
WHOLE_TEXT = r"^[+-]?\d+\z"

# Start times as the activity API writes them: whole seconds, a literal T and Z.
ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
# Start times as exports write them.
PLAIN_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

# Decimal that holds numbers written with an exponent.
EXACT_DECIMAL = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_timestamp(c, pattern: str) -> Column:
    """Parse text matching ``pattern`` (six groups) into TIMESTAMP_NTZ, else NULL.

    What a cast does not read goes through ``try_make_timestamp_ntz``, which takes a 60th
    second. Impossible dates such as February 30th give NULL. No session time zone is involved.
    """
    c = _col(c)
    parts = [F.regexp_extract(c, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(c.rlike(pattern), F.coalesce(c.try_cast("timestamp_ntz"), F.try_make_timestamp_ntz(*parts)))


def parse_iso_utc(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as UTC wall time; any other form gives NULL."""
    return _strict_timestamp(c, ISO_UTC)


def parse_plain_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as wall time; any other form gives NULL."""
    return _strict_timestamp(c, PLAIN_TS)


def clean_timezone(c) -> Column:
    """Zone name from a raw label: drop bracketed spans, then outer white space.

    ``(GMT+01:00) Europe/Paris`` gives ``Europe/Paris``; ``UTC`` stays ``UTC``;
    NULL stays NULL.
    """
    stripped = F.regexp_replace(_col(c), ZONE_BRACKETS, "")
    return F.regexp_replace(stripped, r"^\s+|\s+\z", "")


def round_whole(c) -> Column:
    """Round to a whole number, half away from zero, as BIGINT."""
    return F.round(_col(c)).cast("bigint")


def rounded_text(c) -> Column:
    """Decimal text as a whole number, rounded half away from zero; anything else NULL.

    Rounding depends on the first decimal digit alone, so the others are cut off first
    and the value is rounded once, however many digits it has.
    """
    c = _col(c)
    tenths = F.regexp_replace(c, r"(\.\d)\d+\z", "$1").try_cast("decimal(38,1)")
    return F.when(c.rlike(DECIMAL_TEXT), F.when(c.rlike("[eE]"), F.round(c.try_cast(EXACT_DECIMAL)))
                  .otherwise(F.round(tenths)))


def plain_number_text(c) -> Column:
    """Number text without exponent and trailing zeros: ``165.0`` gives ``165``, ``6.50`` gives ``6.5``."""
    c = _col(c)
    plain = F.when(c.rlike("[eE]"), c.try_cast(EXACT_DECIMAL).cast("string")).otherwise(c)
    return F.regexp_replace(plain, r"\.0*\z|(\.\d*[1-9])0+\z", "$1")


def _whole_or_rounded(c, kind: str) -> Column:
    """Decimal text as ``kind``; most texts are whole numbers, which need no rounding."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_TEXT), c.try_cast(kind)).otherwise(rounded_text(c).try_cast(kind))


def text_to_double(c) -> Column:
    """Decimal text to DOUBLE; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def text_to_int(c) -> Column:
    """Decimal text to INT, rounded half away from zero (``165.0`` to 165); else NULL."""
    return _whole_or_rounded(c, "int")


def text_to_decimal(c, precision: int = 18) -> Column:
    """Decimal text to DECIMAL(precision, 0), rounded half away from zero; else NULL."""
    return _whole_or_rounded(c, f"decimal({precision},0)")


def month_start(c) -> Column:
    """First day of the calendar month of a timestamp, as DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c) -> Column:
    """Monday starting the ISO week of a timestamp's date, as DATE."""
    return F.trunc(F.to_date(_col(c)), "week")


def timestamp_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive ``datetime``.

    Built from text so that the host's time zone never shifts it.
    """
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def year_range(c, year: int) -> Column:
    """``c`` lies in calendar ``year``, written as a half-open range.

    A range on the raw column is pushed to the Parquet scan; ``year(c) = y`` is not.
    """
    c = _col(c)
    return (c >= timestamp_literal(f"{year}-01-01 00:00:00")) & (
        c < timestamp_literal(f"{year + 1}-01-01 00:00:00"))


def computed_once(df: DataFrame, *columns) -> DataFrame:
    """``df.select(*columns)`` for columns that are dear to compute and then filtered on.

    A filter on selected columns is moved below the selection, where it repeats their whole
    computation, once per mention. It is never moved below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
