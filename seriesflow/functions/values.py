"""Parsing and normalisation of raw observation fields.

All helpers return Spark Column expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value texts meaning "no value" (compared after trimming, lower-cased).
MISSING_MARKERS = (".", "", "nan", "n/a")

# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Thousands commas are removed before this test.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def normalised_code(code: Column) -> Column:
    """Series code with surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(code))


def value_text(value: Column) -> Column:
    """Value text with surrounding blanks and thousands commas removed."""
    return F.replace(F.trim(value), F.lit(","), F.lit(""))


def is_missing_value(value: Column) -> Column:
    """True for NULL and for the missing-value markers (any case)."""
    return value.isNull() | F.lower(value_text(value)).isin(*MISSING_MARKERS)


def is_decimal_text(value: Column) -> Column:
    """True when the cleaned text reads as a decimal number."""
    return value_text(value).rlike(DECIMAL_PATTERN)


def parsed_value(value: Column) -> Column:
    """The cleaned text as DOUBLE, NULL when it is not a decimal number."""
    text = value_text(value)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def in_utc_dates(ts: Column, first: _dt.date, last: _dt.date) -> Column:
    """Whether a timestamp lies in the UTC dates from `first` to `last`; a range that file scans can use."""
    begin, end = (_dt.datetime.combine(day, _dt.time(), _dt.timezone.utc) for day in (first, last + _dt.timedelta(days=1)))
    return (ts >= F.lit(begin)) & (ts < F.lit(end))


def sign(x: Column) -> Column:
    """-1.0, 0.0 or 1.0 by the sign of x (NULL stays NULL)."""
    return F.signum(x)


def day_fraction(later: Column, earlier: Column) -> Column:
    """(later - earlier) in days, as a fraction, at microsecond precision."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros / F.lit(86_400_000_000.0)
