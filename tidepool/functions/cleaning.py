"""Cleaning text fields of a viewing-history CSV export into typed values.

All rules are Spark expressions, evaluated per row inside the JVM:

* :func:`parse_datetime` reads ``year-month-day hour:minute:second`` with one-
  or two-digit fields as a UTC instant; an unparseable value fails the job.
* :func:`parse_duration` reads a decimal floating-point number (sign,
  exponent, surrounding white space, ``nan`` and ``inf`` allowed) as a 32-bit
  float; blank or other text gives 0.0.
* :func:`parse_release_date` gives null for null, blank or ``NOT AVAILABLE``
  (any case, after trimming); otherwise the untrimmed text must be a real
  calendar date ``year-month-day`` with one- or two-digit month and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# A decimal floating-point literal without the surrounding white space:
# digits with an optional point and exponent, or nan / inf / infinity in any case.
FLOAT_TEXT = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
# White space that Python's str.strip() removes (ASCII and common Unicode).
_STRIP = "^[\\s\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\x1c-\\x1f]+|[\\s\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\x1c-\\x1f]+$"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip`` does."""
    return F.regexp_replace(c, _STRIP, "")


def parse_datetime(c: Column, fail: bool = True) -> Column:
    """UTC timestamp from ``y-M-d H:m:s`` text; raises on bad input when ``fail``."""
    parts = [F.regexp_extract(c, DATETIME_TEXT, i).cast("int") for i in range(1, 7)]
    ok = c.rlike(DATETIME_TEXT)
    ts = F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(16,6)"), F.lit("UTC"))
    if not fail:
        return F.when(ok, ts)
    return F.when(ok & ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("unparseable datetime: "), F.coalesce(c, F.lit("NULL")))))


def duration_class(c: Column) -> Column:
    """'number', 'blank' or 'invalid' for a duration text."""
    s = py_strip(c)
    return (F.when(c.isNull() | (F.length(s) == 0), F.lit("blank"))
            .when(s.rlike(FLOAT_TEXT), F.lit("number"))
            .otherwise(F.lit("invalid")))


def parse_duration(c: Column, default: float = 0.0) -> Column:
    """Seconds watched as a 32-bit float; blank or invalid text gives ``default``."""
    s = py_strip(c)
    # The cast reads a signed infinity, but not a signed nan.
    unsigned = F.regexp_replace(s, "(?i)^[+-](?=nan$)", "")
    num = F.when(duration_class(c) == "number", unsigned.try_cast("double"))
    return F.coalesce(num, F.lit(default).cast("double")).cast("float")


def release_date_class(c: Column) -> Column:
    """'date', 'blank', 'not_available' or 'invalid' for a release-date text."""
    s = py_strip(c)
    return (F.when(c.isNull() | (F.length(s) == 0), F.lit("blank"))
            .when(F.upper(s) == "NOT AVAILABLE", F.lit("not_available"))
            .when(_calendar_date(c).isNotNull(), F.lit("date"))
            .otherwise(F.lit("invalid")))


def _calendar_date(c: Column) -> Column:
    y, m, d = (F.regexp_extract(c, DATE_TEXT, i).cast("int") for i in (1, 2, 3))
    return F.when(c.rlike(DATE_TEXT), F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0),
                                                          F.lit(0).cast("decimal(16,6)"),
                                                          F.lit("UTC")))


def parse_release_date(c: Column) -> Column:
    """Release date, or null for blank, not-available and invalid text."""
    ts = _calendar_date(c)
    return F.when(release_date_class(c) == "date",
                  F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int")))
