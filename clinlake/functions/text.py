"""Column expressions for display labels and the text form of values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON writer options for documents: ISO-8601 times with milliseconds, always
# rendered in UTC with a trailing Z, whatever the session zone is.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def to_json_utc(col: Column) -> Column:
    """Struct or array to JSON text; null fields are left out."""
    return F.to_json(col, JSON_OPTIONS)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall_time(ts) -> Column:
    """Shift a timestamp so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text in UTC with a fixed pattern."""
    return F.date_format(utc_wall_time(ts), pattern)


def utc_plain_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, with a fraction only when it is non-zero, in UTC."""
    return utc_wall_time(ts).cast("string")


def full_name(given, middle, family) -> Column:
    """Given, middle and family name joined by single spaces; nulls skipped, all-null gives ''."""
    return F.concat_ws(" ", _c(given), _c(middle), _c(family))


def provider_label(identifier, name) -> Column:
    """``identifier - name``; a null identifier is skipped, leaving ``- name``."""
    return F.concat_ws(" ", _c(identifier), F.lit("-"), _c(name))


def orderer_label(identifier, name) -> Column:
    """``identifier name``, without a dash."""
    return F.concat_ws(" ", _c(identifier), _c(name))


def visit_label(type_name, location_name, started) -> Column:
    """``<type> @ <location> - <start>``; null parts are skipped, the start is UTC text."""
    return F.concat_ws(" ", _c(type_name), F.lit("@"), _c(location_name), F.lit("-"),
                       utc_text(started))


def number_text(col) -> Column:
    """A double as plain decimal text that reads back as the same double.

    Spark writes the shortest text that reads back exactly, switching to an
    exponent below 0.001 and from ten million up; such values are rewritten
    without the exponent where a 38-digit decimal holds them exactly.
    """
    text = _c(col).cast("string")
    plain = _c(col).cast("string").try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    exact = plain.try_cast("double") == _c(col)
    return F.when(text.contains("E") & exact, plain).otherwise(text)
