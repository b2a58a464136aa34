"""Strict parsing of raw strings. Malformed values become null.

Spark's casts are more lenient than the export format ('1d', 'NaN' and '0x1p3' all cast to double)
and depend on session settings, so each value is first validated against a regular expression.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, nullif, try_to_timestamp, when

from cardsift.functions.clock import utc_date

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_FORMAT_TOKEN_PATTERN = re.compile(
    r"(?P<digits>yyyy|MM(?!M)|dd|HH|mm|ss|S+)|'(?P<quoted>[^']+)'|."
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source."""
    return col("`" + name.replace("`", "``") + "`")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Spark sorts NaN above infinity, so one check covers both."""
    return F.abs(number) < float("inf")


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with optional point and exponent, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_timestamp(text: Column, pattern: str = TIME_FORMAT) -> Column:
    """Parse a UTC timestamp that matches `pattern` exactly and is a valid date and time."""
    utc_text = concat(text, lit("Z"))
    # For the default format, a cast is about twice as fast as pattern-based parsing.
    if pattern == TIME_FORMAT:
        timestamp = utc_text.try_cast("timestamp")
    else:
        timestamp = try_to_timestamp(utc_text, lit(pattern + "X"))
    return when(text.rlike(_datetime_format_to_regex(pattern)), timestamp)


def parse_date(text: Column, pattern: str = DATE_FORMAT) -> Column:
    """Parse a date that matches `pattern` exactly and is a valid calendar date."""
    if pattern == DATE_FORMAT:
        return when(
            text.rlike(_datetime_format_to_regex(pattern)), text.try_cast("date")
        )
    return utc_date(parse_timestamp(text, pattern))


def parse_as(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse a string column as the given schema field type."""
    match data_type:
        case "string":
            return empty_as_null(text)
        case "int":
            return parse_int(text)
        case "double":
            return parse_double(text)
        case "date":
            return parse_date(text, pattern or DATE_FORMAT)
        case "timestamp":
            return parse_timestamp(text, pattern or TIME_FORMAT)
    raise ValueError(f"unknown type {data_type!r}")


def _datetime_format_to_regex(pattern: str) -> str:
    """Build a regex that matches strings with digits exactly where `pattern` expects them."""

    def token_to_regex(token: re.Match) -> str:
        if digits := token["digits"]:
            return ("(?!0000)" if digits == "yyyy" else "") + f"[0-9]{{{len(digits)}}}"
        if token[0].isascii() and token[0].isalpha():
            raise ValueError(
                f"format {pattern!r}: only yyyy, MM, dd, HH, mm, ss and S are known"
            )
        return re.escape(token["quoted"] or token[0])

    return rf"\A{_FORMAT_TOKEN_PATTERN.sub(token_to_regex, pattern)}\z"
