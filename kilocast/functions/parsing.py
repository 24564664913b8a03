"""Strict parsers for text and spreadsheet numbers. Invalid input returns null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.functions.sales import date_literal, finite_or_null

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_DECIMAL_NUMBER = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date at the start of the text, ignoring any trailing time."""
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def serial_to_date(serial: Column, epoch: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null outside the years 1 to 9999."""
    min_serial, max_serial = (
        F.datediff(date_literal(day), epoch) for day in (date.min, date.max)
    )
    in_range = (serial >= min_serial) & (serial < max_serial + 1)
    return F.when(in_range, F.date_add(epoch, F.floor(serial).try_cast("int")))


def decimal_number(text: Column) -> Column:
    """Parse the entire text as a finite double with optional sign, decimal point and exponent."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def to_exact_long(number: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or out of range."""
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def code_number(text: Column) -> Column:
    """Parse an integer code (``7``, ``7.0``, ``7e0``). Plain notation stays exact beyond 2**53."""
    digits = F.regexp_extract(text, r"^([+-]?+\d++)(?:\.0*+)?+\z", 1)
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(
        to_exact_long(decimal_number(text))
    )


def split_unquoted_fields(line: Column) -> Column:
    """Split a line on commas, treating quotes as literal characters."""
    return F.split(line, ",")


def split_quoted_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting any that are enclosed in double quotes."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.rlike(rf"^{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        split_unquoted_fields(line)
    )


def normalize_headers(line: Column) -> Column:
    """Split a header line into names, replacing spaces with underscores and removing commas."""
    return F.transform(
        split_quoted_fields(line), lambda header: F.translate(header, " ,", "_")
    )
