"""Strict parsing of text fields. Malformed values become null instead of failing the job.

Spark's built-in casts are more lenient (they accept `2005-1-3 12:00` as a date), so each field is
validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, get, lit, when

PADDING = " \t\r"

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(text, lit(PADDING))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse an optionally padded `int` or `bigint` (ASCII digits) or `date` (valid YYYY-MM-DD)."""
    pattern = _DATE if data_type == "date" else _INTEGER
    return when(
        text.rlike(rf"\A[{PADDING}]*{pattern}[{PADDING}]*\z"), text.try_cast(data_type)
    )


def parse_fields(fields: Column | str, field_types: dict[str, str]) -> list[Column]:
    """Parse an array of text fields by position. Missing fields are null; extras are ignored."""
    return [
        parse_field(get(fields, position), data_type).alias(name)
        for position, (name, data_type) in enumerate(field_types.items())
    ]


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all pass."""
    return coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
