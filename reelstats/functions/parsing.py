"""Parse strings from files and forms into typed values. Malformed input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from reelstats.functions.text import strip

# Spark's casts are more lenient than these patterns: they accept "1d" as 1 and "2009" as a date.
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_POSITIVE_INTEGER = r"\A *\+?0*[1-9][0-9]* *\z"
_DIGITS = r"\A[0-9]+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_MAX_BIGINT = 2**63 - 1


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def decimal_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, allowing sign, exponent and space padding; null if invalid."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms like ``415.0``, without casting through double."""
    return coalesce(
        text.try_cast("bigint"), regexp_replace(text, r"\.0*\z", "").try_cast("bigint")
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def exact_id(text: Column) -> Column:
    """Parse an id in canonical decimal form; null if it has padding or leading zeros."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def id_list(text: Column) -> Column:
    """Parse ids separated by ASCII or full-width commas, preserving order and duplicates."""
    parts = transform(split(text, "[,，]"), strip)
    ids = transform(
        parts, lambda part: when(part.rlike(_DIGITS), part.try_cast("bigint"))
    )
    return array_compact(ids)


def page_number(text: Column) -> Column:
    """Parse a page number, capped at the maximum bigint. Default to 1 if not a positive integer."""
    number = coalesce(text.try_cast("bigint"), lit(_MAX_BIGINT))
    return when(text.rlike(_POSITIVE_INTEGER), number).otherwise(1)
