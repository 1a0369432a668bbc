"""Parsers for the free-text columns.

Every parser validates the string before casting, so malformed input returns null and never fails
a job, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    trim,
    when,
)

# Sentinels that the order system writes for missing values, in addition to SQL null.
NULL_TEXT = "null"
EMPTY_TEXT = ""

# Accepted formats. Eighteen digits always fit a bigint, and nine digits of minutes fit a timestamp.
ID_PATTERN = r"^[0-9]{1,18}\z"
_ID_IN_LIST = r"(?:^|,) *+([0-9]{1,18}+) *+(?=,|\z)"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NUMBER = r"^-?[0-9]++(?:[.][0-9]++)?\z"
_MINUTES = r"^[0-9]{1,9}+(?![0-9])"
_TWO_DIGITS = r"^[0-9]{2}"


def is_recorded(text: Column) -> Column:
    """Check that a delivery field is neither null nor 'null'; '' counts as recorded."""
    return text.isNotNull() & (text != NULL_TEXT)


def is_present(text: Column) -> Column:
    """Check that the text is not null, '' or 'null'."""
    return text.isNotNull() & ~text.isin(EMPTY_TEXT, NULL_TEXT)


def empty_id_array() -> Column:
    """Return an empty array of ids."""
    return array().cast("array<bigint>")


def parse_id(token: Column) -> Column:
    """Parse a token of 1 to 18 ASCII digits as a bigint; null otherwise."""
    return when(token.rlike(ID_PATTERN), token.cast("bigint"))


def parse_ids(text: Column) -> Column:
    """Parse comma-separated ids, preserving order and duplicates; never returns null.

    Spaces around an id are ignored, and invalid tokens are skipped.
    """
    ids = regexp_extract_all(text, lit(_ID_IN_LIST), 1).cast("array<bigint>")
    return when(is_present(text), ids).otherwise(empty_id_array())


def format_ids(ids: Column) -> Column:
    """Format ids as a comma-separated string, such as '3,14'; '' for an empty array."""
    return array_join(ids.cast("array<string>"), ",")


def parse_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string as ``timestamp_ntz``; null if invalid."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def _parse_distance(text: Column, exponent: str) -> Column:
    number = trim(replace(text, lit("km"), lit("")))
    return when(number.rlike(_NUMBER), concat(number, lit(exponent)).cast("double"))


def parse_km(text: Column) -> Column:
    """Parse kilometres from text such as '6.3km', '6.3 km' or '7'; null if invalid."""
    return _parse_distance(text, "")


def parse_metres(text: Column) -> Column:
    """Parse kilometres into metres: usually a whole number, so sums do not depend on row order."""
    return _parse_distance(text, "e3")


def parse_minutes(text: Column, two_digits: bool = False) -> Column:
    """Parse the leading minutes from text such as '9mins' or '31 minutes'; null if invalid.

    With ``two_digits``, exactly two leading digits are parsed, as in the standard reports: '9 mins'
    is then null and '105' is 10.
    """
    return regexp_substr(text, lit(_TWO_DIGITS if two_digits else _MINUTES)).cast(
        "bigint"
    )
