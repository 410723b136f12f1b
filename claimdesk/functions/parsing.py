"""Strict parsers for text fields. Malformed input returns null instead of raising an error.

Spark's casts are lenient (``2019`` is a timestamp and ``1.5f`` a number), so each parser first validates the
text against the exact format that the feeds use.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from claimdesk.functions.numbers import as_column

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_DATETIME_LENGTH = len("2019-07-04T08:15:00")
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*"


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_instant(text: Column | str, fractions: bool = False) -> Column:
    """Read ``2019-07-04T08:15:00+02:00`` or ``2019-07-04T06:15:00Z`` as an instant, with split seconds on request."""
    return _parse(
        text,
        _DATETIME_PATTERN + (_FRACTION_PATTERN if fractions else "") + _OFFSET_PATTERN,
        "timestamp_ltz",
    )


def parse_wall_clock(text: Column | str) -> Column:
    """Parse the leading date and time as a ``timestamp_ntz``, ignoring any trailing offset."""
    return _parse(
        substring(text, 1, _DATETIME_LENGTH), _DATETIME_PATTERN, "timestamp_ntz"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a date such as ``2019-07-04``."""
    return _parse(text, _DATE_PATTERN, "date")


def parse_float(text: Column | str, non_finite: bool = False) -> Column:
    """Parse a float, optionally allowing NaN and infinities. Other text and decimal commas return null."""
    return _parse(
        text, _NUMBER_PATTERN + ("|NaN|-?Infinity" if non_finite else ""), "float"
    )


def parse_int(text: Column | str) -> Column:
    """Parse an integer. Decimals and values that overflow 32 bits return null."""
    return _parse(text, _INTEGER_PATTERN, "int")


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a CSV line on separators outside double quotes. Fields keep their quotes."""
    line = as_column(line)
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
    field_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}'
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(field_pattern), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, escaped_sep))


def has_unclosed_quote(line: Column | str, separator: str) -> Column:
    """Return whether a CSV line has an unterminated quoted field."""
    line = as_column(line)
    escaped_sep = re.escape(separator)
    open_field = '"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & matches_pattern(
        line,
        f'(?:(?:{open_field}"|(?!")[^{escaped_sep}]*+){escaped_sep})*+{open_field}',
    )


def extract_field(fields: Column | str, index: Column | int) -> Column:
    """Extract and unquote one field from ``split_fields`` output. Returns null if it is missing or empty."""
    field = get(fields, index)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.like('"%"'), unquoted).otherwise(field), lit(""))


def _parse(text: Column | str, pattern: str, data_type: str) -> Column:
    return when(matches_pattern(text, pattern), as_column(text).try_cast(data_type))
