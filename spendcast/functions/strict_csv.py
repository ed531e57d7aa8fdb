"""Strict CSV line splitting and field parsing. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers prevent
# backtracking, which keeps matching linear and avoids stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields for ``unquote_field``; null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, raw_fields)


def unquote_field(field: Column) -> Column:
    """Unquote a field without trimming it. Empty fields become null; backslashes are literal."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer; null for fractions, surrounding whitespace or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number, rounding half up to ``decimal_type``; null if non-numeric or on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))
