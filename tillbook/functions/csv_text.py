"""Column expressions for splitting CSV lines and parsing fields into typed values.

Spark's CSV reader applies one schema to all files in a scan and does not report why it dropped a value. These
expressions are needed because headers vary between shop files and every rejected record needs a reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Missing-value markers used by the source systems at the shops and headquarters.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")
ISO_DATE = "yyyy-MM-dd"

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|)(?!")[^,]*+'
# A quoted field is a sequence of quoted runs. Each run after the first begins with an escaped quote.
_QUOTED_RUN_PATTERN = r'(?:(?<![^\n])"|\G("))([^"]*+)"'

_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0++)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if a quoted field is unterminated.

    A quote opens a quoted field only as the field's first character. Elsewhere it is treated as a literal.
    """
    # Input lines contain no newlines, so a newline can safely replace each delimiting comma.
    newline_delimited = F.regexp_replace(line, rf"\G({_FIELD_PATTERN}),", "$1\n")
    unquoted = F.regexp_replace(newline_delimited, _QUOTED_RUN_PATTERN, "$1$2")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.split(unquoted, "\n"),
    )


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_MARKERS` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_value(
    text: Column, data_type: DataType, date_format: str = ISO_DATE
) -> Column:
    """Parse text as `data_type`, returning null if it is invalid. `date_format` is a Spark date pattern.

    The regex checks are stricter than a cast, which would also accept 'Infinity', '5d' or '2024-03'.
    """
    trimmed = F.trim(text)
    match data_type:
        case StringType():
            return text
        case IntegerType() | LongType():
            return F.when(
                trimmed.rlike(_INTEGER_PATTERN),
                F.substring_index(trimmed, ".", 1).try_cast(data_type),
            )
        case DoubleType():
            number = trimmed.try_cast(data_type)
            return F.when(
                trimmed.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
            )
        case DateType() if date_format != ISO_DATE:
            return F.try_to_date(trimmed, date_format)
        case DateType():
            return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
