"""Column expressions for splitting CSV lines and casting their fields.

Spark's CSV reader applies one schema to all files by position and cannot number records. Column order
varies between deliveries and results depend on record order, so lines are read as text and parsed
with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_csv,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Strings that represent null in source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return btrim(line, lit(" \t\n\x0b\f\r")) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def has_broken_quotes(record: Column) -> Column:
    """Check whether any quoted field is unterminated or has characters after its closing quote."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def strip_carriage_return(line: Column) -> Column:
    """Remove a trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def field_text(field: Column) -> Column:
    """Return a field's unquoted, untrimmed text, or null if it is a null token (quoted or not)."""
    return when(
        ~field.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)),
        unquote(field),
    )


def try_cast_text(
    text: Column, data_type: str, time_format: str | None = None
) -> Column:
    """Cast text to ``string``, ``int``, ``bigint`` or ``timestamp_ntz``, returning null if it cannot be parsed.

    Timestamps must be an ISO date with an optional time of day, or match the Spark pattern ``time_format``.
    """
    if data_type == "string":
        return text
    if data_type != "timestamp_ntz":
        return when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    iso_timestamp = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if not time_format:
        return iso_timestamp
    # Unlike to_timestamp_ntz, the CSV parser returns null for malformed input instead of failing.
    options = {"timestampNTZFormat": time_format, "sep": "\x1f"}
    return iso_timestamp.otherwise(from_csv(text, f"time {data_type}", options)["time"])
