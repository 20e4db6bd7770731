"""Column expressions for parsing numbers from manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Matches a single ASCII decimal number. A plain cast would also accept '1d', '0x1p3', 'nan' and 'inf'.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def _strip_number_formatting(text: Column) -> Column:
    return replace(replace(text, lit("%")), lit(","))


def parse_number(text: Column) -> Column:
    """Parse text already validated by :func:`is_number` as a double."""
    return _strip_number_formatting(text).try_cast("double")


def is_number(text: Column) -> Column:
    """Check whether the text is a single finite number, ignoring percent signs, commas and surrounding whitespace."""
    return _strip_number_formatting(text).rlike(_DECIMAL_PATTERN) & is_finite(
        parse_number(text)
    )


def to_number(text: Column) -> Column:
    """Parse text as a number, or return null if invalid: '98 %' gives 98, '1,5' gives 15 and '120/80' gives null."""
    return when(is_number(text), parse_number(text))


def safe_divisor(divisor: Column) -> Column:
    """Replace a zero range or deviation with 1 to avoid division by zero."""
    return when(divisor == 0, 1.0).otherwise(divisor)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Map ``low`` to 0 and ``high`` to 1 without clipping. A constant feature becomes 0."""
    # Halve the operands if the range overflows a double; half the range always fits.
    factor = when(is_finite(high - low), 1.0).otherwise(0.5)
    return (value * factor - low * factor) / safe_divisor(high * factor - low * factor)
