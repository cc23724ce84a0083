"""Numeric parsing that returns null for invalid input."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import as_column, matches

DECIMAL_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"


def decimal_number(text: Column | str, decimal_separator: str = ",") -> Column:
    """Parse a decimal string as a double, e.g. ``1000,50`` as 1000.5.

    The pattern rejects values that a plain cast would accept (``NaN``, ``Infinity``, ``1d``). Values that
    overflow a double also become null, so a single bad value cannot corrupt a sum.
    """
    normalised = F.replace(as_column(text), F.lit(decimal_separator), F.lit("."))
    number = normalised.try_cast("double")
    return F.when(
        matches(normalised, DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max),
        number,
    )


def parse_int_code(text: Column | str) -> Column:
    """Parse a code of 1 to 9 digits as an integer, ignoring leading zeros and surrounding spaces."""
    return F.when(matches(text, " *[0-9]{1,9} *"), as_column(text).try_cast("int"))
