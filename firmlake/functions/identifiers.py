"""Check digit calculation for establishment numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import is_digits

# Modulo-11 weights for the first and second check digits.
FIRST_CHECK_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def establishment_number(company: Column | str, order: Column | str) -> Column:
    """Concatenate an 8-digit company number and a 4-digit order number into a long; null if either is malformed."""
    return F.when(
        is_digits(company, 8) & is_digits(order, 4),
        F.concat(company, order).try_cast("long"),
    )


def check_digits(number_col: str) -> Column:
    """Compute the two check digits, as a string, for a column of ``establishment_number`` values."""
    digits = [
        f"{number_col} div {10**exponent} % 10"
        for exponent in reversed(range(len(FIRST_CHECK_DIGIT_WEIGHTS)))
    ]
    first = _mod11_check_digit_sql(digits, FIRST_CHECK_DIGIT_WEIGHTS)
    second = _mod11_check_digit_sql([*digits, first], SECOND_CHECK_DIGIT_WEIGHTS)
    return F.expr(f"concat({first}, {second})")


def _mod11_check_digit_sql(digits: Sequence[str], weights: Sequence[int]) -> str:
    """Build the SQL for a check digit: 11 minus the weighted sum's remainder mod 11, or 0 if the remainder is below 2.

    Since 10 is congruent to -1 mod 11, multiplying by 10 gives the same result without repeating the sum expression.
    """
    weighted_sum = " + ".join(
        f"({digit}) * {weight}" for digit, weight in zip(digits, weights, strict=True)
    )
    return f"({weighted_sum}) * 10 % 11 % 10"
