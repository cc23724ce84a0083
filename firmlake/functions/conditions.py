"""Helpers for combining boolean conditions and mapping them to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Requires at least one condition."""
    return reduce(operator.and_, conditions)


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, matching exactly the rows a filter on it would drop."""
    return ~condition.eqNullSafe(True)


def first_matching_name(conditions: Mapping[Any, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def code_label(
    code: Column | str, labels: Mapping[Any, str], default: str | None = None
) -> Column:
    """Map a code to its label, falling back to ``default`` for unknown or null codes."""
    code = as_column(code)
    return F.coalesce(
        *(F.when(code == value, label) for value, label in labels.items()),
        F.lit(default)
    )
