"""String predicates and normalisation helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters and their unaccented equivalents, aligned by position. Accent folding preserves case.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``; unlike with ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column | str, length: int) -> Column:
    """Return whether the text consists of exactly ``length`` ASCII digits."""
    return matches(text, f"[0-9]{{{length}}}")


def is_member(
    text: Column | str, values: Iterable[str], ignore_case: bool = True
) -> Column:
    """Return whether the text is one of ``values``."""
    if ignore_case:
        return F.upper(text).isin([value.upper() for value in values])
    return as_column(text).isin(list(values))


def strip_accents(text: Column | str) -> Column:
    """Replace the letters in ``ACCENTED`` with their unaccented equivalents, preserving length and case."""
    return F.translate(text, ACCENTED + ACCENTED.upper(), PLAIN + PLAIN.upper())


def is_mojibake(text: Column | str) -> Column:
    """Detect UTF-8 text wrongly decoded as ISO-8859-1, which turns each accented letter into two characters."""
    return matches(text, r"(?:[\x00-\x7F]*+[\xC2\xC3][\x80-\xBF])++[\x00-\x7F]*+")


def fix_mojibake(text: Column | str) -> Column:
    """Re-decode text flagged by ``is_mojibake`` as UTF-8, leaving other text unchanged."""
    return F.when(
        is_mojibake(text), F.encode(text, "ISO-8859-1").cast("string")
    ).otherwise(as_column(text))


def normalise_text(text: Column | str) -> Column:
    """Upper-case and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.upper(text)), " {2,}", " ")


def split_codes(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed codes; null input returns an empty array."""
    codes = F.split(F.trim(F.coalesce(text, F.lit(""))), " *, *")
    return F.array_distinct(F.array_remove(codes, ""))
