"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import as_column, matches


def compact_date(text: Column | str) -> Column:
    """Parse exactly eight digits as a valid ``yyyyMMdd`` date; return null for anything else.

    Nearly every job runs this on every row, so for speed it bypasses Spark's date formatter, counts bytes instead
    of characters, and uses the regex only as a fallback for years with a leading zero.
    """
    text = as_column(text)
    all_digits = (text.try_cast("int") >= 10_000_000) | matches(
        text, "(?!0000)[0-9]{8}"
    )
    raw_bytes, dash = text.cast("binary"), F.lit(b"-")
    iso_date = F.concat(
        raw_bytes.substr(1, 4),
        dash,
        raw_bytes.substr(5, 2),
        dash,
        raw_bytes.substr(7, 2),
    )
    return F.when(
        (F.octet_length(text) == 8) & all_digits,
        iso_date.cast("string").try_cast("date"),
    )


def is_compact_date_from(text: Column | str, min_year: int) -> Column:
    """Return whether the text is a valid ``yyyyMMdd`` date in ``min_year`` or later."""
    return F.year(compact_date(text)) >= min_year


def parse_compact_date_from(text: Column | str, min_year: int) -> Column:
    """Parse like ``compact_date``, but also return null for dates before ``min_year``."""
    return F.when(as_column(text) >= f"{min_year:04d}", compact_date(text))


def month_label(date_column: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return as_column(date_column).cast("date").cast("string").substr(1, 7)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket containing a ``TIMESTAMP_NTZ`` value."""
    since_year_one = as_column(timestamp) - F.expr(
        "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    )
    return F.floor(since_year_one.cast("long") / bucket_seconds)


def month_number(date_column: Column | str) -> Column:
    """Convert a date to a consecutive month index, for month arithmetic and ranges."""
    return F.year(date_column) * 12 + F.month(date_column) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))
