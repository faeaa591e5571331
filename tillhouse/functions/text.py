"""Text cleaning functions. Whitespace means Unicode whitespace, including tabs and non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. ``trim`` only removes ASCII spaces."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def has_text(text: Column | str) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(r"(?U)\S"))


def normalize_text(text: Column | str) -> Column:
    """Normalize a line or name for comparison: collapse whitespace, trim and uppercase."""
    return F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def split_layout_columns(line: Column | str) -> Column:
    """Split a stripped line into layout columns on runs of two or more whitespace characters."""
    return F.split(line, r"(?U)\s{2,}")


def strip_leading_zeros(number: Column | str) -> Column:
    """Remove leading zeros from a numeric string of any length. An all-zero string becomes ``0``."""
    return F.regexp_replace(number, r"(?s)^0+(?=.)", "")
