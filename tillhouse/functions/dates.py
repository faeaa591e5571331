"""Parsing for business dates, which both feeds deliver as strings.

Strings are matched by regex and then cast, so results do not depend on the session time zone or
the time parser policy.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
DAY_FIRST_PATTERN = rf"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}"
YEAR_FIRST_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"


def _to_iso_date_string(text: Column | str) -> Column:
    year = F.substring(text, 7, 4)
    month = F.substring(text, 4, 2)
    day = F.substring(text, 1, 2)
    return F.concat_ws("-", year, month, day)


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date. Return null for other formats and invalid dates."""
    matches_format = F.regexp_like(text, F.lit(rf"^{DAY_FIRST_PATTERN}\z"))
    return F.when(matches_format, _to_iso_date_string(text)).try_cast("date")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading ``dd/MM/yyyy`` or ``yyyy-MM-dd`` date, or return null if there is none."""
    return (
        F.when(
            F.regexp_like(text, F.lit(f"^{DAY_FIRST_PATTERN}")),
            _to_iso_date_string(text),
        )
        .when(
            F.regexp_like(text, F.lit(f"^{YEAR_FIRST_PATTERN}")),
            F.substring(text, 1, 10),
        )
        .try_cast("date")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
