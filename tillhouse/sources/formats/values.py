"""Cell value conversions shared by both workbook formats."""

import math
import re
from datetime import datetime, timedelta
from decimal import Decimal

Cell = tuple[str, str | None]
PositionedCell = tuple[int, int, Cell]

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def is_date_format(format_id: int, custom_formats: dict[int, str]) -> bool:
    """Return whether a number format displays its value as a date or time."""
    if format_id not in custom_formats:
        return format_id in _DATE_FORMAT_IDS
    format_code = _FORMAT_LITERALS.sub("", custom_formats[format_id]).lower()
    return sum(map(format_code.count, "ymdhs")) > sum(map(format_code.count, "0#?"))


def boolean_cell(value: bool) -> Cell:
    return "boolean", "TRUE" if value else "FALSE"


def date_cell(timestamp: datetime) -> Cell:
    return "date", timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def number_cell(value: float, is_date: bool, from_1904: bool) -> Cell:
    """Format a number in its shortest decimal form, or as a date rounded to the second (``time`` on serial day 0)."""
    if not math.isfinite(value):
        return "error", "#NUM!"
    if is_date:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as serial day 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if value < 60 else 30)
        )
        if (datetime.min - epoch).days < value < (datetime.max - epoch).days:
            cell_type, text = date_cell(epoch + timedelta(seconds=round(value * 86400)))
            return "time" if 0 <= value < 1 else cell_type, text
    text = repr(value + 0.0)
    return "number", (
        format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")
    )
