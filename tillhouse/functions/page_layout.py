"""Render a page's positioned text fragments as lines of plain text.

Each fragment (``piece``) is a ``struct<y, x, x_end, size, space, text>``: baseline offset from the
top of the page, start and end x coordinates, font size and space width, all in points.
Fragments may be in any order. Each page is rendered within a single row, so no shuffle is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arrays import let

FRAGMENT_SCHEMA = (
    "struct<y:double,x:double,x_end:double,size:double,space:double,text:string>"
)

# Font metrics, as multiples of the font size.
BASELINE_TOLERANCE = 0.25
AVERAGE_CHARACTER_WIDTH = 0.5
MAX_LINE_SPACING = 1.5
# Maximum PDF page dimension and smallest printable increment, both in points.
LARGEST_PAGE, FINEST_STEP = 14_400, 0.06


def _character_width(piece: Column) -> Column:
    return F.greatest(piece["space"], piece["size"] * AVERAGE_CHARACTER_WIDTH)


def _padding(character: str, count: Column, step: Column) -> Column:
    """Repeat ``character`` to fill a gap, capped at the maximum page size for text positioned far off the page."""
    steps_per_page = F.ceil(LARGEST_PAGE / F.greatest(step, F.lit(FINEST_STEP)))
    return F.repeat(
        F.lit(character), F.least(count, steps_per_page + 1).try_cast("int")
    )


def _group_into_lines(pieces: Column) -> Column:
    """Group fragments into lines by baseline. The input must be sorted from top to bottom."""

    def mark_line_start(piece: Column, index: Column) -> Column:
        y_gap = piece["y"] - F.get(pieces, index - 1)["y"]
        return F.when(
            (index == 0) | (y_gap > piece["size"] * BASELINE_TOLERANCE), index
        )

    def split_lines(starts: Column) -> Column:
        def slice_line(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(pieces))
            return F.slice(pieces, start + 1, end - start)

        return F.transform(starts, slice_line)

    return let(F.array_compact(F.transform(pieces, mark_line_start)), split_lines)


def _estimate_grid(pieces: Column, lines: Column) -> Column:
    """Estimate the character cell size from the page's median character width and minimum line spacing."""

    def get_line_spacing(line: Column, index: Column) -> Column:
        font_size = line[0]["size"]
        y_gap = line[0]["y"] - F.get(lines, index - 1)[0]["y"]
        return F.greatest(F.least(y_gap, font_size * MAX_LINE_SPACING), font_size)

    widths = F.sort_array(F.transform(pieces, _character_width))
    return F.struct(
        F.get(widths, (F.size(pieces) / 2).cast("int")).alias("width"),
        F.array_min(F.transform(lines, get_line_spacing)).alias("height"),
    )


def _render_line(line: Column, cell_width: Column) -> Column:
    """Concatenate a line's fragments. Word gaps become one space; wider gaps pad to the fragment's column."""

    def append_fragment(acc: Column, piece: Column) -> Column:
        gap = piece["x"] - acc["x_end"]
        spaces_to_column = F.rint(F.try_divide(piece["x"], cell_width)) - F.length(
            acc["text"]
        )
        num_spaces = (
            F.when(gap.isNull(), F.greatest(spaces_to_column, F.lit(0)))
            .when(
                gap >= _character_width(piece) * 1.5,
                F.greatest(spaces_to_column, F.lit(2)),
            )
            .when(gap >= piece["space"] * 0.5, 1)
            .otherwise(0)
        )
        return F.struct(
            F.concat(
                acc["text"], _padding(" ", num_spaces, cell_width), piece["text"]
            ).alias("text"),
            F.greatest(acc["x_end"], piece["x_end"]).alias("x_end"),
        )

    sorted_by_x = F.array_sort(line, lambda a, b: F.signum(a["x"] - b["x"]).cast("int"))
    initial_value = F.struct(
        F.lit("").alias("text"), F.lit(None).cast("double").alias("x_end")
    )
    return F.aggregate(sorted_by_x, initial_value, append_fragment)["text"]


def _render_page(lines: Column, grid: Column) -> Column:
    def render_padded_line(line: Column, index: Column) -> Column:
        prev_y = F.coalesce(F.get(lines, index - 1)[0]["y"], grid["height"])
        row_gap = F.rint(F.try_divide(line[0]["y"] - prev_y, grid["height"]))
        num_newlines = F.greatest(row_gap, F.least(index, F.lit(1)))
        return F.concat(
            _padding("\n", num_newlines, grid["height"]),
            _render_line(line, grid["width"]),
        )

    return F.array_join(F.transform(lines, render_padded_line), "")


def layout_text(pieces: Column) -> Column:
    """Render a page as one string in reading order, preserving margins, blank lines and gap widths."""
    return let(
        let(F.sort_array(pieces), _group_into_lines),
        lambda lines: let(
            _estimate_grid(pieces, lines), lambda grid: _render_page(lines, grid)
        ),
    )


def normalize_column_gaps(text: Column | str) -> Column:
    """Collapse each gap between columns to exactly two spaces."""
    return F.regexp_replace(text, " {3,}", "  ")
