"""Read PDF reports from any DataFrame of files with a ``payload`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.page_layout import (
    FRAGMENT_SCHEMA,
    layout_text,
    normalize_column_gaps,
)
from tillhouse.sources.decoding import decode_files
from tillhouse.sources.formats.pdf_text import extract_page_fragments


def read_pdfs(files: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Return one row per PDF page, with ``page_no`` and layout-preserving ``page_text``.

    See :func:`decode_files` for the other columns.
    """
    pages = decode_files(
        files,
        lambda payload: (
            {"pieces": fragments} for fragments in extract_page_fragments(payload)
        ),
        {"pieces": f"array<{FRAGMENT_SCHEMA}>"},
        keep_payload,
    )
    page_columns = {
        "page_no": F.col("part_no"),
        "page_text": layout_text(F.col("pieces")),
    }
    return pages.withColumns(page_columns).drop("pieces")


def extract_text_lines(pages: DataFrame) -> DataFrame:
    """Explode each page into non-blank lines, numbered from 0, with column gaps normalized to two spaces."""
    lines = F.transform(
        F.split(normalize_column_gaps("page_text"), "\n"), lambda line: F.trim(line)
    )
    numbered_lines = F.posexplode(F.array_remove(lines, "")).alias("line_no", "line")
    return pages.select("*", numbered_lines).drop("part_no", "error", "page_text")
