"""Parse sales from the text of printed seller reports.

A report is a sequence of sections, each with a seller header, that seller's sales, and a total.
The parser is a state machine with two states: awaiting a header, or inside a section. A total
always transitions to awaiting and a candidate header always transitions to inside, so the state at
any line depends only on the last such line before it. A window function computes this without a loop.

One branch's report can be far larger than the rest, so windows are partitioned by block of pages
rather than by report to avoid skew. State is carried between blocks using one summary row per block.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text, split_layout_columns, strip
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.partitioning import repartition_by_keys
from tillhouse.operators.schemas import conform_to_schema

REPORT_KEY_COLUMNS = ("object_key", "modified_at")
PAGES_PER_BLOCK = 128
UNKNOWN_SELLER = "Desconhecido"

# Regex patterns for the fields of a sale line, from left to right.
DATE_PATTERN = r"\d{2}/\d{2}/\d{4}"
_AMOUNT_PATTERN = r"R\$\s*+[\d.,]++"
SALE_FIELDS = {
    "cliente": r".*?\S",
    "tipo_venda": r"[A-Za-z-]++",
    "data_venda": DATE_PATTERN,
    "numero_venda": r"\d++",
    "valor_total": _AMOUNT_PATTERN,
    "comissao_vendedor": _AMOUNT_PATTERN,
    "comissao_supervisor": _AMOUNT_PATTERN,
}
_SALE_LINE_PATTERN = (
    r"(?Us)\A"
    + r"\s++".join(f"({pattern})" for pattern in SALE_FIELDS.values())
    + r"\z"
)
# Parser state carried into a block of pages from the preceding blocks.
_BLOCK_STATE_SCHEMA = {
    "entered_awaiting": "boolean",
    "header_before": "array<string>",
    "sections_before": "bigint",
    "sales_before": "bigint",
}


@dataclass(frozen=True)
class ReportLayout:
    """Uppercase keywords that distinguish report boilerplate from seller names.

    ``letterhead`` and ``contact_markers`` are retailer-specific.
    """

    letterhead: tuple[str, ...] = ("LOJA EXEMPLO", "CENTRO")
    contact_markers: tuple[str, ...] = ("(88)", "@")
    titles: tuple[str, ...] = (
        "CNPJ",
        "PERÍODO:",
        "RELATÓRIO",
        "TOTAL",
        "CLIENTE",
        "TIPO DATA",
        "VALOR COMISSÃO",
    )
    captions: tuple[str, ...] = ("VENDEDOR SUPERVISOR", "VENDEDOR", "SUPERVISOR")
    terminator: str = "TOTAL VENDA:"

    def is_noise(self, normalized_line: Column) -> Column:
        """Return whether an uppercased, single-spaced line is boilerplate or a standalone date."""
        tokens = [
            re.escape(token)
            for token in self.letterhead + self.contact_markers + self.titles
        ]
        full_line_pattern = "|".join([DATE_PATTERN, *map(re.escape, self.captions)])
        return normalized_line.rlike(
            "|".join([rf"(?U)\A(?:{full_line_pattern})\z", *tokens])
        )

    def printed_total(self, line: Column | str) -> Column:
        """Extract the text after the terminator in a section's last line."""
        return F.regexp_extract(line, rf"(?ius){re.escape(self.terminator)}(.*)", 1)


DEFAULT_LAYOUT = ReportLayout()


def is_sale_line(line: Column) -> Column:
    """Return whether a stripped line consists of the seven sale fields."""
    return line.contains("R$") & line.rlike(_SALE_LINE_PATTERN)


def with_sale_fields(sale_lines: DataFrame) -> DataFrame:
    """Extract the seven sale fields from ``line`` into raw string columns."""
    # Extract all fields in one regex match. Lines never contain a newline, so it is a safe delimiter.
    replacement = "\n".join(f"${group}" for group in range(1, len(SALE_FIELDS) + 1))
    return (
        sale_lines.withColumn(
            "fields",
            F.split(F.regexp_replace("line", _SALE_LINE_PATTERN, replacement), "\n"),
        )
        .withColumns(
            {name: F.get("fields", index) for index, name in enumerate(SALE_FIELDS)}
        )
        .drop("fields")
    )


def explode_page_lines(pages: DataFrame) -> DataFrame:
    """Explode ``page_text`` into stripped, non-blank lines. Blank lines still count toward ``line_no``."""
    # Most of a printed line is padding, which "trim" removes faster than a regex.
    lines = F.transform(F.split("page_text", "\n"), lambda line: strip(F.trim(line)))
    return (
        pages.select("*", F.posexplode(lines).alias("line_no", "line"))
        .filter("line != ''")
        .drop("page_text")
    )


def _preceding_rows_frame(window: WindowSpec, own_row: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)


def _is_noise(layout: ReportLayout) -> Column:
    return layout.is_noise(normalize_text("line"))


def _parse_blocks(
    pages: DataFrame, block_window: WindowSpec, layout: ReportLayout
) -> DataFrame:
    """Explode pages into lines, adding line type flags and the block-local parser state before each line."""
    line_flags = {
        "is_terminator": F.upper("line").contains(layout.terminator),
        "is_sale": is_sale_line(F.col("line")),
    }
    is_header_candidate = ~F.col("is_sale") & ~_is_noise(layout)
    return (
        explode_page_lines(pages)
        .withColumns(line_flags)
        .withColumn(
            "leaves_awaiting",
            F.when(F.col("is_terminator"), True).when(is_header_candidate, False),
        )
        .withColumn(
            "awaiting",
            F.last("leaves_awaiting", ignorenulls=True).over(
                _preceding_rows_frame(block_window)
            ),
        )
    )


def _compute_block_start_states(
    lines: DataFrame, report_keys: Sequence[str]
) -> DataFrame:
    """Compute each block's initial parser state and running counts from the preceding blocks."""
    position = F.shiftleft(F.col("page_no").cast("bigint"), 32) + F.col("line_no")
    awaiting = F.col("awaiting")
    leaves_awaiting = F.col("leaves_awaiting")
    is_sale_candidate = F.col("is_sale") & ~F.col("is_terminator")
    # The state is unknown until a block's first total or candidate header, so "awaiting" is null there.
    block_summaries = lines.groupBy(*report_keys, "block_no").agg(
        F.max_by(leaves_awaiting, F.when(leaves_awaiting.isNotNull(), position)).alias(
            "ends_awaiting"
        ),
        F.max_by("line", F.when(~leaves_awaiting & awaiting, position)).alias(
            "last_header"
        ),
        F.max(F.when(~leaves_awaiting & awaiting.isNull(), F.col("line"))).alias(
            "header_if_awaiting"
        ),
        F.count_if("is_terminator").alias("n_sections"),
        F.count_if(is_sale_candidate & (~awaiting | ~F.col("is_noise"))).alias(
            "n_sales"
        ),
        F.count_if(is_sale_candidate & awaiting.isNull() & F.col("is_noise")).alias(
            "n_sales_if_inside"
        ),
    )

    preceding_blocks = _preceding_rows_frame(
        Window.partitionBy(*report_keys).orderBy("block_no")
    )
    entered_awaiting = F.col("entered_awaiting")
    header = F.coalesce(
        "last_header", F.when(entered_awaiting, F.col("header_if_awaiting"))
    )
    n_sales = F.col("n_sales") + F.when(entered_awaiting, 0).otherwise(
        F.col("n_sales_if_inside")
    )
    start_state = F.coalesce(
        F.last("ends_awaiting", ignorenulls=True).over(preceding_blocks), F.lit(True)
    )
    return block_summaries.withColumn("entered_awaiting", start_state).select(
        *report_keys,
        "block_no",
        "entered_awaiting",
        F.last(split_layout_columns(header), ignorenulls=True)
        .over(preceding_blocks)
        .alias("header_before"),
        F.sum("n_sections").over(preceding_blocks).alias("sections_before"),
        F.sum(n_sales).over(preceding_blocks).alias("sales_before"),
    )


def classify_lines(
    pages: DataFrame,
    report_keys: Sequence[str] = REPORT_KEY_COLUMNS,
    layout: ReportLayout = DEFAULT_LAYOUT,
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Classify each non-blank line of ``pages``, returning one row per line.

    ``pages`` must have ``page_no``, ``page_text`` and the ``report_keys`` columns. All input columns
    except ``page_text`` are preserved, and these are added:

    - ``line_no`` and ``line``;
    - ``outcome``: ``terminator``, ``noise``, ``sale``, ``header`` or ``ignored``;
    - ``awaiting``: whether the parser was awaiting a header before the line;
    - ``vendedor`` and ``supervisor``: the two columns of the latest header;
    - ``section_no``: the number of terminators before the line;
    - ``sale_no``: the number of sales up to and including the line.
    """
    block_keys = [*report_keys, "block_no"]
    block_window = Window.partitionBy(block_keys).orderBy("page_no", "line_no")
    pages_with_block = pages.withColumn(
        "block_no", F.floor(F.col("page_no") / pages_per_block)
    )
    partitioned = repartition_by_keys(pages_with_block, block_keys)

    # Only multi-block reports need block summaries, so only those are parsed twice.
    multi_block_reports = pages.filter(
        f"page_no NOT BETWEEN 0 AND {pages_per_block - 1}"
    ).select(*report_keys)
    if multi_block_reports.isEmpty():
        partitioned = conform_to_schema(
            partitioned, dict(partitioned.dtypes) | _BLOCK_STATE_SCHEMA
        )
    else:
        multi_block_pages = repartition_by_keys(
            join_null_safe(
                pages_with_block,
                multi_block_reports.distinct(),
                report_keys,
                "left_semi",
            ),
            block_keys,
        )
        multi_block_lines = _parse_blocks(
            multi_block_pages, block_window, layout
        ).withColumn("is_noise", _is_noise(layout))
        partitioned = partitioned.join(
            _compute_block_start_states(multi_block_lines, report_keys),
            block_keys,
            "left",
        )
    lines = _parse_blocks(partitioned, block_window, layout)

    awaiting = F.col("awaiting")
    outcome = F.col("outcome")
    classification = (
        F.when(F.col("is_terminator"), "terminator")
        .when(awaiting & _is_noise(layout), "noise")
        .when(F.col("is_sale"), "sale")
        .when(awaiting, "header")
        .otherwise("ignored")
    )
    running_window = _preceding_rows_frame(block_window, own_row=True)
    header_fields = F.when(outcome == "header", split_layout_columns("line"))
    block_header = F.last(header_fields, ignorenulls=True).over(running_window)
    block_section_count = F.count_if("is_terminator").over(
        _preceding_rows_frame(block_window)
    )
    block_sale_count = F.count_if(outcome == "sale").over(running_window)
    return (
        lines.withColumn(
            "awaiting", F.coalesce(awaiting, "entered_awaiting", F.lit(True))
        )
        .withColumn("outcome", classification)
        .withColumns(
            {
                "header": F.coalesce(block_header, "header_before"),
                "section_no": F.zeroifnull("sections_before") + block_section_count,
                "sale_no": (F.zeroifnull("sales_before") + block_sale_count).cast(
                    "int"
                ),
            }
        )
        .select(
            *(name for name in pages.columns if name != "page_text"),
            *("line_no", "line", "outcome", "awaiting", "section_no", "sale_no"),
            F.coalesce(F.get("header", 0), F.lit(UNKNOWN_SELLER)).alias("vendedor"),
            F.get("header", 1).alias("supervisor"),
        )
    )


def parse_sales(
    pages: DataFrame,
    report_keys: Sequence[str] = REPORT_KEY_COLUMNS,
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the sale lines from :func:`classify_lines` with their seven fields extracted."""
    return with_sale_fields(
        classify_lines(pages, report_keys, layout).filter(F.col("outcome") == "sale")
    )
