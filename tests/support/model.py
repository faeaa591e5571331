"""Reference implementation of the lake's rules in sequential Python: slow, but easy to verify."""

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import chain, count, groupby

from tillhouse.sources.formats import biff, ooxml, pdf_text

NOISE_PATTERN = "LOJA EXEMPLO|CENTRO|CNPJ|PERÍODO:|RELATÓRIO|TOTAL|CLIENTE|TIPO DATA|VALOR COMISSÃO|[(]88[)]|@"
_KEY_PATTERNS = {
    "detail": r"venda_detalhado/(?:([^/]+)/)?venda_detalhada_(\d{4}-\d\d-\d\d)\.xlsx",
    "seller": r"venda_vendedores/(?:([^/]+)/)?venda_vendedores_(\d{4}-\d\d-\d\d)\.pdf",
}


def round_to_cents(number) -> Decimal:
    return Decimal(str(number or 0)).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
    )


def money(text: str) -> Decimal | None:
    cleaned = "".join(text.replace("R$", "").replace(".", "").split())
    digits = cleaned.removeprefix("-").replace(",", "", 1)
    if not (digits.isascii() and digits.isdigit()):
        return None
    amount = round_to_cents(cleaned.replace(",", "."))
    return amount if amount.copy_abs() < 10**16 else None


def day(text: str) -> date | None:
    try:
        parsed = datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None
    return (
        parsed
        if text == f"{parsed.day:02}/{parsed.month:02}/{parsed.year:04}"
        else None
    )


def column_names(headers: list) -> list[str]:
    labels = [header or f"Unnamed: {index}" for index, header in enumerate(headers)]
    names = []
    for index, label in enumerate(labels):
        n_duplicates = labels[:index].count(label)
        name = (
            "_".join(re.findall("[a-z0-9]+", f"{label}.{n_duplicates or ''}".lower()))
            or f"col_{index}"
        )
        names.append(
            next(
                n
                for n in chain([name], (f"{name}_{k}" for k in count(2)))
                if n not in names
            )
        )
    return names


def parse_sale_fields(line: str) -> tuple | None:
    """Parse a sale line's fields from right to left; the remaining text is the customer."""
    fields = []
    for pattern in [r"R\$\s*[\d.,]+"] * 3 + [
        r"\d+",
        r"\d\d/\d\d/\d\d\d\d",
        "[-a-zA-Z]+",
    ]:
        if not (match := re.search(rf"\s({pattern})\Z", line)):
            return None
        fields = [match[1], *fields]
        line = line[: match.start()].rstrip()
    return line, *fields


def parse_report(pages: dict[int, str | None]) -> list[dict]:
    parsed_lines = []
    state = {
        "awaiting": True,
        "header": ["Desconhecido"],
        "section_no": 0,
        "sale_no": 0,
    }
    for page_no, text in sorted(pages.items()):
        for line_no, line in enumerate(
            raw_line.strip() for raw_line in (text or "").split("\n")
        ):
            normalized = " ".join(line.upper().split())
            is_noise = re.search(
                rf"{NOISE_PATTERN}|^(\d\d/\d\d/\d{{4}}|VENDEDOR( SUPERVISOR)?|SUPERVISOR)$",
                normalized,
            )
            rules = {
                "blank": not line,
                "terminator": "TOTAL VENDA:" in line.upper(),
                "noise": state["awaiting"] and is_noise,
                "sale": parse_sale_fields(line),
                "header": state["awaiting"],
                "ignored": True,
            }
            outcome = next(name for name, matched in rules.items() if matched)
            transitions = {
                "terminator": {"awaiting": True, "section_no": state["section_no"] + 1},
                "header": {"awaiting": False, "header": re.split(r"\s\s+", line)},
                "sale": {"sale_no": state["sale_no"] + 1},
            }
            previous_state = state
            state = state | transitions.get(outcome, {})
            seller, supervisor = [*state["header"], None][:2]
            record = {
                "page_no": page_no,
                "line_no": line_no,
                "line": line,
                "outcome": outcome,
            }
            parsed_lines.append(
                previous_state
                | record
                | {
                    "vendedor": seller,
                    "supervisor": supervisor,
                    "sale_no": state["sale_no"],
                }
            )
    return [line for line in parsed_lines if line["outcome"] != "blank"]


def extract_fixed_width_lines(payload: bytes) -> list[list[str]]:
    """Extract each PDF page's lines by placing its text on a character grid. Assumes a fixed-width font."""
    pages = []
    for fragments in pdf_text.extract_page_fragments(payload):
        grid = defaultdict(dict)
        for y, x, _, _, width, text in fragments:
            grid[round(y)].update(enumerate(text, round(x / width)))
        lines = (
            "".join(row.get(n, " ") for n in range(max(row) + 1))
            for _, row in sorted(grid.items())
        )
        pages.append(
            [re.sub("  +", "  ", line.strip()) for line in lines if line.strip()]
        )
    return pages


def _read_report_rows(payload: bytes) -> list[tuple]:
    lines = parse_report(
        dict(enumerate("\n".join(page) for page in extract_fixed_width_lines(payload)))
    )
    return [
        (line["vendedor"], *parse_sale_fields(line["line"]))
        for line in lines
        if line["outcome"] == "sale"
    ]


def read_sheet_cells(payload: bytes) -> dict[tuple[int, int], tuple]:
    """Return the kind and text of each cell in the first sheet, keyed by row and column."""
    return {
        (r, c): cell
        for r, c, cell in (ooxml if payload[0] == 0x50 else biff).first_sheet_cells(
            payload
        )
    }


def cell_value(kind: str, text: str):
    """Convert a cell to a Python value. Time-of-day cells are returned as strings."""
    converters = {
        "text": str,
        "number": float,
        "boolean": "TRUE".__eq__,
        "date": datetime.fromisoformat,
    }
    return (
        text[-8:]
        if kind == "time"
        else converters[kind](text) if kind in converters else None
    )


def read_sheet_records(payload: bytes) -> list[dict]:
    """Read the first sheet's data rows as dicts, including all columns."""
    cells = read_sheet_cells(payload)
    names = column_names(
        [cells.get((0, c), [None])[-1] for c in range(max(c for _, c in cells) + 1)]
    )
    return [
        {
            name: cell_value(*cells[row, c])
            for c, name in enumerate(names)
            if (row, c) in cells
        }
        for row in range(1, max(cells)[0] + 1)
    ]


def _read_workbook_rows(payload: bytes) -> list[tuple] | None:
    """Return (date, sale number, code, description, quantity, amount, paid) rows, or None without a date column."""
    cells = read_sheet_cells(payload)
    names = column_names([cells.get((0, c), [None])[-1] for c in range(40)])

    def read_value(row: int, name: str):
        kind, text = cells.get(
            (row, names.index(name) if name in names else None), (None, None)
        )
        if name == "pago":
            return text == "TRUE" if kind == "boolean" else None
        if name in ("n_venda", "qtd", "valor_r"):
            return (
                float(text)
                if kind == "number" and (name != "n_venda" or "." not in text)
                else None
            )
        converters = {
            "text": str,
            "number": str,
            "boolean": str.lower,
            "date": lambda t: t.removesuffix(" 00:00:00"),
        }
        return converters[kind](text) if kind in converters else None

    selected_columns = (
        "data",
        "n_venda",
        "c_digo",
        "descri_o",
        "qtd",
        "valor_r",
        "pago",
    )
    if "data" not in names:
        return None
    return [
        tuple(read_value(row, name) for name in selected_columns)
        for row in range(1, max(cells)[0] + 1)
    ]


def read_file(stored: dict) -> dict:
    """Parse a raw object, adding its ``status`` and, where available, its feed, branch, date and ``rows``."""
    payload = stored["payload"]
    try:
        ((feed, key_match),) = (
            (f, m)
            for f, pattern in _KEY_PATTERNS.items()
            if (m := re.fullmatch(pattern, stored["object_key"]))
        )
        stored = stored | {
            "feed": feed,
            "filial": key_match[1] or "default",
            "batch_date": date.fromisoformat(key_match[2]),
        }
    except ValueError:
        return stored | {"feed": None, "status": "bad_key"}
    if not payload.startswith(
        b"%PDF" if feed == "seller" else (b"PK\3\4", b"\xd0\xcf\x11\xe0")
    ):
        return stored | {"status": "wrong_format" if payload else "empty"}
    try:
        rows = (
            _read_report_rows(payload)
            if feed == "seller"
            else _read_workbook_rows(payload)
        )
    except Exception:
        return stored | {"status": "damaged"}
    return stored | {"status": "no_date_column" if rows is None else "ok", "rows": rows}


def get_valid_files(objects: list[dict], feed: str) -> list[dict]:
    """Return a feed's valid files, oldest first."""
    files = (
        file
        for file in map(read_file, objects)
        if (file["feed"], file["status"]) == (feed, "ok")
    )
    return sorted(
        files,
        key=lambda file: (file["batch_date"], file["modified_at"], file["object_id"]),
    )


def apply_snapshots(history: list, snapshots: list[list], key) -> list:
    """Upsert snapshots in order, each replacing all existing rows for the keys it contains."""
    for snapshot in snapshots:
        snapshot_keys = set(map(key, snapshot))
        history = [row for row in history if key(row) not in snapshot_keys] + snapshot
    return history


def group_by_key(rows, key) -> dict:
    """Group rows by key. Keys may contain None."""
    sorted_rows = sorted(rows, key=lambda row: repr(key(row)))
    return {group_key: list(group) for group_key, group in groupby(sorted_rows, key)}
