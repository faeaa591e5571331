"""Expressions for spreadsheet cells (``struct<kind, cell_text>``) and column name normalization."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arrays import let

CELL_SCHEMA = "struct<kind:string,cell_text:string>"

# SQL templates that cast a cell to each supported column type. Text cells are never cast to another type.
_CAST_TEMPLATES = {
    "string": """CASE WHEN {kind} IN ('text', 'number') THEN {text}
                      WHEN {kind} = 'boolean' THEN string(try_cast({text} AS boolean))
                      WHEN {kind} = 'time' THEN right({text}, 8)
                      WHEN {kind} = 'date' THEN replace({text}, ' 00:00:00') END""",
    "bigint": """CASE WHEN {kind} != 'number' THEN NULL
                      WHEN {text} RLIKE '^[+-]?[0-9]+([.]0*)?$'
                          THEN try_cast(substring_index({text}, '.', 1) AS bigint)
                      WHEN try_cast({text} AS double) % 1 = 0
                          THEN try_cast(try_cast({text} AS double) AS bigint) END""",
    "double": "CASE WHEN {kind} = 'number' THEN try_cast({text} AS double) END",
    "boolean": "CASE WHEN {kind} = 'boolean' THEN try_cast({text} AS boolean) END",
    "timestamp_ntz": "CASE WHEN {kind} = 'date' THEN try_cast({text} AS timestamp_ntz) END",
}
# Spreadsheet timestamps have no time zone, and Parquet cannot store void columns.
_STORAGE_TYPES = {"timestamp": "timestamp_ntz", "void": "string"}


def cell_value(cell_column: str, column_type: str) -> Column:
    """Cast the cell in ``cell_column`` to ``column_type``, or return null if it has no value of that type."""
    template = _CAST_TEMPLATES[_STORAGE_TYPES.get(column_type, column_type)]
    return F.expr(
        template.format(kind=f"`{cell_column}`.kind", text=f"`{cell_column}`.cell_text")
    )


def cell_type(cell_column: str) -> Column:
    """Infer the narrowest type for the cell in ``cell_column``; null for empty and error cells."""
    kind = F.col(cell_column)["kind"]
    return (
        F.when(kind.isin("text", "time"), "string")
        .when(
            kind == "number",
            F.nvl2(cell_value(cell_column, "bigint"), F.lit("bigint"), F.lit("double")),
        )
        .when(kind == "boolean", "boolean")
        .when(kind == "date", "timestamp")
    )


def column_indices(selected: Iterable[str], names: Column) -> Column:
    """Return the index of each selected column in a sheet's column names, or -1 if it is missing."""
    selected_names = F.lit(list(selected)).cast("array<string>")
    indices = let(
        names,
        lambda arr: F.transform(
            selected_names, lambda name: F.array_position(arr, name) - 1
        ),
    )
    return indices.cast("array<int>")


def cell_select_exprs(indices_column: str, names: Iterable[str]) -> list[str]:
    """Build select expressions that extract and alias a row's ``cells`` at the :func:`column_indices` positions."""
    return [
        f"get(cells, {indices_column}[{index}]) AS `{name}`"
        for index, name in enumerate(names)
    ]


def unselected_columns(
    selected: Iterable[str], names: Column, indices: Column
) -> Column:
    """Return the ``name`` and index (``place``) of each sheet column at ``indices`` that is not selected."""
    columns = F.transform(
        indices,
        lambda index: F.struct(names[index].alias("name"), index.alias("place")),
    )
    return F.filter(columns, lambda column: ~column["name"].isin(list(selected)))


def pack_cells(unselected: str) -> Column:
    """Serialize a row's ``cells`` in the :func:`unselected_columns` to JSON; null if none has a value."""
    entries = F.transform(
        unselected,
        lambda column: F.struct(
            column["name"], F.get("cells", column["place"]).alias("cell")
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: ~entry["cell"]["kind"].isin("empty", "error")
    )
    return F.when(
        F.size(unselected) > 0,
        F.nullif(F.to_json(F.map_from_entries(valid_entries)), F.lit("{}")),
    )


def unpack_cells(packed_column: str) -> Column:
    """Explode the JSON from :func:`pack_cells` into one row of ``column_name`` and ``cell`` per value."""
    return F.explode(F.from_json(packed_column, f"map<string,{CELL_SCHEMA}>")).alias(
        "column_name", "cell"
    )


def common_type(types: Column) -> Column:
    """Return the narrowest common type of an array of distinct types, or ``void`` if it is empty."""
    return (
        F.when(F.size(types) == 1, types[0])
        .when(
            F.sort_array(types) == F.array(F.lit("bigint"), F.lit("double")), "double"
        )
        .when(F.size(types) > 1, "string")
        .otherwise("void")
    )


def snake_case(header: Column) -> Column:
    """Lowercase a header and join its runs of ``a-z0-9`` with ``_``: ``Descrição`` becomes ``descri_o``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def _append_number(text: Column, separator: str, number: Column) -> Column:
    return F.concat(text, F.lit(separator), number.cast("string"))


def _header_label(header: Column, position: Column) -> Column:
    return F.when(header != "", header).otherwise(
        _append_number(F.lit("Unnamed"), ": ", position)
    )


def _repair_if_duplicated(values: Column, repair: Callable[[Column], Column]) -> Column:
    """Apply ``repair`` only if the array has duplicates, since it compares each element with all earlier ones."""
    return let(
        values,
        lambda arr: F.when(F.array_distinct(arr) == arr, arr).otherwise(repair(arr)),
    )


def _suffix_duplicates(labels: Column) -> Column:
    def add_suffix(label: Column, position: Column) -> Column:
        prior_occurrences = position - F.size(
            F.array_remove(F.slice(labels, 1, position), label)
        )
        return F.when(
            prior_occurrences > 0, _append_number(label, ".", prior_occurrences)
        ).otherwise(label)

    return F.transform(labels, add_suffix)


def _normalize_column_name(label: Column, position: Column) -> Column:
    return F.coalesce(
        F.nullif(snake_case(label), F.lit("")),
        _append_number(F.lit("col"), "_", position),
    )


def _append_unique_name(taken: Column, name: Column) -> Column:
    suffixes = F.sequence(F.lit(2), F.size(taken) + 2)
    available_names = F.array_except(
        F.transform(suffixes, lambda n: _append_number(name, "_", n)), taken
    )
    return F.array_append(
        taken, F.when(F.array_contains(taken, name), available_names[0]).otherwise(name)
    )


def column_names(headers: Column) -> Column:
    """Convert an array of headers to unique snake_case column names.

    Blank headers are named after their position, duplicate headers are suffixed starting at
    ``_1``, and any name that still collides gets the first available suffix starting at ``_2``.
    """
    labels = _repair_if_duplicated(
        F.transform(headers, _header_label), _suffix_duplicates
    )
    empty_array = F.array().cast("array<string>")
    return _repair_if_duplicated(
        F.transform(labels, _normalize_column_name),
        lambda names: F.aggregate(names, empty_array, _append_unique_name),
    )
