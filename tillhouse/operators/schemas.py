"""Schema merging and type widening for tables with schema drift.

A schema is an ordered mapping from column name to Spark SQL type, as in ``dict(df.dtypes)``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

_INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FRACTIONAL_TYPES = {"float", "double"}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {column_type}" for name, column_type in schema.items()
    )


def wider_type(left: str, right: str) -> str:
    """Return the common type: bigint for mixed integers, double for other numeric mixes, string for any other mix."""
    types = {left, right} - {"void"}
    if len(types) <= 1:
        return next(iter(types), "void")
    if types <= _INTEGRAL_TYPES | _FRACTIONAL_TYPES:
        return "bigint" if types <= _INTEGRAL_TYPES else "double"
    return "string"


def merge_schemas(*schemas: Schema) -> dict[str, str]:
    """Merge schemas, keeping columns in order of first appearance and widening conflicting types."""
    merged = {}
    for schema in schemas:
        for name, column_type in schema.items():
            merged[name] = (
                wider_type(merged[name], column_type) if name in merged else column_type
            )
    return merged


def _plain_decimal_sql(number: str) -> str:
    """Build SQL that formats a floating-point number of any magnitude without scientific notation."""
    text = f"string(abs({number}))"
    digits = f"regexp_replace({text}, '[.]|0?E.*', '')"
    decimal_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    return f"""IF({number} < 0, '-', '') || CASE
        WHEN NOT contains({text}, 'E') THEN regexp_replace({text}, '[.]0$', '')
        WHEN {decimal_pos} < 0 THEN '0.' || repeat('0', -{decimal_pos}) || {digits}
        WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0')
        ELSE left({digits}, {decimal_pos}) || '.' || substr({digits}, {decimal_pos} + 1) END"""


def widen_column_sql(name: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts a column to a wider type. Casts to string match the text of a workbook cell."""
    if source_type == target_type:
        return quoted(name)
    if target_type == "string" and source_type in _FRACTIONAL_TYPES:
        return _plain_decimal_sql(quoted(name))
    cast_sql = f"CAST({quoted(name)} AS {target_type})"
    if target_type == "string" and source_type.startswith("timestamp"):
        return f"regexp_replace({cast_sql}, ' 00:00:00$', '')"
    return cast_sql


def coalesce_variants_sql(variants: Schema) -> str:
    """Build SQL that widens and coalesces columns of different types, at most one of which is set per row."""
    target_type = reduce(wider_type, variants.values(), "void")
    return f"coalesce({', '.join([*(widen_column_sql(*variant, target_type) for variant in variants.items()), 'NULL'])})"


def drop_untyped_columns(schema: Schema) -> dict[str, str]:
    """Return the schema without ``void`` columns, which have no values to infer a type from yet."""
    return {
        name: column_type
        for name, column_type in schema.items()
        if column_type != "void"
    }


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns of a wider schema, filling missing columns with nulls."""
    source_types = dict(df.dtypes)
    exprs = {
        name: (
            widen_column_sql(name, source_types[name], target_type)
            if name in source_types
            else f"CAST(NULL AS {target_type})"
        )
        for name, target_type in schema.items()
    }
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in exprs.items()))


def union_widening(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, widening types and keeping duplicates."""
    schema = merge_schemas(*(dict(df.dtypes) for df in dfs))
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))
