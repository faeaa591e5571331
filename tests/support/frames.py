"""Helpers for building and comparing small test DataFrames."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import queries
from tillhouse.operators.schemas import to_ddl
from tillhouse.sources.tables import SCHEMAS


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(_resolve_schema(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _resolve_schema(schema))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` and return its path. Tables are empty unless rows are given."""
    for name in SCHEMAS:
        parquet.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name: str) -> list[dict]:
    return parquet.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset of tuples, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def values(spark, expression, inputs, input_type: str = "string") -> list:
    """Evaluate an expression over column ``x`` and return the results in input order."""
    rows = (
        make_df(spark, f"n int, x {input_type}", enumerate(inputs))
        .select("n", expression)
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row[0])]


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def list_data_files(path) -> set[str]:
    """List the Parquet files under ``path`` recursively. Every write produces new file names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running(spark, folder: str, names):
    """Yield a function that returns a query's result by name. Small queries mostly wait, so run them concurrently."""
    with ThreadPoolExecutor(4) as pool:
        queries_by_name = queries.by_name()
        futures = {
            name: pool.submit(
                lambda name: queries_by_name[name](spark, folder).checkpoint(), name
            )
            for name in names
        }
        yield lambda name: futures[name].result()
