"""Per-column value counts of a gold table, for reconciling it with its source system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import cell_value, unpack_cells
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.partitioning import estimate_num_tasks
from tillhouse.operators.schemas import quoted, drop_untyped_columns, widen_column_sql
from tillhouse.operators.sheets import OVERFLOW_COLUMN
from tillhouse.plans.ingest import (
    SOURCE_COLUMN_PREFIX,
    RESCUED_CELLS_COLUMN,
    to_stored_column_name,
)
from tillhouse.storage.gold import METADATA_COLUMNS

VALUES_PER_TASK = 2_000_000

_SLICES_PER_TASK = 4
_SLICE_COLUMN = "branch__slice"
_KINDS = {
    "bigint": "number",
    "double": "number",
    "boolean": "boolean",
    "timestamp_ntz": "date",
}
_VALUE_KEY = ["filial", "column_name", "kind", "value_text"]


def _overflow_values(gold: DataFrame) -> DataFrame:
    cells = gold.select("filial", unpack_cells(OVERFLOW_COLUMN)).filter(
        "column_name != 'filial'"
    )
    uniform_kind = F.when(
        F.min("cell.kind") == F.max("cell.kind"),
        F.nullif(F.min("cell.kind"), F.lit("time")),
    )
    column_kinds = cells.groupBy("column_name").agg(
        F.coalesce(uniform_kind, F.lit("text")).alias("kind")
    )
    return join_null_safe(cells, column_kinds, ["column_name"]).withColumn(
        "value_text", cell_value("cell", "string")
    )


def value_counts(gold: DataFrame, values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """Return ``n_rows`` and the column's ``kind`` per branch, ``column_name`` and distinct ``value_text``.

    Each task holds all its distinct values in memory, and a few megabytes of Parquet can contain millions.
    Tasks are therefore sized by value count and partitioned by branch, within which values tend to repeat.
    Large branches are salted into slices.
    """
    schema = drop_untyped_columns(
        dict(
            gold.drop(
                *METADATA_COLUMNS,
                RESCUED_CELLS_COLUMN,
                OVERFLOW_COLUMN,
                to_stored_column_name("filial"),
            ).dtypes
        )
    )
    stack_args = []
    for name, column_type in schema.items():
        value_text = F.expr(widen_column_sql(name, column_type, "string"))
        stack_args += (
            F.lit(name.removeprefix(SOURCE_COLUMN_PREFIX)),
            F.lit(_KINDS.get(column_type, "text")),
            value_text,
        )

    n_tasks = estimate_num_tasks(
        gold.sparkSession, gold.count() * len(schema), values_per_task
    )
    n_slices = F.ceil(F.count("*") * len(schema) * _SLICES_PER_TASK / values_per_task)
    salted = join_null_safe(
        gold,
        broadcast_if_small(gold.groupBy("filial").agg(n_slices.alias(_SLICE_COLUMN))),
        ["filial"],
    )
    salted = salted.withColumn(
        _SLICE_COLUMN, F.pmod(F.xxhash64(*map(quoted, schema)), F.col(_SLICE_COLUMN))
    )
    unpivoted = salted.repartition(n_tasks, "filial", _SLICE_COLUMN).select(
        _SLICE_COLUMN,
        "filial",
        F.stack(F.lit(len(schema)), *stack_args).alias(*_VALUE_KEY[1:]),
    )
    counts = (
        unpivoted.filter("value_text IS NOT NULL")
        .groupBy(_SLICE_COLUMN, *_VALUE_KEY)
        .count()
        .drop(_SLICE_COLUMN)
    )
    if OVERFLOW_COLUMN in gold.columns:
        counts = counts.union(
            _overflow_values(gold)
            .filter("value_text IS NOT NULL")
            .groupBy(_VALUE_KEY)
            .count()
        )
    return (
        counts.repartition(n_tasks, *_VALUE_KEY)
        .groupBy(_VALUE_KEY)
        .agg(F.sum("count").alias("n_rows"))
    )
