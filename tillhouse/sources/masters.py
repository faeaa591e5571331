"""Read and write historical data stored as one Parquet master file per feed and branch.

Spark's native reader cannot load these files: their schemas were inferred independently and cannot
be merged, and files written by pandas use nanosecond timestamps. Executors read them in batches
with Arrow instead.

Input DataFrames have an ``object_key`` column. Contents come from a ``payload`` column or from that key in ``folder``.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.partitioning import repartition_work_items
from tillhouse.operators.schemas import to_ddl, coalesce_variants_sql, quoted
from tillhouse.session import ship_with_tasks
from tillhouse.storage.direct import ArrowFolder
from tillhouse.storage.single_files import write_by_key

ship_with_tasks(__name__)


def _normalize_column_type(values: pa.Array) -> tuple[str, pa.Array]:
    """Cast an array to a supported workbook column type and return the Spark type name and the values."""
    if pa.types.is_dictionary(dtype := values.type):
        return _normalize_column_type(values.dictionary_decode())
    if pa.types.is_boolean(dtype):
        return "boolean", values
    if pa.types.is_integer(dtype):
        return "bigint", values.cast(pa.int64())
    if pa.types.is_floating(dtype) or pa.types.is_decimal(dtype):
        doubles = (
            values
            if dtype == pa.float64()
            else values.cast(pa.string()).cast(pa.float64())
        )
        return "double", pc.if_else(pc.is_nan(doubles), None, doubles)
    if pa.types.is_timestamp(dtype) or pa.types.is_date(dtype):
        local_values = (
            pc.local_timestamp(values) if pa.types.is_timestamp(dtype) else values
        )
        return "timestamp_ntz", local_values.cast(pa.timestamp("us"), safe=False)
    if pa.types.is_time(dtype):
        return "string", values.cast(pa.time32("s"), safe=False).cast(pa.string())
    return "string", values.cast(pa.string())


def _get_non_empty_columns(batch: pa.RecordBatch) -> dict[tuple[str, str], pa.Array]:
    """Return the columns with at least one non-null value, keyed by name and normalized type."""
    columns = (
        (name, *_normalize_column_type(values))
        for name, values in zip(batch.column_names, batch.columns)
    )
    return {
        (name, dtype): values
        for name, dtype, values in columns
        if values.null_count < len(values)
    }


def _files(
    batches: Iterator[pa.RecordBatch], folder: ArrowFolder | None
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with (
            folder.open_seekable(file["object_key"])
            if folder
            else pa.BufferReader(file["payload"])
        ) as source:
            yield file, source


def inspect_masters(files: DataFrame, folder: ArrowFolder | None = None) -> DataFrame:
    """Scan each file in full and return its ``row_groups`` and ``columns``, or an ``error`` for invalid Parquet.

    ``columns`` maps each non-empty column to its type. Storage errors fail the job instead of being recorded.
    """
    schema = StructType.fromDDL(
        "object_key string, error string, row_groups array<int>, columns map<string,string>"
    )
    arrow_schema = to_arrow_schema(schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, source in _files(batches, folder):
            try:
                reader = ParquetFile(source)
                columns = dict(
                    variant
                    for batch in reader.iter_batches()
                    for variant in _get_non_empty_columns(batch)
                )
                result = {
                    "row_groups": list(range(reader.num_row_groups)),
                    "columns": columns,
                }
            except (ValueError, OSError, NotImplementedError) as error:
                # Arrow reports corrupt pages as I/O errors. Re-read the raw bytes so real storage errors propagate.
                source.seek(0)
                while source.read(1 << 20):
                    pass
                result = {"error": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"object_key": file["object_key"], **result}], arrow_schema
            )

    return repartition_work_items(files).mapInArrow(inspect_batches, schema)


def read_master_rows(
    files: DataFrame, file_metadata: DataFrame, folder: ArrowFolder | None = None
) -> DataFrame:
    """Read the rows of all valid files, adding ``master__key`` and widening each column to a common type."""
    variants = sorted(
        map(tuple, file_metadata.select(F.explode("columns")).distinct().collect())
    )
    variants_by_column = defaultdict(dict)
    for index, (name, dtype) in enumerate(variants):
        variants_by_column[name][f"variant_{index}"] = dtype
    variant_fields = {
        alias: dtype
        for fields in variants_by_column.values()
        for alias, dtype in fields.items()
    }
    schema = StructType.fromDDL(to_ddl({"master__key": "string", **variant_fields}))
    arrow_schema = to_arrow_schema(schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, source in _files(batches, folder):
            for batch in ParquetFile(source).iter_batches(
                row_groups=file["row_groups"]
            ):
                columns = _get_non_empty_columns(batch)
                values = [
                    columns.get(variant, pa.nulls(len(batch))) for variant in variants
                ]
                yield pa.record_batch(
                    [pa.repeat(file["object_key"], len(batch)), *values],
                    schema=arrow_schema,
                )

    work_items = files.join(
        file_metadata.where("size(row_groups) > 0").select("object_key", "row_groups"),
        "object_key",
    )
    if folder:
        work_items = work_items.withColumn(
            "row_groups", F.explode(F.transform("row_groups", lambda x: F.array(x)))
        )
    rows = repartition_work_items(work_items).mapInArrow(read_batches, schema)
    return rows.selectExpr(
        "master__key",
        *(
            f"{coalesce_variants_sql(fields)} AS {quoted(name)}"
            for name, fields in variants_by_column.items()
        ),
    )


def write_masters(df: DataFrame, folder: ArrowFolder) -> DataFrame:
    """Write one Snappy Parquet file per ``master__key`` when the returned DataFrame of keys is evaluated.

    Each file has a single writer, so a branch's rows stream through one task in batches. A file is
    committed to its key only after it is fully written.
    """
    return write_by_key(df, folder, "master__key")
