"""Read and write Parquet files by path directly from tasks, one file per key.

Spark's writer does not support custom file names, and it moves every directory into place on the driver.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyarrow.parquet import ParquetFile, ParquetWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.partitioning import repartition_work_items, estimate_num_tasks
from tillhouse.operators.schemas import Schema, to_ddl
from tillhouse.session import ship_with_tasks
from tillhouse.storage.direct import ArrowFolder

ship_with_tasks(__name__)

ROWS_PER_TASK = 250_000


def write_by_key(
    df: DataFrame, folder: ArrowFolder, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Lazily write one Snappy Parquet file per path in the ``key`` column, returning each file's ``object_key``.

    Small files share tasks, which sort about ``rows_per_task`` rows each. Each larger file gets a dedicated task,
    so its rows are streamed batch by batch without sorting. A file appears at its target path only once complete.
    """

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
        runs = pc.run_end_encode(batch[key])
        values = batch.drop_columns(key)
        for path, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield path, values.slice(start, end - start)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = []
        for path, chunks in groupby(
            (chunk for batch in batches for chunk in split_by_key(batch)),
            lambda chunk: chunk[0],
        ):
            _, first_batch = next(chunks)
            with folder.create(path) as stream, ParquetWriter(
                stream, first_batch.schema, compression="snappy"
            ) as writer:
                writer.write_batch(first_batch)
                for _, next_batch in chunks:
                    writer.write_batch(next_batch)
            paths.append(path)
        yield pa.record_batch({"object_key": pa.array(paths, pa.string())})

    row_count, key_col = F.col("count"), F.col(key)
    size_aggs = F.collect_list(F.when(row_count > rows_per_task, key_col)), F.sum(
        F.when(row_count <= rows_per_task, row_count)
    )
    large_keys, n_small_file_rows = df.groupBy(key).count().agg(*size_aggs).first()
    n_shared_tasks = estimate_num_tasks(
        df.sparkSession, n_small_file_rows or 0, rows_per_task
    )
    small_files_df = (
        df.where(~key_col.isin(large_keys))
        .repartition(n_shared_tasks, key)
        .sortWithinPartitions(key)
    )
    written_df = small_files_df.mapInArrow(write_partition, "object_key string")
    if not large_keys:
        return written_df
    partition_id = (F.array_position(F.lit(large_keys), key_col) - 1).cast("int")
    large_files_df = df.where(key_col.isin(large_keys)).repartitionById(
        len(large_keys), partition_id
    )
    return large_files_df.mapInArrow(write_partition, "object_key string").union(
        written_df
    )


def read_folders(
    subfolders_df: DataFrame, folder: ArrowFolder, key: str, columns: Schema
) -> DataFrame:
    """Read ``columns`` from all Parquet files in the subfolders listed in the ``key`` column, skipping missing subfolders.

    Each row also includes its ``file_name`` and the columns of ``subfolders_df``. An unreadable file fails the job.
    """
    file_schema = StructType.fromDDL(to_ddl({"file_name": "string", **columns}))
    output_schema = StructType(subfolders_df.schema.fields + file_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)
    column_names = list(columns)

    def read_subfolder(subfolder: str) -> Iterator[tuple[str, pa.RecordBatch]]:
        filesystem, root = folder.located
        for file in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{subfolder}", allow_not_found=True)
        ):
            if not file.base_name.startswith((".", "_")):
                with filesystem.open_input_file(file.path) as source:
                    for rows in ParquetFile(source).iter_batches(
                        columns=column_names, use_threads=False
                    ):
                        yield file.base_name, rows

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, subfolder in enumerate(batch[key].to_pylist()):
                for file_name, rows in read_subfolder(subfolder):
                    constants = [
                        *(column[index] for column in batch.columns),
                        pa.scalar(file_name, pa.string()),
                    ]
                    file_columns = [
                        rows[name] if name in rows.schema.names else pa.nulls(len(rows))
                        for name in column_names
                    ]
                    yield pa.record_batch(
                        [
                            *(pa.repeat(value, len(rows)) for value in constants),
                            *file_columns,
                        ],
                        schema=arrow_schema,
                    )

    return repartition_work_items(subfolders_df).mapInArrow(
        read_partition, output_schema
    )
