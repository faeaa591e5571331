"""Read and write Parquet tables on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tillhouse.operators.schemas import Schema, conform_to_schema, to_ddl, quoted


def get_fs_and_path(spark: SparkSession, address: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``address``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(address))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, address: str) -> bool:
    file_system, path = get_fs_and_path(spark, address)
    return file_system.exists(path)


def glob_status(spark: SparkSession, glob: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each glob match, sorted by path."""
    file_system, path = get_fs_and_path(spark, glob)
    return file_system.globStatus(path) or ()


def count_glob_matches(spark: SparkSession, glob: str) -> int:
    return len(glob_status(spark, glob))


def partition_folder(column: str, value) -> str:
    """Return the Hive-style folder name for a date, numeric or null partition value."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def combine_globs(globs: Iterable[str]) -> str:
    """Combine globs into a single pattern that matches any of them."""
    return f"{{{','.join(globs)}}}"


def partition_glob(column: str, values: Iterable) -> str:
    """Return a glob matching the partition folders for the given values."""
    return combine_globs(partition_folder(column, value) for value in values)


def qualify_path(spark: SparkSession, address: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    file_system, path = get_fs_and_path(spark, address)
    return file_system.makeQualified(path).toString()


def create_empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, even if the session is set to ignore them."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def read_table(
    spark: SparkSession, path: str, schema: Schema, partitions: str | None = None
) -> DataFrame:
    """Read a table with an explicit schema, or return an empty DataFrame if it does not exist.

    Pass a ``partitions`` glob to avoid listing the other partitions.
    """
    read_path = path if partitions is None else f"{path}/{partitions}"
    if not (
        count_glob_matches(spark, read_path) if partitions else exists(spark, read_path)
    ):
        return create_empty_table(spark, schema)
    df = (
        _strict_reader(spark)
        .option("basePath", path)
        .schema(to_ddl(schema))
        .parquet(read_path)
    )
    return df.select(*map(quoted, schema))


def read_required_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an unpartitioned table, failing if it does not exist."""
    return _strict_reader(spark).schema(to_ddl(schema)).parquet(path)


def _parquet_writer(rows: DataFrame, partitions: Sequence[str]) -> DataFrameWriter:
    return rows.write.option("compression", "snappy").partitionBy(*partitions)


def append(rows: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    _parquet_writer(rows, partitions).mode("append").parquet(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only rows whose keys are not already in the table, so reruns are idempotent."""
    stored_keys_df = read_table(
        rows.sparkSession, path, dict(rows.select(*keys).dtypes)
    )
    append(rows.join(stored_keys_df, list(keys), "left_anti"), path)


def overwrite_partitions(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    Existing files remain until every task has succeeded, so ``rows`` may read from the target table.
    """
    _parquet_writer(rows, partitions).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def create(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    _parquet_writer(rows, ()).parquet(path)
    return _strict_reader(spark).schema(rows.schema).parquet(path)


def append_run_log(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new ``run`` partition of a log table and read them back."""
    started_at = datetime.now(timezone.utc)
    return create(
        spark, rows, f"{path}/run={started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
