"""Archive of the day versions that merges replaced or skipped, retained to support rollback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.schemas import (
    Schema,
    conform_to_schema,
    quoted,
    drop_untyped_columns,
)
from tillhouse.storage import files


@dataclass(frozen=True)
class ReplacedRowsArchive:
    """Superseded rows, one partition per merge. Values are stored as strings to stay readable after type changes."""

    spark: SparkSession
    path: str

    def save(self, df: DataFrame, keys: Sequence[str]) -> None:
        value_columns = [name for name in df.columns if name not in keys]
        stringified_df = conform_to_schema(
            df, dict(df.dtypes) | dict.fromkeys(value_columns, "string")
        )
        values_map = F.map_from_arrays(
            F.lit(value_columns), F.array(*map(quoted, value_columns))
        )
        files.append_run_log(
            self.spark,
            stringified_df.select(*keys, values_map.alias("values")),
            self.path,
        )

    def read(self, schema: Schema, keys: Sequence[str]) -> DataFrame:
        """Read all archived rows with the table's current schema. ``saving__run`` is the run that wrote each row."""
        archive_schema = {
            **{key: schema[key] for key in keys},
            "values": "map<string,string>",
            "run": "string",
        }
        value_exprs = (
            F.col("values")[name].cast(column_type).alias(name)
            for name, column_type in drop_untyped_columns(schema).items()
            if name not in keys
        )
        return files.read_table(self.spark, self.path, archive_schema).select(
            *keys, *value_exprs, F.col("run").alias("saving__run")
        )
