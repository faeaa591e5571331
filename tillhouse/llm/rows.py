"""DataFrame helpers shared by the text operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

# Maximum number of ids to broadcast (32 MiB of data). Larger sets use a shuffle join.
BROADCAST_IDS = 4 << 20


def with_struct_fields(
    rows: DataFrame, struct: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Append a struct's fields as ``output_cols``, replacing existing columns of the same name.

    The struct is expanded with a generator, so it is evaluated once per row however its fields are used.
    """
    rename_map = {f"{name}__field": name for name in output_cols}
    return (
        rows.select("*", F.inline(F.array(struct)).alias(*rename_map))
        .drop(*output_cols)
        .withColumnsRenamed(rename_map)
    )


def filter_by_ids(
    rows: DataFrame, id_col: str, ids: DataFrame, keep: bool
) -> DataFrame:
    """Filter rows against the single-column ``ids``, using a semi join if ``keep`` and an anti join otherwise.

    The ids are counted first. If there are at most ``BROADCAST_IDS``, they are broadcast to avoid a shuffle.
    """
    ids = materialize(ids.toDF(id_col))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return rows.join(ids, id_col, "left_semi" if keep else "left_anti").to(rows.schema)


def sample_per_label(
    rows: DataFrame, label_col: str, key: str, per_label: int
) -> DataFrame:
    """Downsample each label to about ``per_label`` rows by a hash of ``key``. Rarer labels keep all their rows.

    Rows with a null label are dropped. One count per downsampled label is collected to the driver.
    """
    rows = rows.filter(F.col(label_col).isNotNull())
    if not (
        counts := rows.groupBy(label_col)
        .count()
        .filter(F.col("count") > per_label)
        .collect()
    ):
        return rows
    label_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col(label_col)
    ]
    return rows.filter(
        F.pmod(F.xxhash64(key), F.coalesce(label_count, F.lit(1))) < per_label
    )
