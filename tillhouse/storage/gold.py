"""Gold layer: a feed's full history, in which a redelivered day replaces its earlier version.

Every row records its source ``snapshot``. A day is only ever replaced by a newer snapshot,
so merges are idempotent and order-independent.

Tables are partitioned by day and branch group, and a merge reads only the partitions present in its
input. It stages the new rows under the table's folder and commits that to the table state before
overwriting any partition, so the next writer can complete the write after a crash.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.branches import branch_slug
from tillhouse.functions.dates import parse_date_prefix
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.partitioning import rebalance_for_write
from tillhouse.operators.schemas import (
    Schema,
    conform_to_schema,
    drop_untyped_columns,
    merge_schemas,
    widen_column_sql,
)
from tillhouse.operators.snapshots import is_latest, get_latest_rows
from tillhouse.storage import files
from tillhouse.storage.notes import commit_state, read_latest_state
from tillhouse.storage.replaced import ReplacedRowsArchive
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Snapshots are compared field by field. Loaded history has a null snapshot, which sorts as the oldest.
SNAPSHOT_TYPE = "struct<batch_date:date,extracted_at:timestamp_ntz,object_id:bigint>"
PARTITION_COLUMNS = {"sale_date": "date", "branch_group": "int"}
METADATA_COLUMNS = {
    "snapshot": SNAPSHOT_TYPE,
    "stream_no": "int",
    "increment": "bigint",
    **PARTITION_COLUMNS,
}

_DATE_TEXT_COLUMN = "date__text"


def snapshot_from_file() -> Column:
    """Build the snapshot struct for a row read from a raw file."""
    return F.struct("batch_date", "extracted_at", "object_id").cast(SNAPSHOT_TYPE)


def snapshot_from_extraction_time() -> Column:
    """Build the snapshot struct when only the extraction time is known."""
    return F.struct(F.to_date("extracted_at"), "extracted_at", F.lit(None)).cast(
        SNAPSHOT_TYPE
    )


def _snapshot_precedence() -> Column:
    """Rank versions by snapshot, then prefer full snapshots to increments and later streams to earlier ones."""
    return F.struct("snapshot", F.isnull("increment"), "stream_no")


def _filter_by_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(groups_df.select(*join_keys)), join_keys, how
    )


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics. ``days`` has one row for each branch and day in the input."""

    rows_before: int
    rows_removed: int
    rows_added: int
    days: DataFrame

    @property
    def rows_after(self) -> int:
        return self.rows_before - self.rows_removed + self.rows_added


@dataclass(frozen=True)
class _TableState:
    """Persisted table metadata. ``staged`` is the staging folder of a pending partition overwrite."""

    schema: Schema
    branch_groups: int
    n_rows: int = 0
    is_loading: bool = False
    staged: str | None = None
    streams: Sequence[str] = ()
    undone_periods: Sequence[Sequence[str]] = ()

    def group_of(self, branch: Column) -> Column:
        return F.pmod(F.hash(branch), self.branch_groups)

    @property
    def is_undone(self) -> Column:
        periods = F.lit([list(period) for period in self.undone_periods]).cast(
            "array<array<timestamp_ntz>>"
        )
        extracted_at = F.col("snapshot.extracted_at")
        in_undone_period = F.exists(
            periods,
            lambda period: (extracted_at >= period[0]) & (extracted_at < period[1]),
        )
        return (
            in_undone_period.eqNullSafe(True) if self.undone_periods else F.lit(False)
        )


@dataclass(frozen=True)
class GoldTable:
    """A history table stored as partitioned Snappy Parquet. Concurrent writers are not supported.

    Days are matched by the exact text of ``date_column``, or by calendar day with ``match_by_day``. A
    new table has at least the declared ``columns`` and splits each day into ``branch_groups`` partitions.
    Every merge logs its decisions under ``log_path`` and archives superseded versions in ``replaced``, if set.
    """

    spark: SparkSession
    path: str
    log_path: str
    columns: Schema
    date_column: str
    match_by_day: bool
    branch_groups: int
    replaced: ReplacedRowsArchive | None

    def read(self) -> DataFrame:
        """Read all rows with the current schema. A missing table reads as empty; an unreadable one raises."""
        return self._rows(self._state())

    def read_branch(self, branch_name: str) -> DataFrame:
        """Read one branch's history, listing only the files in its branch group."""
        state = self._state()
        slug = branch_slug(F.lit(branch_name))
        group = (
            self.spark.range(1, numPartitions=1).select(state.group_of(slug)).first()[0]
        )
        df = self._rows(state, f"sale_date=*/branch_group={group}")
        return df.filter((F.col("branch_group") == group) & (F.col("filial") == slug))

    def schema(self) -> Schema:
        """Return the schema without reading data files. Columns that have never had a value are ``void``."""
        return self._state().schema

    def has_history(self) -> bool:
        return (
            read_latest_state(self.spark, self.path) is not None
            and not self._state(may_be_loading=True).is_loading
        )

    def load_history(self, history_df: DataFrame) -> None:
        """Initialize the table from historical data, which any snapshot may replace.

        Columns are widened to their declared types up front, so the first merge need not rewrite them.
        An interrupted load is safe to retry.
        """
        if self.has_history():
            raise FileExistsError(f"{self.path} already holds a history")
        state = self._state(may_be_loading=True)
        df = self._stamped(history_df, state)
        state = replace(
            state, schema=dict(df.dtypes), n_rows=history_df.count(), is_loading=True
        )
        commit_state(self.spark, self.path, asdict(state))
        self._overwrite(state, df)

    def merge(
        self, snapshots_df: DataFrame, increment: int | None = None, stream_id: str = ""
    ) -> MergeReport:
        """Upsert each day's latest version from ``snapshots_df``, unless the stored one is at least as recent.

        ``snapshots_df`` is evaluated more than once and is treated as historical data if it has no
        ``snapshot`` column. It may add columns and widen types. Only changed partitions are rewritten,
        except that widening a stored column triggers a one-time rewrite of the whole table.

        A stream that delivers a snapshot incrementally passes its ``stream_id`` and the ``increment``
        number. Increments accumulate, and those already stored are ignored. If a stream restarts from
        scratch, its increments replace those of the earlier stream.
        """
        previous_state = self._settled_state()
        streams = list(dict.fromkeys([*previous_state.streams, stream_id]))
        stream_metadata = {
            "increment": increment,
            "stream_no": None if increment is None else streams.index(stream_id),
        }
        incoming_df = self._stamped(
            snapshots_df.withColumns(
                {name: F.lit(value) for name, value in stream_metadata.items()}
            ),
            previous_state,
        )
        schema = dict(incoming_df.dtypes)
        incoming_df = self._keyed(incoming_df.filter(~previous_state.is_undone))
        stored_df = self._keyed(
            conform_to_schema(self._rows_near(previous_state, incoming_df), schema)
        )

        versions_df = self._compare(stored_df, incoming_df)
        n_removed, n_added = versions_df.selectExpr(
            "zeroifnull(sum(n_stored) FILTER (WHERE is_outdated))",
            "zeroifnull(sum(n_offered) FILTER (WHERE is_accepted))",
        ).first()
        report = MergeReport(
            previous_state.n_rows, n_removed, n_added, self._day_actions(versions_df)
        )
        outdated_df = versions_df.filter("is_outdated")
        accepted_df = versions_df.filter("is_accepted")
        snapshot_key = [*self._day_key, "snapshot"]
        if self.replaced:
            skipped_df = _filter_by_groups(
                incoming_df,
                versions_df.filter("NOT is_latest AND n_stored = 0"),
                snapshot_key,
            )
            self.replaced.save(
                _filter_by_groups(stored_df, outdated_df, self._day_key).union(
                    skipped_df
                ),
                self._version_key,
            )
        if n_added:
            if all(
                schema[name] == column_type
                for name, column_type in drop_untyped_columns(
                    previous_state.schema
                ).items()
            ):
                stored_df = _filter_by_groups(stored_df, accepted_df, PARTITION_COLUMNS)
            else:
                stored_df = self._keyed(
                    conform_to_schema(self._rows(previous_state), schema)
                )
            merged_df = _filter_by_groups(
                stored_df, outdated_df, self._day_key, "left_anti"
            ).union(_filter_by_groups(incoming_df, accepted_df, snapshot_key))
            self._swap(
                replace(
                    previous_state,
                    schema=schema,
                    n_rows=report.rows_after,
                    streams=streams,
                ),
                merged_df,
            )
        log.info(
            "%s: %d rows removed, %d rows after",
            self.path,
            report.rows_removed,
            report.rows_after,
        )
        return report

    def undo(self, start: datetime, end: datetime) -> DataFrame:
        """Roll back the snapshots extracted in ``[start, end)`` and ignore them in later merges.

        Each affected day is restored to its latest archived version that has not been rolled back,
        or deleted if there is none. Logs and returns the affected days.
        """
        if not self.replaced or not files.exists(self.spark, self.replaced.path):
            raise ValueError("only merges into a lake with keep_replaced can be undone")
        previous_state = self._settled_state()
        state = replace(
            previous_state,
            undone_periods=[
                *previous_state.undone_periods,
                [start.isoformat(), end.isoformat()],
            ],
        )
        undone_df = self._keyed(self._rows(state).filter(state.is_undone))
        days_df = undone_df.groupBy(
            *dict.fromkeys([*self._day_key, *PARTITION_COLUMNS])
        ).count()
        days_df = files.append_run_log(self.spark, days_df, f"{self.log_path}_undone")

        stored_df = self._keyed(self._rows_near(state, days_df))
        archived_df = self.replaced.read(
            dict(stored_df.dtypes), self._version_key
        ).filter(~state.is_undone)
        archived_df = _filter_by_groups(archived_df, days_df, self._day_key).withColumn(
            "version__rank", _snapshot_precedence()
        )
        latest_df = get_latest_rows(archived_df, self._day_key, "version__rank")
        # A redelivered version is archived again, so deduplicate by keeping the latest run.
        restored_df = materialize(
            get_latest_rows(latest_df, [*self._day_key, "increment"], "saving__run")
        )
        unchanged_df = _filter_by_groups(stored_df, days_df, PARTITION_COLUMNS).filter(
            ~state.is_undone
        )
        output_df = unchanged_df.unionByName(restored_df, allowMissingColumns=True)
        # Dynamic overwrite skips partitions with no rows, so add a null placeholder to any left empty.
        empty_partitions_df = days_df.select(*PARTITION_COLUMNS).subtract(
            output_df.select(*PARTITION_COLUMNS).distinct()
        )
        row_count_delta = restored_df.count() - (
            days_df.agg(F.sum("count")).first()[0] or 0
        )
        self._swap(
            replace(state, n_rows=state.n_rows + row_count_delta),
            output_df.unionByName(empty_partitions_df, allowMissingColumns=True),
        )
        return days_df.select(self._day_key).withColumnRenamed(
            _DATE_TEXT_COLUMN, self.date_column
        )

    @property
    def _day_key(self) -> list[str]:
        return ["filial", "sale_date" if self.match_by_day else _DATE_TEXT_COLUMN]

    @property
    def _version_key(self) -> list[str]:
        return list(dict.fromkeys([*self._day_key, *METADATA_COLUMNS]))

    def _state(self, may_be_loading: bool = False) -> _TableState:
        if (saved_state := read_latest_state(self.spark, self.path)) is None:
            if files.count_glob_matches(self.spark, f"{self.path}/[^_.]*"):
                raise ValueError(
                    f"{self.path} holds files, but no note that says what they are"
                )
            return _TableState(
                merge_schemas(
                    self.columns, {self.date_column: "void"}, METADATA_COLUMNS
                ),
                self.branch_groups,
            )
        if saved_state["is_loading"] and not may_be_loading:
            raise ValueError(
                f"the history of {self.path} was not loaded to its end; load it again"
            )
        return _TableState(**saved_state)

    def _settled_state(self) -> _TableState:
        """Return the table state after completing any overwrite left pending by a previous writer."""
        state = self._state()
        return (
            self._overwrite(state, self._staged_rows(state)) if state.staged else state
        )

    def _staged_rows(self, state: _TableState) -> DataFrame:
        return files.read_required_table(
            self.spark,
            f"{self.path}/{state.staged}",
            drop_untyped_columns(state.schema),
        )

    def _rows(self, state: _TableState, partition_glob: str | None = None) -> DataFrame:
        df = files.read_table(
            self.spark, self.path, drop_untyped_columns(state.schema), partition_glob
        )
        if state.staged:
            staged_df = self._staged_rows(state)
            df = _filter_by_groups(
                df,
                staged_df.select(*PARTITION_COLUMNS).distinct(),
                PARTITION_COLUMNS,
                "left_anti",
            ).union(staged_df)
        return conform_to_schema(df.filter(F.isnotnull("filial")), state.schema)

    def _rows_near(self, state: _TableState, df: DataFrame) -> DataFrame:
        """Read stored rows from only the partitions present in ``df``.

        Collects one row per day to the driver to build the partition paths and avoid listing the whole table.
        """
        groups_by_day = (
            df.groupBy("sale_date").agg(F.collect_set("branch_group")).collect()
            if state.n_rows
            else []
        )
        if not groups_by_day:
            return files.create_empty_table(self.spark, state.schema)
        partition_globs = (
            f"{files.partition_folder('sale_date', day)}/{files.partition_glob('branch_group', groups)}"
            for day, groups in groups_by_day
        )
        return self._rows(state, files.combine_globs(partition_globs))

    def _date_text(self, df: DataFrame) -> Column:
        return F.expr(
            widen_column_sql(
                self.date_column, dict(df.dtypes)[self.date_column], "string"
            )
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_DATE_TEXT_COLUMN, self._date_text(df))

    def _stamped(self, df: DataFrame, state: _TableState) -> DataFrame:
        """Conform ``df`` to the merged table and input schema, and derive its partition columns."""
        df = conform_to_schema(df, merge_schemas(state.schema, dict(df.dtypes)))
        partition_exprs = {
            "sale_date": parse_date_prefix(self._date_text(df)),
            "branch_group": state.group_of(F.col("filial")),
        }
        return df.withColumns(partition_exprs)

    def _compare(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Classify every stored and incoming version. The result is logged so it survives the table rewrite."""
        versions_df = (
            stored_df.select(*self._version_key, F.lit(True).alias("is_stored"))
            .union(incoming_df.select(*self._version_key, F.lit(False)))
            .groupBy(self._version_key)
            .agg(
                F.count_if("is_stored").alias("n_stored"),
                F.count_if(~F.col("is_stored")).alias("n_offered"),
            )
            .withColumn("rank", _snapshot_precedence())
            .withColumn("is_latest", is_latest(self._day_key, "rank"))
            .withColumn("is_outdated", F.expr("NOT is_latest AND n_stored > 0"))
            .withColumn("is_accepted", F.expr("is_latest AND n_stored = 0"))
        )
        return files.append_run_log(self.spark, versions_df.drop("rank"), self.log_path)

    def _swap(self, state: _TableState, df: DataFrame) -> None:
        """Stage ``df`` and overwrite its partitions. Recording the staging path in the state is the commit point."""
        state = replace(state, staged=f"_staged/{uuid.uuid4().hex}")
        staging_path = f"{self.path}/{state.staged}"
        staged_df = files.create(
            self.spark,
            conform_to_schema(df, drop_untyped_columns(state.schema)),
            staging_path,
        )
        commit_state(self.spark, self.path, asdict(state))
        self._overwrite(state, staged_df)
        file_system, path = files.get_fs_and_path(self.spark, staging_path)
        file_system.delete(path, True)

    def _overwrite(self, state: _TableState, df: DataFrame) -> _TableState:
        # Sort by branch so single-branch reads can skip Parquet row groups.
        df = rebalance_for_write(
            conform_to_schema(df, drop_untyped_columns(state.schema)), PARTITION_COLUMNS
        ).sortWithinPartitions(*PARTITION_COLUMNS, "filial")
        files.overwrite_partitions(df, self.path, PARTITION_COLUMNS)
        state = replace(state, staged=None, is_loading=False)
        commit_state(self.spark, self.path, asdict(state))
        return state

    def _day_actions(self, versions_df: DataFrame) -> DataFrame:
        n_final = F.when(F.col("is_accepted"), F.col("n_offered")).when(
            F.col("is_latest"), F.col("n_stored")
        )
        action = (
            F.when(F.sum("n_stored") == 0, "inserted")
            .when(F.bool_or("is_outdated"), "replaced")
            .when(F.bool_or("is_accepted"), "extended")
            .otherwise("kept")
        )
        days_df = versions_df.groupBy(self._day_key).agg(
            action.alias("action"),
            F.sum("n_stored").alias("rows_before"),
            F.sum(n_final).alias("rows_after"),
            F.sum("n_offered").alias("n_offered"),
        )
        return (
            days_df.filter("n_offered > 0")
            .drop("n_offered")
            .withColumnRenamed(_DATE_TEXT_COLUMN, self.date_column)
        )
