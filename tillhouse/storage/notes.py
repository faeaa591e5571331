"""Table state stored alongside the data, so jobs can read metadata without scanning the table.

State files are numbered JSON files in a folder that Parquet readers ignore. The latest is the current state.
"""

import json
import uuid

from pyspark.sql import SparkSession

from tillhouse.storage import files


def _get_latest_state_path(spark: SparkSession, table_path: str):
    state_files = files.glob_status(spark, f"{table_path}/_notes/*.json")
    return state_files[len(state_files) - 1].getPath() if state_files else None


def read_latest_state(spark: SparkSession, table_path: str) -> dict | None:
    """Return the latest table state, or None if there is none. Raises if the state file is unreadable."""
    if (path := _get_latest_state_path(spark, table_path)) is None:
        return None
    stream = files.get_fs_and_path(spark, table_path)[0].open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def commit_state(spark: SparkSession, table_path: str, state: dict) -> None:
    """Atomically write a new version of the table state."""
    latest_path = _get_latest_state_path(spark, table_path)
    version = (
        0
        if latest_path is None
        else int(latest_path.getName().removesuffix(".json")) + 1
    )
    file_system, temp_path = files.get_fs_and_path(
        spark, f"{table_path}/_notes/{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(state, indent=1).encode())
    finally:
        stream.close()
    if not file_system.rename(
        temp_path,
        files.get_fs_and_path(spark, f"{table_path}/_notes/{version:010d}.json")[1],
    ):
        raise OSError(
            f"could not add a note to {table_path}; is another job writing to it?"
        )
