"""Access individual files from executors through PyArrow, using the session's storage configuration."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.session import ship_with_tasks
from tillhouse.storage import files

ship_with_tasks(__name__)

# Maps Hadoop ``fs.s3a`` settings to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str | bool]:
    """Return the session's S3 endpoint and credentials as PyArrow options. Per-bucket settings take precedence."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str:
        return (
            hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or ""
        ).strip()

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    if "endpoint_override" in options:
        scheme, _, options["endpoint_override"] = options[
            "endpoint_override"
        ].rpartition("://")
        options["scheme"] = scheme or (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
        options["force_virtual_addressing"] = (
            get_setting("path.style.access").lower() != "true"
        )
    return options


@dataclass(frozen=True)
class ArrowFolder:
    """A folder at a fully qualified Hadoop path, with the options a task needs to access it through PyArrow."""

    address: str
    s3: dict[str, str | bool] | None = field(repr=False, default=None)

    @cached_property
    def located(self) -> tuple[fs.FileSystem, str]:
        """The PyArrow file system and the folder's path within it."""
        scheme, _, path = self.address.partition(":")
        if self.s3 is not None:
            return fs.S3FileSystem(**self.s3), path.lstrip("/")
        if scheme == "file":
            return fs.LocalFileSystem(), posixpath.normpath(path)
        return fs.FileSystem.from_uri(self.address)

    def open(self, key: str) -> pa.NativeFile:
        file_system, folder = self.located
        return file_system.open_input_stream(
            f"{folder}/{key}", compression=None, buffer_size=1 << 20
        )

    def open_seekable(self, key: str) -> pa.NativeFile:
        file_system, folder = self.located
        return file_system.open_input_file(f"{folder}/{key}")

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file, then rename it, so a failed or lost task leaves the target unchanged."""
        file_system, folder = self.located
        parent = posixpath.dirname(f"{folder}/{key}")
        file_system.create_dir(parent)
        with file_system.open_output_stream(
            temp_path := f"{parent}/.{uuid.uuid4().hex}", compression=None
        ) as stream:
            yield stream
        file_system.move(temp_path, f"{folder}/{key}")

    def write(self, key: str, content: bytes) -> None:
        with self.create(key) as stream:
            stream.write(content)


def resolve_folder(spark: SparkSession, path: str) -> ArrowFolder:
    """Resolve a path to an :class:`ArrowFolder` using the session's Hadoop configuration."""
    scheme, _, location = str(path).partition("://")
    if scheme in ("s3", "s3a"):
        return ArrowFolder(
            path.rstrip("/"), get_s3_options(spark, location.split("/")[0])
        )
    return ArrowFolder(files.qualify_path(spark, path))
