"""Distributed file decoding. Corrupt files produce error rows instead of failing the job."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.partitioning import repartition_for_short_tasks
from tillhouse.operators.schemas import Schema, to_ddl
from tillhouse.session import ship_with_tasks
from tillhouse.sources import formats

ship_with_tasks(__name__)
ship_with_tasks(formats.__name__)

Decoder = Callable[[bytes], Iterable[dict]]

_PARTS_PER_BATCH = 256


def _decode_parts(decoder: Decoder, payload: bytes) -> list[dict]:
    try:
        parts = list(decoder(payload)) or [{}]
    except MemoryError:
        raise
    except Exception as error:
        # Malformed input can raise any exception. Decoders do no I/O, so this cannot mask an I/O failure.
        parts = [{"error": f"{type(error).__name__}: {error}"}]
    parts[0]["payload"] = payload
    return [part | {"part_no": part_no} for part_no, part in enumerate(parts)]


def decode_files(
    files: DataFrame, decoder: Decoder, fields: Schema, keep_payload: bool = False
) -> DataFrame:
    """Decode each file's ``payload`` into one row per part yielded by ``decoder``.

    A part is a dict matching ``fields``. The output also includes a zero-based ``part_no``, ``error``
    and the other input columns. Every file produces at least part 0, with null fields if the file
    has no parts or cannot be fully decoded. ``keep_payload`` retains the raw bytes on part 0.
    """
    passthrough_schema = StructType(
        [field for field in files.schema if field.name != "payload"]
    )
    payload_field = {"payload": "binary"} if keep_payload else {}
    decoded_schema = StructType.fromDDL(
        to_ddl({"part_no": "int", "error": "string", **payload_field, **fields})
    )
    decoded_arrow_schema = to_arrow_schema(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, parts = [], []
            for index, payload in enumerate(batch["payload"]):
                parts += _decode_parts(decoder, payload.as_py())
                source_indices += [index] * (len(parts) - len(source_indices))
                if len(parts) >= _PARTS_PER_BATCH or index == len(batch) - 1:
                    passthrough = batch.drop_columns("payload").take(source_indices)
                    decoded = pa.RecordBatch.from_pylist(parts, decoded_arrow_schema)
                    yield pa.record_batch(
                        passthrough.columns + decoded.columns,
                        passthrough.column_names + decoded.column_names,
                    )
                    source_indices, parts = [], []

    return repartition_for_short_tasks(files).mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )
