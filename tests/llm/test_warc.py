import base64
import hashlib
import random
import struct
from datetime import datetime, timezone

import zstandard
from pyspark import TaskContext

from tests.llm.support import random_words
from tests.support.frames import row_multiset, make_df, read_rows
from tillhouse.llm import queries
from tillhouse.llm.warc import page_id_of, read_archives, write_archives
from tillhouse.session import setting

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def sha1_base32(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def make_warc_record(body: bytes, **header_overrides: str) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-03-01T00:00:00Z",
    }
    headers |= {
        "Content-Length": len(body),
        **{name.replace("_", "-"): value for name, value in header_overrides.items()},
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value != ""
    )
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + body + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_revisit_records_refer_to_highest_id(
    spark, tmp_path
):
    rng = random.Random(0)
    long_text = " ".join(random_words(rng, 400_000))
    edge_case_text = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (1, "http://a.example/x y\r\nForged: 1", edge_case_text),
        (7, None, edge_case_text),
        (-3, "", edge_case_text),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_text),
        (8, "u", "twice"),
        (8, "u", "twice"),
        (None, "u", "twice"),
    ]
    df = make_df(
        spark,
        f"{PAGES_SCHEMA}, digest int, size int",
        [(*page, 0, 0) for page in pages],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        manifest = write_archives(df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=1)
    records = read_archives(spark, str(tmp_path), manifest)

    original_ids = {1: 7, -3: 7}
    id_columns = map(page_id_of, ["record_id", "refers_to"])
    result_df = records.select(
        *id_columns, records.payload.cast("string"), "payload_bytes", "payload_digest"
    )
    assert row_multiset(result_df) == row_multiset(
        (
            page_id,
            original_ids.get(page_id),
            None if page_id in original_ids else text or "",
            len((text or "").encode()),
            sha1_base32(text),
        )
        for page_id, _, text in pages
    )
    target_uris = {row.target_uri for row in records.collect()}
    assert target_uris == {
        "u",
        "about:blank",
        "http://a.example/x%20y%0D%0AForged:%201",
    }


def test_archives_have_dictionary_and_one_frame_per_record_after_task_retries(
    spark, samples, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    pages = queries.load(spark, str(samples / "sf0.01"), "pages")
    manifest = write_archives(
        pages.mapInArrow(fail_first_attempt, pages.schema),
        str(tmp_path),
        CAPTURED_AT,
        archive_bytes=300_000,
    )
    records = (
        read_archives(spark, str(tmp_path), manifest)
        .sort("archive", "offset")
        .collect()
    )
    assert manifest.count() > 1 and len(records) == pages.count()

    content = (tmp_path / records[0].archive).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
    )
    assert (magic, records[0].offset) == (0x184D2A5D, 8 + size)
    assert decompressor.decompress(
        content[records[5].offset : records[6].offset]
    ).endswith(records[5].payload + b"\r\n\r\n")


def test_validates_each_record_in_external_archives(spark, tmp_path):
    training_records = [
        make_warc_record(" ".join(random_words(random.Random(n), 50)).encode())
        for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2_000, training_records)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    compress_with_dict = zstandard.ZstdCompressor(dict_data=dictionary).compress
    valid_frame = zstandard.compress(make_warc_record(b"ok"))
    # These records and most of the archives are deliberately malformed.
    invalid_records = {
        "content-length does not match the frame": make_warc_record(
            b"abc", Content_Length="2"
        ),
        "no warc-type": make_warc_record(b"abc", WARC_Type=""),
        "warc-date is not a time in UTC": make_warc_record(b"abc", WARC_Date="today"),
        "warc-block-digest does not match": make_warc_record(
            b"abc", WARC_Block_Digest=f"sha1:{sha1_base32('abd')}"
        ),
        "not a WARC header": b"<html>",
    }
    archives = {
        "empty": (b"", []),
        "plain": (
            valid_frame + struct.pack("<II", 0x184D2A50, 1) + b"x" + valid_frame,
            ["ok", "ok"],
        ),
        "faults": (
            dictionary_frame
            + b"".join(
                map(
                    compress_with_dict,
                    [*invalid_records.values(), make_warc_record(b"ok")],
                )
            ),
            [*invalid_records, "ok"],
        ),
        "joined": (
            zstandard.compress(make_warc_record(b"a") + make_warc_record(b"b")),
            ["content-length does not match the frame"],
        ),
        "cut": (
            valid_frame + valid_frame[:-3],
            ["ok", "the archive ends inside a frame"],
        ),
        "cut_dictionary": (
            dictionary_frame[:-1],
            ["a skippable frame is cut short or too large"],
        ),
        "no_dictionary": (
            compress_with_dict(make_warc_record(b"ok")),
            ["zstd decompressor error: Dictionary mismatch"],
        ),
    }
    for name, (content, _) in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)

    result_df = read_archives(spark, str(tmp_path)).selectExpr(
        "archive", "coalesce(error, string(payload))"
    )
    assert row_multiset(result_df) == row_multiset(
        (f"{name}.warc.zst", outcome)
        for name, (_, outcomes) in archives.items()
        for outcome in outcomes
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest = write_archives(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"), CAPTURED_AT
    )
    assert read_archives(spark, str(tmp_path / "none"), manifest).isEmpty()


def test_sample_pages_round_trip(spark, samples):
    pages = read_rows(samples / "sf0.001", "pages")
    expected = [
        (
            p["page_id"],
            len(p["html"].encode()),
            sha1_base32(p["html"]),
            "response",
            None,
            None,
        )
        for p in pages
    ]
    assert row_multiset(
        queries.archived_pages(spark, str(samples / "sf0.001"))
    ) == row_multiset(expected)
