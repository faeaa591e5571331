"""File format detection and fingerprinting for binary payloads, without decoding them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS

# Magic bytes for each file format. Extensions are unreliable: legacy workbooks arrive as .xlsx.
SIGNATURES = {
    "pdf": b"%PDF",
    "ooxml": bytes.fromhex("504B0304"),
    "biff": bytes.fromhex("D0CF11E0A1B11AE1"),
}


def has_signature(payload: Column | str, format_name: str) -> Column:
    """Check whether a payload starts with the magic bytes of the given format."""
    return F.substring(payload, 1, len(SIGNATURES[format_name])) == F.lit(
        SIGNATURES[format_name]
    )


def detect_file_format(payload: Column | str) -> Column:
    """Classify a payload as ``pdf``, ``ooxml``, ``biff``, ``empty`` or ``other``."""
    file_format = F.when(F.length(payload) == 0, "empty")
    for format_name in SIGNATURES:
        file_format = file_format.when(has_signature(payload, format_name), format_name)
    return file_format.otherwise("other")


def is_feed_format(format_name: Column, feed_name: Column) -> Column:
    """Check whether a format is valid for a feed. Return null if the feed is null or unknown."""
    return F.coalesce(
        *(
            F.when(feed_name == feed.name, format_name.isin(*feed.formats))
            for feed in FEEDS
        )
    )


def is_pdf_response(content_type: Column | str, payload: Column | str) -> Column:
    """Check whether an HTTP response has a non-null body with a PDF content type or signature."""
    is_pdf = F.lower(content_type).contains("application/pdf") | has_signature(
        payload, "pdf"
    )
    return F.isnotnull(payload) & F.coalesce(is_pdf, F.lit(False))


def fingerprint(payload: Column | str) -> dict[str, Column]:
    """Return the ``size_bytes`` and ``sha256`` columns for a payload."""
    return {
        "size_bytes": F.length(payload).cast("bigint"),
        "sha256": F.sha2(payload, 256),
    }
