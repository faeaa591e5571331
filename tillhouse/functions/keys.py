"""Dated object keys: ``<feed folder>/[<branch>/]<file stem>_<yyyy-MM-dd>.<extension>``.

The default branch has no subfolder, so its files are stored directly under the feed folder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.branches import DEFAULT_BRANCH
from tillhouse.functions.dates import YEAR_FIRST_PATTERN


def _build_key(feed: Feed, branch: Column, file_name: Column) -> Column:
    return F.concat_ws(
        "/", F.lit(feed.folder), F.nullif(branch, F.lit(DEFAULT_BRANCH)), file_name
    )


def dated_key(
    feed: Feed, branch: Column, batch_date: Column, extension: str | None = None
) -> Column:
    """Build the object key for a branch and batch date. The extension defaults to the raw file's."""
    suffix = F.lit(f".{extension or feed.extension}")
    return _build_key(
        feed,
        branch,
        F.concat(F.lit(f"{feed.file_stem}_"), batch_date.cast("string"), suffix),
    )


def master_key(feed: Feed, branch: Column) -> Column:
    """Build the object key of the master file, which holds a branch's full history."""
    return _build_key(feed, branch, F.lit(feed.master_file))


def feed_from_master_key(key: Column) -> Column:
    """Return the feed name for a master file key, or null for any other key."""
    patterns = {
        feed.name: rf"^{feed.folder}/(?:[^/]+/)?\Q{feed.master_file}\E\z"
        for feed in FEEDS
    }
    return F.coalesce(
        *(F.when(key.rlike(pattern), name) for name, pattern in patterns.items())
    )


def key_prefixes(branch: str) -> list[str]:
    """Return the prefixes of a branch's dated keys across all feeds."""
    folders = [f"{branch}/", ""] if branch == DEFAULT_BRANCH else [f"{branch}/"]
    return [
        f"{feed.folder}/{folder}{feed.file_stem}_"
        for feed in FEEDS
        for folder in folders
    ]


def branch_from_key(key: Column) -> Column:
    """Extract the branch from a well-formed key, falling back to the default branch."""
    return F.coalesce(
        F.nullif(F.regexp_extract(key, "/([^/]+)/", 1), F.lit("")),
        F.lit(DEFAULT_BRANCH),
    )


def parse_dated_key(key: Column) -> dict[str, Column]:
    """Parse a dated key into ``feed``, ``filial`` and ``batch_date``. All are null for any other key."""
    patterns = {
        feed.name: rf"^{feed.folder}/(?:[^/]+/)?{feed.file_stem}_{YEAR_FIRST_PATTERN}\.{feed.extension}\z"
        for feed in FEEDS
    }
    feed_name = F.coalesce(
        *(F.when(key.rlike(pattern), name) for name, pattern in patterns.items())
    )
    matches_pattern = key.rlike("|".join(patterns.values()))
    batch_date = F.when(
        matches_pattern, F.substring(F.substring_index(key, "_", -1), 1, 10)
    ).try_cast("date")
    return {
        "feed": F.when(batch_date.isNotNull(), feed_name),
        "filial": F.when(batch_date.isNotNull(), branch_from_key(key)),
        "batch_date": batch_date,
    }
