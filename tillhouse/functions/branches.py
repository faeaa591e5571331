"""Parse user-entered branch names and convert them to the slugs used in data lake paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import strip

DEFAULT_BRANCH = "default"


def branch_slug(name: Column | str) -> Column:
    """Lowercase a branch name and replace each non-alphanumeric character with ``_``, preserving accents."""
    slug = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "_")
    return F.when(F.length(name) > 0, slug).otherwise(DEFAULT_BRANCH)


def branch_list(names: Column | str) -> Column:
    """Split a comma-separated list into trimmed names, falling back to the default branch if there are none."""
    branches = F.array_remove(F.transform(F.split(names, ","), strip), "")
    return F.when(F.size(branches) > 0, branches).otherwise(
        F.array(F.lit(DEFAULT_BRANCH))
    )


def branch_folder(slug: Column | str) -> Column:
    """Build a short, filesystem-safe folder name from any slug, with a hash suffix to avoid collisions."""
    prefix = F.regexp_replace(F.substring(slug, 1, 32), "[^a-z0-9]", "_")
    return F.concat(prefix, F.lit("-"), F.substring(F.sha2(slug, 256), 1, 16))
