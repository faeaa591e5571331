"""Secret scanning: a high-recall regex finds candidate credentials, and a random forest removes false positives.

Scanning uses only row-level built-in functions, so it needs no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import let
from tillhouse.llm.batches import sanitize_text
from tillhouse.llm.random_forest import RandomForest
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.storage.scratch import materialize

MASK = "[SECRET]"

_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_SECRET_PATTERNS = (
    # A PEM private key block.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]++-----END [A-Z ]++-----",
    # An assigned value of visible ASCII, excluding quotes and separators. Skips the "//..." after a URL scheme.
    r"""(?<=[=:] ?["']?)(?!//)[!#-%(-+\--:<-~]{8,}+(?!\pL)""",
    # A long run of key characters that is not a plain word, with optional JWT segments and base64 padding.
    rf"(?={_KEY_CHAR_CLASS}{{16}})(?![A-Z]?[a-z]++(?!{_KEY_CHAR_CLASS})){_KEY_CHAR_CLASS}++(?:\.{_KEY_CHAR_CLASS}{{16,}}+){{0,4}}+(?:={{1,2}}+(?![\"']?\w))?",
)
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR_CLASS})(?:{'|'.join(_SECRET_PATTERNS)})"

# Number of characters on each side of a candidate used for context features.
_CONTEXT_CHARS = 40

# Keywords that precede a credential, and keywords that precede a non-sensitive random string.
_SECRET_WORDS = "pass(?:word|wd|phrase|wort)?|pwd|secret|token|key|auth|bearer|credentials?|senha|clave"
_PUBLIC_WORDS = "commit|revision|sha\\d*|md5|checksum|digest|hash|etag|uuid|\\bid|_id|version|order|invoice|file"
_PLACEHOLDERS = "example|your|change_?me|placeholder|dummy|sample|redacted|xxxx|\\*\\*\\*\\*|\\$\\{|^[<\\[]"

# Prefixes of well-known provider credentials, JWTs and PEM blocks.
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abp]-|sk-|sk_live_|hf_|npm_|eyJ|-----BEGIN"

# Path patterns for config files, and for files that often contain sample values or checksums.
_SETTINGS_PATHS = "\\.env|config|settings|secret|credential|deploy"
_SAMPLE_PATHS = (
    "test|example|sample|fixture|readme|docs?/|\\.md$|lock|\\.sum$|changelog"
)


def _dictionary_pattern(dictionary: Sequence[str]) -> str:
    """Build a regex for the longest dictionary word at a position, grouped by first letter to limit backtracking."""
    sorted_words = sorted(dictionary, key=lambda word: (word[0], -len(word), word))
    by_first_letter = groupby(sorted_words, lambda word: word[0])
    branches = (
        f"{letter}(?:{'|'.join(word[1:] for word in words)})"
        for letter, words in by_first_letter
    )
    return "|".join(branches) or "(?!)"


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build the feature array for a struct of ``value``, ``before``, ``after`` and ``path``."""
    value, path = finding.value, F.lower(finding.path)
    before = F.lower(F.right(finding.before, F.lit(_CONTEXT_CHARS)))
    after = F.lower(F.left(finding.after, F.lit(_CONTEXT_CHARS)))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    features = [
        F.length(value),
        # Transition rates between adjacent characters.
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate("[0-9](?=[0-9])"),
        match_rate("[A-Z](?=[A-Z])"),
        match_rate("[a-z](?=[a-z])"),
        match_rate("[^A-Za-z0-9](?=[A-Za-z0-9])"),
        match_rate("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_rate("(.)(?=\\1)"),
        # Dictionary coverage.
        1
        - F.length(
            F.regexp_replace(F.lower(value), _dictionary_pattern(dictionary), "")
        )
        / F.length(value),
        F.lower(value).rlike(_PLACEHOLDERS),
        value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
        path.rlike(_SETTINGS_PATHS),
        path.rlike(_SAMPLE_PATHS),
        # Context features.
        before.rlike(f"(?:{_SECRET_WORDS})\\W*\\z|://[^\\s/]+:\\z"),
        before.rlike(f"(?:{_PUBLIC_WORDS})\\W*\\z"),
        before.rlike("[=:] ?[\"']?\\z"),
        F.concat(before, F.lit(" "), after).rlike(f"(?:{_SECRET_WORDS})\\b"),
        after.rlike("^(?:@|\\.\\w|\\()"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


@dataclass(frozen=True)
class SecretModel:
    forest: RandomForest
    dictionary: Sequence[str]

    def probability(self, finding: Column) -> Column:
        """Return the probability that a struct of ``value``, ``before``, ``after`` and ``path`` is a credential."""
        return self.forest.vote_share(
            let(finding, lambda finding: _extract_features(finding, self.dictionary))
        )


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary_size: int = 1_000,
    num_trees: int = 25,
    max_depth: int = 9,
) -> SecretModel:
    """Train a secret classifier on at most ``max_findings`` labelled findings, sampled by hash.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and ``is_secret``. The
    dictionary holds the most frequent context words. Findings without a value or label are ignored, and
    other nulls are treated as empty strings. Raises ``ValueError`` if no findings remain.
    """
    text_cols = [
        sanitize_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    valid_df = findings.select(
        *text_cols, F.col("is_secret").cast("double").alias("label")
    )
    valid_df = valid_df.filter("value != '' AND label IS NOT NULL")
    sample_df = materialize(
        valid_df.orderBy(F.xxhash64(*valid_df.columns)).limit(max_findings)
    )
    if sample_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    context_words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit("\\b[a-z]{3,12}\\b"), 0
    )
    word_counts_df = (
        sample_df.select(F.explode(context_words).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    dictionary = [row.word for row in word_counts_df.limit(dictionary_size).collect()]
    train_df = sample_df.select(
        _extract_features(F.struct(*sample_df.columns), dictionary).alias("features"),
        "label",
    )
    return SecretModel(
        RandomForest.fit(materialize(train_df), num_trees, max_depth), dictionary
    )


def _scan_candidates(text: Column, path: Column, model: SecretModel) -> Column:
    """Split text into segments, each with a leading ``gap``, a candidate ``value`` and its ``probability``.

    The last segment has a null value. Returns null if the text has no candidates.
    """

    def build_segment(values: Column, gaps: Column, i: Column) -> Column:
        value = F.get(values, i).alias("value")
        finding = F.struct(
            value,
            gaps[i].alias("before"),
            F.get(gaps, i + 1).alias("after"),
            path.alias("path"),
        )
        probability = F.when(value.isNotNull(), model.probability(finding))
        return F.struct(gaps[i].alias("gap"), value, probability.alias("probability"))

    def build_segments(values: Column) -> Column:
        segments = let(
            F.split(text, _CANDIDATE_PATTERN),
            lambda gaps: F.transform(gaps, lambda _, i: build_segment(values, gaps, i)),
        )
        return F.when(F.size(values) > 0, segments)

    return let(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), build_segments)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending to an array would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    strides = F.transform(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
        lambda n: F.pow(2, n).cast("int"),
    )
    return F.aggregate(strides, values, add_shifted)


def _path_or_empty(path_col: str | None) -> Column:
    return sanitize_text(path_col) if path_col else F.lit("")


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per candidate with the document id, ``start``, ``length``, ``probability`` and ``is_secret``.

    ``start`` is a zero-based offset in code points, and ``threshold`` is inclusive. Matched values are not
    included in the output. Null or empty texts and empty tables produce no rows. Null paths are treated as
    empty, null ids are passed through, and duplicate rows each produce their own findings. Other columns
    are not read.
    """

    def build_finding(segment: Column, end: Column) -> Column:
        length = F.length(segment.value)
        fields = {
            "start": end - length,
            "length": length,
            "probability": segment.probability,
        }
        fields["is_secret"] = segment.probability >= threshold
        return F.when(
            length > 0, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    def build_findings(segments: Column) -> Column:
        lengths = F.transform(
            segments,
            lambda segment: F.length(F.concat_ws("", segment.gap, segment.value)),
        )
        return F.array_compact(
            F.zip_with(segments, let(lengths, _prefix_sums), build_finding)
        )

    return docs.select(
        id_col,
        F.inline(
            let(
                _scan_candidates(
                    sanitize_text(text_col), _path_or_empty(path_col), model
                ),
                build_findings,
            )
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Replace each secret with ``MASK``. All rows and columns are preserved, and other text and nulls are unchanged."""

    def redact_segment(segment: Column) -> Column:
        return F.concat_ws(
            "",
            segment.gap,
            F.when(segment.probability >= threshold, MASK).otherwise(segment.value),
        )

    masked_text = F.array_join(
        F.transform(
            _scan_candidates(sanitize_text(text_col), _path_or_empty(path_col), model),
            redact_segment,
        ),
        "",
    )
    redacted_df = with_columns_computed_once(
        docs, {text_col: F.coalesce(masked_text, text_col)}
    )
    return redacted_df.select(*(f"`{name}`" for name in docs.columns))
