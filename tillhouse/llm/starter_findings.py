"""Synthetic labelled findings to bootstrap a secret model until reviewed findings are available.

Values follow the public formats of credentials and common false positives, and are surrounded by
words sampled from the corpus. None is a real credential.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import sanitize_text

# Format placeholders: {hex:40} expands to 40 random characters from that alphabet, {hex} to between 10 and 41,
# and {word}, {Word} and {WORD} to a corpus word in the matching case.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits + "!#$%*@",
}

_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    "DB_PASSWORD=",
    'pwd = "',
    'token = "',
    "access_token=",
    "API_KEY=",
    '"api_key": "',
    "secret: ",
    "client_secret = '",
    "Authorization: Bearer ",
    "postgres://app:",
)
_PUBLIC_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'md5 = "',
    "ETag: ",
    "request_id=",
    "revision: ",
    "version = ",
)
_PROSE_PREFIXES = ("", "", "see ", "(")

_PROVIDER_TOKEN_FORMATS = (
    "AKIA{upper:16}",
    "ASIA{upper:16}",
    "AIza{mixed:35}",
    "ghp_{mixed:36}",
    "glpat-{mixed:20}",
    "hf_{mixed:34}",
    "sk-{mixed:48}",
    "sk_live_{mixed:24}",
    "xoxb-{digit:12}-{mixed:24}",
    "eyJ{mixed:33}.eyJ{mixed:60}.{mixed:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64:64}\n{base64:64}\n-----END PRIVATE KEY-----",
)
_RANDOM_TOKEN_FORMATS = (
    "{hex}",
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    "{HEX}",
    "{HEX:40}",
    "{mixed}",
    "{base64:43}=",
)
_UUID_FORMAT = "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"
_PASSWORD_FORMATS = (
    "{typed}",
    "{typed:10}",
    "{Word}{word}{digit:4}!",
    "{HEX}{typed:2}",
    "{hex}{typed:3}",
)
_PLACEHOLDER_FORMATS = (
    "your_{word}_key_here",
    "<{word}_token>",
    "${{WORD}_PASSWORD}",
    "xxxxxxxxxxxxxxxxxxxx",
    "changeme",
    "********",
    "example-{word}-secret",
    "[SECRET]",
    "settings.{word}_{word}",
    "get_{word}_{word}()",
    "AKIA{upper:9}EXAMPLE",
)
_IDENTIFIER_FORMATS = (
    "{Word}{Word}{Word}{Word}",
    "{word}_{word}_{word}_{digit:2}",
    "{WORD}{WORD}{WORD}{WORD}",
    "{WORD}_{WORD}_{WORD}",
    "{WORD}{WORD}{WORD}",
    "{word}-{word}-{word}-{digit:4}",
    "{word}/{word}/{word}/{digit:5}",
    "{digit:16}",
    "{digit}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "{word}{word}{word}",
    _UUID_FORMAT,
)

# Each category is (is_secret, context prefixes, value formats).
_FINDING_CATEGORIES = (
    (True, _PROSE_PREFIXES, _PROVIDER_TOKEN_FORMATS),
    (
        True,
        _SECRET_PREFIXES,
        (*_PROVIDER_TOKEN_FORMATS, *_RANDOM_TOKEN_FORMATS, _UUID_FORMAT),
    ),
    (True, _SECRET_PREFIXES, (*_RANDOM_TOKEN_FORMATS, *_PASSWORD_FORMATS)),
    (False, _SECRET_PREFIXES, _PLACEHOLDER_FORMATS),
    (False, _PUBLIC_PREFIXES, (*_RANDOM_TOKEN_FORMATS, _UUID_FORMAT)),
    (False, (*_PROSE_PREFIXES, "Note: ", "name = "), _IDENTIFIER_FORMATS),
)

# Secrets are biased towards earlier paths and false positives towards later ones, but either can get any path.
_PATHS = (
    ".env",
    "config/app.yaml",
    "src/client.py",
    "",
    "web",
    "docs/setup.md",
    "tests/fixtures.py",
    "poetry.lock",
)


def _random_int(upper_bound: Column | int, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64("seed", *seeds), F.lit(upper_bound)).cast("int")


def _random_choice(options: Column, *seeds: Column) -> Column:
    return options[_random_int(F.size(options), *seeds)]


def _render_format_part(part: Column, place: Column) -> Column:
    """Render one part of a format string, expanding a placeholder or returning literal text unchanged."""
    name, length = (
        F.regexp_extract(part, r"^\{(\w+):?(\d*)\}$", group) for group in (1, 2)
    )
    alphabet = F.create_map(
        *(F.lit(text) for entry in _ALPHABETS.items() for text in entry)
    )[name]
    positions = F.sequence(
        F.lit(1), F.coalesce(length.try_cast("int"), 10 + _random_int(32, place))
    )
    random_chars = F.transform(
        positions,
        lambda i: F.substr(
            alphabet, _random_int(F.length(alphabet), place, i) + 1, F.lit(1)
        ),
    )
    word = _random_choice(F.col("words"), place)
    return (
        F.when(name == "", part)
        .when(name == "word", word)
        .when(name == "Word", F.initcap(word))
        .when(name == "WORD", F.upper(word))
        .otherwise(F.array_join(random_chars, ""))
    )


def generate_synthetic_findings(
    docs: DataFrame, count: int = 6_000, max_docs: int = 200, text_col: str = "text"
) -> DataFrame:
    """Generate ``count`` findings for ``fit_secret_model``, using words from up to ``max_docs`` hash-sampled documents.

    A few English words are always included, so an empty corpus or one with no words still works.
    """
    texts_df = (
        docs.select(sanitize_text(text_col).alias("text"))
        .orderBy(F.xxhash64("text"))
        .limit(max_docs)
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,12}"), 0)
    sampled_words_df = (
        texts_df.select(F.posexplode(words).alias("place", "word"))
        .orderBy(F.xxhash64("place", "word"))
        .limit(count)
    )
    word_pool_df = sampled_words_df.agg(
        F.concat(
            F.sort_array(F.collect_list("word")), F.lit(["the", "user", "service"])
        ).alias("words")
    )

    seeds_df = word_pool_df.select(
        "words", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("seed")
    )
    categories = F.array(
        *(
            F.struct(F.lit(label), F.lit(list(prefixes)), F.lit(list(formats)))
            for label, prefixes, formats in _FINDING_CATEGORIES
        )
    )
    categories = categories.cast(
        "array<struct<is_secret: boolean, leads: array<string>, forms: array<string>>>"
    )
    category = categories[F.col("seed") % len(_FINDING_CATEGORIES)]
    parts = F.regexp_extract_all(
        _random_choice(category.forms, F.lit("form")), F.lit(r"\{[\w:]+\}|[^{]+|\{"), 0
    )

    def generate_context(side: str) -> Column:
        return F.concat_ws(
            " ",
            *(_random_choice(F.col("words"), F.lit(f"{side} {i}")) for i in range(4)),
        )

    path_indices = _random_int(len(_PATHS), F.lit("path")), _random_int(
        len(_PATHS), F.lit("other path")
    )
    return seeds_df.select(
        F.array_join(F.transform(parts, _render_format_part), "").alias("value"),
        F.concat_ws(
            " ",
            generate_context("before"),
            _random_choice(category.leads, F.lit("lead")),
        ).alias("before"),
        F.concat(F.lit(" "), generate_context("after")).alias("after"),
        F.lit(list(_PATHS))[
            F.when(category.is_secret, F.least(*path_indices)).otherwise(
                F.greatest(*path_indices)
            )
        ].alias("path"),
        category.is_secret.alias("is_secret"),
    )
