"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support.frames import make_df

DOCS = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's they'll  I'M 'tis",
    "tabs\tand\r\nlines \n\n  indented   ",
    "\x00\x1c\x85",
    "naïve café ñandú ß İ ǅ",
    "日本語のテキスト 한국어",
    "😀 👩‍👩‍👧 é",
    "no break em 　 wide",
    "1234567890 3.14 ½ ٣",
    "a" * 301,
    "=" * 77,
    "ab" * 50,
    "x <|endoftext|> y\n\n <|endoftext|><|endoftext| <b>",
]


def make_documents(spark, texts):
    return make_df(spark, DOCS, enumerate(texts))


def random_words(
    rng: random.Random, count: int, syllables: str = "ba ke di mo lu ra se ti no vu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def values_by_doc_id(df, *columns: str) -> list:
    """Collect the given columns in ``doc_id`` order, as scalars for one column or tuples for several."""
    sorted_rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]
