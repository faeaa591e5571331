"""Toxicity scoring by the density of weighted lexicon terms, matched with Aho-Corasick on normalized text."""

from bisect import bisect_right
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.folding import TextNormalizer, decode_leet_variants
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

THRESHOLD = 0.7

# Smoothing term added to every word count, so one match in a very short text does not produce an extreme score.
LENGTH_PRIOR = 100
_STEEPNESS = 4

# Allowlist of benign English phrases containing a word that can also be an insult.
EXCEPTIONS = (
    "trash can",
    "trash bag",
    "trash collection",
    "garbage collection",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "dumb waiter",
    "guinea pig",
    "jerk chicken",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, matched as whole words or phrases. A trailing ``*`` enables prefix matching.

    If several terms start at the same word, only the longest counts. Matches inside an exception phrase
    are ignored. ``midpoint`` is the weight per word at which the score is 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = EXCEPTIONS
    midpoint: float = 0.004


def density_to_score(density, midpoint):
    """Compute the score as a logistic function of log density. Accepts scalars, arrays or a Column."""
    return 1 - 1 / (1 + (density / midpoint) ** _STEEPNESS)


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._fold = TextNormalizer()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each entry to its length and weight. The weight is None for exception phrases."""
        entries = {**self._lexicon.weights, **dict.fromkeys(self._lexicon.exceptions)}
        automaton = ahocorasick.Automaton()
        for (entry, weight), normalized in zip(
            entries.items(), self._fold(list(entries))
        ):
            if term := decode_leet_variants(normalized)[0].strip():
                key = f" {term}" if entry.endswith("*") else f" {term} "
                automaton.add_word(key, (len(key), weight))
        automaton.make_automaton()
        return automaton

    def _density(self, normalized: str) -> float:
        matches = {
            (end - length, end): weight
            for variant in (
                decode_leet_variants(normalized) if len(self._automaton) else ()
            )
            for end, (length, weight) in self._automaton.iter(variant)
        }
        if not matches:
            return 0.0
        spans = sorted(matches)
        exception_spans = [span for span in spans if matches[span] is None]
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        longest_matches = {
            start: matches[start, end]
            for start, end in spans
            if end > max_ends[bisect_right(starts, start)]
        }
        return sum(longest_matches.values()) / (
            normalized.count(" ") - 1 + LENGTH_PRIOR
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._density(normalized) for normalized in self._fold(texts.to_pylist())],
            pa.float64(),
        )


def term_density(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the total weight of matched terms divided by the sum of the word count and ``LENGTH_PRIOR``."""
    return map_texts(_LexiconMatcher(lexicon), text, "double")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` column between 0 and 1, computed from the full text and no other columns.

    The score is 0 if the text is null, empty or has no matches, or if the lexicon is empty. All rows are
    preserved, including duplicates, and an existing ``score`` column is replaced.
    """
    return with_columns_computed_once(
        docs,
        {
            "score": density_to_score(
                term_density(text_col, lexicon), F.lit(lexicon.midpoint)
            )
        },
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out rows with a toxicity score at or above ``threshold``. The schema is unchanged."""
    return docs.filter(
        density_to_score(term_density(text_col, lexicon), F.lit(lexicon.midpoint))
        < threshold
    )
