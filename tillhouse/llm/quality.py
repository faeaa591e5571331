"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. Each row is evaluated
independently, so the plan has no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import let
from tillhouse.llm.batches import sanitize_text
from tillhouse.llm.rows import with_struct_fields

# Frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for as on was by are this from at
    der die das und zu den von mit ist nicht ein eine sich auf für dem des als
    le la les et de un une du est que qui dans pour pas sur par au
    el los las y en del se por con una para es no su al lo
    """.split())

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio's numerator and denominator, as fields of the struct returned by ``_compute_counts``.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The allowed range for a metric in ``COUNT_COLUMNS`` or ``RATIOS``. Bounds are inclusive."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self):
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ValueError(f"unknown measure: {self.measure}")

    def broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. A zero denominator gives null, which is not a violation."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_share", at_most=0.5),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("capital_share", at_most=0.3),
    QualityRule("stop_word_share", at_least=0.03),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def _count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def is_duplicate(ordered: Column, value: Column, i: Column) -> Column:
        return (key(value) == key(F.get(ordered, i - 1))) | (
            key(value) == key(F.get(ordered, i + 1))
        )

    return let(
        F.sort_array(values),
        lambda ordered: F.filter(ordered, lambda v, i: is_duplicate(ordered, v, i)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Trigrams are first sorted as integers, with a hash in the high bits and the position in the low bits.
    Only those that share a hash are then compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts,
        lambda pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos),
    )
    candidates = F.transform(
        _find_duplicates(hashed, lambda n: F.shiftright(n, 32)),
        lambda n: F.pmod(n, 1 << 32).cast("int"),
    )
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at")
        ),
    )
    positions = F.transform(
        _find_duplicates(trigrams, lambda gram: gram.text),
        lambda gram: F.sequence(gram.at, gram.at + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": _count_if(words, lambda word: word.isin(stop_word_variants)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count_if(
            lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
        ),
        "n_ellipsis_lines": _count_if(
            lines, lambda line: F.rtrim(line).endswith("...") | line.endswith("…")
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    violations = F.array(
        *(F.when(rule.broken(counts), rule.measure) for rule in rules)
    ).cast("array<string>")
    return let(
        F.array_compact(violations),
        lambda failed: F.struct(
            *(counts[name] for name in COUNT_COLUMNS), failed, F.size(failed) == 0
        ),
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``failed_rules`` (the out-of-range metrics, in rule order) and ``kept``.

    Words are split on ASCII whitespace, and blank lines are ignored. Null is treated as empty text:
    its counts are 0 and its ratios violate no rule. Runtime is O(n log n) in the text length.
    All rows are returned, including duplicates, and existing columns with these names are overwritten.
    """

    def evaluate_text(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
        lines = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        )
        counts = let(
            words,
            lambda words: let(
                lines, lambda lines: _compute_counts(text, words, lines, stop_words)
            ),
        )
        return let(counts, lambda counts: _evaluate_rules(counts, rules))

    return with_struct_fields(
        docs,
        let(sanitize_text(text_col), evaluate_text),
        [*COUNT_COLUMNS, "failed_rules", "kept"],
    )
