"""Vectorized word tokenization using arrays of code points and 64-bit hashes."""

import unicodedata
from collections.abc import Callable

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_BASE, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(hash_arrays) -> np.ndarray:
    """Combine hash arrays of equal shape element-wise. The result depends on their order."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = combined * _BASE + hashes
    return mix_bits(combined)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    return combine_hashes(hashes[shift : shift + count] for shift in range(ngram_size))


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join texts with leading, separating and trailing spaces. Return the code points and those spaces' offsets."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


class Alphabet:
    """Maps code points through ``normalize``, caching each result in a lazily populated lookup table."""

    def __init__(self, normalize: Callable[[str], str]):
        self._fold = normalize
        self._table = np.zeros(0, np.uint32)

    @classmethod
    def of_categories(cls, categories: str) -> "Alphabet":
        """Build an alphabet that lowercases the given Unicode categories (e.g. ``"LN"``) and maps the rest to spaces."""
        return cls(
            lambda char: (
                char.upper()[0].lower()[0]
                if unicodedata.category(char)[0] in categories
                else " "
            )
        )

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if (padding := int(code_points.max()) + 1 - len(self._table)) > 0:
            self._table = np.pad(self._table, (0, padding))
        normalized = self._table.take(code_points)
        if normalized.all():
            return normalized
        for code_point in np.flatnonzero(np.bincount(code_points[normalized == 0])):
            self._table[code_point] = ord(self._fold(chr(code_point)))
        return self._table.take(code_points)


class Words:
    """Space-delimited words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: list[str], alphabet: Alphabet | None = None):
        code_points, text_offsets = to_code_points(texts)
        code_points = alphabet(code_points) if alphabet else code_points
        word_boundaries = np.flatnonzero(np.diff(code_points != SPACE)) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self._powers = np.cumprod(np.broadcast_to(_BASE, len(code_points)))
        self._unwind = np.uint64(pow(int(_BASE), -len(code_points), 1 << 64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers, out=self._sums[1:])
        self.hashes = self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash for each span of code points."""
        return mix_bits(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._unwind
        )
