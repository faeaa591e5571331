"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step
emits the current word, and a random bit derived from the step and the word decides whether to advance.
Walks over similar sequences resynchronize soon after each edit, so their outputs are close in
Hamming distance, and sampling a few output positions gives a locality-sensitive hash.
"""

import numpy as np

from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

SAMPLED_POSITIONS = 3
_TRIALS = 400


class CGKEmbeddings:
    """Independent CGK embeddings for sequences of ``size`` words, each with its own sampled positions."""

    def __init__(self, size: int, repetitions: int, seed: int = 0):
        rng = np.random.default_rng([size, seed])
        shape = (2 * size, repetitions)
        self._coins, weights = (
            rng.integers(1 << 32, size=(2, *shape), dtype=np.uint32) | 1
        )
        self._weights = weights * (
            rng.random(shape).argsort(axis=0) < SAMPLED_POSITIONS
        )

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return LSH keys, with one row per sequence of 32-bit word hashes and one column per repetition.

        Sequences are zero-padded, so a walk reads 0 past the end of its input.
        """
        num_steps, repetitions = self._coins.shape
        padded = np.zeros((len(sequences), num_steps), np.uint32)
        padded[:, : num_steps // 2] = sequences
        positions = np.repeat(
            np.arange(len(sequences)) * num_steps, repetitions
        ).reshape(-1, repetitions)
        keys = np.zeros(positions.shape, np.uint32)
        for multipliers, weights in zip(self._coins, self._weights):
            word_hashes = padded.take(positions)
            keys += word_hashes * weights
            positions += (word_hashes * multipliers) >> 31
        return keys


def _apply_random_edits(
    words: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy of ``words``, truncated or padded with random words to the same length."""
    size = len(words)
    random_words = rng.integers(1 << 32, size=2 * num_edits).tolist()
    words = words + random_words[num_edits:]
    for pos, new_word in zip(
        sorted(rng.choice(size, num_edits, replace=False), reverse=True), random_words
    ):
        words[pos : pos + 1] = ([], [new_word], [new_word, words[pos]])[rng.integers(3)]
    return words[:size]


def estimate_repetitions(size: int, num_edits: int, recall: float) -> int:
    """Estimate by simulation how many LSH repetitions reach ``recall`` for copies with ``num_edits`` edits."""
    if not num_edits:
        return 1
    rng = np.random.default_rng([size, num_edits])
    increment = 32
    sources = rng.integers(1 << 32, size=(_TRIALS, size), dtype=np.uint32)
    copies = np.array(
        [_apply_random_edits(source, num_edits, rng) for source in sources.tolist()],
        np.uint32,
    )
    repetitions = 0
    while len(sources) > (1 - recall) * _TRIALS:
        repetitions += increment
        embeddings = CGKEmbeddings(size, increment, seed=repetitions)
        is_missed = (embeddings.keys(sources) != embeddings.keys(copies)).all(axis=1)
        sources, copies = sources[is_missed], copies[is_missed]
    return repetitions
