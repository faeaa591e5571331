"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

Items are indexed by the bit-sampled CGK embeddings of :mod:`tillhouse.llm.cgk`. An item-sized sliding
window over each document is embedded the same way, and hash collisions are verified by exact edit
distance. Windows that the q-gram lemma rules out for all items are pruned before embedding.

Documents are never shuffled. The index is shipped to the executors, in blocks if the benchmark is large.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_texts,
    concat_ranges,
    make_struct_array,
    sanitize_text,
)
from tillhouse.llm.cgk import CGKEmbeddings, estimate_repetitions
from tillhouse.llm.rows import filter_by_ids
from tillhouse.llm.words import Alphabet, Words, hash_ngrams
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

# Longer items are indexed in segments. If an item matches within the tolerance, so does at least one segment.
_MAX_WINDOW_SIZE = 64
_KEY_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching of benchmark items.

    ``tolerance`` is the maximum number of edits (word insertions, deletions or substitutions) per item word.
    ``recall`` is the target recall at the maximum edit distance. Closer matches have higher recall, and
    exact matches are always found. Items shorter than ``min_words`` words are skipped because they match
    by chance. Each index covers about ``block_bytes`` of benchmark text.
    """

    tolerance: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not (
            0 <= self.tolerance < 0.5 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "tolerance must be below 0.5, recall below 1 and min_words positive"
            )

    def edits(self, size: int) -> int:
        return math.floor(size * self.tolerance + 1e-9)


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-vector algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    match_masks = defaultdict(int)
    for pos, word in enumerate(pattern):
        match_masks[word] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        eq = match_masks.get(word, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. Both ``starts`` and ``ends`` must be sorted ascending."""
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]


class _SizeBucket:
    """LSH tables for all items or item segments with the same word count."""

    def __init__(
        self,
        sequences: np.ndarray,
        origins: list[tuple[int, int]],
        max_edits: int,
        repetitions: int,
    ):
        self.size = sequences.shape[1]
        self._origins = origins
        self._edits = max_edits
        self._repetitions = repetitions
        keys = CGKEmbeddings(self.size, self._repetitions).keys(
            sequences.astype(np.uint32)
        )
        order = keys.argsort(axis=None)
        self._keys, self._owners = keys.ravel()[order], (
            order // self._repetitions
        ).astype(np.int32)

        # q-gram lemma: each edit changes at most q of an item's q-grams, so a match must contain the rest.
        min_shared_grams = {q: self.size - q + 1 - q * self._edits for q in (1, 2, 3)}
        self.gram_width = max(
            q for q, count in min_shared_grams.items() if count >= self.size / 5
        )
        self._grams_needed = min_shared_grams[self.gram_width]
        self.grams = np.unique(hash_ngrams(sequences.T, self.gram_width))

    @cached_property
    def _embeddings(self) -> CGKEmbeddings:
        return CGKEmbeddings(self.size, self._repetitions)

    def possible_starts(
        self, words: Words, hits: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return candidate window starts, given the positions and text indices of this bucket's q-gram hits."""
        num_spans = max(len(hits) - self._grams_needed + 1, 0)
        last_hits = slice(self._grams_needed - 1, None)
        min_starts = np.maximum(
            hits[last_hits] + self.gram_width - self.size - self._edits,
            words.offsets[text_indices[last_hits]],
        )
        has_enough_hits = min_starts <= hits[:num_spans]
        if not has_enough_hits.any():
            return hits[:0]
        starts, ends = _merge_intervals(
            min_starts[has_enough_hits], hits[:num_spans][has_enough_hits] + 1
        )
        return concat_ranges(starts, ends - starts)

    def collisions(
        self, words: Words, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for each window that shares an LSH key with an item."""
        batch_size = max(_KEY_BATCH_SIZE // self._repetitions, 1)
        for batch_starts in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            text_indices = words.offsets.searchsorted(batch_starts, "right") - 1
            positions = batch_starts[:, None] + np.arange(self.size)
            windows = words.hashes.take(positions, mode="clip") * (
                positions < words.offsets[text_indices + 1, None]
            )
            keys = self._embeddings.keys(windows.astype(np.uint32)).ravel()
            hit_indices = np.flatnonzero(_isin_sorted(keys, self._keys))
            run_starts = self._keys.searchsorted(keys[hit_indices])
            run_sizes = self._keys.searchsorted(keys[hit_indices], "right") - run_starts
            pairs = (
                np.repeat(hit_indices // self._repetitions, run_sizes),
                self._owners[concat_ranges(run_starts, run_sizes)],
            )
            for window_idx, segment_idx in set(
                zip(*(indices.tolist() for indices in pairs))
            ):
                item_idx, offset = self._origins[segment_idx]
                yield int(text_indices[window_idx]), item_idx, int(
                    batch_starts[window_idx]
                ) - offset


class _BenchmarkIndex:
    """Index over one block of the benchmark. Calling it with texts returns a list of matches per text."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self._ids = items["item_id"].combine_chunks()
        self._settings = settings
        self._alphabet = Alphabet.of_categories("LMN")
        words = Words(items["text"].to_pylist(), self._alphabet)
        self._hashes = words.hashes
        self._offsets = words.offsets
        segments_by_size = defaultdict(dict)
        for item_idx in np.flatnonzero(
            np.diff(words.offsets) >= settings.min_words
        ).tolist():
            size = len(item_hashes := self._words_of(item_idx))
            for start, end in pairwise(
                np.linspace(0, size, math.ceil(size / _MAX_WINDOW_SIZE) + 1, dtype=int)
            ):
                segments_by_size[end - start][item_idx, int(start)] = item_hashes[
                    start:end
                ]
        self._shelves, repetitions = defaultdict(list), {}
        for size, sequences in sorted(segments_by_size.items()):
            # Among sizes with the same edit limit, the smallest has the lowest recall, so reuse its estimate.
            if (max_edits := settings.edits(size)) not in repetitions:
                repetitions[max_edits] = estimate_repetitions(
                    size, max_edits, settings.recall
                )
            bucket = _SizeBucket(
                np.stack(list(sequences.values())),
                list(sequences),
                max_edits,
                repetitions[max_edits],
            )
            self._shelves[bucket.gram_width].append(bucket)

    def _words_of(self, item_idx: int) -> np.ndarray:
        return self._hashes[self._offsets[item_idx] : self._offsets[item_idx + 1]]

    @cached_property
    def _gram_marks(self) -> np.ndarray:
        """Bitmap prefilter keyed by the low bits of a q-gram hash. Rejects most document q-grams in one lookup."""
        grams = np.concatenate(
            [bucket.grams for buckets in self._shelves.values() for bucket in buckets]
        )
        bitmap = np.zeros(min(128 << len(grams).bit_length(), 1 << 25), bool)
        bitmap[grams & np.uint64(len(bitmap) - 1)] = True
        return bitmap

    def _candidates(self, words: Words) -> dict[tuple[int, int], list[int]]:
        candidates = defaultdict(list)
        for width, buckets in self._shelves.items():
            grams = hash_ngrams(words.hashes, width)
            hits = np.flatnonzero(
                self._gram_marks.take(
                    grams.view(np.int64) & (len(self._gram_marks) - 1)
                )
            )
            text_indices = words.offsets.searchsorted(hits, "right") - 1
            is_within_text = hits + width <= words.offsets[text_indices + 1]
            grams = grams[hits[is_within_text]]
            hits = hits[is_within_text]
            text_indices = text_indices[is_within_text]
            for bucket in buckets:
                in_bucket = _isin_sorted(grams, bucket.grams)
                for text_idx, item_idx, start in bucket.collisions(
                    words,
                    bucket.possible_starts(
                        words, hits[in_bucket], text_indices[in_bucket]
                    ),
                ):
                    candidates[text_idx, item_idx].append(start)
        return candidates

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts.to_pylist(), self._alphabet)
        matches = []
        for (text_idx, item_idx), starts in sorted(self._candidates(words).items()):
            pattern, starts = self._words_of(item_idx).tolist(), np.sort(starts)
            max_edits = self._settings.edits(len(pattern))
            spans = _merge_intervals(
                starts - 2 * max_edits, starts + len(pattern) + 2 * max_edits
            )
            spans = np.clip(spans, words.offsets[text_idx], words.offsets[text_idx + 1])
            distance = min(
                substring_edit_distance(pattern, words.hashes[start:end].tolist())
                for start, end in spans.T
            )
            if distance <= max_edits:
                matches.append((text_idx, item_idx, len(pattern), distance))
        text_indices, item_indices, sizes, distances = (
            np.array(matches, np.int32).reshape(-1, 4).T.copy()
        )
        match_structs = make_struct_array(
            item_id=self._ids.take(item_indices),
            item_words=sizes,
            edit_distance=distances,
        )
        return pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(texts) + 1)), match_structs
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document row and matched item: ``id_col``, ``item_id``, ``item_words``, ``edit_distance``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters and
    digits, so punctuation and layout are ignored. If an item occurs more than once in a document, the
    minimum distance is reported.

    Null and empty texts never match, and the result is empty if either input is. Benchmark items are
    deduplicated, duplicate documents each produce their own rows, and null ids are passed through. Other
    columns are not read.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    num_blocks = (
        benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // settings.block_bytes + 1
    match_schema = f"struct<item_id: {dict(items.dtypes)['item_id']}, item_words: int, edit_distance: int>"

    def find_block_matches(block_id: int) -> DataFrame:
        index = _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).toArrow(),
            settings,
        )
        return docs.select(
            id_col, F.inline(map_texts(index, text_col, f"array<{match_schema}>"))
        )

    return reduce(DataFrame.union, map(find_block_matches, range(num_blocks)))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark item, by id. Other rows and rows with a null id are kept unchanged."""
    matches = find_contamination(docs, benchmark, settings, id_col, text_col)
    return filter_by_ids(docs, id_col, matches.select(id_col), keep=False)
