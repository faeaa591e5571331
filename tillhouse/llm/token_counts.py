"""Count byte-pair encoding (BPE) tokens without materializing them.

Each piece's bytes are stored in a linked list, and its mergeable pairs in a heap. The lowest-ranked pair
is merged until none remain. The token count is the number of bytes minus the number of merges.
"""

from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import map_texts, segment_sums
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

_CHUNK_BYTES = 8 << 20

# Limits for the per-task token count cache: maximum number of entries and maximum piece length.
_REMEMBERED_PIECES = 600_000
_REMEMBERED_LENGTH = 32


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known = dict.fromkeys(vocabulary.special_ids, 1)

    @cached_property
    def _tables(self) -> tuple[list[int], list[dict[int, int]], list[int]]:
        """Lookup tables for token id by byte, merge rank by left and right token id, and merged token id by rank."""
        ranks = [{} for _ in range(self._vocabulary.size + 1)]
        left_ids, right_ids, merged_ids = self._vocabulary.merges.T.tolist()
        for rank, (left, right) in enumerate(zip(left_ids, right_ids)):
            ranks[left][right] = rank
        return self._vocabulary.byte_ids.tolist(), ranks, merged_ids

    def _count(self, piece: str) -> int:
        byte_ids, ranks, merged_ids = self._tables
        sentinel = len(ranks) - 1
        symbols = [sentinel, *[byte_ids[byte] for byte in piece.encode()], sentinel]
        count = len(symbols) - 2
        next_links = [*range(1, count + 3)]
        prev_links = [*range(-1, count + 1)]
        heap = [
            (rank, pos)
            for pos in range(1, count)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_links[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != rank:
                continue
            count -= 1
            merged_id = symbols[pos] = merged_ids[rank]
            symbols[right_pos] = sentinel
            prev_pos = prev_links[pos]
            next_pos = next_links[pos] = next_links[right_pos]
            prev_links[next_pos] = pos
            if (rank := ranks[symbols[prev_pos]].get(merged_id)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := ranks[merged_id].get(symbols[next_pos])) is not None:
                heappush(heap, (rank, pos))
        if len(self._known) < _REMEMBERED_PIECES and len(piece) <= _REMEMBERED_LENGTH:
            self._known[piece] = count
        return count

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = self._vocabulary.split(texts)
        counts = np.array(
            [self._known.get(piece) or self._count(piece) for piece in pieces.distinct],
            np.int64,
        )
        return pa.array(segment_sums(counts[pieces.numbers], pieces.offsets))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full text, without adding BOS or EOS tokens.

    A special token that appears in the text counts as one token. Null and empty texts have a count of 0. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output. An existing
    ``n_tokens`` column is replaced.
    """
    return with_columns_computed_once(
        docs,
        {
            "n_tokens": map_texts(
                _TokenCounter(vocabulary), text_col, "bigint", _CHUNK_BYTES
            )
        },
    )
