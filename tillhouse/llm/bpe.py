"""Byte-pair encoding (BPE) using an index of pair occurrences, and decoding.

Each task concatenates the distinct pre-tokenized pieces of its texts into one linked list of symbols
and indexes the position of every adjacent pair by merge rank. It then processes the indexed ranks
in ascending order, merging all occurrences of a rank in one step and indexing the resulting pairs.
Large partitions are indexed ``INDEX_BYTES`` of text at a time to bound memory usage.
"""

import heapq
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts, run_start_mask, make_struct_array
from tillhouse.llm.rows import with_struct_fields
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

INDEX_BYTES = 4 << 20

# Delimiter between pieces. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class _PairIndex:
    """Index from merge rank to pair positions. Entries may become stale after later merges."""

    def __init__(self, merges: np.ndarray):
        keys = self._keys(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._known = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        keys = self._keys(left, right)
        key_indices = self._known.searchsorted(keys)
        is_mergeable = self._known[key_indices] == keys
        ranks = self._ranks[key_indices[is_mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        run_starts = run_start_mask(ranks).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest active rank with its sorted, deduplicated positions."""
        rank = heapq.heappop(self._active)
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        return rank, positions[run_start_mask(positions)]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in an overlapping run such as ``aaaa``."""
    indices = np.arange(len(positions))
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = next_pos[positions[:-1]] != positions[1:]
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _merge_pieces(vocabulary: Vocabulary, pieces: list[str]) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each piece."""
    separator_id = vocabulary.size
    tombstone_id = vocabulary.size + 1
    special_ids = vocabulary.special_ids
    piece_bytes = (b" " if piece in special_ids else piece.encode() for piece in pieces)
    raw_bytes = np.frombuffer(_SEPARATOR.join([b"", *piece_bytes, b""]), np.uint8)
    symbols = vocabulary.byte_ids[raw_bytes]
    boundaries = np.flatnonzero(raw_bytes == _SEPARATOR[0])
    symbols[boundaries] = separator_id
    for token in special_ids.keys() & pieces:
        symbols[boundaries[pieces.index(token)] + 1] = special_ids[token]

    all_positions = np.arange(len(symbols), dtype=np.int32)
    next_pos = all_positions + 1
    prev_pos = all_positions - 1
    index = _PairIndex(vocabulary.merges)
    for chunk in np.array_split(all_positions[:-1], 8):
        index.add(chunk, symbols[chunk], symbols[chunk + 1])
    while index:
        rank, positions = index.pop()
        left_id, right_id, merged_id = vocabulary.merges[rank].tolist()
        positions = positions[
            (symbols[positions] == left_id) & (symbols[next_pos[positions]] == right_id)
        ]
        if not len(positions):
            continue
        if left_id == right_id:
            positions = _drop_overlapping_pairs(positions, next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        symbols[positions], symbols[right_positions] = merged_id, tombstone_id
        next_pos[positions], prev_pos[successors] = successors, positions
        changed_positions = np.concatenate([prev_pos[positions], positions])
        index.add(
            changed_positions,
            symbols[changed_positions],
            symbols[next_pos[changed_positions]],
        )

    is_token = symbols < separator_id
    return pa.ListArray.from_arrays(
        np.cumsum(is_token, dtype=np.int32)[boundaries], symbols[is_token]
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    pieces = vocabulary.split(texts)
    ids = _merge_pieces(vocabulary, pieces.distinct).take(pieces.numbers)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array | None) -> str:
    if ids is None:
        return ""
    ids = ids.drop_null().to_numpy()
    tokens = vocabulary.tokens.take(ids[(ids >= 0) & (ids < vocabulary.size)])
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")
    return joined[0].as_py().decode(errors="replace")


def _decode_lists(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    return pa.array(
        (_decode_ids(vocabulary, ids.values) for ids in id_lists),
        pa.string(),
        size=len(id_lists),
    )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    buffers = id_lists.offsets.to_numpy() * 4, id_lists.values.to_numpy().astype(
        "<i4", copy=False
    )
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, *map(pa.py_buffer, buffers)]
    )


def _encode_and_decode(
    vocabulary: Vocabulary, packed: bool, texts: pa.Array
) -> pa.Array:
    ids = _encode_texts(vocabulary, texts)
    return make_struct_array(
        token_ids=_pack_ids(ids) if packed else ids,
        decoded=_decode_lists(vocabulary, ids),
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize ``text_col`` into ``token_ids``, with no truncation, padding or added tokens.

    Special tokens in the text map to their ids. Null and empty texts produce an empty array. Rows are
    encoded independently, so duplicates are kept and empty input gives empty output. An existing
    ``token_ids`` column is replaced.
    """
    ids = map_texts(
        partial(_encode_texts, vocabulary), text_col, "array<int>", INDEX_BYTES
    )
    return with_columns_computed_once(docs, {"token_ids": ids})


def decoded_text(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    return F.arrow_udf(lambda id_lists: _decode_lists(vocabulary, id_lists), "string")(
        ids
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column using :func:`decoded_text`. All rows are kept."""
    return with_columns_computed_once(
        docs, {"decoded": decoded_text(ids_col, vocabulary)}
    )


def encode_decode_round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is binary little-endian int32 data that training jobs can memory-map.
    """
    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    result = map_texts(
        partial(_encode_and_decode, vocabulary, packed), text_col, schema, INDEX_BYTES
    )
    return with_struct_fields(docs, result, ["token_ids", "decoded"])
