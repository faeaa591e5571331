"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern used by byte-level tokenizers. BPE merges never cross a match boundary.
_PRETOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Regex engines disagree on whether recently added Unicode characters are letters. Text containing a
# character unknown to Arrow falls back to the slower engine that tokenizer files are written for.
_UNASSIGNED = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes are unchanged; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than byte-level BPE": (
            model.get("type"),
            pre_tokenizer.get("type"),
        )
        != ("BPE", "ByteLevel"),
        "a normalizer": spec.get("normalizer"),
        "another way of splitting": pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that involve spaces": any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in spec["added_tokens"]
        ),
        **{option: model.get(option) for option in options},
    }
    if found := [name for name, used in unsupported.items() if used]:
        raise ValueError(f"the tokenizer uses {', '.join(found)}")


@dataclass(frozen=True)
class PretokenizedBatch:
    """Texts as indices into the ``distinct`` pre-tokens. Text ``i`` is ``numbers[offsets[i]:offsets[i + 1]]``."""

    distinct: list[str]
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps ids to bytes; ``merges[r]`` holds the left, right and merged id of rank ``r``."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Only the calling process needs the file. Unsupported settings that affect token ids raise ``ValueError``.
        """
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _check_supported(spec)
        token_ids = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            token_id: (
                token.encode()
                if token in special_ids
                else bytes(map(byte_decoder.get, token))
            )
            for token, token_id in (token_ids | special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            np.array(
                [
                    token_ids[char]
                    for char in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            np.array(merges, np.int32).reshape(-1, 3),
            special_ids,
        )

    @property
    def size(self) -> int:
        return len(self.tokens)

    def split(self, texts: pa.Array) -> PretokenizedBatch:
        """Split texts into special tokens and matches of the pre-tokenization pattern.

        Texts are first segmented at spaces and deduplicated, so the pattern runs once per distinct segment.
        """
        segments, segment_offsets = self._runs(texts)
        segments = segments.dictionary_encode()
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        fallback_mask = pc.match_substring_regex(
            segments.dictionary,
            "|".join([_UNASSIGNED, *map(re.escape, special_tokens)]),
        )
        fallback_splitter = Split(Regex(_PRETOKEN_PATTERN.pattern), "isolated")

        def split_with_fallback(segment: str) -> Iterator[str]:
            for i, part in enumerate(special_pattern.split(segment)):
                yield from (
                    [part]
                    if i % 2
                    else (
                        pretoken
                        for pretoken, _ in fallback_splitter.pre_tokenize_str(part)
                    )
                )

        pretoken_ids = {}
        indices = array("i")
        offsets = array("i", [0])
        for segment, needs_fallback in zip(
            np.asarray(segments.dictionary), np.asarray(fallback_mask).tolist()
        ):
            for pretoken in (
                split_with_fallback(segment)
                if needs_fallback
                else _PRETOKEN_PATTERN.findall(segment)
            ):
                indices.append(pretoken_ids.setdefault(pretoken, len(pretoken_ids)))
            offsets.append(len(indices))
        encoded = pa.ListArray.from_arrays(np.array(offsets), np.array(indices)).take(
            segments.indices
        )
        return PretokenizedBatch(
            list(pretoken_ids),
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[segment_offsets],
        )

    def _runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each space guaranteed to start a pre-token. Return the segments and per-text offsets."""
        _, offsets, data = pa.concat_arrays([texts.cast(pa.large_string())]).buffers()
        text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        raw = np.frombuffer(data, np.uint8, text_offsets[-1])
        starts_pretoken = np.ones(256, bool)
        starts_pretoken[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_ids),
            ]
        ] = False
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = (raw[:-1] == ord(" ")) & starts_pretoken[raw[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )
        return segments, np.searchsorted(boundaries, text_offsets)
