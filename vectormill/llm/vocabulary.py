"""Byte-level BPE tokenizer tables: merge rules, their lookahead bound, and each token's bytes.

Merges operate on symbols. Symbols 0 to 255 are raw bytes, and the merge with rank `r` produces
symbol `256 + r`, so the next merge to apply is always the one that produces the smallest symbol.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
N_BYTES = 256
NO_MERGE = np.iinfo(np.int32).max


def required_lookahead(pairs: Sequence[tuple[int, int]]) -> int:
    """Return how many trailing bytes of a piece may tokenize differently when it is extended.

    A change propagates one token to the left only through a merge `(a, b)` where `b` starts with
    a token affected by an earlier merge. The longest such chain is the upper bound (based on
    Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """
    lengths = [1] * N_BYTES
    lookahead = [0] * (N_BYTES + len(pairs))
    for left, right in pairs:
        lengths.append(lengths[left] + lengths[right])
        right_lookahead, prefix = lookahead[right], right
        while prefix >= N_BYTES:
            prefix = pairs[prefix - N_BYTES][0]
            right_lookahead = max(right_lookahead, lookahead[prefix])
        lookahead[left] = max(lookahead[left], lengths[left] + right_lookahead)
    return max(lookahead)


class Merges:
    """Ranked BPE merge rules, applied to a batch of short pieces or to a single long piece."""

    def __init__(self, pairs: Sequence[tuple[int, int]]) -> None:
        self.lookahead = required_lookahead(pairs)
        self._pairs = np.array(pairs, np.int32).reshape(-1, 2)
        self._slot_bits = len(pairs).bit_length() + 2
        self._keys = np.full((1 << self._slot_bits) + len(pairs), -1)
        self._made = np.full(len(self._keys), NO_MERGE, np.int32)
        keys, slots = self._hashed(*self._pairs.T)
        for symbol, (key, slot) in enumerate(
            zip(keys.tolist(), slots.tolist()), N_BYTES
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._made[slot] = key, symbol

    def apply_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges to the pieces `data[start : start + length]`, longest first.

        Returns (piece indices, matrix) pairs, with one matrix row of final symbols per piece.
        """
        finished, max_length = [], lengths.max(initial=0)
        piece_ids = np.empty(0, np.int64)
        symbols = candidates = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_ids = np.flatnonzero(lengths == width)
            new_symbols = data[starts[new_ids, None] + np.arange(width)].astype(
                np.int32
            )
            new_candidates = np.full(new_symbols.shape, NO_MERGE, np.int32)
            new_candidates[:, :-1] = self._lookup(
                new_symbols[:, :-1], new_symbols[:, 1:]
            )
            piece_ids = np.concatenate([piece_ids, new_ids])
            symbols = np.concatenate([symbols, new_symbols])
            candidates = np.concatenate([candidates, new_candidates])

            positions = candidates.argmin(axis=1)
            merged = candidates[np.arange(len(positions)), positions]
            active = merged != NO_MERGE
            finished.append((piece_ids[~active], symbols[~active]))
            mask = active[:, None] & (np.arange(width) != positions[:, None])
            piece_ids = piece_ids[active]
            positions = positions[active]
            merged = merged[active]
            rows = np.arange(len(piece_ids))
            shape = (len(piece_ids), width - 1)
            symbols = symbols[mask].reshape(shape)
            candidates = candidates[mask].reshape(shape)
            symbols[rows, positions] = merged
            for left in (positions - 1, positions):
                in_bounds = (left >= 0) & (left < width - 2)
                row, col = rows[in_bounds], left[in_bounds]
                candidates[row, col] = self._lookup(
                    symbols[row, col], symbols[row, col + 1]
                )
        return finished

    def apply(self, piece: bytes) -> list[tuple[int, int]]:
        """Apply merges to one piece in O(n log n) and return (symbol, end offset) pairs."""
        merge_table = self._by_pair
        size = len(piece)
        heap = []
        symbols = [*piece, None]
        ends = [*range(1, size + 2)]
        previous = [*range(-1, size)]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (
                symbol := merge_table.get((symbols[pos], symbols[ends[pos]]))
            ):
                heapq.heappush(heap, (symbol, pos))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            symbol, pos = heapq.heappop(heap)
            if merge_table.get((symbols[pos], symbols[right := ends[pos]])) == symbol:
                symbols[pos], symbols[right], ends[pos] = symbol, None, ends[right]
                previous[ends[pos]] = pos
                push_candidate(previous[pos])
                push_candidate(pos)
        return [
            (symbol, end) for symbol, end in zip(symbols, ends) if symbol is not None
        ]

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], int]:
        return {
            tuple(pair): symbol
            for symbol, pair in enumerate(self._pairs.tolist(), N_BYTES)
        }

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = (keys.view(np.uint64) * 0x9E3779B97F4A7C15) >> (64 - self._slot_bits)
        return keys, slots.view(np.int64)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merged symbol by linear probing, returning `NO_MERGE` on a miss."""
        keys, slots = self._hashed(left, right)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._made[slots].reshape(left.shape)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    `symbol_ids` maps symbols to token IDs. `spellings` holds the bytes for each token ID, followed
    by an empty sentinel entry.
    """

    version: str
    merges: Merges
    symbol_ids: np.ndarray
    spellings: pa.BinaryArray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE `tokenizer.json`, by default from the `TOKENIZER_DIR` directory."""
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        content = file.read_bytes()
        config = json.loads(content)
        _require_byte_level(config)
        token_ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()

        symbols = {char: byte for byte, char in enumerate(alphabet)}
        pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"merge {merge!r} must join two earlier tokens into a new one"
                )
            pairs.append((symbols[left], symbols[right]))
            symbols[left + right] = len(symbols)

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token, token_id in token_ids.items():
            if token_id not in token_bytes:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        return cls(
            f"{file.stem}@{hashlib.sha256(content).hexdigest()[:8]}",
            Merges(pairs),
            np.array([token_ids[token] for token in symbols], np.int32),
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 2)
                ]
            ),
            special_ids,
        )


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a tokenizer file.

    Visible characters map to themselves. All other bytes map to code points starting at U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_codes))
        for byte in range(N_BYTES)
    ]


def _require_byte_level(config: dict) -> None:
    """Reject configs for which this implementation would differ from the tokenizer's library."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, model_options))
        or any(
            token.get(flag) for token in config["added_tokens"] for flag in token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
