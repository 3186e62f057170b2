"""Streaming byte-level BPE encoder and decoder, and the DataFrame operators that apply them.

New input can only change tokens within a bounded distance, the merge list's sufficient lookahead.
The encoder emits each token once it falls outside that window, so its state stays bounded even
within an arbitrarily long word. Each task feeds its texts to the encoder as a single stream, in
fixed-size buffers.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from vectormill.batches import BatchStream
from vectormill.functions.literals import quoted
from vectormill.llm.arrays import CharacterTable, concat_ranges, batch_texts, iter_texts
from vectormill.llm.vocabulary import Vocabulary

# End-of-text sentinels for the encoder's input and output. Neither occurs in valid text or tokens.
END_OF_TEXT, END_OF_TOKENS = "\udcff", -1

# Merges never cross piece (pre-token) boundaries. A piece is an English contraction or a run of
# one of the first four character classes. The last whitespace character before a word is split
# off, and is prepended to that word if it is a space.
LETTER, NUMBER, SYMBOL, WHITE_SPACE, RESERVED = range(1, 6)
CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
LONGEST_CONTRACTION = 3

# Number of trailing characters needed to continue a run correctly in the next chunk.
RUN_CONTEXT = 2

BUFFER_SIZE = 1 << 20
ROWS_PER_BATCH = 256

# Pieces over MAX_SHORT_PIECE bytes are merged individually, LONG_PIECE_STEP bytes at a time.
MAX_SHORT_PIECE, LONG_PIECE_STEP = 128, 4096


class StreamEncoder:
    """Incremental BPE encoder whose output is independent of chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._symbol_ids = vocabulary.symbol_ids
        self._reserved_ids = {**vocabulary.special_ids, END_OF_TEXT: END_OF_TOKENS}
        longest_first = sorted(self._reserved_ids, key=len, reverse=True)
        self._reserved = re.compile("|".join(map(re.escape, longest_first)))
        self._undecided = len(longest_first[0]) - 1
        self._kinds = CharacterTable(_classify_character)
        self._held_text, self._open_piece = "", b""

    @property
    def backlog(self) -> int:
        """Number of buffered input bytes not yet emitted as tokens."""
        return len(_utf8(self._held_text)) + len(self._open_piece)

    def feed(self, chunk: str) -> np.ndarray:
        """Consume a chunk and return finalized tokens. `END_OF_TEXT` flushes preceding input."""
        text = self._held_text + chunk
        reserved = list(self._reserved.finditer(text))
        safe_end = max(
            0, len(text) - self._undecided, *(match.end() for match in reserved[-1:])
        )
        starts = self._piece_starts(text[:safe_end], reserved)

        consumed, is_partial = safe_end, False
        if safe_end and not (reserved and reserved[-1].end() == safe_end):
            is_partial = safe_end - starts[-1] > LONGEST_CONTRACTION
            after_apostrophe = len(starts) > 1 and text[starts[-2] : starts[-1]] == "'"
            consumed = (
                safe_end - RUN_CONTEXT if is_partial else starts[-1 - after_apostrophe]
            )
        self._held_text, starts = text[consumed:], starts[starts < consumed]
        if not consumed:
            return np.empty(0, np.int32)

        data = np.frombuffer(self._open_piece + _utf8(text[:consumed]), np.uint8)
        char_offsets = np.flatnonzero(data[len(self._open_piece) :] & 0xC0 != 0x80)
        offsets = np.r_[0, char_offsets[starts[1:]] + len(self._open_piece), len(data)]
        reserved_indices = np.searchsorted(
            starts, [match.start() for match in reserved]
        )
        reserved_ids = [self._reserved_ids[match.group()] for match in reserved]
        complete_offsets = offsets[:-1] if is_partial else offsets
        stable, self._open_piece = self._stable_tokens(
            data[complete_offsets[-1] :].tobytes()
        )
        return np.concatenate(
            [
                self._piece_tokens(
                    data, complete_offsets, reserved_indices, reserved_ids
                ),
                stable,
            ]
        )

    def encode(self, texts: Iterable[str]) -> Iterator[pa.ListArray]:
        """Encode complete texts, yielding their token IDs in roughly buffer-sized batches."""
        for batch in batch_texts(texts, BUFFER_SIZE - BUFFER_SIZE // 8):
            stream = END_OF_TEXT.join([*batch, ""])
            chunks = (
                stream[pos : pos + BUFFER_SIZE]
                for pos in range(0, len(stream), BUFFER_SIZE)
            )
            tokens = np.concatenate([self.feed(chunk) for chunk in chunks])
            ends = np.flatnonzero(tokens == END_OF_TOKENS) - np.arange(len(batch))
            yield pa.ListArray.from_arrays(
                np.r_[0, ends], tokens[tokens != END_OF_TOKENS]
            )

    def count(self, texts: Iterable[str]) -> list[int]:
        return [
            n
            for tokens in self.encode(texts)
            for n in tokens.value_lengths().to_pylist()
        ]

    def _piece_starts(self, text: str, reserved: Sequence[re.Match]) -> np.ndarray:
        codes = self._kinds(text).astype(np.uint8)
        for match in reserved:
            codes[match.start() : match.end()] = RESERVED
        is_space = codes == ord(" ")
        classes = codes - is_space * np.uint8(ord(" ") - WHITE_SPACE)
        is_start = np.ones(len(text) + 1, bool)
        before_word = (classes[:-1] == WHITE_SPACE) & (classes[1:] < WHITE_SPACE)
        is_start[1:-1] = (classes[1:] != classes[:-1]) & ~(before_word & is_space[:-1])
        is_start[:-2] |= before_word
        for match in [*reserved, *CONTRACTION.finditer(text)]:
            start, end = match.span()
            is_contraction = (
                is_start[start]
                and classes[start] == SYMBOL
                and classes[end - 1] == LETTER
            )
            if is_contraction or match.re is self._reserved:
                is_start[start:end], is_start[start], is_start[end] = False, True, True
        return np.flatnonzero(is_start[:-1])

    def _piece_tokens(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        reserved_indices: np.ndarray,
        reserved_ids: list[int],
    ) -> np.ndarray:
        """Tokenize complete pieces, deduplicating them so that each is merged only once."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = pieces.dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(pieces))
        lengths = np.diff(offsets)[unique_indices]
        is_long = lengths > MAX_SHORT_PIECE

        merged = self._merges.apply_together(
            data, offsets[unique_indices], np.where(is_long, 0, lengths)
        )
        results = [(rows, self._symbol_ids[symbols]) for rows, symbols in merged]
        for row in np.flatnonzero(is_long):
            tokens, _ = self._stable_tokens(
                encoded.dictionary[row].as_py(), finished=True
            )
            results.append(([row], tokens[None]))
        results.append(
            (codes[reserved_indices], np.array(reserved_ids, np.int32)[:, None])
        )

        starts = np.empty_like(unique_indices)
        counts = np.empty_like(unique_indices)
        n_tokens = 0
        for rows, tokens in results:
            counts[rows] = width = tokens.shape[1]
            starts[rows] = np.arange(
                n_tokens, n_tokens := n_tokens + tokens.size, width
            )
        flat_tokens = np.concatenate([tokens.ravel() for _, tokens in results])
        return flat_tokens[concat_ranges(starts[codes], counts[codes])]

    def _stable_tokens(
        self, piece: bytes, finished: bool = False
    ) -> tuple[np.ndarray, bytes]:
        """Split a piece into tokens that further input cannot change and a bounded remainder."""
        lookahead = self._merges.lookahead
        symbols = []
        remainder = b""
        for start in range(0, len(piece), LONG_PIECE_STEP):
            window = remainder + piece[start : start + LONG_PIECE_STEP]
            is_final = finished and start + LONG_PIECE_STEP >= len(piece)
            stable_end = len(window) if is_final else len(window) - lookahead
            stable = [
                token for token in self._merges.apply(window) if token[1] <= stable_end
            ]
            symbols += [symbol for symbol, _ in stable]
            remainder = window[stable[-1][1] :] if stable else window
        return self._symbol_ids[symbols], remainder


class StreamDecoder:
    """Incremental BPE decoder that buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self._unfinished = b""

    def feed(self, tokens: Sequence[int], final: bool = False) -> str:
        """Consume tokens and return the complete characters. Invalid UTF-8 becomes U+FFFD."""
        clamped_ids = np.minimum(
            np.asarray(tokens, np.int32).view(np.uint32), len(self._spellings) - 1
        )
        data = (
            self._unfinished
            + self._spellings.take(clamped_ids).buffers()[2].to_pybytes()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text

    def decode(self, tokens: Sequence[int]) -> str:
        bounds = pairwise([*range(0, len(tokens), BUFFER_SIZE), len(tokens)])
        return "".join(
            self.feed(tokens[start:end], end == len(tokens)) for start, end in bounds
        )


def encode(
    df: DataFrame, vocabulary: Vocabulary, source: str = "text", name: str = "token_ids"
) -> DataFrame:
    """Replace a text column with its token IDs, without a shuffle.

    Null or empty text produces no tokens. No extra tokens, truncation or padding are applied,
    regardless of length. Special token strings in the text are encoded as those tokens. Ties
    between merges are resolved leftmost first. Each input row produces one output row, including
    duplicates. An existing column called `name` is overwritten.
    """

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        return StreamEncoder(vocabulary).encode(iter_texts(texts))

    return _convert_column(df, source, "string", name, "array<int>", encode_batch)


def decode(
    df: DataFrame, vocabulary: Vocabulary, source: str = "token_ids", name: str = "text"
) -> DataFrame:
    """Replace a column of token IDs with the decoded text, including special tokens.

    A null array decodes to an empty string, and null or unknown IDs are skipped. An existing
    column called `name` is overwritten.
    """

    def decode_batch(rows: pa.Array) -> Iterator[pa.Array]:
        decoder = StreamDecoder(vocabulary)
        for start in range(0, len(rows), ROWS_PER_BATCH):
            chunk = rows.slice(start, ROWS_PER_BATCH)
            token_ids = (
                row.values.drop_null().to_numpy() if row.is_valid else []
                for row in chunk
            )
            yield pa.array(map(decoder.decode, token_ids), pa.string())

    return _convert_column(df, source, "array<int>", name, "string", decode_batch)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens `encode` would produce, without retaining them. Null text counts as zero."""

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(StreamEncoder(vocabulary).count(iter_texts(texts)), pa.int64())

    return count_tokens(text)


def _convert_column(
    df: DataFrame,
    source: str,
    source_type: str,
    name: str,
    result_type: str,
    convert: Callable[[pa.Array], Iterator[pa.Array]],
) -> DataFrame:
    """Replace the `source` column with the output of `convert`, which yields results in chunks."""
    other_cols = df.drop(source, name).columns
    input_df = df.select(
        *map(quoted, other_cols), col(quoted(source)).cast(source_type)
    )
    input_df = input_df.toDF(
        *(f"other_{index}" for index in range(len(other_cols))), "value"
    )

    def convert_batches(batches: BatchStream) -> BatchStream:
        for batch in batches:
            offset = 0
            for chunk in convert(batch["value"]):
                yield batch.slice(offset, len(chunk)).set_column(
                    len(other_cols), "value", chunk
                )
                offset += len(chunk)

    schema = input_df.withColumn("value", lit(None).cast(result_type)).schema
    return input_df.mapInArrow(convert_batches, schema).toDF(*other_cols, name)


def _classify_character(character: str) -> int:
    """Return a character's class.

    A space keeps its code point to distinguish it from other whitespace.
    """
    if character == " ":
        return ord(" ")
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (WHITE_SPACE, r"\s"),
    ):
        if regex.match(pattern, character):
            return char_class
    return SYMBOL


def _utf8(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
