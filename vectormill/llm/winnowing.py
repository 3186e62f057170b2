"""Document fingerprinting by winnowing (Schleimer et al., 2003), using only Spark SQL expressions.

Each word k-gram gets a rolling hash, and the minimum of every `window` consecutive hashes is kept
with its position. Two texts that share `k + window - 1` consecutive words are guaranteed to share
a fingerprint within that passage, and matches shorter than `k` words are not reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from vectormill.llm.spreading import join_skewed_aggregate

DEFAULT_K, DEFAULT_WINDOW = 5, 4

# Thai, Lao, kana and ideographs are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"

# List a-z first so the most common letters skip the slower Unicode category checks.
WORD_PATTERN = rf"[a-z[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{UNSPACED_SCRIPT_RANGES}]"

# Appending to an array copies it, so rolling hashes are computed in chunks of this size.
ROLL_LENGTH = 16


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase words, ignoring punctuation and whitespace.

    Fingerprint positions are indices into this array.
    """
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def rolling_hashes(words: Column, k: int = DEFAULT_K) -> Column:
    """Compute a cyclic polynomial hash for each word k-gram.

    Each step rotates the previous hash, then XORs out the outgoing word and XORs in the incoming
    one. Input shorter than `k` words produces one hash, and empty input produces none.
    """

    def hash_kgrams(word_hashes: Column) -> Column:
        def append_next_hash(acc: Column, pos: Column) -> Column:
            overlap_hash = _rotate_left(element_at(acc, -1), 1).bitwiseXOR(
                _rotate_left(word_hashes[pos], k)
            )
            return array_append(acc, overlap_hash.bitwiseXOR(word_hashes[pos + k]))

        def hash_chunk(start: Column) -> Column:
            terms = (_rotate_left(word_hashes[start + i], k - 1 - i) for i in range(k))
            first = array(reduce(lambda acc, term: acc.bitwiseXOR(term), terms))
            return aggregate(
                sequence(start, start + (ROLL_LENGTH - 2)), first, append_next_hash
            )

        n_words = size(word_hashes) - (k + ROLL_LENGTH)
        last = greatest(n_words - k, lit(0))
        hashes = flatten(
            transform(sequence(lit(0), last, lit(ROLL_LENGTH)), hash_chunk)
        )
        return F.slice(hashes, 1, least(last + 1, n_words))

    padding = array_repeat(lit(0).cast("bigint"), k + ROLL_LENGTH)
    return _let(
        concat(transform(words, lambda word: xxhash64(word)), padding), hash_kgrams
    )


def winnow(hashes: Column, window: int = DEFAULT_WINDOW) -> Column:
    """Return the minimum of each sliding window as deduplicated (hash, position) pairs.

    Ties go to the rightmost hash. Input shorter than `window` is treated as a single window.
    """

    def select_minima(values: Column) -> Column:
        def reverse_window(end: Column) -> Column:
            return array(*(get(values, end - offset) for offset in range(window)))

        def locate_minimum(candidates: Column, start: Column) -> Column:
            return (
                start
                + window
                - array_position(candidates, array_min(candidates)).cast("int")
            )

        ends = sequence(lit(window - 1), greatest(size(values), lit(window)) - 1)
        positions = array_distinct(
            transform(transform(ends, reverse_window), locate_minimum)
        )
        valid_positions = F.slice(positions, 1, size(values))
        return transform(
            valid_positions,
            lambda pos: struct(values[pos].alias("hash"), pos.alias("position")),
        )

    return _let(hashes, select_minima)


def fingerprint(
    text: Column | str, k: int = DEFAULT_K, window: int = DEFAULT_WINDOW
) -> Column:
    """Return a text's fingerprint as (hash, position) pairs ordered by position.

    The result is empty if the text is null or has no words. Equal texts have equal fingerprints.
    """
    if not 1 <= k < 64 or window < 1:
        raise ValueError("k must be from 1 to 63, and the window positive")
    return winnow(rolling_hashes(tokenize_words(text), k), window)


def with_fingerprint(
    docs: DataFrame,
    k: int = DEFAULT_K,
    window: int = DEFAULT_WINDOW,
    name: str = "fingerprint",
) -> DataFrame:
    """Add the `fingerprint` of `text` as column `name`, replacing it if it already exists.

    Does not shuffle. Duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.withColumn(name, fingerprint("text", k, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_earlier_matches(
    docs: DataFrame, k: int = DEFAULT_K, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Find fingerprint hashes that also occur in a document with a lower ID.

    Returns (doc_id, position, first_doc_id, first_position). Each match references only the hash's
    first occurrence, which avoids a pairwise blowup on common passages. Null IDs are ignored.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    hashes = valid_docs.select("doc_id", inline(fingerprint("text", k, window)))
    first_seen = hashes.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("origin")
    )
    matches = join_skewed_aggregate(hashes, first_seen, "hash").filter(
        "origin.doc_id < doc_id"
    )
    return matches.selectExpr(
        "doc_id",
        "position",
        "origin.doc_id AS first_doc_id",
        "origin.position AS first_position",
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return transform(array(value), body)[0]
