import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents,
    with_task_failures,
    reference_components,
    random_words,
    read_parquet_rows,
)
from vectormill.frames import local_table, materialize
from vectormill.llm import edit_join, queries, simhash
from vectormill.llm.edit_distance import edit_distance, edit_distances, within_edits
from vectormill.llm.letter_mix import LetterHistograms
from vectormill.llm.line_dedup import dedup_lines


def reference_edit_distance(left, right):
    row = np.arange(len(right) + 1)
    offsets = np.arange(len(right) + 1)
    code_points = np.array(list(map(ord, right)))
    for char in left:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_roots(lines, min_similarity):
    """Return each line's component root, comparing all pairs by edit similarity only."""
    alphabet = sorted(set("".join(lines)))
    counts = np.array([[line.count(char) for char in alphabet] for line in lines])
    lengths, edges = counts.sum(axis=1), []
    for a in np.flatnonzero(lengths):
        max_edits = (1 - min_similarity + 1e-9) * np.maximum(lengths[:a], lengths[a])
        min_edits = np.maximum(lengths[:a], lengths[a]) - np.minimum(
            counts[:a], counts[a]
        ).sum(1)
        candidates = np.flatnonzero((min_edits <= max_edits) & (lengths[:a] > 0))
        edges += [
            (a, b)
            for b in candidates
            if edit_distance(lines[a], lines[b]) <= max_edits[b]
        ]
    return reference_components(len(lines), edges)


def reference_dedup(texts, min_similarity):
    normalized = simhash.LineSimHasher().normal_forms("\n".join(texts))
    is_root = (
        i == root for i, root in enumerate(reference_roots(normalized, min_similarity))
    )
    return [
        "\n".join(line for line in text.split("\n") if next(is_root)) for text in texts
    ]


def add_typos(rng, line, count):
    for i in rng.sample(range(len(line)), count):
        line = line[:i] + rng.choice(["", "x", "yz"]) + line[i + 1 :]
    return line


@settings(max_examples=200, deadline=None)
@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.text("abcd", max_size=60),
)
def test_edit_distance_matches_reference(left, right, shared):
    left = left + shared + right[:3]
    right = right + shared
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@settings(deadline=None)
@given(st.text("aB É1\n\r_.", max_size=30))
def test_line_normalization(text):
    expected = [
        " ".join(re.findall(r"[^\W_]+", line.lower())) for line in text.split("\n")
    ]
    assert simhash.LineSimHasher().normal_forms(text) == expected


def test_signature_is_independent_of_other_lines_and_robust_to_typos():
    rng, hasher = Random(0), simhash.LineSimHasher()
    lines = [" ".join(random_words(rng, 80)) for _ in range(60)]
    signatures = hasher.sign("\n\n".join(lines))[2]
    assert signatures.tolist() == [hasher.sign(line)[2].item() for line in lines]
    typo_signatures = hasher.sign("\n".join(add_typos(rng, line, 1) for line in lines))[
        2
    ]
    assert np.mean(simhash.hamming_distance(signatures, typo_signatures) <= 5) > 0.8
    assert simhash.hamming_distance(signatures[1:], signatures[:-1]).min() > 12


def test_long_lines_with_small_vocabulary_are_distinguished_quickly():
    rng = Random(4)
    vocabulary = random_words(rng, 10)
    lines = [" ".join(rng.choices(vocabulary, k=50_000)) for _ in range(2)]
    signatures = simhash.LineSimHasher().sign("\n".join(lines))[2]
    assert simhash.hamming_distance(signatures[:1], signatures[1:]) > 12
    periodic = "again and " * 100_000
    assert within_edits(periodic, add_typos(rng, periodic, 5), 1000)


@pytest.mark.parametrize("limits", [{}, {"SHUFFLED_CROWD": 3}, {"COMPARED_CROWD": 2}])
def test_pigeonhole_join_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, limits
):
    for name, value in {"COMPARED_BUCKET": 1e-6, **limits}.items():
        monkeypatch.setattr(simhash, name, value)
    rng = Random(1)
    centers = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(1000)
    )
    unsigned = sorted(
        {center ^ next(flip_masks) for center in centers for _ in range(8)}
    )
    signatures = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = local_table(spark, zip(signatures), "signature bigint")
    groups = {signature: set() for signature in signatures}
    for group, signature in simhash.group_similar_signatures(
        df, 3, materialize
    ).collect():
        groups[signature].add(group)
    for left, right in combinations(signatures, 2):
        assert ((left ^ right) % 2**64).bit_count() > 3 or groups[left] & groups[right]


@pytest.mark.parametrize("max_group_load", [2_000_000, 15_000])
def test_dedup_lines_matches_brute_force(spark, max_group_load):
    rng = Random(2)
    originals = [" ".join(random_words(rng, 70)) for _ in range(12)]
    sampled = rng.choices(originals, [8] + [1] * 11, k=200)
    lines = [add_typos(rng, line, rng.randrange(4)) for line in sampled]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    docs = with_task_failures(make_documents(spark, enumerate(texts)))
    actual = dedup_lines(docs, 5, 0.99, max_group_load).collect()
    expected = reference_dedup(texts, 0.99)
    assert [row.text for row in sorted(actual)] == expected
    assert expected not in (reference_dedup(texts, 0), reference_dedup(texts, 1))


@settings(deadline=None)
@given(
    st.text("ab\né", max_size=40), st.lists(st.text("ab\né", max_size=40), min_size=1)
)
def test_batched_edit_distances_match_reference(text, others):
    assert edit_distances(text, others).tolist() == [
        reference_edit_distance(text, o) for o in others
    ]


@pytest.mark.parametrize("min_similarity", [0, 0.5, 0.8, 0.9, 1])
def test_edit_join_finds_all_similar_pairs(monkeypatch, min_similarity):
    monkeypatch.setattr(edit_join, "PROBE_BLOCK", 30)
    monkeypatch.setattr(edit_join, "MEMBER_BLOCK", 48)
    # Synthetic lines, each with a copy that has typos or is shifted left or right.
    rng = Random(5)
    lines = [
        " ".join(random_words(rng, 1 + n % 30, "abcdé")) + " z" for n in range(120)
    ]
    copies = [
        add_typos(rng, line, len(line) // rng.randint(5, 12)) for line in lines[:60]
    ]
    copies += [
        line[len(line) // 10 :] + "x" * (len(line) // 10) for line in lines[60:90]
    ]
    copies += ["x" * (len(line) // 4) + line for line in lines[90:]]
    texts = lines + copies
    full_mask = np.ones(240, bool)
    expected = reference_roots(texts, min_similarity)
    for sizes in edit_join.GRAM_SIZES.values():
        monkeypatch.setattr(edit_join, "GRAM_SIZES", {0: sizes})
        roots = edit_join.link_similar(
            texts, np.arange(240), full_mask, full_mask, min_similarity
        )
        assert roots.tolist() == expected


def test_edit_join_verifies_only_lines_with_candidates(monkeypatch):
    # Synthetic lines over two disjoint alphabets. Ten have a copy with typos.
    rng = Random(8)
    verified = []
    verify = edit_join._verify
    monkeypatch.setattr(
        edit_join, "_verify", lambda *args: verified.append(verify(*args))
    )
    alphabets = ["abcdefghijklm", "nopqrstuvwxyz"] * 300
    lines = [" ".join(random_words(rng, 20, alphabet)) for alphabet in alphabets]
    lines += [add_typos(rng, line, 8) for line in lines[:10]]
    full_mask = np.ones(610, bool)
    roots = edit_join.link_similar(lines, np.arange(610), full_mask, full_mask, 0.8)
    assert roots.tolist() == [*range(600), *range(10)]
    assert len(verified) == 10


@settings(deadline=None)
@given(st.lists(st.text("abcé ", max_size=12), min_size=2, max_size=20))
def test_letter_histograms_give_lower_bound_on_edit_distance(texts):
    histograms = LetterHistograms(np.array(texts, object))
    indices = np.arange(len(texts))
    min_distances = [
        min(edit_distance(text, other) for other in texts[1::3]) for text in texts
    ]
    assert (histograms.least_edits(indices, indices[1::3]) <= min_distances).all()


def test_letter_histograms_rule_out_disjoint_alphabets():
    # Synthetic lines over two disjoint alphabets.
    rng = Random(9)
    alphabets = ["abcdef"] * 50 + ["uvwxyz"] * 50
    texts = np.array(
        ["".join(rng.choices(alphabet, k=100)) for alphabet in alphabets], object
    )
    assert (
        LetterHistograms(texts).least_edits(np.arange(50), np.arange(50, 100)).tolist()
        == [100] * 50
    )


@pytest.mark.parametrize("max_group_load", [2_000_000, 200])
def test_removes_near_duplicates_at_but_not_below_similarity_threshold(
    spark, max_group_load
):
    # Synthetic lines. Each copy has every fifth character replaced; half get one extra edit.
    rng, texts, expected = Random(6), [], []
    for length in [5, 10, 25, 60, 65, 80, 200, 500, 1500] * 2:
        for below_threshold in (False, True):
            line = "".join(random_words(rng, length))[:length]
            copy = "".join("0" if i % 5 == 2 else char for i, char in enumerate(line))
            texts.append(
                f"{line}\n1{copy[1:]}" if below_threshold else f"{line}\n{copy}"
            )
            expected.append(texts[-1] if below_threshold else line)
    actual = dedup_lines(
        make_documents(spark, enumerate(texts)), max_group_load=max_group_load
    )
    assert [row.text for row in sorted(actual.collect())] == expected


def test_removes_long_near_duplicates_regardless_of_signature(spark):
    # Synthetic lines: a pair straddling 10,000 characters, and copies corrupted by 1% and 20%.
    rng = Random(7)
    boundary_line, *long_lines = (
        "".join(random_words(rng, n))[:n] for n in (10_000, 12_000, 12_000)
    )
    texts = [f"{boundary_line}\n{boundary_line}s"]
    for line, step in zip(long_lines, (100, 5), strict=True):
        copy = "".join(char if i % step else "0" for i, char in enumerate(line))
        texts.append(f"{line}\n{copy}")
    actual = sorted(dedup_lines(make_documents(spark, enumerate(texts))).collect())
    assert [row.n_removed for row in actual] == [1, 1, 1]
    assert [row.text for row in actual] == [boundary_line, *long_lines]


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    long_text = " ".join(random_words(rng, 60_000))
    duplicate_row = (4, "Own line\nHELLO, world")
    rows = [
        (1, None),
        (2, ""),
        (3, "Hello world!\n\n--\n\n--\nhello  world"),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (None, "own line"),
        (5, long_text),
        (6, add_typos(rng, long_text, 3)),
        (7, "ab\n" * 50_000),
    ]
    extra_cols = {
        "n_removed": lit("old"),
        "removed": lit(1),
        "doc": lit(2),
        "place": lit(3),
    }
    docs = make_documents(spark, rows).withColumns(extra_cols)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "Hello world!\n\n--\n\n--", 1),
        (None, "", 1),
    ]
    expected += [(4, "Own line", 1)] * 2 + [
        (5, long_text, 0),
        (6, "", 1),
        (7, "ab\n", 49_999),
    ]
    assert Counter(dedup_lines(docs).collect()) == Counter(
        (*row, 1, 2, 3) for row in expected
    )
    assert dedup_lines(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark, sample_tables):
    docs = sorted(read_parquet_rows(sample_tables), key=lambda doc: doc["doc_id"])
    actual = sorted(queries.fuzzy_line_dedup(spark, sample_tables).collect())
    assert [row.text for row in actual] == reference_dedup(
        [doc["text"] for doc in docs], 0.8
    )


@pytest.mark.parametrize("length", [40, 100, 300, 500])
def test_count_prefilter_prunes_most_probes_and_keeps_pairs_at_threshold(
    monkeypatch, length
):
    row_counts = Counter()
    original = edit_join._missing_grams

    def missing_grams_spy(sizes, step, probes, missing, rows):
        row_counts[step] += len(rows)
        return original(sizes, step, probes, missing, rows)

    monkeypatch.setattr(edit_join, "_missing_grams", missing_grams_spy)
    # Synthetic lines. Ten have a copy with every fifth character replaced or deleted.
    rng = Random(10)
    lines = ["".join(random_words(rng, length))[:length] for _ in range(610)]
    for n, line in enumerate(lines[600:]):
        edited_chars = (
            "0" * (n // 5) if i % 5 == n % 5 else char for i, char in enumerate(line)
        )
        lines[n] = "".join(edited_chars)
    is_member = np.arange(610) < 300
    roots = edit_join.link_similar(lines, np.arange(610), ~is_member, is_member, 0.8)
    assert roots.tolist() == [*range(600), *range(10)]
    assert 0 < 10 * row_counts[1] < row_counts.total()
