from random import Random

import numpy as np
import pytest

from tests.llm.corpora import random_words
from tests.llm.test_line_dedup import reference_roots, add_typos
from vectormill.llm import edit_distance, edit_join
from vectormill.llm.rare_grams import ROW_BITS, RareGramIndex


def random_line(rng, length, alphabet="abcdefghijklmnopqrstuvwxyzé字"):
    return "".join(rng.choices(alphabet, k=length))


def corrupt_line(rng, line, n_edits):
    """Return a random variant within `n_edits` edits, no longer than `line` and often heavily shifted."""
    n_inserted = rng.choice([0, n_edits // 2, rng.randint(0, n_edits // 2)])
    n_replaced = rng.choice([0, rng.randint(0, n_edits - 2 * n_inserted)])
    edits = (
        ["0{}"] * n_inserted
        + ["0"] * n_replaced
        + [""] * (n_edits - n_inserted - n_replaced)
    )
    positions = range(len(line))[:: rng.choice([1, -1]) * rng.randint(1, 3)]
    n_leading = rng.randint(0, n_edits)
    end_positions = [
        *positions[:n_leading],
        *positions[len(positions) - n_edits + n_leading :],
    ]
    evenly_spaced = [i * len(line) // n_edits for i in range(n_edits)]
    edits_by_pos = dict(
        zip(
            rng.choice([end_positions, evenly_spaced, rng.sample(positions, n_edits)]),
            edits,
        )
    )
    return "".join(
        edits_by_pos.get(i, "{}").format(char) for i, char in enumerate(line)
    )


@pytest.mark.parametrize("length", [60, 150, 700])
@pytest.mark.parametrize("similarity", [0.78, 0.8, 0.95, 1])
def test_candidates_include_all_pairs_at_threshold_with_few_false_positives(
    length, similarity
):
    rng = Random(length)
    row_ids = np.arange(2 * ROW_BITS + 5)
    probes = np.array([random_line(rng, length + n % 7) for n in row_ids], object)
    max_edits = np.array(
        [edit_distance.allowed_edits(len(line), similarity) for line in probes]
    )
    members = np.array(
        [corrupt_line(rng, *args) for args in zip(probes, max_edits.tolist())], object
    )
    assert RareGramIndex.suit(probes, max_edits)
    blocks = np.split(members, [ROW_BITS, 2 * ROW_BITS])
    candidates = RareGramIndex(probes, max_edits, members, 3).possible_pairs(
        row_ids, blocks
    )
    pairs = {
        (probe_ids[row], block_index * ROW_BITS + bit)
        for block_index, (probe_ids, bitmaps) in enumerate(candidates)
        for row, bit in np.argwhere(np.unpackbits(bitmaps, axis=1))
    }
    assert pairs >= set(zip(row_ids, row_ids))
    assert len(pairs) < 2 * len(row_ids)


@pytest.mark.parametrize("length", [5, 63, 64, 200])
def test_batch_filter_accepts_exact_distance_and_rejects_one_less(monkeypatch, length):
    monkeypatch.setattr(edit_distance, "MIN_PAIRS", 1)
    monkeypatch.setattr(edit_distance, "MAX_PAIRS", 10)
    rng, row_ids = Random(length), np.arange(200)
    lines = [random_line(rng, length + n % 3, "ab é") for n in row_ids]
    targets = [
        corrupt_line(rng, line, rng.randint(0, length // 3)) for line in lines[:150]
    ]
    targets += [random_line(rng, rng.randint(0, length), "ab é") for _ in lines[150:]]
    distances = np.array(list(map(edit_distance.edit_distance, lines, targets)))
    pairs = np.array(lines + targets, object), row_ids, row_ids + len(row_ids)
    assert sorted(edit_distance.may_be_within(*pairs, distances)) == row_ids.tolist()
    assert not len(edit_distance.may_be_within(*pairs, distances - 1))


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_UNCOUNTED_PAIRS": 0}, {"TESTED_CHARS": 100_000}]
)
def test_rare_gram_join_matches_brute_force(monkeypatch, limits):
    for name, value in {"MANY_STRINGS": 1, **limits}.items():
        monkeypatch.setattr(edit_join, name, value)
    rng = Random(0)
    lines = [random_line(rng, rng.randint(100, 110)) for _ in range(150)]
    originals = enumerate(lines + lines[:1] * 60)
    texts = lines + [
        corrupt_line(rng, line, len(line) // 5 + n % 3) for n, line in originals
    ]
    assert RareGramIndex.suit(texts, np.array([len(text) // 5 for text in texts]))
    full_mask = np.ones(len(texts), bool)
    roots = edit_join.link_similar(
        texts, np.arange(len(texts)), full_mask, full_mask, 0.8
    )
    assert roots.tolist() == reference_roots(texts, 0.8)


def test_large_input_skips_full_ngram_count(monkeypatch):
    calls = []
    missing_grams = edit_join._missing_grams
    monkeypatch.setattr(
        edit_join,
        "_missing_grams",
        lambda *args: calls.append(1) or missing_grams(*args),
    )
    # Synthetic lines with some frequent words. The first 100 each get a near-duplicate with typos.
    rng = Random(1)
    words = random_words(rng, 2000) + ["the", "and"] * 100
    texts = [" ".join(rng.choices(words, k=100))[:300] for _ in range(2500)]
    texts += [add_typos(rng, line, 25) for line in texts[:100]]
    full_mask = np.ones(len(texts), bool)
    roots = edit_join.link_similar(
        texts, np.arange(len(texts)), full_mask, full_mask, 0.8
    )
    assert roots.tolist() == [*range(2500), *range(100)]
    assert not calls


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    compared_ids = []
    may_be_within = edit_join.may_be_within
    monkeypatch.setattr(
        edit_join,
        "may_be_within",
        lambda *args: compared_ids.extend(args[1]) or may_be_within(*args),
    )
    rng = Random(2)
    line = random_line(rng, 200)
    full_mask = np.ones(3000, bool)
    texts = [corrupt_line(rng, line, 10) for _ in full_mask]
    assert not edit_join.link_similar(
        texts, np.arange(3000), full_mask, full_mask, 0.8
    ).any()
    assert len(compared_ids) < 20 * len(texts)
