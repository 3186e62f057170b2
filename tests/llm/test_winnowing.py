from functools import reduce
from operator import xor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, xxhash64

from tests.llm.corpora import make_documents, random_words
from vectormill.frames import local_table
from vectormill.llm import winnowing


def gram_hash(word_hashes, k):
    """Hash an n-gram of up to `k` words directly, as a reference for the rolling hash."""
    shifted = (
        (word_hash % 2**64) << (k - 1 - i) for i, word_hash in enumerate(word_hashes)
    )
    unsigned = reduce(xor, (value % 2**64 | value >> 64 for value in shifted))
    return (unsigned + 2**63) % 2**64 - 2**63


def reference_winnow(hashes, window):
    starts = range(max(1, len(hashes) - window + 1) if hashes else 0)
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected)]


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (2, 7)])
def test_fingerprints_match_reference_winnowing(spark, k, window):
    rng = Random(k)
    rows = [(n, " ".join(rng.choices("abc", k=n))) for n in [*range(40), 500]]
    word_hashes = transform(
        winnowing.tokenize_words("text"), lambda word: xxhash64(word)
    )
    result_df = winnowing.with_fingerprint(make_documents(spark, rows), k, window)
    for row in result_df.withColumn("codes", word_hashes).collect():
        starts = range(max(1, len(row.codes) - k + 1) if row.codes else 0)
        hashes = [gram_hash(row.codes[start : start + k], k) for start in starts]
        assert row.fingerprint == reference_winnow(hashes, window)


def test_winnow_breaks_ties_by_rightmost_position(spark):
    hashes_df = local_table(
        spark, [([5, 1, 1, 7, 1, 9, 9, 9],)], "hashes array<bigint>"
    )
    selected = hashes_df.select(winnowing.winnow(col("hashes"), 3)).first()[0]
    assert selected == [(1, 2), (1, 4), (9, 7)]


def test_locates_shared_passages_at_guarantee_threshold(spark):
    rng = Random(0)
    original = random_words(rng, 400)
    rows = [(0, " ".join(original))]
    for i in range(1, 40):
        passage = original[10 * i :][
            : winnowing.DEFAULT_K + winnowing.DEFAULT_WINDOW - 1
        ]
        words = [*random_words(rng, i), *passage, *random_words(rng, 9)]
        rows.append((i, ", ".join(words).upper()))
    rows.append(
        (99, " ".join([*random_words(rng, 9), *original[:4], *random_words(rng, 9)]))
    )
    matches = winnowing.find_earlier_matches(make_documents(spark, rows)).collect()
    assert {match.doc_id for match in matches} == set(range(1, 40))
    for doc_id, position, first_doc_id, first_position in matches:
        assert (first_doc_id, first_position - 10 * doc_id) == (0, position - doc_id)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(Random(0), 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "日本語の文章です"),
        (5, long_text),
        (5, long_text),
    ]
    docs_df = make_documents(spark, rows).withColumn("fingerprint", lit("old"))
    fingerprint = col("fingerprint")
    summary_df = winnowing.with_fingerprint(docs_df).select(
        "doc_id",
        F.size(fingerprint),
        xxhash64(fingerprint),
        winnowing.jaccard_similarity(fingerprint, fingerprint),
    )
    distinct_rows = set(summary_df.collect())
    sizes = {doc_id: size for doc_id, size, _, _ in distinct_rows}
    assert len(distinct_rows) == 5 and {row[3] for row in distinct_rows} == {1.0}
    assert [sizes[doc_id] for doc_id in (1, 2, 3, None)] == [0, 0, 0, 1]
    assert sizes[5] == pytest.approx(
        150_000 * 2 / (winnowing.DEFAULT_WINDOW + 1), rel=0.05
    )
    assert winnowing.find_earlier_matches(docs_df.limit(0)).count() == 0


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_tables, capsys):
    winnowing.with_fingerprint(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
