from collections import Counter

import pytest
from pyspark.sql.functions import lit, octet_length, regexp_count

from vectormill.frames import local_table
from vectormill.llm.bpe import token_count
from vectormill.llm.token_ledger import (
    TokenLedger,
    delete_deltas,
    document_counts,
    insert_deltas,
    update_deltas,
)
from vectormill.sources.journal import Journal

INITIAL_ROWS = [
    (1, "web", "en", "a b c"),
    (2, "web", "en", "d"),
    (3, "books", "de", "e f"),
]


def make_documents(spark, rows):
    return local_table(
        spark, rows, "doc_id bigint, source string, lang string, text string"
    )


def counts(spark, rows):
    count_exprs = {
        "words": regexp_count("text", lit(r"\S+")),
        "bytes": octet_length("text"),
    }
    return document_counts(make_documents(spark, rows), count_exprs)


def expected_totals(rows):
    totals = {}
    for _, source, lang, text in rows:
        text = text or ""
        for version, n_tokens in (
            ("words", len(text.split())),
            ("bytes", len(text.encode())),
        ):
            previous = totals.get((source, lang, version), (0, 0, 0))
            totals[source, lang, version] = tuple(
                map(sum, zip(previous, (1, len(text), n_tokens)))
            )
    return Counter(key + sums for key, sums in totals.items())


def stored_totals(spark, ledger_dir):
    return Counter(TokenLedger(spark, str(ledger_dir)).totals().collect())


@pytest.mark.parametrize("order", [1, -1])
def test_totals_match_full_recount_regardless_of_commit_order(spark, tmp_path, order):
    updated_row = (2, "news", "fr", "é è ê ë")
    batches = [
        ("load", insert_deltas(counts(spark, INITIAL_ROWS))),
        ("delete", delete_deltas(counts(spark, INITIAL_ROWS[2:]))),
        (
            "revise",
            update_deltas(
                counts(spark, INITIAL_ROWS[1:2]), counts(spark, [updated_row])
            ),
        ),
    ]
    for batch_id, deltas_df in batches[::order]:
        assert TokenLedger(spark, str(tmp_path)).commit(deltas_df, batch_id)
    assert stored_totals(spark, tmp_path) == expected_totals(
        [INITIAL_ROWS[0], updated_row]
    )


def test_commit_is_idempotent_and_rejects_conflicting_batch_id(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(insert_deltas(counts(spark, INITIAL_ROWS)), 0)
    assert not ledger.commit(
        insert_deltas(counts(spark, INITIAL_ROWS[::-1])).repartition(3), 0
    )
    with pytest.raises(ValueError, match="other changes"):
        ledger.commit(insert_deltas(counts(spark, INITIAL_ROWS[:1])), 0)
    assert stored_totals(spark, tmp_path) == expected_totals(INITIAL_ROWS)


def test_interrupted_commit_is_atomic_and_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", raise_interrupted)
        TokenLedger(spark, str(tmp_path)).commit(
            insert_deltas(counts(spark, INITIAL_ROWS)), "load"
        )
    assert not stored_totals(spark, tmp_path)
    assert TokenLedger(spark, str(tmp_path)).commit(
        insert_deltas(counts(spark, INITIAL_ROWS)), "load"
    )
    assert stored_totals(spark, tmp_path) == expected_totals(INITIAL_ROWS)


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = TokenLedger(spark, str(tmp_path))
    second_writer = TokenLedger(spark, str(tmp_path))
    first_writer.commit(insert_deltas(counts(spark, INITIAL_ROWS[:1])), "one")
    with pytest.raises(FileExistsError):
        second_writer.commit(insert_deltas(counts(spark, INITIAL_ROWS[1:])), "two")


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, None, "en", ""),
        *[(2, "web", None, "w " * 300_000)] * 2,
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    assert (
        ledger.commit(insert_deltas(counts(spark, [])), "empty")
        and not ledger.totals().count()
    )
    ledger.commit(
        insert_deltas(counts(spark, rows).withColumn("n_docs", lit(9))), "odd"
    )
    assert stored_totals(spark, tmp_path) == expected_totals(rows)


def test_document_counts_match_library_tokenizer(spark, vocabulary, library_tokenizer):
    docs_df = make_documents(spark, INITIAL_ROWS).withColumns(
        {"n_tokens": lit("old"), "counts": lit(0)}
    )
    counts_df = document_counts(
        docs_df, {vocabulary.version: token_count("text", vocabulary)}
    )
    expected = {row[0]: len(library_tokenizer.encode(row[3])) for row in INITIAL_ROWS}
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected
