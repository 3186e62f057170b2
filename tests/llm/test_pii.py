"""PII detection and redaction tests. All addresses, numbers and keys are synthetic."""

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import make_documents, random_words, read_parquet_rows
from vectormill.frames import local_table
from vectormill.llm import crf, inputs, queries
from vectormill.llm.model_files import read_model, write_model
from vectormill.llm.pii import find_personal_data, redact_personal_data
from vectormill.llm.pii_examples import labelled_examples, synthetic_examples
from vectormill.llm.pii_rules import RULE_KINDS, rule_spans
from vectormill.llm.tagger import CORE, EXAMPLE_LENGTH, HIDDEN, Tagger

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ (a7é",
    "x.y",
    "a@b.c",
    "4111 1111",
    "11111111",
    "1.2",
    "256",
    "000255",
    "+49",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match.group())][::-1]
            luhn_sum = sum(
                sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match.group().split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def path_score(scores, transitions, tags):
    path = [0, *tags, 0]
    return (
        scores[list(tags), range(len(tags))].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


def reference_loss(tagger, symbols, tags):
    """Compute the CRF loss with a naive per-character BiLSTM, enumerating all tag paths."""
    scores = np.zeros((len(tagger.transitions), len(symbols)))
    for direction, positions in enumerate(
        [range(len(symbols)), reversed(range(len(symbols)))]
    ):
        hidden = cell = np.zeros(HIDDEN)
        for pos in positions:
            embedding = tagger.embedding[symbols[pos]]
            *gates, candidate = np.split(
                tagger.gates[direction] @ np.r_[hidden, embedding, 1], 4
            )
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            scores[:, pos] += tagger.output[direction] @ np.r_[hidden, embedding, 1]
    paths = product(range(len(scores)), repeat=len(symbols))
    log_partition = np.logaddexp.reduce(
        [path_score(scores, tagger.transitions, path) for path in paths]
    )
    return log_partition - path_score(scores, tagger.transitions, tags)


@pytest.fixture(scope="module")
def tagger(spark, sample_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "tagger.json")
    write_model(
        spark,
        path,
        Tagger.fit(synthetic_examples(inputs.documents(spark, sample_tables))),
    )
    return read_model(spark, path, Tagger)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert rule_spans(text) == list(reference_spans(text))


@pytest.mark.parametrize("unit", ["1", "a", "a@", "1.", "+1 ", "@a"])
def test_rules_handle_long_repetitive_input(unit):
    assert len(rule_spans(unit * 200_000)) == (50_000 if unit == "1." else 0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    param_names = ("embedding", "gates", "output", "transitions")
    base_tagger = Tagger.untrained(["a", "b"], rng)
    tagger = Tagger(
        base_tagger.kinds, *(array.astype(float) for array in base_tagger.parameters)
    )
    symbols = np.array([64, 48, 97, 64])
    tags = np.array([0, 1, 1, 2])
    for name, gradient in zip(
        param_names, tagger.gradients(symbols[:, None], tags[:, None])
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            replace(tagger, **{name: getattr(tagger, name) + s * delta})
            for s in (1, -1)
        )
        loss_diff = reference_loss(plus, symbols, tags) - reference_loss(
            minus, symbols, tags
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


@pytest.mark.parametrize("seed", range(10))
def test_pruned_decoding_finds_the_best_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    scores = 2 * rng.normal(size=(3, 400))
    scores[0] += seed / 2
    assert (
        crf.best_tags(scores, transitions).tolist()
        == crf.viterbi(scores, transitions).tolist()
    )
    best_path = max(
        product(range(3), repeat=5),
        key=lambda tags: path_score(scores, transitions, tags),
    )
    assert tuple(crf.best_tags(scores[:, :5], transitions)) == best_path


def test_tagger_precision_and_recall_on_held_out_examples(spark, sample_tables, tagger):
    examples = synthetic_examples(inputs.documents(spark, sample_tables), 1000, seed=7)
    predicted = list(tagger.spans(example.text for example in examples))
    n_correct = sum(
        len({*spans} & {*example.spans}) for spans, example in zip(predicted, examples)
    )
    assert n_correct > 0.85 * sum(len(example.spans) for example in examples)
    assert n_correct > 0.85 * sum(map(len, predicted))


def test_span_crossing_window_boundary_is_not_split(tagger):
    filler = " ".join(random_words(Random(0), 300))
    phone = "(202) 555-0147"
    starts = range(CORE - len(phone) - 2, CORE + 3)
    texts = [f"{filler[: start - 2]}s {phone} {filler}" for start in starts]
    assert list(tagger.spans(texts)) == [
        [("phone", pos, pos + len(phone))] for pos in starts
    ]


def test_handles_edge_case_rows(spark, tagger):
    long_text = "ordinary words " * 80_000
    mixed_text = "😀 write to ann@mail.example or pay with 1234567890123456 if you like"
    rows = [
        (1, None),
        (2, ""),
        (None, mixed_text),
        (None, mixed_text),
        (4, f"{long_text}10.0.0.1 and so on"),
    ]
    docs_df = make_documents(spark, rows).withColumns({"spans": lit(1), "row": lit(2)})
    results = (
        find_personal_data(docs_df, tagger).select("doc_id", "spans", "row").collect()
    )
    mixed_spans = [("email", 11, 27, True), ("card", 40, 56, False)]
    assert len(results) == 5 and {row.row for row in results} == {2}
    assert {row.doc_id: row.spans for row in results} == {
        1: [],
        2: [],
        None: mixed_spans,
        4: [("ip", len(long_text), len(long_text) + 8, True)],
    }
    assert dict(
        redact_personal_data(docs_df, tagger).select("doc_id", "text").collect()
    ) == {
        1: None,
        2: "",
        None: "😀 write to <EMAIL> or pay with <CARD> if you like",
        4: f"{long_text}<IP> and so on",
    }
    assert find_personal_data(docs_df.limit(0), tagger).count() == 0
    assert len(synthetic_examples(docs_df.limit(0), 50)) == 50


def test_labelled_spans_are_split_at_window_boundaries(spark):
    text = "x" * (EXAMPLE_LENGTH - 3) + "Ann Lee said"
    boundary = EXAMPLE_LENGTH
    rows = [
        (text, [{"kind": "name", "start": boundary - 3, "end": boundary + 4}]),
        ("a", None),
        (None, []),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    assert sorted(labelled_examples(local_table(spark, rows, schema))) == [
        (" Lee said", [("name", 0, 4)]),
        ("a", []),
        (text[:boundary], [("name", boundary - 3, boundary)]),
    ]


def test_query_includes_rule_spans_and_does_not_flag_clean_documents(
    spark, sample_tables
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_tables).collect()
    }
    for doc in read_parquet_rows(sample_tables):
        row, expected = rows_by_id[doc["doc_id"]], list(reference_spans(doc["text"]))
        assert {"{}:{}:{}".format(*span) for span in expected} <= set(
            row.spans.split(",")
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in RULE_KINDS
        )
        assert bool(row.spans) == bool(
            expected or re.search(r"(?i)\b[0-9a-f]{16,}\b", doc["text"])
        )
