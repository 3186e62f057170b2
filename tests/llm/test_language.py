import zlib
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import make_documents, random_words, read_parquet_rows
from vectormill.frames import local_table
from vectormill.llm import queries
from vectormill.llm.language import (
    LanguageModel,
    build_codewords,
    fit_languages,
    identify_languages,
)
from vectormill.llm.model_files import read_model, write_model

# Synthetic languages, distinguished by their alphabets.
LETTERS = {"aa": "aeikl", "bb": "aeimn", "cc": "aoukm", "dd": "абвгд"}


def random_text(lang, rng, n_words=30):
    return " ".join(random_words(rng, n_words, LETTERS[lang]))


def make_labelled_docs(spark, rows):
    return local_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training_rows():
    rng = Random(0)
    rows = [(random_text(lang, rng), lang) for lang in [*LETTERS] * 15 + ["aa"] * 300]
    return rows + [rows[0]] * 200 + [(None, "aa"), ("123", "ee"), ("abc", None)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_languages(make_labelled_docs(spark, training_rows), max_examples=100)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 20])
def test_codewords_differ_in_most_bits(n_languages):
    for left, right in combinations(build_codewords(n_languages), 2):
        assert (left != right).mean() > 0.5


def test_decode_corrects_single_bit_errors_and_scores_ties_as_zero():
    codewords = build_codewords(4)
    model = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    for bit_flip in 1 - 2 * np.eye(7):
        assert [
            model.decode(3 * codeword * bit_flip)[0] for codeword in codewords
        ] == list("abcd")
    assert model.decode(np.zeros(7)) == ("a", 0)


def test_rare_languages_are_learned_from_capped_sample(model):
    rng, labels = Random(1), [*LETTERS] * 25
    assert model.languages == list(LETTERS)
    assert [
        lang for lang, _ in model.identify(random_text(lang, rng) for lang in labels)
    ] == labels


def test_training_does_not_depend_on_partitioning(spark, training_rows, model):
    refitted = fit_languages(
        make_labelled_docs(spark, training_rows[::-1]).repartition(3), max_examples=100
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_unknown_script_is_ambiguous(spark, model):
    docs = make_documents(
        spark, [(1, " ".join(random_words(Random(3), 30, "αβγδεζηθικλμ")))]
    )
    assert identify_languages(docs, model).first().ambiguous


def test_reloaded_model_gives_same_predictions(spark, tmp_path, model):
    write_model(spark, path := str(tmp_path / "languages.json"), model)
    reloaded = read_model(spark, path, LanguageModel)
    texts = [random_text(lang, Random(4)) for lang in LETTERS]
    assert list(reloaded.identify(texts)) == list(model.identify(texts))


def test_handles_edge_case_rows(spark, model):
    rng = Random(2)
    mixed_text = f"{random_text('aa', rng, 2000)} {random_text('dd', rng, 200_000)}"
    duplicate_row = (None, random_text("bb", rng))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, mixed_text),
        duplicate_row,
        duplicate_row,
    ]
    docs = make_documents(spark, rows).withColumns(
        {"score": lit("old"), "result": lit(1)}
    )
    actual = identify_languages(docs, model).drop("text").collect()
    assert len(actual) == 6 and all(
        0 <= row.score <= 1 and row.result == 1 for row in actual
    )
    assert {row.doc_id: (row.lang_pred, row.ambiguous) for row in actual} == {
        **dict.fromkeys((1, 2, 3), ("und", True)),
        4: ("dd", False),
        None: ("bb", False),
    }
    assert identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("abc", "aa")], ("aa", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    assert list(fit_languages(make_labelled_docs(spark, rows)).identify(["words"])) == [
        expected
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample_tables)}
    actual = queries.language_id(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.95
    )


def test_training_collects_only_the_model_to_the_driver(spark, monkeypatch):
    df_class, collected = type(spark.range(0)), []
    original = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(original(df)) or collected[-1]
    )
    rng = Random(2)
    rows = [(random_text(lang, rng, 300), lang) for lang in ["aa", "dd"] * 200]
    fitted = fit_languages(make_labelled_docs(spark, rows))
    assert fitted.languages == ["aa", "dd"]
    assert 1 <= sum(table.nbytes for table in collected) / fitted.weights.nbytes < 1.1
