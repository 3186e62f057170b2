import hashlib
import json
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import make_documents, read_parquet_rows
from vectormill.llm import bpe, queries
from vectormill.llm.vocabulary import Merges, Vocabulary, required_lookahead

FRAGMENTS = [
    *(
        "'",
        "s",
        "l",
        "ll",
        "re",
        "a",
        "the",
        "é",
        "日本",
        "1",
        "00",
        "!",
        "😀",
        "-" * 20,
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\xa0",
        "\0",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@settings(max_examples=100, deadline=None)
@given(chunks=st.lists(texts, max_size=3), step=st.integers(1, 30))
def test_tokens_do_not_depend_on_chunk_boundaries(
    vocabulary, library_tokenizer, chunks, step
):
    text = "".join(chunks)
    encoder = bpe.StreamEncoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[i : i + step]) for i in range(0, len(text), step)
    ]
    *tokens, sentinel = np.concatenate(
        [*encoded_chunks, encoder.feed(bpe.END_OF_TEXT)]
    ).tolist()
    assert (tokens, sentinel) == (library_tokenizer.encode(text).ids, bpe.END_OF_TOKENS)


@pytest.mark.parametrize("letters", ["a", "etaoinshr", "01", "-=", " \n", "ÃÂ"])
def test_encoder_state_is_bounded_for_long_pretoken(
    vocabulary, library_tokenizer, letters
):
    text = "".join(Random(0).choices(letters, k=20_000))
    encoder = bpe.StreamEncoder(vocabulary)
    tokens = []
    for i in range(0, len(text), 997):
        tokens += encoder.feed(text[i : i + 997]).tolist()
        assert encoder.backlog < 2 * vocabulary.merges.lookahead
    tokens += encoder.feed(bpe.END_OF_TEXT).tolist()
    assert tokens[:-1] == library_tokenizer.encode(text).ids
    assert next(encoder.encode([text])).to_pylist() == [tokens[:-1]]


def test_lookahead_accounts_for_chained_merges():
    a, b, c, d = b"abcd"
    assert required_lookahead([(c, d), (b, c), (a, b)]) == 3
    assert required_lookahead([(a, b), (b, c), (c, d)]) == 1
    assert required_lookahead([]) == 0


@pytest.mark.parametrize("seed", range(10))
def test_appending_bytes_only_changes_tokens_within_lookahead(seed):
    rng = Random(seed)
    symbols = list(b"abc")
    pairs = []
    while len(pairs) < 9:
        if (pair := tuple(rng.choices(symbols, k=2))) not in pairs:
            symbols.append(256 + len(pairs))
            pairs.append(pair)
    merges = Merges(pairs)
    for _ in range(30):
        pretoken = bytes(rng.choices(b"abc", k=40))
        all_tokens = merges.apply(pretoken)
        for end in range(len(pretoken)):
            stable = [
                t
                for t in merges.apply(pretoken[:end])
                if t[1] <= end - merges.lookahead
            ]
            assert stable == all_tokens[: len(stable)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_000, 50_300), max_size=12))
def test_streaming_decode_matches_library_tokenizer(
    vocabulary, library_tokenizer, tokens
):
    decoder = bpe.StreamDecoder(vocabulary)
    text = "".join(decoder.feed([token]) for token in tokens) + decoder.feed(
        [], final=True
    )
    assert text == library_tokenizer.decode(tokens, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, library_tokenizer):
    rows = [(1, None), (2, ""), (None, "it's <|endoftext|> é"), (3, "x"), (3, "x")]
    rows.append((4, "a very long text  " * 70_000))
    docs = make_documents(spark, rows).withColumns(
        {"token_ids": lit("old"), "a.b": col("text")}
    )
    encoded = bpe.encode(docs, vocabulary).withColumn("kept_ids", col("token_ids"))
    result = bpe.decode(encoded, vocabulary).withColumn(
        "n", bpe.token_count("`a.b`", vocabulary)
    )
    assert len(actual := result.collect()) == len(rows)
    for row in actual:
        assert row.text == (row["a.b"] or "")
        assert row.kept_ids == library_tokenizer.encode(row.text).ids
        assert row.n == len(row.kept_ids)
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = spark.sql("VALUES (array(64, NULL, -5, 999999, 65)), (NULL) AS t(token_ids)")
    assert [row.text for row in bpe.decode(df, vocabulary).collect()] == ["ab", ""]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "words.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(tmp_path / "words.json"))


def test_round_trip_query_matches_library_tokenizer(
    spark, sample_tables, library_tokenizer
):
    def build_expected_row(doc):
        ids = library_tokenizer.encode(doc["text"]).ids
        to_hash = (",".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in to_hash),
        )

    actual = queries.bpe_round_trip(spark, sample_tables).collect()
    assert sorted(actual) == sorted(
        map(build_expected_row, read_parquet_rows(sample_tables))
    )
