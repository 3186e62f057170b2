"""Predefined queries over a directory of Parquet tables, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vectormill.llm import bpe, inputs
from vectormill.llm.jaccard_join import jaccard_join
from vectormill.llm.language import fit_languages, identify_languages
from vectormill.llm.line_dedup import dedup_lines
from vectormill.llm.neighbours import build_index, search_index
from vectormill.llm.packing import pack_documents
from vectormill.llm.pii import find_personal_data
from vectormill.llm.pii_examples import synthetic_examples
from vectormill.llm.pii_rules import RULE_KINDS
from vectormill.llm.tagger import Tagger
from vectormill.llm.vocabulary import Vocabulary


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(
        inputs.documents(spark, sf_dir).select("doc_id", "text"), vocabulary
    )
    with_digest = encoded.selectExpr(
        "*",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
    )
    decoded = bpe.decode(with_digest, vocabulary)
    return decoded.selectExpr("* EXCEPT (text)", "sha2(text, 256) AS decoded_sha256")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""
    docs = inputs.documents(spark, sf_dir).select("doc_id", "text")
    tagged = find_personal_data(docs, Tagger.fit(synthetic_examples(docs)))
    serialize_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_sql = (
        "bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{0}'))) AS n_{0}"
    )
    return tagged.selectExpr(
        "doc_id",
        *map(count_sql.format, RULE_KINDS),
        f"sha2({serialize_sql.format('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{serialize_sql.format('spans')} AS spans",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the 25% reserved for evaluation."""
    held_out = expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs = inputs.documents(spark, sf_dir).withColumn("held_out", held_out)
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each `vec_id` divisible by 20."""
    embeddings = inputs.embeddings(spark, sf_dir)
    return search_index(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 BPE tokens, with one row per document chunk."""
    n_tokens = bpe.token_count("text", Vocabulary.load())
    return pack_documents(
        inputs.documents(spark, sf_dir).withColumn("n_tokens", n_tokens)
    )


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(inputs.documents(spark, sf_dir).select("doc_id", "text"))


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join(inputs.documents(spark, sf_dir))
