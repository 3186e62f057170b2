"""Language identification with error-correcting output codes.

Each language has a codeword, and one logistic classifier over character n-grams predicts each bit.
Decoding is loss-weighted (Escalera et al., 2010): each bit contributes its loss to a language's
distance, weighted by that classifier's accuracy on the language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col

from vectormill.batches import BatchStream
from vectormill.functions.draws import DEFAULT_SEED
from vectormill.functions.literals import nested_literal
from vectormill.llm.arrays import CharacterTable, to_list_column, list_rows, iter_texts
from vectormill.llm.documents import with_struct_fields
from vectormill.llm.training import Adam, sample_distinct_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_EXAMPLES = 4000

# A text is ambiguous unless its nearest codeword is at most half as far as the second nearest.
MIN_SCORE = 0.5

# Up to this many languages, use an exhaustive code with one classifier per binary partition.
MAX_EXHAUSTIVE = 6

LONGEST_GRAM, FEATURE_BITS = 4, 14
N_FEATURES = 1 << FEATURE_BITS
BLANK = ord(" ")

# Augment each training text with an excerpt of up to about this length, to handle short texts.
MAX_EXCERPT = 160
N_STEPS = 300
ROWS_PER_STEP = 64
RATE = 0.1
SHRINKAGE = 1e-5

PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
FITTED_SCHEMA = "languages array<string>, weights array<float>, trust array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier.

    `weights` has one row per bit. `codewords` and `trust` (decoding weights) have one per language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the nearest codeword's language and `1 - best distance / second-best distance`."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0) if self.languages else (UNDETERMINED, 0.0)
        distances = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        best, second = np.argsort(distances, kind="stable")[:2]
        return self.languages[best], float(1 - distances[best] / distances[second])

    def identify(self, texts: Iterable[str]) -> Iterator[tuple[str, float]]:
        counter = GramCounter()
        for counts in map(counter, texts):
            total = counts.sum()
            if total:
                yield self.decode(
                    self.weights @ np.sqrt(counts, dtype=np.float32) / total**0.5
                )
            else:
                yield UNDETERMINED, 0.0


class GramCounter:
    """Count hashed character 1- to 4-grams over a whole text, lowercased and reduced to words."""

    def __init__(self) -> None:
        self._folded = CharacterTable(_normalize_character)

    def __call__(self, text: str) -> np.ndarray:
        if not any(map(str.isalpha, text)):
            return np.zeros(N_FEATURES, np.int64)
        codes = self._folded(f" {text} ")
        codes = codes[np.r_[True, (codes[1:] != BLANK) | (codes[:-1] != BLANK)]]
        grams = [codes * 0x9E3779B1]
        for offset in range(1, LONGEST_GRAM):
            grams.append((grams[-1][:-1] + codes[offset:]) * 0x9E3779B1)
        return np.bincount(
            np.concatenate(grams) >> (32 - FEATURE_BITS), minlength=N_FEATURES
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive or Hadamard code: +1/-1 rows that differ in over half their bits."""
    labels = np.arange(n_languages)[:, None]
    if n_languages <= MAX_EXHAUSTIVE:
        bits = np.arange(1, 1 << max(0, n_languages - 1)) >> labels & 1
    else:
        bits = (
            np.bitwise_count(np.arange(1, 1 << (n_languages - 1).bit_length()) & labels)
            & 1
        )
    return 1.0 - 2.0 * bits


def fit_languages(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = DEFAULT_SEED
) -> LanguageModel:
    """Train on a sample of at most `max_examples` (text, lang) rows, balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate rows count once. If there are
    no usable rows, the model has no languages. Training runs in one task on the bounded sample, so
    the driver collects only the model and not the much larger feature vectors.
    """
    examples = labelled.filter("lang IS NOT NULL").select("lang", "text")
    counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
    )
    if len(counts := counts.collect()) > MAX_LANGUAGES:
        raise ValueError(f"too many languages: at most {MAX_LANGUAGES} are supported")
    fractions = {
        lang: max_examples / len(counts) / max(1, n_texts) for lang, n_texts in counts
    }
    sample = sample_distinct_rows(
        examples, nested_literal(fractions, "map<string, double>")[col("lang")], seed
    )
    schema = (
        "draw double, lang string, view int, features array<short>, values array<float>"
    )
    views = sample.mapInArrow(_training_views, schema).orderBy("draw", "lang", "view")
    fitted = views.limit(2 * max_examples).coalesce(1)
    fitted = fitted.mapInArrow(partial(_fit_batches, seed), FITTED_SCHEMA).toArrow()
    languages, weights, decoding_weights = (
        column.combine_chunks().flatten() for column in fitted.columns
    )
    codewords = build_codewords(len(languages))
    return LanguageModel(
        languages.to_pylist(),
        codewords,
        np.array(weights).reshape(-1, N_FEATURES),
        np.array(decoding_weights).reshape(codewords.shape),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the `PREDICTION_SCHEMA` columns using only each row's full `text`, without a shuffle.

    A row is `ambiguous` if its score, from 0 to 1, is below `min_score`. Ties go to the first
    language by name. Texts that are null or have no letters get `und` with a score of 0, as do all
    texts if the model has no languages. Existing columns with the same names are replaced.
    Duplicate rows are preserved, and empty input gives an empty result.
    """

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = model.identify(iter_texts(texts))
        rows = [(lang, score, score < min_score) for lang, score in predictions]
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "ambiguous": pa.bool_(),
        }
        return pa.array(rows, pa.struct(fields))

    return with_struct_fields(docs, predict("text"))


def _training_views(batches: BatchStream) -> BatchStream:
    counter = GramCounter()
    for batch in batches:
        for view in range(2):
            features, values = [], []
            for text, draw in zip(iter_texts(batch["text"]), batch["draw"].to_pylist()):
                middle = len(text) // 2
                length = 10 + int(draw * 1e9) % MAX_EXCERPT
                counts = counter(text[middle : middle + length] if view else text)
                features.append(np.flatnonzero(counts).astype(np.int16))
                values.append(
                    np.sqrt(counts[features[-1]] / counts.sum(), dtype=np.float32)
                )
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "lang": batch["lang"],
                    "view": np.full(len(batch), view, np.int32),
                    "features": to_list_column(features, np.int16),
                    "values": to_list_column(values, np.float32),
                }
            ).filter([len(feature_ids) > 0 for feature_ids in features])


def _fit_batches(seed: int, batches: BatchStream) -> BatchStream:
    if nonempty_batches := list(filter(len, batches)):
        model = _fit(
            pa.Table.from_batches(nonempty_batches), np.random.default_rng(seed)
        )
        yield pa.record_batch(
            {
                "languages": [model.languages],
                "weights": to_list_column([model.weights.ravel()], np.float32),
                "trust": to_list_column([model.trust.ravel()], np.float64),
            }
        )


def _fit(examples: pa.Table, rng: np.random.Generator) -> LanguageModel:
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    features = list_rows(examples["features"])
    values = list_rows(examples["values"])
    codewords = build_codewords(len(languages))
    weights = np.zeros((codewords.shape[1], N_FEATURES), np.float32)
    optimizer = Adam([weights], RATE, N_STEPS)
    for _ in range(N_STEPS if weights.size else 0):
        rows = rng.integers(len(labels), size=ROWS_PER_STEP)
        inputs = np.zeros((len(rows), N_FEATURES), np.float32)
        targets = codewords[labels[rows]]
        for dense, row in zip(inputs, rows):
            dense[features[row]] = values[row]
        margin_grads = (
            targets
            * (np.tanh(targets * (inputs @ weights.T) / 2) - 1)
            / (2 * len(rows))
        )
        optimizer.step(
            [margin_grads.astype(np.float32).T @ inputs + SHRINKAGE * weights]
        )

    n_correct = np.ones(codewords.shape)
    for label, feature_ids, feature_values in zip(labels, features, values):
        n_correct[label] += (
            codewords[label] * (weights[:, feature_ids] @ feature_values) > 0
        )
    return LanguageModel(
        list(languages), codewords, weights, n_correct / n_correct.sum(axis=1)[:, None]
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else BLANK
    )
