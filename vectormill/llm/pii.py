"""PII detection and redaction using fixed rules, plus a trained tagger for what the rules miss."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, struct

from vectormill.llm.arrays import iter_texts
from vectormill.llm.documents import with_struct_fields
from vectormill.llm.pii_rules import RULE_KINDS, rule_spans
from vectormill.llm.tagger import Span, Tagger

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
)
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII spans of each full `text` as a `SPANS_SCHEMA` column, without a shuffle.

    All matches from `rule_spans` are included. Tagger spans are added unless rule matches fully
    cover them or one of the same kind overlaps them. Spans are sorted by kind, rule kinds first,
    and then by start offset. End offsets are exclusive. Null or empty text has no spans, and an
    existing `spans` column is replaced. Duplicate rows are preserved, and empty input returns an
    empty result.
    """

    @arrow_udf(SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = pa.array(_all_spans(texts, tagger), pa.list_(SPAN_TYPE))
        return pa.StructArray.from_arrays([spans], ["spans"])

    return with_struct_fields(docs, find_spans("text"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span from `find_personal_data` in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder, named after the first. Null text stays null.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        """Redact texts, returning null for those without PII to avoid sending them to the JVM."""
        pairs = zip(texts, _all_spans(texts, tagger), strict=True)
        redacted = (
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        )
        return pa.array(redacted, pa.string())

    return with_struct_fields(
        docs, struct(coalesce(redact("text"), "text").alias("text"))
    )


def _all_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[list[tuple[str, int, int, bool]]]:
    kinds = [*RULE_KINDS, *tagger.kinds]
    for text, tagger_spans in zip(
        iter_texts(texts), tagger.spans(iter_texts(texts)), strict=True
    ):
        rule_matches = rule_spans(text)
        spans = [(*span, True) for span in rule_matches]
        spans += [
            (*span, False) for span in _filter_learned_spans(tagger_spans, rule_matches)
        ]
        yield sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _filter_learned_spans(
    tagger_spans: list[Span], rule_matches: list[Span]
) -> Iterator[Span]:
    rule_labels = {
        (kind, pos) for kind, start, end in rule_matches for pos in range(start, end)
    }
    covered = {pos for _, pos in rule_labels}
    for span in tagger_spans:
        positions = range(span.start, span.end)
        found_by_rule = any((span.kind, pos) in rule_labels for pos in positions)
        if not found_by_rule and not covered.issuperset(positions):
            yield span


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
