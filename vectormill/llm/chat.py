"""Render conversations with text, image, audio and document parts as training text."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    expr,
    flatten,
    lit,
    named_struct,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vectormill.llm.arrays import iter_texts
from vectormill.llm.bpe import StreamEncoder
from vectormill.llm.chat_template import AttachmentTokenCosts, TurnWriter
from vectormill.llm.vocabulary import Vocabulary

TURNS_PER_SEGMENT = 256
TURNS_PER_COUNT = 2048

RENDERED_SCHEMA = (
    "text string, loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<kind: string, uri: string, start: int, end: int, n_tokens: bigint>>, "
    "n_tokens bigint"
)


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def render_turns(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template to (conv_id, turn, role, parts) rows, without a shuffle.

    Returns (conv_id, turn) plus the `RENDERED_SCHEMA` columns. Each part is a struct with `type`
    and, as needed, `text`, `uri`, `width`, `height`, `seconds` and `pages`. `loss_spans` cover the
    text content of `trained_roles`, excluding markup. `n_tokens` is the turn's token count with
    all placeholders expanded.

    A null role, text or parts array is treated as empty, and null parts are skipped. Each input
    row produces one turn. Other columns are ignored.
    """
    result_type = to_arrow_type(StructType.fromDDL(RENDERED_SCHEMA))

    def render_rows(roles: pa.Array, parts: pa.Array) -> Iterator[tuple]:
        encoder = StreamEncoder(vocabulary)
        for batch in batched(
            zip(iter_texts(roles), parts, strict=True), TURNS_PER_COUNT
        ):
            writers = [
                TurnWriter(role, turn_parts.as_py() or [], token_costs)
                for role, turn_parts in batch
            ]
            counts = iter(
                encoder.count(text for writer in writers for text in writer.prose)
            )
            for (role, _), writer in zip(batch, writers, strict=True):
                attachment_costs = [attachment[-1] for attachment in writer.attachments]
                n_tokens = sum(islice(counts, len(attachment_costs) + 1)) + sum(
                    attachment_costs
                )
                loss_spans = writer.content_spans if role in trained_roles else []
                yield writer.text, loss_spans, writer.attachments, n_tokens

    @arrow_udf(RENDERED_SCHEMA)
    def render(roles: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array(render_rows(roles, parts), result_type)

    rendered_df = turns_df.select(
        "conv_id", "turn", render("role", "parts").alias("rendered")
    )
    return rendered_df.select("conv_id", "turn", "rendered.*")


def assemble_conversations(
    rendered_df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Concatenate `render_turns` rows into conversation segments, in turn order.

    Returns (conv_id, segment, n_turns) plus the `RENDERED_SCHEMA` columns. Each conversation has
    one row per non-empty range of `turns_per_segment` turn numbers, plus overflow rows if turn
    numbers repeat, so no row or task has to hold an unbounded conversation. Concatenate the rows
    in `segment` order to get the full text. Offsets are relative to each row's text.

    Null turn numbers sort first, and ties are broken by text. Duplicate rows are preserved. Rows
    with a null `conv_id` form one conversation. Empty input produces an empty result.
    """
    turns_df = rendered_df.select(
        "conv_id", "turn", "text", "loss_spans", "attachments", "n_tokens"
    )
    bucketed_df = turns_df.selectExpr(
        "*", f"floor(turn / {turns_per_segment}) AS block"
    )
    window_spec = "PARTITION BY conv_id, block ORDER BY turn, text, attachments"
    with_offsets_df = bucketed_df.selectExpr(
        "*",
        f"(row_number() OVER ({window_spec}) - 1) div {turns_per_segment} AS overflow",
        f"sum(length(text)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - length(text) AS at",
    )
    segments_df = with_offsets_df.groupBy("conv_id", "block", "overflow").agg(
        expr(
            "sort_array(collect_list(struct(at, text, loss_spans, attachments))) AS turns"
        ),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments_df.select(
        "conv_id",
        struct("block", "overflow").alias("segment"),
        size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _shift_spans("loss_spans"),
        _shift_spans("attachments"),
        "n_tokens",
    )


def _shift_spans(field: str) -> Column:
    """Flatten the `field` spans of all `turns`, making offsets relative to the segment start."""

    def shift(span: Column, turn: Column) -> Column:
        offset = (turn["at"] - col("turns")[0]["at"]).cast("int")
        return span.withField("start", span["start"] + offset).withField(
            "end", span["end"] + offset
        )

    spans = transform(
        "turns", lambda turn: transform(turn[field], lambda s: shift(s, turn))
    )
    return flatten(spans).alias(field)
