"""All chat turns and attachment URIs in these tests are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from vectormill.frames import local_table
from vectormill.llm import chat, inputs
from vectormill.llm.chat_template import (
    AttachmentTokenCosts,
    TurnWriter,
    parse_turns,
    unescape,
)

CONTROL = ["<turn>", "</turn>", "### ", "<image:1>", "<|endoftext|>"]
texts = st.lists(
    st.sampled_from([*CONTROL, *"\\#<: \né", "turn>", "/"]), max_size=8
).map("".join)

PART = "type string, text string, uri string, width int, height int, seconds double, pages int"


def masked(segment):
    return [unescape(segment.text[start:end]) for start, end in segment.loss_spans]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(texts, st.lists(texts, max_size=3)), max_size=4))
def test_arbitrary_text_round_trips_without_markup_injection(turns):
    writers = [
        TurnWriter(role, [{"text": t} for t in parts], AttachmentTokenCosts())
        for role, parts in turns
    ]
    formatted = "".join(writer.text for writer in writers)
    assert list(parse_turns(formatted)) == [
        (role, "".join(parts)) for role, parts in turns
    ]
    assert [formatted.count(marker) for marker in CONTROL] == [len(turns)] * 3 + [0, 0]


def test_attachments_render_as_ordered_placeholders(
    spark, vocabulary, library_tokenizer
):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": " <image:1>"},
        {"type": "hologram", "seconds": float("nan")},
    ]
    schema = f"conv_id bigint, turn int, role string, parts array<struct<{PART}>>"
    turns = local_table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], schema
    )
    [segment] = chat.assemble_conversations(
        chat.render_turns(turns, vocabulary)
    ).collect()
    chunks = [
        "<turn>### user: Compare ",
        "</turn>\n",
        "<turn>### assistant: See ",
        " <\\image:1>",
    ]
    template = "{}<image:1><audio:2>{}{}<document:1>{}<document:2></turn>\n"
    assert segment.text == template.format(*chunks)
    assert masked(segment) == ["See ", " <image:1>"]
    assert [
        (segment.text[a.start : a.end], a.uri, a.n_tokens) for a in segment.attachments
    ] == [
        ("<image:1>", "a.png", 3),
        ("<audio:2>", "b.wav", 38),
        ("<document:1>", "c.pdf", 512),
        ("<document:2>", None, 256),
    ]
    n_text_tokens = sum(
        len(library_tokenizer.encode(text)) for text in [*chunks, "</turn>\n"]
    )
    assert segment.n_tokens == n_text_tokens + 3 + 38 + 512 + 256


def test_handles_edge_case_and_long_conversations(spark, vocabulary):
    long_text = "😀 word " * 100_000
    rows = [
        (1, None, None, None),
        (1, 0, "assistant", long_text),
        (1, 0, "assistant", "a"),
    ]
    rows += [(None, 5, "user", ""), *[(2, 3, "assistant", "again")] * 25]
    rows += [(3, turn, "assistant", str(turn)) for turn in range(-5, 40)]
    turns = local_table(spark, rows, inputs.CONVERSATIONS_SCHEMA).repartition(3)
    turns = turns.withColumns({"parts": chat.text_parts("text"), "rendered": lit(0)})
    rendered = chat.render_turns(turns, vocabulary)
    segments = chat.assemble_conversations(rendered, 10).orderBy("segment").collect()

    def extract(conv_id, parser=lambda segment: parse_turns(segment.text)):
        return [
            item for seg in segments if seg.conv_id == conv_id for item in parser(seg)
        ]

    assert max(segment.n_turns for segment in segments) == 10
    assert extract(1) == [("", ""), ("assistant", "a"), ("assistant", long_text)]
    assert extract(None) == [("user", "")] and extract(None, masked) == []
    assert (
        extract(1, masked) == ["a", long_text] and extract(2, masked) == ["again"] * 25
    )
    assert extract(3, masked) == list(map(str, range(-5, 40)))
    assert chat.assemble_conversations(rendered.limit(0)).count() == 0
