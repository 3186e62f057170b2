"""Chat template for rendering a turn's typed parts as text and parsing that text back.

A turn is rendered as `<turn>### role: content</turn>` followed by a newline. Attachments become
placeholders such as `<image:2>`, numbered within each turn. Text and roles are escaped by inserting
a backslash after the first character of anything that resembles markup and doubling existing
backslashes. This prevents markup injection. Removing one backslash from each escape sequence
restores the original.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

Part = Mapping[str, Any]

TURN_START, ROLE_END, TURN_END = "<turn>### ", ": ", "</turn>\n"
MARKUP = re.compile(r"\\|#(?=## )|<(?=/?turn>|(?:image|audio|document):|\|)")
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn>### ((?:\\.|[^\\:])*+): (.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """A model's token costs for each attachment type. An unknown size counts as one unit."""

    pixels_per_patch_side: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


def escape(text: str) -> str:
    return MARKUP.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return ESCAPE.sub(r"\1", text)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse rendered text into (role, content) pairs, preserving placeholders."""
    return (
        (unescape(role), unescape(content)) for role, content in TURN.findall(rendered)
    )


class TurnWriter:
    """Visitor that renders one turn's parts in order.

    `text` is the full rendered turn and `prose` is that text split on its placeholders.
    `content_spans` holds the (start, end) offsets of the text content, and `attachments` holds
    (kind, uri, start, end, n_tokens) for each placeholder.
    """

    def __init__(
        self, role: str, parts: Sequence[Part | None], token_costs: AttachmentTokenCosts
    ) -> None:
        self.text = TURN_START + escape(role).replace(":", "\\:") + ROLE_END
        self.content_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int, int]] = []
        self._expansion, self._unwritten = token_costs, ""
        for part in filter(None, parts):
            self.visit(part)
        self._write(TURN_END)

    @property
    def prose(self) -> list[str]:
        bounds = [
            0,
            *(pos for attachment in self.attachments for pos in attachment[2:4]),
            None,
        ]
        return [
            self.text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]

    def visit(self, part: Part) -> None:
        """Dispatch on part type, treating a missing type as text and unknown types as documents."""
        getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_document)(part)

    def visit_text(self, part: Part) -> None:
        self._unwritten += part.get("text") or ""

    def visit_image(self, part: Part) -> None:
        patch_size = self._expansion.pixels_per_patch_side
        n_cols, n_rows = (
            math.ceil(_size(part, dim) / patch_size) for dim in ("width", "height")
        )
        self._attach("image", part, n_cols * n_rows)

    def visit_audio(self, part: Part) -> None:
        n_tokens = math.ceil(_size(part, "seconds") * self._expansion.tokens_per_second)
        self._attach("audio", part, n_tokens)

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document", part, _size(part, "pages") * self._expansion.tokens_per_page
        )

    def _attach(self, kind: str, part: Part, n_tokens: int) -> None:
        start = self._write(f"<{kind}:{len(self.attachments) + 1}>")
        self.attachments.append(
            (kind, part.get("uri"), start, len(self.text), n_tokens)
        )

    def _write(self, markup: str) -> int:
        """Flush buffered text, append `markup` and return the markup's start offset.

        Adjacent text parts are escaped together because markup could be split across them.
        """
        content = escape(self._unwritten)
        start = len(self.text)
        self.content_spans += [(start, start + len(content))] if content else []
        self.text, self._unwritten = self.text + content + markup, ""
        return start + len(content)


def _size(part: Part, field: str) -> float:
    value = part.get(field)
    return value if value is not None and 0 < value < 2**31 else 1
