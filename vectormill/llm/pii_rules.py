"""Rule-based detection of fixed-format PII. Every rule runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from vectormill.llm.tagger import Span

RULE_KINDS = ("email", "ip", "card", "phone")

# An email address is matched from its "@", then extended left to include the local part.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

# IP addresses, card numbers and phone numbers are matched within runs of digits and separators.
NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]{5,}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Contribution of each doubled digit to the Luhn checksum.
LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind, then position.

    Invalid matches are dropped without a retry. IP octets must be at most 255, card numbers must
    have 16 to 19 digits and pass the Luhn check, and phone numbers must have 8 to 15 digits.
    """
    spans = list(_find_emails(text))
    numeric_runs = [m.span() for m in NUMERIC_RUN.finditer(text)]
    rules = (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone))
    for kind, pattern, is_valid in rules:
        matches = (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        )
        spans += [
            Span(kind, *match.span()) for match in matches if is_valid(match.group())
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    offset = 0
    for host in MAIL_HOST.finditer(text):
        start = offset + len(text[offset : host.start()].rstrip(MAILBOX_CHARACTERS))
        offset = host.start()
        if start < host.start():
            offset = host.end()
            yield Span("email", start, host.end())


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    checksum = sum(digits[::2]) + sum(LUHN_DOUBLES[digit] for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= sum(map(str.isdigit, number)) <= 15
