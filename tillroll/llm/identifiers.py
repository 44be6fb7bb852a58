"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every IP address, card and phone number lies within a match of this much cheaper pattern.
_NUMERIC_CANDIDATE_PATTERN = re.compile(r"[+0-9][-+ ().0-9]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier's kind and code point offsets. `stop` is exclusive."""

    kind: str
    start: int
    stop: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding invalid ones, sorted by start and kind.

    IP address octets must be at most 255. Card numbers must have 12 to 19 digits and pass the Luhn check. Phone numbers
    must start with a plus sign and have 9 to 15 digits.
    """
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for candidate in _NUMERIC_CANDIDATE_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *candidate.span())
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return sorted(
        spans, key=lambda span: (span.start, IDENTIFIER_KINDS.index(span.kind))
    )


def normalise_identifier(span: Span, text: str) -> str:
    """Return the identifier in canonical `kind:value` form, so that formatting variants compare equal."""
    value = text[span.start : span.stop]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and extend it leftwards, to avoid attempting a match at every character of a long word."""
    previous_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_end, text.rfind("@", previous_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            previous_end = domain.end()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted_digits) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
