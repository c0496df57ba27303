"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_PREFILTER_PATTERN = re.compile(r"[0-9@]")


class Identifier(NamedTuple):
    """A PII match with its code point offsets (end exclusive) and normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def _normalise_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalise_ip_address(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(found: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    return digits if 14 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _normalise_phone_number(found: str) -> str | None:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    return digits if 10 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


# Maps each kind to its pattern and a normaliser, which returns None to reject a match.
# No pattern rescans a run of characters from the middle, so all run in linear time. To ensure
# this, the email pattern also consumes local parts that have no domain.
_RECOGNISERS: dict[str, tuple[re.Pattern[str], Callable[[str], str | None]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalise_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _normalise_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalise_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalise_phone_number),
}
KINDS = tuple(_RECOGNISERS)


def find_identifiers(text: str) -> list[Identifier]:
    """Return the identifiers in ``text``, sorted by start offset and then in ``KINDS`` order.

    Matches are leftmost and non-overlapping within a kind; different kinds may overlap. A match
    that fails validation is dropped without trying a shorter one.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    identifiers = [
        Identifier(kind, *match.span(), value)
        for kind, (pattern, normalise) in _RECOGNISERS.items()
        for match in pattern.finditer(text)
        if (value := normalise(match[0]))
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)
