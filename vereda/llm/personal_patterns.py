"""Regex rules and validators for detecting PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """The character range ``[start, end)`` of a text. ``kind`` is an index into ``KINDS``."""

    kind: int
    start: int
    end: int


class Rule(NamedTuple):
    """A regex and validator for one kind of PII.

    A match is a candidate only if its first group matched. Texts with none of the ``cues`` characters are skipped.
    """

    cues: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]

    def candidates(self, text: str) -> Iterator[re.Match]:
        if any(cue in text for cue in self.cues):
            yield from (match for match in self.pattern.finditer(text) if match[1])


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def has_card_length(text: str) -> bool:
    return 13 <= len(extract_digits(text)) <= 19


def _is_card_number(text: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return has_card_length(text) and luhn_sum % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# The first two patterns also consume runs that produce no candidate, so the search does not
# restart at every character of the run. This keeps matching linear on very long words and numbers.
RULES = {
    "email": Rule(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        bool,
    ),
    "ip": Rule(
        string.digits, re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"), _is_ip_address
    ),
    "card": Rule(
        string.digits, re.compile(r"[0-9]((?:[ -]?[0-9])++)"), _is_card_number
    ),
    "phone": Rule(
        "+",
        re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation. Spans of different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, rule in enumerate(RULES.values())
        for match in rule.candidates(text)
        if rule.is_valid(match[0])
    ]
