"""Detection of fixed-format personal data (PII) using regular expressions and validation rules."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of text, given as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


# A match counts only if its capture group matched. Making the suffix optional consumes a long run without one in a
# single step, whereas a required suffix would make the regex retry from every character of the run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
_PHONE = re.compile(r"\+([0-9][ ().0-9-]+[0-9])")
_DIGIT = re.compile("[0-9]")


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _DIGIT.findall(found)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


# Each rule is (kind, substring the text must contain, regex, validator).
_RULES = (
    ("email", "@", _EMAIL, bool),
    ("ip", ".", _IP, _is_ip),
    ("card", "", _CARD, _is_card),
    ("phone", "+", _PHONE, _is_phone),
)
PATTERN_KINDS = tuple(kind for kind, *_ in _RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, sorted by start and then kind. Kinds may overlap."""
    spans = [
        Span(kind, *match.span())
        for kind, required_substring, pattern, is_valid in _RULES
        if required_substring in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def luhn_sum(digits: list[str] | str) -> int:
    """Return the Luhn checksum: the digit sum after doubling every second digit from the right."""
    return sum(
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
