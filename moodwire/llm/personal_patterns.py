"""High-confidence detection of personal data (PII) using regexes and validators."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdecimal, value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


class HighConfidenceRule(NamedTuple):
    """A detection rule. Only texts matching the ``sign`` prefilter are searched for ``pattern``."""

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[str], bool] = bool


# (*SKIP) does not change what matches. It stops the regex engine from retrying at every position
# in a long run of letters or digits.
HIGH_CONFIDENCE_RULES = (
    HighConfidenceRule(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
    ),
    HighConfidenceRule(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        _is_ipv4_address,
    ),
    HighConfidenceRule(
        "card", r"[0-9](?:[ -]?[0-9]){11}", r"[0-9](?:[ -]?[0-9]++)++", _is_card
    ),
    HighConfidenceRule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row, text) for texts matching ``pattern``, converting only those to Python strings."""
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return ((row, texts[row].as_py()) for row in np.flatnonzero(has_match).tolist())


def find_high_confidence_spans(texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
    """Yield (row, kind, start, end) for each rule's leftmost matches that pass validation."""
    for rule in HIGH_CONFIDENCE_RULES:
        for row, text in iter_matching_texts(texts, rule.sign):
            for match in regex.finditer(rule.pattern, text):
                if rule.is_valid(match.group()):
                    yield row, rule.name, *match.span()
