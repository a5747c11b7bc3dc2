"""Slow, pure Python reference implementations used to verify the Spark versions."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from fractions import Fraction


def tokens(text: str | None) -> list[str]:
    """Tokenize text in a single character-by-character pass, without the library's regexes."""
    chars, remaining, in_mention = [], text or "", False
    while remaining:
        prefix = next(
            (p for p in ("http://", "https://", "www.") if remaining.startswith(p)),
            None,
        )
        if prefix and remaining[len(prefix) : len(prefix) + 1].strip():
            remaining, in_mention = remaining[len(remaining.split()[0]) :], False
            chars.append(" ")
            continue
        char, remaining = remaining[0], remaining[1:]
        in_mention = char == "@" or (in_mention and (char.isalnum() or char == "_"))
        is_token_char = char.isascii() and (char.isalnum() or char == "'")
        chars.append(char.lower() if is_token_char and not in_mention else " ")
    return "".join(chars).split()


def round_four_places(value: Fraction) -> float:
    scaled = math.floor(abs(value) * 10_000 + Fraction(1, 2))
    return (scaled if value >= 0 else -scaled) / 10_000


def scores(text: str | None, lexicon_rows: list[tuple]) -> tuple[float, float]:
    lexicon = {word: fields for word, *fields in lexicon_rows}
    entries = [lexicon.get(token, [None]) for token in ["", "", *tokens(text)]]
    term_scores = []
    for prev2, prev, (kind, *values) in zip(entries, entries[1:], entries[2:]):
        if kind != "term":
            continue
        is_modified = prev[0] == "modifier"
        factor = Fraction(prev[3]) if is_modified and prev[3] is not None else 1
        polarity = max(-1, min(1, Fraction(values[0] or 0) * factor))
        if (prev2 if is_modified else prev)[0] == "negator":
            polarity *= Fraction(-1, 2)
        term_scores.append(
            (polarity, max(0, min(1, Fraction(values[1] or 0) * factor)))
        )
    if not term_scores:
        return 0.0, 0.0
    return tuple(
        round_four_places(Fraction(sum(column), len(term_scores)))
        for column in zip(*term_scores)
    )


def decoded(payload: bytes) -> dict | None:
    """Parse a payload as a JSON object, returning None if it is corrupt."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        post = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(post, dict):
        return None
    numbers = [post.get(key) for key in ("id", "like_count", "retweet_count")]
    is_valid = all(
        n is None or (type(n) is int and -(2**63) <= n < 2**63) for n in numbers
    )
    return post if is_valid else None


def instant(text: str) -> datetime | None:
    local_time, zone = re.fullmatch(
        r"(.{0,19}(?:\.[0-9]*)?)(.*?)Z?", text, re.DOTALL
    ).groups()
    digit_pattern = re.sub("[0-9]", "9", local_time)
    if digit_pattern not in [
        "9999-99-99T99:99:99" + "." * bool(n) + "9" * n for n in range(7)
    ]:
        return None
    if re.sub("[0-9]", "9", zone).replace("-", "+") not in (
        "",
        "+99",
        "+9999",
        "+99:99",
    ):
        return None
    hours = int(zone[1:3] or 0)
    minutes = int(zone[3:].lstrip(":") or 0)
    if minutes > 59 or (hours, minutes) > (18, 0):
        return None
    offset = timedelta(hours=hours, minutes=minutes) * (
        -1 if zone.startswith("-") else 1
    )
    try:
        return datetime.fromisoformat(local_time).replace(tzinfo=timezone(offset))
    except ValueError:
        return None


def raw_words(text: str | None) -> list[str]:
    if not text:
        return [] if text is None else [""]
    words = re.split("[ \t\n\v\f\r]", text.lower())
    while words and not words[-1]:
        words.pop()
    return words


def feature_index(word: str, num_features: int = 10_000, seed: int = 42) -> int:
    """Return the word's signed 32-bit x86 MurmurHash3 modulo the number of features."""
    mask, data = 2**32 - 1, word.encode()

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - 2**32 if state >= 2**31 else state) % num_features
