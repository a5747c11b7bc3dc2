"""Unoptimised pure-Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import combinations

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodwire.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from moodwire.llm.vocabulary import tokenizer_path


@cache
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@cache
def tokenizer(name: str = BYTE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(values) -> str:
    return sha256(",".join(map(str, values)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(values: list, size: int) -> list[tuple]:
    return [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]


def rule_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def leak_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def leaks(text: str | None, items, ngram_size: int = 10) -> tuple[int, int, list[str]]:
    """Return the token count, contaminated token count and IDs of matched benchmark items."""
    tokens = leak_tokens(text)
    matched_positions = set()
    matched_ids = set()
    for size, ids_by_ngram in _item_windows(tuple(items), ngram_size).items():
        for start, ngram in enumerate(windows(tokens, size)):
            if ngram in ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= ids_by_ngram[ngram]
    return len(tokens), len(matched_positions), sorted(matched_ids)


@cache
def _item_windows(items: tuple, ngram_size: int) -> dict[int, dict[tuple, set]]:
    index_by_size = {}
    for item_id, text in items:
        if size := min(ngram_size, len(leak_tokens(text))):
            for ngram in windows(leak_tokens(text), size):
                item_key = "" if item_id is None else str(item_id)
                index_by_size.setdefault(size, {}).setdefault(ngram, set()).add(
                    item_key
                )
    return index_by_size


def shingles(text: str | None) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(windows(tokens, min(5, len(tokens)))) if tokens else set()


def components(ids, edges) -> dict[int, int]:
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def duplicate_groups(docs, threshold_pct: int = 85) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in docs]
    docs_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None
    ]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(docs_with_id, 2)
        if meets_jaccard_threshold(a, b)
    ]
    component_ids = components([doc_id for doc_id, _ in docs_with_id], edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    )


def high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value: str) -> bool:
        indexed_digits = enumerate(reversed(extract_digits(value)))
        luhn_sum = sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in indexed_digits)
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    def is_ip(value: str) -> bool:
        return max(map(int, value.split("."))) <= 255

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def conversation_audit(turns) -> list[tuple]:
    """Return each conversation's ID, turn count and hash, and its assistant text length and hash."""
    turns_by_id = {}
    for conv_id, turn, role, text in turns:
        turns_by_id.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    result = []
    for conv_id, conv_turns in turns_by_id.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        result.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return sort_rows(result)
