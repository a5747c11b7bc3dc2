"""Candidate PII span extraction and the labeling functions that vote on each span.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy: the reliability of each is
learned from the corpus.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from moodwire.llm.personal_patterns import (
    extract_digits,
    passes_luhn,
    iter_matching_texts,
)

LABELERS = ("layout", "check", "gazetteer", "cue", "surroundings")
# Cardinality of each feature: length, separators, letters, and whether quoted or assigned.
FEATURE_SIZES = (6, 4, 3, 2)

# Gazetteers: common names, mail providers, issuer prefixes, country codes and key prefixes.
GIVEN_NAMES = """ahmed alice ali anna carlos david elena elizabeth emma fatima hans james jean
jennifer john jose juan linda luis maria marie mary michael mohammed olga patricia paul peter pierre
priya robert sarah sofia susan thomas wei william yuki"""
FAMILY_NAMES = """brown chen davis dubois garcia gonzalez johnson jones khan kim kumar lopez martin
martinez miller nguyen patel rodriguez rossi schmidt silva singh smith tanaka taylor wang"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
ACCOUNT_COUNTRIES = "at be ch de dk es fi fr gb ie it nl no pl pt se"
KEY_PREFIXES = "aiza akia eyj ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Words indicating that a capitalised phrase is not a person's name.
NAME_STOPWORDS = """avenue bank city company foundation inc license new north public road south states
street the this united university version"""
# Context words indicating that the following number or code is not personal.
NON_PERSONAL_CUES = """build checksum commit digest doi hash invoice isbn md5 order price revision
serial sha sha1 sha256 sku total tracking version"""

_CONTEXT_CHARS = 48


def _vote(is_positive: object, is_negative: object = False) -> int:
    return -1 if is_negative else int(bool(is_positive))


def _abstain(value: str) -> int:
    return 0


def _words(value: str) -> list[str]:
    return re.findall(r"[^\W_]+", value.lower())


def _make_word_labeler(allowed: str, barred: str = "") -> Callable[[str], int]:
    allowlist = set(allowed.split())
    denylist = set(barred.split())
    return lambda value: _vote(
        allowlist & set(_words(value)), denylist & set(_words(value))
    )


def _make_prefix_labeler(allowed: str, barred: str = "") -> Callable[[str], int]:
    allowlist = tuple(allowed.split())
    denylist = tuple(barred.split())
    return lambda value: _vote(
        value.lower().startswith(allowlist), value.lower().startswith(denylist)
    )


def _check_ip(value: str) -> int:
    try:
        return _vote(not ipaddress.ip_address(value).is_loopback)
    except ValueError:
        return -1


def _check_card(value: str) -> int:
    return 1 if passes_luhn(extract_digits(value)) else -1


def _check_account(value: str) -> int:
    """Vote on whether the value has a valid IBAN mod-97 checksum."""
    iban = value.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 1 if int(digits) % 97 == 1 else -1


def _check_secret(value: str) -> int:
    """Vote against plain words and placeholders. Abstain otherwise, as hashes also look random."""
    mixes_letters_and_digits = re.search(r"[A-Za-z][0-9]|[0-9][A-Za-z]", value)
    return _vote(False, not mixes_letters_and_digits or len(set(value)) < 6)


@dataclass(frozen=True)
class EntityType:
    """Patterns and labelers for one PII entity type.

    Matches of either pattern are candidates, but only ``layout`` matches get a positive layout
    vote. ``cues`` are context words that indicate the type within ``cue_reach`` words before the
    span.
    """

    name: str
    loose: str
    layout: str
    cues: str
    check: Callable[[str], int] = _abstain
    gazetteer: Callable[[str], int] = _abstain
    vote_on_other_layouts: int = -1
    cue_reach: int = 4


_MAILBOX_PATTERN = r"\b\w+(?:[.-]\w+){0,3}(?: ?[\[(]at[\])] ?| at )\w+"
_DOT_PATTERN = r" ?[\[(]dot[\])] ?| dot "
_STREET_PATTERN = r"\b[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}"
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"{_MAILBOX_PATTERN}(?:(?:{_DOT_PATTERN}|\.)[a-z]{{2,}}){{1,3}}\b",
        rf"{_MAILBOX_PATTERN}(?:(?:{_DOT_PATTERN})[a-z]{{2,}}){{1,3}}\b",
        "contact correo courriel email mail reach write",
        gazetteer=_make_word_labeler(MAIL_PROVIDERS),
    ),
    EntityType(
        "ip",
        r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        r"\b[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
        "address client host ip ipv6",
        check=_check_ip,
    ),
    EntityType(
        "card",
        r"\b[0-9]{4}(?:[ -]?[0-9]){9,15}\b",
        r"\b(?:[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        "amex card carte credit debit karte mastercard tarjeta visa",
        check=_check_card,
        gazetteer=_make_prefix_labeler(CARD_PREFIXES),
    ),
    EntityType(
        "phone",
        r"\b[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b|\b[0-9]{9,11}\b",
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp",
        check=lambda value: _vote(False, not 7 <= len(extract_digits(value)) <= 15),
        gazetteer=_make_prefix_labeler("", barred="(800) 800- (888) 888-"),
        vote_on_other_layouts=0,
    ),
    EntityType(
        "account",
        r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b",
        r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
        "account bank compte cuenta iban konto transfer",
        check=_check_account,
        gazetteer=_make_prefix_labeler(ACCOUNT_COUNTRIES),
    ),
    EntityType(
        "ssn",
        r"\b[0-9]{3} ?[0-9]{2} ?[0-9]{4}\b",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        "security social ssn",
        gazetteer=_make_prefix_labeler("", barred="000 666 9"),
        vote_on_other_layouts=0,
    ),
    EntityType(
        "secret",
        r"[A-Za-z0-9_+-]{24,}",
        r"\b(?:AKIA[0-9A-Z]{16}|[a-z]{2,6}[_-](?:live_)?[A-Za-z0-9]{20,})\b",
        "apikey auth bearer credential key passwd password secret token",
        check=_check_secret,
        gazetteer=_make_prefix_labeler(KEY_PREFIXES),
        vote_on_other_layouts=0,
    ),
    EntityType(
        "name",
        r"\b[A-Z][a-z]{2,}(?: [A-Z][a-z]{2,}){1,2}\b",
        r"\b[A-Z][a-z]{2,} [B-HJ-X]\. [A-Z][a-z]{2,}\b",
        "dear dr frau herr madame mme monsieur mr mrs ms mx name prof regards señor señora",
        check=lambda value: _vote(False, len(set(value.split())) < len(value.split())),
        gazetteer=_make_word_labeler(
            f"{GIVEN_NAMES} {FAMILY_NAMES}", barred=NAME_STOPWORDS
        ),
        vote_on_other_layouts=0,
        cue_reach=2,
    ),
    EntityType(
        "address",
        rf"{_STREET_PATTERN}(?:Court|Drive|Place|Square|Way)\b",
        rf"{_STREET_PATTERN}(?:Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St)\b",
        "address home live lives resides ship",
        vote_on_other_layouts=0,
    ),
)


class Candidate(NamedTuple):
    """A candidate span in the text at ``row``, with its features and one vote per labeler."""

    row: int
    kind: str
    start: int
    end: int
    votes: tuple[int, ...]
    features: tuple[int, ...]


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield every candidate PII span in a batch of texts."""
    for entity in ENTITY_TYPES:
        for row, text in iter_matching_texts(texts, f"{entity.loose}|{entity.layout}"):
            layout_spans = {
                match.span() for match in re.finditer(entity.layout, text, re.ASCII)
            }
            loose_spans = {
                match.span() for match in re.finditer(entity.loose, text, re.ASCII)
            }
            for start, end in sorted(layout_spans | loose_spans):
                value = text[start:end]
                left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
                votes = (
                    1 if (start, end) in layout_spans else entity.vote_on_other_layouts,
                    entity.check(value),
                    entity.gazetteer(value),
                    _cue_vote(entity, left_context),
                    _surroundings_vote(left_context, text[end : end + 2]),
                )
                yield Candidate(
                    row,
                    entity.name,
                    start,
                    end,
                    votes,
                    _extract_features(value, left_context),
                )


def _cue_vote(entity: EntityType, left_context: str) -> int:
    """Vote using the nearest cue word before the span, or abstain if none is in range."""
    for word in reversed(_words(left_context)[-entity.cue_reach :]):
        if vote := _vote(
            word in entity.cues.split(), word in NON_PERSONAL_CUES.split()
        ):
            return vote
    return 0


def _surroundings_vote(left_context: str, right_context: str) -> int:
    """Vote against spans that are part of a longer word, currency amount, decimal or path."""
    prefix_match = re.search(r"(?:[\w$€£/]|[0-9][.,])\Z", left_context[-2:])
    return _vote(False, prefix_match or re.match(r"[\w/]| ?€|[.,][0-9]", right_context))


def _extract_features(value: str, left_context: str) -> tuple[int, ...]:
    n_separators = len(re.findall(r"[^A-Za-z0-9]+", value))
    char_class = any(map(str.isalpha, value)) + (not any(map(str.isdecimal, value)))
    is_quoted_or_assigned = left_context.rstrip(" ").endswith(("=", ":", '"', "'"))
    raw_features = len(value) // 5, n_separators, char_class, int(is_quoted_or_assigned)
    return tuple(
        min(feature, size - 1) for feature, size in zip(raw_features, FEATURE_SIZES)
    )
