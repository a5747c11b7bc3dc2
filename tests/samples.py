"""Test data. All posts, usernames and malformed payloads are synthetic."""

import random
from datetime import timedelta
from decimal import Decimal

from tests.helpers import payload, utc


def _term(word: str, polarity: str | None, subjectivity: str | None) -> tuple:
    scores = (value and Decimal(value) for value in (polarity, subjectivity))
    return (word, "term", *scores, None)


def _modifier(word: str, intensity: str | None) -> tuple:
    return (word, "modifier", None, None, intensity and Decimal(intensity))


LEXICON_ROWS = [
    _term("good", "0.60", "0.50"),
    _term("bad", "-0.60", "0.50"),
    _term("lovely", "0.70", "0.90"),
    _term("excellent", "0.90", "0.80"),
    _term("quick", "0.25", "0.30"),
    _term("okay", "0.10", "0.20"),
    _term("meh", "-0.10", "0.20"),
    _term("slow", "-0.35", "0.30"),
    _term("awful", "-0.80", "0.90"),
    _term("broken", "-0.50", "0.20"),
    _term("faint", "0.01", "0.01"),
    _term("blank", None, None),
    _term("Loud", "0.50", "0.50"),
    _term('qu"o\\te ${x} é', "0.50", "0.50"),
    _modifier("very", "1.25"),
    _modifier("really", "1.20"),
    _modifier("extremely", "1.50"),
    _modifier("barely", "0.25"),
    _modifier("rather", None),
    ("not", "negator", None, None, None),
    ("isn't", "negator", None, None, None),
    ("the", "filler", Decimal("0.90"), Decimal("0.90"), Decimal("2.00")),
]
REVISED_LEXICON_ROWS = [
    _term("good", "0.05", "0.50"),
    _term("bad", "-0.60", "0.55"),
    _term("lovely", "0.70", "0.90"),
    _term("very", "0.30", "0.30"),
    _term("kafka", "-0.40", "0.10"),
    _modifier("not", "0.50"),
]
RULE_ROWS = [
    (1, "data,python"),
    (2, " KAFKA ,,kafka,app"),
    (3, "two words,#fun,café,\tapp,\u212aafka"),
    (4, ""),
    (5, None),
    (6, "data,python"),
]

_PIECES = (
    "good bad bad awful slow broken lovely quick okay meh faint blank Loud the not isn't very "
    "extremely barely rather python Kafka big-data data's database app #Fun #fun #Ünï x#y #İs "
    "@Sam @sam me@good.example https://a.example/#bad www.good.example/@who !!! café don’t 👍"
).split()
_SEPARATORS = [" ", " ", " ", ", ", "  ", "\n", "\t", "\u00a0", "\x1c", "\u2028"]
_USERS = [
    "ann",
    "ann",
    "ann",
    "Ann",
    " ann",
    "",
    None,
    "unknown",
    "é" * 64,
    "👍" * 64,
    "x" * 65,
]
_COUNTS = [None, -1, 0, 1, 1, 7, 7, 2**33]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b'{"id": 1, "text":',
    b'[{"id": 1, "text": "good"}]',
    b'\xff\xfe{"id": 1}',
    b'{"id": "3", "text": "good"}',
    b'{"id": 4, "text": "good", "like_count": 2.5}',
]
_START = utc("2024-02-25 22:00")
_MINUTES = [
    0,
    0,
    1,
    15,
    59,
    60,
    60,
    69,
    70,
    71,
    120,
    121,
    130,
    1500,
    1560,
    8760,
    10200,
    19200,
]


def make_edge_case_tables(seed: int = 7, size: int = 400) -> dict[str, list[tuple]]:
    """Generate rows from small value pools so that IDs, texts and timestamps often collide."""
    rng = random.Random(seed)
    rare_words = [f"word{n}" for n in range(size // 8)]

    def make_text() -> str:
        words = rng.choices(_PIECES, k=rng.randrange(9)) + rng.sample(rare_words, 1)
        text = "".join(word + rng.choice(_SEPARATORS) for word in words)
        return rng.choices([text, "", " \t", "bad bad data"], [20, 1, 1, 5])[0]

    def make_timestamp():
        return _START + timedelta(minutes=rng.choice(_MINUTES))

    def make_post_id() -> int:
        return rng.choice([0, 0, -size, 2**62]) + rng.randrange(size)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def make_post(post_id: int | None) -> tuple:
        counts = rng.choices(_COUNTS, k=2)
        return (
            post_id,
            maybe_null(make_text()),
            rng.choice(_USERS),
            maybe_null(make_timestamp()),
            *counts,
        )

    def make_message() -> bytes | None:
        if rng.random() < 0.1:
            return rng.choice(_MALFORMED_PAYLOADS)
        zone = rng.choice(["Z", ".5Z", "", "+00:00Z", "-0800", "+19:00", " "])
        timestamp = make_timestamp().strftime("%Y-%m-%dT%H:%M:%S") + zone
        return payload(
            id=maybe_null(make_post_id()),
            text=maybe_null(make_text()),
            user=rng.choice([*_USERS, 42]),
            timestamp=maybe_null(timestamp),
            like_count=rng.choice(_COUNTS),
        )

    def make_tweet() -> tuple:
        author = rng.choice([*_USERS, "0", "00"])
        return (
            2**60 + rng.randrange(size // 4),
            make_text(),
            author,
            maybe_null(make_timestamp()),
            make_timestamp(),
        )

    raw_posts = [make_post(maybe_null(make_post_id())) for _ in range(2 * size)]
    raw_posts.append(
        (2**63 - 1, "not very good " * 4000 + "awful", "ann", _START, 1, 1)
    )
    # Add a baseline hour, an hour with exactly twice the negative rate, and then a true spike.
    for hour, negative_count in enumerate([2, 4, 7]):
        hour_start = _START + timedelta(days=30, hours=hour)
        texts = ["bad"] * negative_count + ["good"] * (10 - negative_count)
        raw_posts += [
            (10**6 + 10 * hour + n, text, "bo", hour_start, 0, 0)
            for n, text in enumerate(texts)
        ]
    tweets = [make_tweet() for _ in range(size)]
    offsets = rng.sample(range(3 * size), size)
    return {
        "raw_posts": raw_posts + raw_posts[:20],
        "post_messages": [
            (offset % 3, offset // 3, make_timestamp(), make_message())
            for offset in offsets
        ],
        "tweets": tweets + tweets[:20],
        "labelled_posts": [
            (
                *make_post(post_id),
                rng.choice(["positive", "neutral", "negative", "Positive", None]),
            )
            for post_id in range(-5, size)
        ],
        "lexicon": LEXICON_ROWS,
        "revised_lexicon": REVISED_LEXICON_ROWS,
        "track_rules": RULE_ROWS,
    }
