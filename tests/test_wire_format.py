import json
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_df
from moodwire.functions.times import parse_timestamp, utc_date, window_start
from moodwire.functions.wire import encode_post
from moodwire.operators.intake import parse_payloads
from tests import plain
from tests.helpers import collect_in_id_order, make_posts_df, rows, make_texts_df, utc

TIMESTAMP_CASES = {
    "2024-03-01T12:00:00.123456Z": "2024-03-01 12:00:00.123456",
    "2024-03-01T12:00:00.1Z": "2024-03-01 12:00:00.100",
    "2024-03-01T12:00:00": "2024-03-01 12:00:00",
    "2024-03-10T02:30:00": "2024-03-10 02:30:00",
    "2024-03-01T12:00:00+02": "2024-03-01 10:00:00",
    "2024-03-01T12:00:00-0800": "2024-03-01 20:00:00",
    "2024-03-01T12:00:00.5+05:30Z": "2024-03-01 06:30:00.500",
    "2024-03-01T12:00:00-00:30": "2024-03-01 12:30:00",
    "2024-03-01T12:00:00+18:00": "2024-02-29 18:00:00",
    "1500-03-01T12:00:00Z": "1500-03-01 12:00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2024-03-01",
    "2024-03-01 12:00:00",
    " 2024-03-01T12:00:00Z",
    "2024-03-01T12:00:00Z\n",
    "2024-03-01T12:00:00z",
    "2024-03-01T12:00:00.Z",
    "2024-03-01T12:00:00.1234567Z",
    "2024-03-01T12:00:00+18:01",
    "2024-03-01T12:00:00+05:60",
    "2024-03-01T12:00:00+5",
    "2023-02-29T12:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T12:00:60Z",
    "0000-03-01T12:00:00Z",
]
# These payloads are synthetic and intentionally malformed.
CORRUPT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b'""',
    b'[{"id": 1}]',
    b'{"id": 1, "text":',
    b'{"id": 1} more',
    b'{"id": 1}{"id": 2}',
    b'{"id": 1},{"id": 2}',
    b'{"id": 1}]}',
    b'{"id": 1},{}],"posts":[{"id": 2}',
    b'{"id": 1}],"more":[1',
    b'{"id": 1}],"posts":[{"id": 2}',
    b'{"id": 1,}',
    b"{'id': 1}",
    b'{"id": 1, "other": NaN}',
    b'{"id": 1, "text": "raw\nbreak"}',
    b'{"id": 1, "text": "a\t}',
    b'{"id": 1, "text": "\xff"}',
    b'{"id": "7"}',
    b'{"id": ""}',
    b'{"id": true}',
    b'{"id": 2.0}',
    b'{"id": 9223372036854775808}',
    b'{"id": 1, "like_count": "1.2k"}',
    b'{"id": 1, "retweet_count": [1]}',
    b'{"id": 1, "id": "x"}',
]
VALID_PAYLOADS = {
    b"{}": (None, None, None),
    b' {"user": 42, "id": -9223372036854775808}\n': (-(2**63), None, "42"),
    b'{"id": 1, "Text": "a", "client": {"text": "b"}, "error": "c"}': (1, None, None),
    b'{"id": 1, "text": "a", "text": "b", "user": "u", "user": null}': (1, "b", None),
    b'{"id": "x", "id": 2, "like_count": null}': (2, None, None),
    b'{"id": 1, "text": true, "user": [1,2]}': (1, "true", "[1,2]"),
    b'{"id": 1, "text": " \\ud83d\\udc4d\\n\\"", "user": ""}': (1, ' 👍\n"', ""),
    b'{"text": 12345678901234567890.25, "user":1e400}': (
        None,
        "12345678901234567890.25",
        "1e400",
    ),
    b'{"text": 2.5, "user": {"text":1.5}, "text": -1.50}': (
        None,
        "-1.50",
        '{"text":1.5}',
    ),
    b'{"text": [1.50,{"a":-1e400},"2.50",7]}': (
        None,
        '[1.50,{"a":-1e400},"2.50",7]',
        None,
    ),
    b'{"text": "[v1.50] \\\\", "us\\u0065r": 1E2, "id": 3}': (3, "[v1.50] \\", "1E2"),
    b'{"text": "1.5 \\"user\\": 2.50", "user": 2.50}': (
        None,
        '1.5 "user": 2.50',
        "2.50",
    ),
}


def parse_raw_payloads(spark, payloads):
    return parse_payloads(
        create_small_df(spark, list(enumerate(payloads)), "n int, payload binary")
    )


def mutate_randomly(seed_inputs, fragments, count):
    """Yield `count` fuzzed seed inputs, each with one to three small random edits."""
    rng = random.Random(1)
    for value in rng.choices(list(seed_inputs), k=count):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice(fragments)
                + value[pos + rng.choice([0, 1, 1, 2]) :]
            )
        yield value


def test_fuzzed_payload_parsing_matches_python_reference(spark):
    fragments = b'{ } [ ] , : " \\ 0 7 - . e null "id":5, ,"id":"x" ,"text":[{}] }] \xc3'.split()
    seed_inputs = [*VALID_PAYLOADS, *filter(None, CORRUPT_PAYLOADS)]
    payloads = list(
        mutate_randomly(seed_inputs, [*fragments, b"", b" ", b"\t", b"\x00"], 40_000)
    )
    expected = [
        (post is None, (post or {}).get("id")) for post in map(plain.decoded, payloads)
    ]
    assert sum(not corrupt for corrupt, _ in expected) > 1000
    actual = [
        row[1:]
        for row in rows(parse_raw_payloads(spark, payloads), "n", "corrupt", "id")
    ]
    assert [
        payload for payload, got, want in zip(payloads, actual, expected) if got != want
    ] == []


def test_fuzzed_timestamp_parsing_matches_python_reference(spark):
    texts = list(
        mutate_randomly(TIMESTAMP_CASES, [*"001236899", *"+-:.TZ \n", ""], 40_000)
    )
    expected = list(map(plain.instant, texts))
    assert sum(map(bool, expected)) > 1000
    actual = collect_in_id_order(
        make_texts_df(spark, texts), parse_timestamp(F.col("text"))
    )
    assert [
        text for text, got, want in zip(texts, actual, expected) if got != want
    ] == []


def test_parses_all_supported_timestamp_formats(spark):
    actual = collect_in_id_order(
        make_texts_df(spark, TIMESTAMP_CASES), parse_timestamp(F.col("text"))
    )
    assert actual == [utc(expected) for expected in TIMESTAMP_CASES.values()]


def test_invalid_timestamps_parse_to_null(spark):
    df = make_texts_df(spark, INVALID_TIMESTAMPS)
    assert rows(df.filter(parse_timestamp(F.col("text")).isNotNull())) == []


def test_dates_and_windows_use_utc_for_pre_epoch_timestamps(spark):
    df = make_posts_df(spark, (1, "", "", utc("1969-12-31 23:59:59.5")))
    assert collect_in_id_order(df, utc_date("posted_at")) == [date(1969, 12, 31)]
    assert collect_in_id_order(df, window_start("posted_at")) == [
        utc("1969-12-31 23:00")
    ]
    with pytest.raises(ValueError, match="whole number of seconds"):
        window_start("posted_at", timedelta(0))


def test_corrupt_payloads_are_flagged_and_have_null_fields(spark):
    actual = rows(
        parse_raw_payloads(spark, CORRUPT_PAYLOADS),
        "n",
        "payload",
        "corrupt",
        "id",
        "text",
        "like_count",
    )
    assert [row[1:] for row in actual] == [
        (payload, True, None, None, None) for payload in CORRUPT_PAYLOADS
    ]


def test_parses_valid_payloads(spark):
    actual = rows(
        parse_raw_payloads(spark, VALID_PAYLOADS),
        "n",
        "corrupt",
        "id",
        "text",
        "username",
    )
    assert [row[1:] for row in actual] == [
        (False, *fields) for fields in VALID_PAYLOADS.values()
    ]


def test_nested_decimal_preserves_precision_after_long_escaped_text(spark):
    text = '"1.0\n' * 50_000
    user = '{"score":12345678901234567890.25}'
    parsed = parse_raw_payloads(
        spark, [f'{{"text": {json.dumps(text)}, "user": {user}}}'.encode()]
    )
    assert rows(parsed, "text", "username") == [(text, user)]


def test_encode_post_preserves_nulls_and_precision(spark):
    post = make_posts_df(
        spark, (2**63 - 1, 'a"\n', None, utc("2024-03-01 12:00"), None, -1)
    )
    assert collect_in_id_order(post, encode_post()) == [
        '{"id":9223372036854775807,"text":"a\\"\\n","user":null,'
        '"timestamp":"2024-03-01T12:00:00.000000Z","like_count":null,"retweet_count":-1}'
    ]
