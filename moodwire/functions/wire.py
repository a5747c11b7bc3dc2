"""Serialization and parsing of the wire format: one JSON object per post.

``username`` is serialized as ``user``, and ``posted_at`` as an ISO 8601 string in ``timestamp``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KEYS = ("id", "like_count", "retweet_count")
_TEXT_KEYS = ("text", "user", "timestamp")

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches a double as formatted by the parser, alone or nested in an array or object.
_CONTAINS_DOUBLE_PATTERN = (
    r'(?s)\A(?:-?[0-9]+\.[0-9]|"-?Infinity"|[\[{].*?(?:[0-9]\.[0-9]|Infinity"))'
)
# From the previous match, captures non-numeric JSON (including whole strings), then a number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def encode_post(extra_keys: Sequence[str] = ()) -> Column:
    """Serialize the post columns as single-line JSON, including null fields."""
    fields = F.struct(
        "id",
        "text",
        F.col("username").alias("user"),
        F.col("posted_at").alias("timestamp"),
        "like_count",
        "retweet_count",
        *extra_keys,
    )
    return F.to_json(fields, _WRITE_OPTIONS)


def payload_text(payload: Column) -> Column:
    """Decode a payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_post(text: Column, extra_keys: Sequence[str] = ()) -> Column:
    """Parse a JSON payload into a struct of wire format fields, or return null if it is corrupt.

    A valid payload is exactly one JSON object whose numeric fields are 64-bit integers or null.
    Missing keys become null, unknown keys are ignored, and duplicate keys take the last value.
    Non-string values in text fields are read as their JSON text.
    """
    text_keys = (*_TEXT_KEYS, *extra_keys)
    text_fields = [f"{key} string" for key in text_keys]
    number_fields = [f"{key} bigint" for key in _NUMBER_KEYS]

    def extract_valid_post(parsed: Column) -> Column:
        has_valid_types = parsed.error.isNull() | _last_numbers_are_integers(
            text, text_fields
        )
        post = _preserve_decimal_precision(F.get(parsed.posts, 0), text, text_keys)
        return F.when(_is_fully_parsed(parsed, text) & has_valid_types, post)

    return _evaluate_once(
        _parse_wrapped_json(text, [*number_fields, *text_fields]), extract_valid_post
    )


def decode_post_lenient(text: Column) -> Column:
    """Like ``decode_post``, but accept digit strings as ids and set invalid counts to null."""
    text_fields = [f"{key} string" for key in _TEXT_KEYS]

    def int_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))

    def repair_post(texts: Column, numbers: Column) -> Column:
        id_type = F.schema_of_variant(numbers.id)
        id_str = numbers.id.try_cast("string")
        is_quoted = (id_type == "STRING") & id_str.rlike(r"\A[0-9]+\z")
        post_id = F.when(is_quoted, id_str.try_cast("bigint")).otherwise(
            int_or_null(numbers.id)
        )
        counts = (int_or_null(numbers[key]).alias(key) for key in _NUMBER_KEYS[1:])
        post = F.struct(
            post_id.alias("id"), *counts, *(texts[k].alias(k) for k in _TEXT_KEYS)
        )
        return F.when(
            post_id.isNotNull() | id_type.isNull() | (id_type == "VOID"), post
        )

    def extract_valid_post(parsed: Column) -> Column:
        texts = _preserve_decimal_precision(F.get(parsed.posts, 0), text, _TEXT_KEYS)
        numbers = _parse_wrapped_json(
            text, [f"{key} variant" for key in _NUMBER_KEYS]
        ).posts
        post = F.get(F.zip_with(F.array(texts), numbers, repair_post), 0)
        return F.when(
            _is_fully_parsed(parsed, text) & parsed.error.isNull() & texts.isNotNull(),
            post,
        )

    return _evaluate_once(_parse_wrapped_json(text, text_fields), extract_valid_post)


def _is_fully_parsed(parsed: Column, text: Column) -> Column:
    return (F.size(parsed.posts) == 1) & (
        ~text.contains("]") | _is_single_json_value(text)
    )


def _preserve_decimal_precision(
    post: Column, text: Column, keys: Sequence[str]
) -> Column:
    """Restore the original digits of decimal and scientific-notation numbers in text fields.

    The parser converts these numbers to doubles at any nesting depth. The few affected payloads are
    reparsed with every number quoted and wrapped in sentinels, which are then stripped.
    """
    has_double_by_key = {key: post[key].rlike(_CONTAINS_DOUBLE_PATTERN) for key in keys}
    sentinel = F.concat(F.lit("#"), F.xxhash64(text).cast("string"), F.lit("#"))
    replacement = F.concat(F.lit('$1"'), sentinel, F.lit("$2"), sentinel, F.lit('"'))
    sentinel_pattern = F.concat(F.lit('"?'), sentinel, F.lit('"?'))

    def restore(parsed: Column) -> Column:
        result = post
        for key, has_double in has_double_by_key.items():
            exact = F.regexp_replace(
                F.get(parsed.posts, 0)[key], sentinel_pattern, F.lit("")
            )
            result = result.withField(
                key, F.when(has_double, exact).otherwise(post[key])
            )
        return result

    quoted = F.regexp_replace(text, F.lit(_NEXT_NUMBER_PATTERN), replacement)
    reparsed = _evaluate_once(
        _parse_wrapped_json(quoted, [f"{key} string" for key in keys]), restore
    )
    return F.when(reduce(or_, has_double_by_key.values()), reparsed).otherwise(post)


def _parse_wrapped_json(text: Column, fields: Sequence[str]) -> Column:
    """Parse a payload wrapped in an array, since ``from_json`` ignores trailing content."""
    envelope = F.concat(F.lit('{"posts":['), text, F.lit("]}"))
    schema = f"posts array<struct<{', '.join(fields)}>>, error string"
    return F.from_json(envelope, schema, _READ_OPTIONS)


def _is_single_json_value(text: Column) -> Column:
    """Check that a payload is a single JSON value, in case a ``]`` closed the envelope early.

    Appends the payload's own hash as a sentinel it cannot forge, and expects it as the next element.
    """
    sentinel = F.xxhash64(text).cast("string")
    json_array = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(F.from_json(json_array, "array<string>", _READ_OPTIONS), 1) == sentinel


def _last_numbers_are_integers(text: Column, text_fields: Sequence[str]) -> Column:
    """Recheck a payload with a type error, since a duplicate key may override the bad value."""

    def check_types(parsed: Column) -> Column:
        post = F.get(parsed.posts, 0)
        types = F.array(*(F.schema_of_variant(post[key]) for key in _NUMBER_KEYS))
        all_int_or_null = F.forall(
            types, lambda name: name.isNull() | name.isin("BIGINT", "VOID")
        )
        return parsed.error.isNull() & all_int_or_null

    number_fields = [f"{key} variant" for key in _NUMBER_KEYS]
    return _evaluate_once(
        _parse_wrapped_json(text, [*number_fields, *text_fields]), check_types
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)
