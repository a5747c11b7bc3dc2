from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer

from moodwire.functions.text import (
    clean_text,
    hashtags,
    mentions,
    tokenize_raw,
    tokenize,
)
from tests import plain
from tests.helpers import collect_in_id_order, make_texts_df

CLEANING_CASES = {
    None: "",
    "": "",
    "!!!": "",
    "LOVE it!! https://t.example/x #Happy @sam_1": "love it happy",
    "HTTP://A.COM/x": "http a com x",
    "awww.nice day": "a day",
    "www. alone": "www alone",
    "mail me@site.example": "mail me example",
    "@http://a.b/c ok": "ok",
    "@samwww.a.b/c ok": "ok",
    "don't": "don't",
    "don\u2019t": "don t",
    "café naïve": "caf na ve",
    "@joséx hi": "hi",
    "http://a.b\u00a0good": "good",
    "http://a\x1cb": "b",
    "http://a\u200bb": "",
    "a_b 3.5": "a b 3 5",
    "\t'good'\n:)": "'good'",
    "\u212aafka \u0130t": "afka t",
}
PIECES = [
    *"aZ9'_@#. \t\n\x1f\x85\u00a0\u2028\u200bé½\u0301\u212a👍",
    "http://",
    "https://",
    "www.",
]
texts = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=60
)


def test_clean_text(spark):
    assert collect_in_id_order(
        make_texts_df(spark, CLEANING_CASES), clean_text("text")
    ) == list(CLEANING_CASES.values())


@settings(max_examples=10, deadline=None, database=None)
@given(texts)
def test_tokens_match_reference_and_cleaning_is_idempotent(spark, texts):
    df = make_texts_df(spark, texts)
    expected = [plain.tokens(text) for text in texts]
    assert collect_in_id_order(df, tokenize("text")) == expected
    assert collect_in_id_order(df, tokenize(clean_text("text"))) == expected


def test_long_text_is_tokenized_without_truncation(spark):
    text = "word " * 50_000 + "!" * 50_000 + "www." + "x" * 50_000 + " last"
    [tokens] = collect_in_id_order(make_texts_df(spark, [text]), tokenize("text"))
    assert tokens == ["word"] * 50_000 + ["last"]


def test_hashtags_and_mentions_are_deduplicated_and_ignore_urls(spark):
    df = make_texts_df(
        spark, ["#Fun a#FUN #É_1 # http://x/#no/@no me@Site.example @site", None]
    )
    assert collect_in_id_order(df, hashtags("text")) == [["fun", "é_1"], []]
    assert collect_in_id_order(df, mentions("text")) == [["site"], []]


def test_tokenize_raw_matches_mllib_tokenizer(spark):
    texts = ["", " \t", " A  b\r\n", "É\u00a0x\x0by", "ΟΔΟΣ \u0130", "@Sam http://x !"]
    df = make_texts_df(spark, texts)
    expected = collect_in_id_order(
        Tokenizer(inputCol="text", outputCol="words").transform(df), "words"
    )
    assert (
        collect_in_id_order(df, tokenize_raw("text"))
        == expected
        == list(map(plain.raw_words, texts))
    )
    assert collect_in_id_order(make_texts_df(spark, [None]), tokenize_raw("text")) == [
        []
    ]
