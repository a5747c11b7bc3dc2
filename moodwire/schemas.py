"""Explicit schemas for the inputs and the posts table. Schema inference is never used."""

LABELS = ("negative", "neutral", "positive")
PROBABILITY_COLUMNS = tuple(f"p_{label}" for label in LABELS)
MAX_USERNAME_LENGTH = 64

POST_COLUMNS = ("id", "text", "username", "posted_at", "like_count", "retweet_count")
SCORE_COLUMNS = ("polarity", "subjectivity", "label")
ENRICHED_COLUMNS = (
    "id",
    "text",
    "clean_text",
    "tokens",
    "username",
    "posted_at",
    "like_count",
    "retweet_count",
    *SCORE_COLUMNS,
)

POST_SCHEMA = (
    "id bigint, text string, username string, posted_at timestamp, "
    "like_count bigint, retweet_count bigint"
)
LABELLED_POST_SCHEMA = f"{POST_SCHEMA}, expected_label string"
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, received_at timestamp, payload binary"
)
TWEET_SCHEMA = "id bigint, text string, author_id string, created_at timestamp, received_at timestamp"
LEXICON_SCHEMA = (
    "word string, kind string, polarity decimal(3,2), subjectivity decimal(3,2), "
    "intensity decimal(3,2)"
)
TRACK_RULE_SCHEMA = "rule_id bigint, keywords string"
ENRICHED_POST_SCHEMA = (
    "id bigint, text string, clean_text string, tokens array<string>, username string, "
    "posted_at timestamp, like_count bigint, retweet_count bigint, "
    "polarity double, subjectivity double, label string"
)
