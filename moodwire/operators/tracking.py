"""Match posts to tracked keywords. Keywords match whole tokens, ignoring ASCII case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import explode_without_recompute
from moodwire.functions.text import ascii_lower, tokenize
from moodwire.operators.lookup import MAX_INLINE_WORDS, TokenLookup

# Keywords that the live capture tracks by default.
DEFAULT_KEYWORDS = "python,kafka,data"


def parse_keywords(keywords: Column) -> Column:
    """Parse a comma-separated list into an array of distinct, trimmed, lowercase keywords."""
    trimmed = F.transform(
        F.split(ascii_lower(keywords), ","), lambda keyword: F.trim(keyword)
    )
    return F.array_distinct(F.array_remove(trimmed, ""))


def filter_by_keywords(posts: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Return the posts whose text contains any of the comma-separated keywords."""
    return posts.filter(
        F.arrays_overlap(tokenize("text"), parse_keywords(F.lit(keywords)))
    )


class TrackRules:
    """Lookup that matches ``tokens`` against a rules table of ``rule_id`` and ``keywords``."""

    def __init__(self, rules: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        keywords = rules.select(
            "rule_id", F.explode(parse_keywords(F.col("keywords"))).alias("word")
        )
        rules_by_word = keywords.groupBy("word").agg(
            F.collect_set("rule_id").alias("value")
        )
        self._lookup = TokenLookup(rules_by_word, max_inline_words)

    def with_rule_ids(self, posts: DataFrame) -> DataFrame:
        """Add ``rule_ids``, the distinct rules that each post matches."""
        with_matches = self._lookup.attach(posts, "tokens", "rule_ids")
        rule_ids = F.flatten(F.array_compact("rule_ids"))
        return with_matches.withColumn("rule_ids", F.array_distinct(rule_ids))

    def route(self, posts: DataFrame) -> DataFrame:
        """Explode each post into one row per matching rule, adding ``rule_id``."""
        return explode_without_recompute(
            self.with_rule_ids(posts), "rule_ids", "rule_id"
        )

    def matched_keywords(self, posts: DataFrame) -> DataFrame:
        """Collect the sorted matching keywords per id and rule, across all rows with that id."""
        with_matches = self._lookup.attach(posts, "tokens", "rule_ids")
        token_rules = with_matches.select(
            "id", F.inline(F.arrays_zip("tokens", "rule_ids"))
        )
        matches = token_rules.select(
            "id", "tokens", F.explode("rule_ids").alias("rule_id")
        )
        keywords = F.array_join(F.sort_array(F.collect_set("tokens")), ",")
        return matches.groupBy("id", "rule_id").agg(keywords.alias("matched_keywords"))
