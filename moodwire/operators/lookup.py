"""Match post tokens against a lookup table, such as the lexicon or the tracked keywords."""

import zlib
from collections import Counter
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import BROADCAST_ROWS

MAX_INLINE_WORDS = 50_000
MAX_INLINE_BYTES = 4 * 2**20
MAX_BROADCAST_BYTES = 64 * 2**20
_WORDS_PER_BUCKET = 2
_NUM_SALTS = 64


class TokenLookup:
    """Looks up each token's ``value`` in a table with a unique ``word`` key.

    A table within the size limits is inlined in the query plan as a literal. The lookup is then a
    plain projection that needs no shuffle or row key and supports streaming. Larger tables fall
    back to a join with the same result. That join cannot be used inside a SQL function or directly
    on a streaming DataFrame, so in those cases the table is inlined regardless of size.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._table = table.select("word", "value")
        self._entries = table.select(
            "word", F.to_json(F.create_map("word", "value")).alias("json")
        )
        self.value_type = table.schema["value"].dataType.simpleString()
        head_entries = self._entries.take(max_inline_words + 1)
        size_bytes = sum(len(entry.json.encode()) for entry in head_entries)
        self._is_small = (
            len(head_entries) <= max_inline_words and size_bytes <= MAX_INLINE_BYTES
        )
        if self._is_small:
            self._buckets = _bucket_entries(head_entries)

    def attach(self, posts: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with each token's value, or null if not found."""
        if self._is_small or posts.isStreaming:
            return posts.withColumn(output_col, F.expr(self.inline_sql(tokens_col)))
        return self._attach_by_join(posts, tokens_col, output_col)

    def inline_sql(self, tokens_sql: str) -> str:
        """Return a SQL expression that looks up a token array. Also usable in SQL functions."""
        buckets_json = (
            "["
            + ",".join("{" + ",".join(bucket) + "}" for bucket in self._buckets)
            + "]"
        )
        json_schema = f"array<map<string, {self.value_type}>>"
        buckets_sql = (
            f"from_json({sql_string(buckets_json)}, {sql_string(json_schema)})"
        )
        bucket_index_sql = (
            f"CAST(crc32(CAST(token AS BINARY)) % {len(self._buckets)} AS INT)"
        )
        return f"transform({tokens_sql}, token -> {buckets_sql}[{bucket_index_sql}][token])"

    @cached_property
    def _buckets(self) -> list[list[str]]:
        return _bucket_entries(self._entries.collect())

    @cached_property
    def _fits_a_broadcast(self) -> bool:
        n_words, size_bytes = self._entries.agg(
            F.count("*"), F.sum(F.octet_length("json"))
        ).first()
        return n_words <= BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES

    def _attach_by_join(
        self, posts: DataFrame, tokens_col: str, output_col: str
    ) -> DataFrame:
        # Materialize so both sides of the final join see the same row ids, even after a retry.
        keyed_posts = materialize(
            posts.withColumn("_row", F.monotonically_increasing_id())
        )
        words = keyed_posts.select(
            "_row", F.posexplode(tokens_col).alias("position", "word")
        )
        if self._fits_a_broadcast:
            joined = words.join(F.broadcast(self._table), "word", "left")
        else:
            joined = salted_join(
                words, self._table, "word", spread_by="_row", how="left"
            )
        ordered_values = F.sort_array(F.collect_list(F.struct("position", "value")))[
            "value"
        ]
        values_by_row = joined.groupBy("_row").agg(ordered_values.alias(output_col))
        enriched = keyed_posts.join(values_by_row, "_row", "left").drop("_row")
        return enriched.withColumn(output_col, F.coalesce(output_col, F.array()))


def _bucket_entries(entries: list[Row]) -> list[list[str]]:
    """Hash entries into buckets of JSON key-value pairs by the CRC32 of each word.

    Spark map lookups are linear scans. Using many small maps instead of one large map keeps
    lookup time constant regardless of the number of words.
    """
    if duplicates := [
        word for word, n in Counter(word for word, _ in entries).items() if n > 1
    ]:
        raise ValueError(f"a word may stand only once in the table: {duplicates[:10]}")
    buckets = [[] for _ in range(len(entries) // _WORDS_PER_BUCKET + 1)]
    for word, entry_json in sorted(entries):
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(entry_json[1:-1])
    return buckets


def salted_join(
    df: DataFrame, table: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a table too large to broadcast, salting the join key to mitigate skew."""
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [join_key, "_salt"], how).drop("_salt")


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaped to prevent ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
