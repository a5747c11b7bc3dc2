"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reimplement the library's logic independently, using joins and decimal arithmetic, so the
two implementations are unlikely to share a bug.
"""

URL_PATTERN = r"(?:https?://|www\.)[^\s\p{Z}\x0b\x1c-\x1f\x85]+"
NAME_PATTERN = r"([\p{L}\p{N}_]+)"
POST_COLUMNS_SQL = "id, text, username, posted_at, like_count, retweet_count"
ENRICHED_COLUMNS_SQL = (
    "id, text, clean_text, len(tokens)::INT AS token_count, username, posted_at, like_count, "
    "retweet_count, polarity, subjectivity, label"
)
CONSTRAINT_VIOLATION_CASES = """
    WHEN id IS NULL THEN 'missing_id'
    WHEN text IS NULL THEN 'missing_text'
    WHEN length(username) > 64 THEN 'username_too_long'
"""


def strip_urls_sql(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '{URL_PATTERN}', ' ', 'g')"


def clean_text_sql(text: str) -> str:
    without_mentions = (
        f"regexp_replace({strip_urls_sql(text)}, '@{NAME_PATTERN}', ' ', 'g')"
    )
    return (
        f"lower(trim(regexp_replace({without_mentions}, '[^a-zA-Z0-9'']+', ' ', 'g')))"
    )


def tokens(text: str) -> str:
    return f"regexp_extract_all({clean_text_sql(text)}, '[^ ]+')"


def unicode_lower(text: str) -> str:
    """Lowercase text, expanding dotted capital I to two characters (DuckDB only maps 1:1)."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def rounded_mean(total: str, count: str) -> str:
    """Divide an exact decimal total by a count, rounding half away from zero to four places."""
    scaled = f"(({total}) * 100000)::HUGEINT"
    return f"(sign({scaled}) * ((abs({scaled}) + 5 * ({count})) // (10 * nullif({count}, 0)))) / 1e4"


def mean_of(score: str) -> str:
    return rounded_mean(f"sum({score}::DECIMAL(9, 4))", "count(*)")


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def floor_timestamp(timestamp: str, minutes: int = 60) -> str:
    window_seconds = minutes * 60
    return (
        f"to_timestamp(floor(epoch({timestamp}) / {window_seconds}) * {window_seconds})"
    )


def label_of(
    polarity: str, lower_threshold: str = "-0.1", upper_threshold: str = "0.1"
) -> str:
    return (
        f"CASE WHEN {polarity} > {upper_threshold} THEN 'positive' "
        f"WHEN {polarity} < {lower_threshold} THEN 'negative' ELSE 'neutral' END"
    )


def scoring_ctes(name: str, source: str, lexicon: str = "lexicon") -> str:
    """Build the CTEs that enrich the rows of ``source``, with the final CTE called ``name``."""
    return f"""
    {name}_rows AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_key,
               {clean_text_sql("text")} AS clean_text, {tokens("text")} AS tokens
        FROM {source}
    ),
    {name}_words AS (
        SELECT row_key, word, kind, polarity, subjectivity,
               lag(kind) OVER in_post AS kind_before,
               lag(kind, 2) OVER in_post AS kind_two_before,
               lag(intensity) OVER in_post AS intensity_before
        FROM (
            SELECT row_key, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS word_place
            FROM {name}_rows
        )
        LEFT JOIN {lexicon} USING (word)
        WINDOW in_post AS (PARTITION BY row_key ORDER BY word_place)
    ),
    {name}_hits AS (
        SELECT row_key, word,
               coalesce(kind_before = 'modifier', false) AS modified,
               coalesce(if(modified, kind_two_before, kind_before) = 'negator', false) AS negated,
               if(modified, coalesce(intensity_before, 1), 1)::DECIMAL(5, 2) AS factor,
               greatest(-1, least(1, coalesce(polarity, 0) * factor))::DECIMAL(9, 4)
                   * if(negated, -0.5, 1.0) AS hit_polarity,
               greatest(0, least(1, coalesce(subjectivity, 0) * factor)) AS hit_subjectivity
        FROM {name}_words
        WHERE kind = 'term'
    ),
    {name}_means AS (
        SELECT row_key,
               {rounded_mean("sum(hit_polarity)", "count(*)")} AS mean_polarity,
               {rounded_mean("sum(hit_subjectivity)", "count(*)")} AS mean_subjectivity
        FROM {name}_hits
        GROUP BY row_key
    ),
    {name} AS (
        SELECT {name}_rows.*,
               coalesce(mean_polarity, 0) AS polarity,
               coalesce(mean_subjectivity, 0) AS subjectivity,
               {label_of("mean_polarity")} AS label
        FROM {name}_rows LEFT JOIN {name}_means USING (row_key)
    )"""


def rule_matches_cte(name: str, source: str) -> str:
    """Build a CTE that repeats each row of a ``scoring_ctes`` source once per matching rule."""
    return f"""
    {name} AS (
        SELECT * FROM {source} JOIN (
            SELECT DISTINCT row_key, rule_id
            FROM (SELECT row_key, unnest(tokens) AS keyword FROM {source})
            JOIN ({KEYWORDS}) USING (keyword)
        ) USING (row_key)
    )"""


def is_integer(key: str) -> str:
    json_type = f"coalesce(json_type(body, '$.{key}'), 'NULL')"
    fits_bigint = f"TRY_CAST(body ->> '$.{key}' AS BIGINT) IS NOT NULL"
    return f"({json_type} = 'NULL' OR ({json_type} IN ('BIGINT', 'UBIGINT') AND {fits_bigint}))"


SUMMARY_AGGREGATES = f"count(*) AS total, {mean_of('polarity')} AS avg_polarity"
SENTIMENT_AGGREGATES = f"""
    count(*) AS total,
    {count_where("label = 'positive'")} AS positive_posts,
    {count_where("label = 'neutral'")} AS neutral_posts,
    {count_where("label = 'negative'")} AS negative_posts,
    {mean_of("polarity")} AS avg_polarity
"""

KEYWORDS = """
    SELECT rule_id,
           translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS keyword
    FROM (SELECT rule_id, unnest(string_split(keywords, ',')) AS piece FROM track_rules)
"""

ARCHIVE_CTE = """
    archive AS (
        SELECT * FROM raw_posts
        WHERE id IS NOT NULL AND text IS NOT NULL AND coalesce(length(username), 0) <= 64
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY posted_at, text, username, like_count, retweet_count
        ) = 1
    )"""
STORED_CTE = f"{ARCHIVE_CTE}, {scoring_ctes('stored_posts', 'archive')}"

MESSAGES_CTE = rf"""
    bodies AS (
        SELECT *, try(decode(payload)) AS decoded, if(json_valid(decoded), decoded, NULL) AS body
        FROM post_messages
    ),
    objects AS (
        SELECT *, if(json_type(body) = 'OBJECT' AND {is_integer("id")}
                     AND {is_integer("like_count")} AND {is_integer("retweet_count")},
                     body, NULL) AS post
        FROM bodies
    ),
    fields AS (
        SELECT partition_id, msg_offset, received_at, payload, post IS NULL AS corrupt,
               (post ->> '$.id')::BIGINT AS id,
               post ->> '$.text' AS text,
               post ->> '$.user' AS username,
               post ->> '$.timestamp' AS time_text,
               (post ->> '$.like_count')::BIGINT AS like_count,
               (post ->> '$.retweet_count')::BIGINT AS retweet_count,
               regexp_extract(
                   time_text,
                   '^(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{{1,6}})?)'
                       || '(?:([+-])(\d\d)(?::?([0-5]\d))?)?Z?$',
                   ['clock', 'side', 'hh', 'mm']
               ) AS parts,
               if(parts['side'] = '-', -1, 1) * (60 * coalesce(TRY_CAST(parts['hh'] AS BIGINT), 0)
                   + coalesce(TRY_CAST(parts['mm'] AS BIGINT), 0)) AS offset_minutes
        FROM objects
    ),
    messages AS (
        SELECT * EXCLUDE (parts, offset_minutes),
               if(abs(offset_minutes) <= 18 * 60, make_timestamptz(
                   epoch_us(TRY_CAST(parts['clock'] AS TIMESTAMP)) - offset_minutes * 60000000
               ), NULL) AS posted_at,
               CASE WHEN corrupt THEN 'corrupt' {CONSTRAINT_VIOLATION_CASES} END AS reason
        FROM fields
    ),
    first_messages AS (
        SELECT * FROM messages WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY received_at, partition_id, msg_offset
        ) = 1
    )"""
INGESTED_CTE = f"{MESSAGES_CTE}, {scoring_ctes('ingested', 'first_messages')}"

DELIVERIES_CTE = f"""
    deliveries AS (
        SELECT id, text, coalesce(nullif(nullif(author_id, ''), '0'), 'unknown') AS username,
               coalesce(created_at, received_at) AS posted_at,
               NULL::BIGINT AS like_count, NULL::BIGINT AS retweet_count, received_at
        FROM tweets
    ),
    captured AS (
        SELECT * FROM deliveries WHERE list_has_any({tokens("text")}, ['python', 'kafka', 'data'])
    )"""
FEED_CTE = f"{DELIVERIES_CTE}, {scoring_ctes('feed', 'deliveries')}"

UNKNOWN_WORDS_CTE = """
    post_words AS (SELECT DISTINCT id, label, unnest(tokens) AS word FROM stored_posts),
    unknown_words AS (SELECT * FROM post_words ANTI JOIN lexicon USING (word))"""
