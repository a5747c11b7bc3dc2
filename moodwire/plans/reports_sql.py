"""DuckDB reference SQL for the report queries."""

from moodwire.plans.shared_sql import (
    SENTIMENT_AGGREGATES,
    NAME_PATTERN,
    STORED_CTE,
    SUMMARY_AGGREGATES,
    UNKNOWN_WORDS_CTE,
    count_where,
    floor_timestamp,
    mean_of,
    rounded_mean,
    rule_matches_cte,
    unicode_lower,
    utc_date,
    strip_urls_sql,
)

_TIMESTAMPED_CTE = f"""
    {STORED_CTE},
    timed AS (
        SELECT *, {utc_date("posted_at")} AS post_date, {floor_timestamp("posted_at")} AS window_start
        FROM stored_posts
        WHERE posted_at IS NOT NULL
    )"""


def _prefixed_names_sql(prefix: str, column: str) -> str:
    return f"""
        SELECT DISTINCT id, username, polarity, label, {unicode_lower("found")} AS {column}
        FROM (
            SELECT *, unnest(regexp_extract_all({strip_urls_sql("text")}, '{prefix}{NAME_PATTERN}', 1)) AS found
            FROM stored_posts
        )"""


LABEL_SUMMARY = f"WITH {STORED_CTE} SELECT label, {SUMMARY_AGGREGATES} FROM stored_posts GROUP BY label"

TABLE_AND_VIEW_TOTALS = f"""
    SELECT *, total AS view_total, avg_polarity AS view_avg_polarity,
           sum(total) OVER ()::BIGINT AS all_posts
    FROM ({LABEL_SUMMARY})
"""

PREVIEW = f"""
    WITH {STORED_CTE}
    SELECT id, clean_text, replace(clean_text, ' ', ',') AS tokens, label
    FROM stored_posts
    ORDER BY id
    LIMIT 10
"""

HOURLY_SUMMARY = f"""
    WITH {_TIMESTAMPED_CTE}
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, label, {SUMMARY_AGGREGATES}
    FROM timed
    GROUP BY window_start, label
"""

DAILY_TREND = f"""
    WITH {_TIMESTAMPED_CTE},
    days AS (
        SELECT post_date, {SENTIMENT_AGGREGATES}, sum(polarity::DECIMAL(9, 4)) AS polarity_sum
        FROM timed
        GROUP BY post_date
    )
    SELECT * EXCLUDE (polarity_sum),
           {rounded_mean("sum(polarity_sum) OVER seven_days", "sum(total) OVER seven_days")}
               AS week_avg_polarity,
           (avg_polarity::DECIMAL(9, 4) - max(avg_polarity::DECIMAL(9, 4)) OVER eve)::DOUBLE
               AS day_change
    FROM days
    WINDOW seven_days AS (ORDER BY post_date RANGE INTERVAL 6 DAYS PRECEDING),
           eve AS (
               ORDER BY post_date
               RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           )
"""

NEGATIVE_SPIKES = f"""
    WITH {_TIMESTAMPED_CTE},
    hours AS (
        SELECT window_start, count(*) AS total,
               {count_where("label = 'negative'")} AS negative_posts
        FROM timed
        GROUP BY window_start
    )
    SELECT *, sum(total) OVER day_before::BIGINT AS base_total,
           sum(negative_posts) OVER day_before::BIGINT AS base_negative
    FROM hours
    WINDOW day_before AS (
        ORDER BY epoch(window_start) RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING
    )
    QUALIFY total >= 10 AND negative_posts * base_total > 2 * base_negative * total
"""

RULE_DAILY_SENTIMENT = f"""
    WITH {_TIMESTAMPED_CTE}, {rule_matches_cte("matches", "timed")}
    SELECT rule_id, post_date, {SENTIMENT_AGGREGATES}, count(*) / any_value(day_total) AS day_share
    FROM matches
    JOIN (SELECT post_date, count(*) AS day_total FROM timed GROUP BY post_date) USING (post_date)
    GROUP BY rule_id, post_date
"""

AUTHOR_PROFILES = f"""
    WITH {STORED_CTE}
    SELECT username, {SENTIMENT_AGGREGATES}, {mean_of("subjectivity")} AS avg_subjectivity,
           min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
    FROM stored_posts
    WHERE username IS NOT NULL
    GROUP BY username
"""

HASHTAG_SENTIMENT = f"""
    WITH {STORED_CTE}
    SELECT hashtag, {SENTIMENT_AGGREGATES} FROM ({_prefixed_names_sql("#", "hashtag")}) GROUP BY hashtag
"""

MENTION_SENTIMENT = f"""
    WITH {STORED_CTE}
    SELECT account, {SENTIMENT_AGGREGATES}, count(DISTINCT username) AS authors
    FROM ({_prefixed_names_sql("@", "account")})
    GROUP BY account
"""

ENGAGEMENT = f"""
    WITH {STORED_CTE}
    SELECT label, count(*) AS total,
           coalesce(sum(liked), 0)::BIGINT AS likes,
           coalesce(sum(retweeted), 0)::BIGINT AS retweets,
           avg(liked) AS avg_likes, avg(retweeted) AS avg_retweets,
           {rounded_mean("sum(liked * polarity::DECIMAL(9, 4))", "sum(liked)")} AS liked_polarity
    FROM (
        SELECT *, if(like_count >= 0, like_count, NULL) AS liked,
               if(retweet_count >= 0, retweet_count, NULL) AS retweeted
        FROM stored_posts
    )
    GROUP BY label
"""

MOST_LIKED_POSTS = f"""
    WITH {_TIMESTAMPED_CTE}
    SELECT post_date, label,
           row_number() OVER (PARTITION BY post_date, label ORDER BY like_count DESC, id)::INT
               AS place,
           id, text, like_count, polarity
    FROM timed
    WHERE like_count IS NOT NULL
    QUALIFY place <= 5
"""

TYPICAL_WORDS = f"""
    WITH {STORED_CTE}, {UNKNOWN_WORDS_CTE},
    shares AS (
        SELECT label, word AS token, sum(count(*)) OVER (PARTITION BY word)::BIGINT AS posts,
               count(*) AS label_posts, label_posts / posts AS label_share
        FROM unknown_words
        GROUP BY label, word
    )
    SELECT label,
           row_number() OVER (
               PARTITION BY label ORDER BY label_share DESC, label_posts DESC, token
           )::INT AS place,
           token, posts, label_posts, label_share
    FROM shares
    WHERE posts >= 10
    QUALIFY place <= 25
"""
