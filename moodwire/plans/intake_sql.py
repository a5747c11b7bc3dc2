"""DuckDB reference SQL for the intake queries."""

from moodwire.plans.shared_sql import (
    CONSTRAINT_VIOLATION_CASES,
    DELIVERIES_CTE,
    KEYWORDS,
    MESSAGES_CTE,
    POST_COLUMNS_SQL,
    count_where,
    tokens,
    utc_date,
)

PARSED_MESSAGES = f"WITH {MESSAGES_CTE} SELECT partition_id, msg_offset, corrupt, {POST_COLUMNS_SQL} FROM messages"

POST_TIMES = f"""
    WITH {MESSAGES_CTE}
    SELECT partition_id, msg_offset, time_text, posted_at FROM messages WHERE NOT corrupt
"""

QUARANTINED_MESSAGES = f"""
    WITH {MESSAGES_CTE}
    SELECT partition_id, msg_offset, reason, octet_length(payload) AS payload_bytes
    FROM messages
    WHERE reason IS NOT NULL
"""

REJECTED_POSTS = f"""
    SELECT {POST_COLUMNS_SQL}, CASE {CONSTRAINT_VIOLATION_CASES} END AS reason FROM raw_posts WHERE reason IS NOT NULL
"""

NORMALIZED_TWEETS = f"WITH {DELIVERIES_CTE} SELECT {POST_COLUMNS_SQL} FROM deliveries"

RULE_MATCHES = f"""
    SELECT id, rule_id, string_agg(DISTINCT keyword, ',' ORDER BY keyword) AS matched_keywords
    FROM (SELECT id, unnest({tokens("text")}) AS keyword FROM tweets)
    JOIN ({KEYWORDS}) USING (keyword)
    GROUP BY id, rule_id
"""

DUPLICATE_IDS = f"""
    SELECT id, count(*) AS copies, count(DISTINCT row({POST_COLUMNS_SQL})) AS versions,
           count(DISTINCT text) AS texts, versions > 1 AS conflicting
    FROM raw_posts
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING count(*) > 1
"""

OFFSET_GAPS = f"""
    SELECT partition_id, count(*) AS messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           coalesce(sum(gap), 0)::BIGINT AS missing, {count_where("gap > 0")} AS gaps,
           coalesce(max(gap), 0) AS longest_gap
    FROM (
        SELECT partition_id, msg_offset,
               msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset)
                   AS gap
        FROM post_messages
    )
    GROUP BY partition_id
"""

ARRIVAL_DELAYS = f"""
    WITH {MESSAGES_CTE}
    SELECT {utc_date("received_at")} AS received_date, count(*) AS messages,
           {count_where("delay IS NULL")} AS untimed,
           {count_where("delay < 0")} AS early,
           {count_where("delay >= 0 AND delay <= 60000000")} AS within_minute,
           {count_where("delay > 60000000 AND delay <= 3600000000")} AS within_hour,
           {count_where("delay > 3600000000")} AS over_hour,
           max(delay) AS max_delay_micros
    FROM (SELECT *, epoch_us(received_at) - epoch_us(posted_at) AS delay FROM messages)
    WHERE reason IS NULL
    GROUP BY 1
"""
