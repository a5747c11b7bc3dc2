"""DuckDB reference SQL that computes the final results of the streaming queries in batch."""

from moodwire.plans.shared_sql import (
    DELIVERIES_CTE,
    ENRICHED_COLUMNS_SQL,
    FEED_CTE,
    INGESTED_CTE,
    MESSAGES_CTE,
    POST_COLUMNS_SQL,
    SUMMARY_AGGREGATES,
    count_where,
    floor_timestamp,
    is_integer,
    mean_of,
    rule_matches_cte,
    scoring_ctes,
    utc_date,
)

INGESTED_POSTS = f"WITH {INGESTED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM ingested"

INGESTED_WITH_TOKENS = f"""
    WITH {INGESTED_CTE}
    SELECT id, text, clean_text, coalesce(array_to_string(tokens, ','), '') AS tokens, username,
           posted_at, like_count, retweet_count, polarity, subjectivity, label
    FROM ingested
"""

# Repair and re-serialise each quarantined JSON object, then parse it like any other message.
RECOVERY_RECONCILIATION = f"""
    WITH first_reading AS MATERIALIZED (
        WITH {MESSAGES_CTE}
        SELECT messages.*, body FROM messages JOIN bodies USING (partition_id, msg_offset)
    ),
    rewritten AS (
        SELECT partition_id, msg_offset, received_at,
               if(json_type(body) = 'OBJECT', encode(json_object(
                   'id', if(regexp_full_match(body ->> '$.id', '[0-9]+'),
                            to_json(TRY_CAST(body ->> '$.id' AS BIGINT)),
                            json_extract(body, '$.id')),
                   'text', body ->> '$.text',
                   'user', if(length(body ->> '$.user') <= 64, body ->> '$.user', NULL),
                   'timestamp', body ->> '$.timestamp',
                   'like_count',
                   if({is_integer("like_count")}, json_extract(body, '$.like_count'), NULL),
                   'retweet_count',
                   if({is_integer("retweet_count")}, json_extract(body, '$.retweet_count'), NULL)
               )::VARCHAR), NULL) AS payload
        FROM first_reading
        WHERE reason IS NOT NULL
    ),
    {MESSAGES_CTE.replace("post_messages", "rewritten")},
    new_posts AS (
        FROM first_messages ANTI JOIN (FROM first_reading WHERE reason IS NULL) USING (id)
    ),
    {scoring_ctes("added", "new_posts")},
    verdicts AS (
        SELECT partition_id, msg_offset, first_reading.reason, messages.reason IS NULL AS is_valid
        FROM messages JOIN first_reading USING (partition_id, msg_offset)
    )
    SELECT partition_id, msg_offset, verdicts.reason,
           CASE WHEN NOT is_valid THEN 'rejected' WHEN id IS NULL THEN 'duplicate' ELSE 'added' END
               AS outcome,
           {POST_COLUMNS_SQL}, polarity, subjectivity, label
    FROM verdicts LEFT JOIN added USING (partition_id, msg_offset)
"""

POSTS_BY_RUN = f"""
    WITH {INGESTED_CTE}
    SELECT id, partition_id, msg_offset, polarity, label,
           if(received_at < TIMESTAMPTZ '2024-02-26 00:00:00+00', 1, 2) AS run_number
    FROM ingested
"""

DAILY_LEDGER = f"""
    WITH {MESSAGES_CTE},
    days AS (
        SELECT {utc_date("received_at")} AS received_date, count(*) AS messages,
               count(is_first) AS written,
               {count_where("reason IS NULL AND is_first IS NULL")} AS duplicates,
               count(reason) AS rejected
        FROM messages
        LEFT JOIN (SELECT partition_id, msg_offset, true AS is_first FROM first_messages)
            USING (partition_id, msg_offset)
        GROUP BY 1
    )
    SELECT *, sum(written) OVER (ORDER BY received_date)::BIGINT AS written_so_far FROM days
"""

RUNNING_SUMMARY = f"WITH {INGESTED_CTE} SELECT label, {SUMMARY_AGGREGATES} FROM ingested GROUP BY label"

HOURLY_SUMMARY = f"""
    WITH {INGESTED_CTE}
    SELECT {floor_timestamp("posted_at")} AS window_start, label, {SUMMARY_AGGREGATES}
    FROM ingested
    WHERE posted_at IS NOT NULL
    GROUP BY 1, 2
"""

NEGATIVE_ALERTS = f"""
    WITH {INGESTED_CTE}, {rule_matches_cte("matches", "ingested")},
    running AS (
        SELECT rule_id, window_start, received_at AS alert_at, count(*) OVER so_far AS total,
               {count_where("label = 'negative'")} OVER so_far AS negative_posts
        FROM (SELECT *, {floor_timestamp("received_at")} AS window_start FROM matches)
        WINDOW so_far AS (PARTITION BY rule_id, window_start ORDER BY received_at)
    )
    SELECT * FROM running
    WHERE negative_posts >= 3 AND 2 * negative_posts > total
    QUALIFY row_number() OVER (PARTITION BY rule_id, window_start ORDER BY alert_at) = 1
"""

CAPTURED_POSTS = f"WITH {DELIVERIES_CTE} SELECT {POST_COLUMNS_SQL} FROM captured"

FIRST_CAPTURED_POSTS = f"""
    WITH {DELIVERIES_CTE}
    SELECT row_number() OVER (ORDER BY received_at, id, text, username, posted_at)::INT AS place,
           {POST_COLUMNS_SQL}
    FROM captured
    QUALIFY place <= 1000
"""

LIVE_SUMMARY = f"""
    WITH {DELIVERIES_CTE},
    first_deliveries AS (
        SELECT * FROM captured WHERE length(username) <= 64
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, text) = 1
    ),
    {scoring_ctes("live", "first_deliveries")}
    SELECT label, {SUMMARY_AGGREGATES} FROM live GROUP BY label
"""

SLIDING_RULE_WINDOWS = f"""
    WITH {FEED_CTE}, {rule_matches_cte("matches", "feed")}
    SELECT rule_id, {floor_timestamp("posted_at", 15)} - to_minutes(back) AS window_start,
           count(*) AS total, {count_where("label = 'negative'")} AS negative_posts,
           {mean_of("polarity")} AS avg_polarity
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM matches)
    GROUP BY 1, 2
"""

CLOSED_WINDOWS = f"""
    WITH {FEED_CTE}
    SELECT window_start, label, {SUMMARY_AGGREGATES}
    FROM (
        SELECT *, {floor_timestamp("posted_at")} AS window_start,
               window_start + INTERVAL 70 MINUTES AS closing
        FROM feed
    )
    WHERE received_at < closing AND closing <= (SELECT max(received_at) FROM tweets)
    GROUP BY 1, 2
"""

ARRIVAL_SUMMARY = f"""
    WITH {FEED_CTE}
    SELECT {floor_timestamp("received_at")} AS window_start, label, {SUMMARY_AGGREGATES} FROM feed GROUP BY 1, 2
"""
