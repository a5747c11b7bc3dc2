"""DuckDB reference SQL for the expected results of the storage queries."""

from moodwire.plans.shared_sql import (
    ENRICHED_COLUMNS_SQL,
    INGESTED_CTE,
    MESSAGES_CTE,
    POST_COLUMNS_SQL,
    STORED_CTE,
    count_where,
    scoring_ctes,
)

STORED_POSTS = f"WITH {STORED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM stored_posts"

NEGATIVE_SLICE = f"""
    WITH {STORED_CTE}
    SELECT {POST_COLUMNS_SQL}, polarity, subjectivity, label
    FROM stored_posts
    WHERE label = 'negative'
      AND posted_at >= TIMESTAMPTZ '2024-02-16 12:00:00+00'
      AND posted_at < TIMESTAMPTZ '2024-03-01 06:00:00+00'
"""

MERGED_POSTS = f"""
    WITH {STORED_CTE}, {INGESTED_CTE}
    SELECT id, 'archive' AS origin, text, username, posted_at, polarity, label FROM stored_posts
    UNION ALL
    SELECT id, 'topic', text, username, posted_at, polarity, label
    FROM ingested ANTI JOIN archive USING (id)
"""

RESCORED_POSTS = f"""
    WITH {STORED_CTE}, {scoring_ctes("later", "archive", "revised_lexicon")}
    SELECT id, later.polarity, later.subjectivity, later.label, earlier.label AS old_label,
           later.polarity <> earlier.polarity OR later.subjectivity <> earlier.subjectivity
               AS changed
    FROM stored_posts AS earlier JOIN later USING (id)
"""

RECONCILED_COUNTS = f"""
    WITH {MESSAGES_CTE}
    SELECT count(*) AS sent, count(reason) AS rejected,
           {count_where("reason IS NULL")} - (SELECT count(*) FROM first_messages) AS duplicates,
           (SELECT count(*) FROM first_messages) AS stored_posts, true AS balanced
    FROM messages
"""
