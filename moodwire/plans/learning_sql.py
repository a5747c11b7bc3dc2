"""DuckDB reference SQL for the only learning query that has a SQL equivalent."""

from moodwire.plans.shared_sql import unicode_lower

RAW_WORDS = rf"""
    SELECT id, (generate_subscripts(words, 1) - 1)::INT AS word_index, unnest(words) AS word
    FROM (
        SELECT id, text,
               rtrim(regexp_replace({unicode_lower("text")}, '[\t\n\x0b\f\r]', ' ', 'g'), ' ')
                   AS spaced,
               string_split(spaced, ' ') AS words
        FROM labelled_posts
    )
    WHERE spaced <> '' OR text = ''
"""
