"""DuckDB reference SQL for the expected results of the scoring queries."""

from moodwire.plans.shared_sql import (
    ARCHIVE_CTE,
    FEED_CTE,
    STORED_CTE,
    UNKNOWN_WORDS_CTE,
    clean_text_sql,
    count_where,
    label_of,
    rounded_mean,
    scoring_ctes,
    tokens,
)

CLEANED_TEXTS = (
    f"SELECT id, text, {clean_text_sql('text')} AS clean_text FROM raw_posts"
)

TOKENS = f"""
    SELECT id, (generate_subscripts(tokens, 1) - 1)::INT AS token_index, unnest(tokens) AS token
    FROM (SELECT id, {tokens("text")} AS tokens FROM raw_posts)
"""

POST_SCORES = f"""
    WITH {scoring_ctes("posts", "raw_posts")}
    SELECT id, text, polarity, subjectivity, label FROM posts
"""

TWEET_SCORES = f"""
    WITH {FEED_CTE}
    SELECT id, received_at, clean_text, len(tokens)::INT AS token_count,
           polarity, subjectivity, label
    FROM feed
"""

TERM_BALANCE_SCORES = f"""
    WITH {ARCHIVE_CTE},
    counts AS (
        SELECT id, count(*) AS words,
               {count_where("kind = 'term' AND polarity > 0")} AS good,
               {count_where("kind = 'term' AND polarity < 0")} AS bad
        FROM (SELECT id, unnest({tokens("text")}) AS word FROM archive)
        LEFT JOIN lexicon USING (word)
        GROUP BY id
    )
    SELECT id, coalesce({rounded_mean("good - bad", "good + bad")}, 0) AS polarity,
           coalesce({rounded_mean("good + bad", "words")}, 0) AS subjectivity,
           {label_of("polarity")} AS label, coalesce(good + bad = 0, false) AS scorer_failed
    FROM archive LEFT JOIN counts USING (id)
"""

TERM_CONTRIBUTIONS = f"""
    WITH {STORED_CTE}
    SELECT word, count(*) AS hits, count(DISTINCT row_key) AS posts,
           {count_where("modified")} AS modified, {count_where("negated")} AS negated,
           sum(hit_polarity)::DOUBLE AS polarity_sum
    FROM stored_posts_hits
    GROUP BY word
"""

LEXICON_GAPS = f"""
    WITH {STORED_CTE}, {UNKNOWN_WORDS_CTE},
    with_terms AS (
        SELECT DISTINCT id, true AS has_term
        FROM post_words JOIN lexicon USING (word)
        WHERE kind = 'term'
    )
    SELECT word AS token, count(*) AS posts, {count_where("has_term IS NULL")} AS unscored_posts,
           unscored_posts / posts AS unscored_share
    FROM unknown_words LEFT JOIN with_terms USING (id)
    GROUP BY word
    HAVING unscored_posts > 0
"""

LEXICON_SHIFT = f"""
    WITH {scoring_ctes("earlier", "labelled_posts")},
         {scoring_ctes("later", "labelled_posts", "revised_lexicon")}
    SELECT earlier.label AS old_label, later.label AS new_label, count(*) AS total,
           {count_where("earlier.label = earlier.expected_label")} AS old_correct,
           {count_where("later.label = later.expected_label")} AS new_correct
    FROM earlier JOIN later USING (id)
    GROUP BY 1, 2
"""


def _propagation_iteration_cte(iteration: int) -> str:
    return f"""
    values_{iteration} AS MATERIALIZED (
        SELECT word, count(*) AS posts, avg(post_value) AS polarity
        FROM (
            SELECT id, avg(polarity) AS post_value
            FROM post_words
            JOIN (FROM seeds UNION ALL SELECT word, polarity FROM values_{iteration - 1}) USING (word)
            GROUP BY id
        )
        JOIN links USING (id)
        GROUP BY word
    )"""


PROPAGATED_POLARITIES = f"""
    WITH {STORED_CTE}, {UNKNOWN_WORDS_CTE},
    seeds AS (
        SELECT word, coalesce(polarity, 0)::DOUBLE AS polarity FROM lexicon WHERE kind = 'term'
    ),
    values_0 AS (
        SELECT word, 0::DOUBLE AS polarity
        FROM unknown_words
        GROUP BY word
        HAVING count(*) >= 5 AND count(*) * 50 <= (SELECT count(*) FROM archive)
    ),
    links AS MATERIALIZED (SELECT id, word FROM post_words SEMI JOIN values_0 USING (word)),
    {",".join(_propagation_iteration_cte(iteration) for iteration in range(1, 11))}
    SELECT word, posts, polarity FROM values_10
"""
