"""DuckDB equivalents of the corpus queries that can be expressed entirely in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_LEAK_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)


def _ngrams_sql(size: str) -> str:
    """Build a SQL expression listing all n-grams of length ``size`` in ``words`` as strings."""
    ngram = f"array_to_string(words[i : i + {size} - 1], ' ')"
    return f"[{ngram} FOR i IN generate_series(1, len(words) - {size} + 1)]"


BENCHMARK_LEAKS = f"""
    WITH docs AS (SELECT doc_id, {_LEAK_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_LEAK_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    item_runs AS (
        SELECT item_id::VARCHAR AS item, unnest({_ngrams_sql("size")}) AS run FROM items WHERE size > 0
    ),
    sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs),
    doc_runs AS (
        SELECT doc_id, size, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
        FROM (SELECT doc_id, size, {_ngrams_sql("size")} AS runs FROM sized WHERE size > 0)
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS word
        FROM doc_runs JOIN item_runs USING (run)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest({_ngrams_sql("least(len(words), 5)")}) AS shingle
        FROM docs
        WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS one FROM docs
        UNION
        SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(one) AS component_id,
           doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id
"""
