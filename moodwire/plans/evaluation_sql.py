"""DuckDB reference SQL for the evaluation queries."""

from moodwire.plans.shared_sql import (
    POST_COLUMNS_SQL,
    count_where,
    label_of,
    scoring_ctes,
)

_CLASSES = "['negative', 'neutral', 'positive']"
_SCORED_ALL_CTE = scoring_ctes("judged", "labelled_posts")
_SCORED_SAMPLE_CTE = scoring_ctes(
    "judged", "(FROM labelled_posts ORDER BY id LIMIT 5000)"
)
_ACCURACY_AGGREGATES = f"""
    count(*) AS total, {count_where("label = expected_label")} AS correct,
    if(total = 0, 0, correct / total) AS accuracy, accuracy >= 0.7 AS passed
"""

ACCURACY = f"WITH {_SCORED_ALL_CTE} SELECT {_ACCURACY_AGGREGATES} FROM judged"

SAMPLE_ACCURACY = f"WITH {_SCORED_SAMPLE_CTE} SELECT {_ACCURACY_AGGREGATES}, max(id) AS last_id FROM judged"

MISCLASSIFIED = f"""
    WITH {_SCORED_ALL_CTE}
    SELECT id, text, expected_label, label, polarity
    FROM judged
    WHERE label IS DISTINCT FROM expected_label
"""

FIRST_MISCLASSIFIED = f"""
    WITH {_SCORED_SAMPLE_CTE}
    SELECT row_number() OVER (ORDER BY id)::INT AS place, id, text, expected_label, label
    FROM judged
    WHERE label IS DISTINCT FROM expected_label
    QUALIFY place <= 10
"""

CONFUSION_MATRIX = f"""
    WITH {_SCORED_ALL_CTE},
    cells AS (
        SELECT expected_class, unnest({_CLASSES}) AS label
        FROM (SELECT unnest({_CLASSES} || ['other']) AS expected_class)
    )
    SELECT expected_class, label, count(id) AS total,
           total / nullif(sum(total) OVER (PARTITION BY expected_class), 0) AS class_share
    FROM cells
    LEFT JOIN (
        SELECT id, label,
               if(expected_label IN {_CLASSES}, expected_label, 'other') AS expected_class
        FROM judged
    ) USING (expected_class, label)
    GROUP BY expected_class, label
"""

CLASS_METRICS = f"""
    WITH {_SCORED_ALL_CTE},
    known AS (FROM judged WHERE expected_label IN {_CLASSES}),
    counts AS (
        SELECT class AS label,
               (SELECT count(*) FROM known WHERE expected_label = class) AS expected,
               (SELECT count(*) FROM known WHERE known.label = class) AS predicted,
               (SELECT count(*) FROM known WHERE known.label = class AND expected_label = class)
                   AS correct
        FROM (SELECT unnest({_CLASSES}) AS class)
    )
    SELECT *, if(predicted = 0, 0, correct / predicted) AS precision_rate,
           if(expected = 0, 0, correct / expected) AS recall_rate,
           if(expected + predicted = 0, 0, 2 * correct / (expected + predicted)) AS f1
    FROM counts
"""

THRESHOLD_ACCURACIES = f"""
    WITH {_SCORED_ALL_CTE},
    pairs AS (
        SELECT lower_hundredths, unnest(range(0, 51, 5))::INT AS upper_hundredths
        FROM (SELECT unnest(range(0, -51, -5))::INT AS lower_hundredths)
    ),
    counts AS (
        SELECT *, (SELECT count(*) FROM judged) AS total, (
            SELECT count(*) FROM judged
            WHERE expected_label
                = {label_of("polarity", "lower_hundredths / 100", "upper_hundredths / 100")}
        ) AS correct
        FROM pairs
    )
    SELECT *, if(total = 0, 0, correct / total) AS accuracy,
           row_number() OVER (ORDER BY correct DESC, upper_hundredths, lower_hundredths DESC) = 1
               AS best
    FROM counts
"""

LABELLED_POSTS = f"SELECT {POST_COLUMNS_SQL}, expected_label FROM labelled_posts"
