"""DuckDB SQL equivalents of the queries in `reviews`."""

from pairsift.domain.shared_sql import (
    MATCH_DIFFERENCES_CTES,
    REVIEWS_CTES,
    ngram_counts_sql,
    within_distance_sql,
)

_LABELLED_REVIEWS_CTE = (
    "used AS (SELECT * FROM reviews WHERE is_same IS NOT NULL AND distance IS NOT NULL)"
)

THRESHOLD_SCORES_SQL = f"""
WITH {REVIEWS_CTES}, {_LABELLED_REVIEWS_CTE},
scored AS (
    SELECT step::INT AS max_percent, count(*) FILTER (is_same AND {within_distance_sql("step")}) AS true_pos,
        count(*) FILTER (NOT is_same AND {within_distance_sql("step")}) AS false_pos,
        count(*) FILTER (is_same AND NOT {within_distance_sql("step")}) AS false_neg,
        if(true_pos = 0, 0, 2 * true_pos / (2 * true_pos + false_pos + false_neg)) AS f1
    FROM range(1, 51) steps(step) LEFT JOIN used ON true GROUP BY step
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, max_percent) = 1 AS best FROM scored"""

NGRAM_WEIGHTS_SQL = f"""
WITH {REVIEWS_CTES}, {_LABELLED_REVIEWS_CTE},
differing AS (
    SELECT gram, is_same
    FROM (
        SELECT review_id, is_same, gram, n FROM used JOIN {ngram_counts_sql("SELECT x FROM used")} ON text = x
        UNION ALL
        SELECT review_id, is_same, gram, -n FROM used JOIN {ngram_counts_sql("SELECT y FROM used")} ON text = y
    )
    GROUP BY review_id, is_same, gram HAVING sum(n) <> 0
)
SELECT gram, count(*) FILTER (is_same) AS same_reviews, count(*) FILTER (NOT is_same) AS other_reviews,
    ((same_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE is_same))
        / ((other_reviews + 1) / (SELECT count(*) + 2 FROM used WHERE NOT is_same)) AS weight
FROM differing GROUP BY gram"""

EVIDENCE_PER_MATCH_SQL = f"""
WITH {MATCH_DIFFERENCES_CTES}
SELECT x, y, distance, coalesce(sum(ln(weight)), 0) AS evidence
FROM match_differences LEFT JOIN ({NGRAM_WEIGHTS_SQL}) USING (gram) GROUP BY x, y, distance"""
