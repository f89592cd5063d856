"""DuckDB SQL reference queries for the plans in `title_reports`."""

from pairsift.domain.shared_sql import (
    ENTRIES_CTE,
    ENTRY_NGRAMS_CTE,
    MATCH_DIFFERENCES_CTES,
    REVIEWS_CTES,
    TITLE_PAIRS_CTE,
    within_distance_sql,
)

GRAM_JOIN_SIZES = f"""
WITH {ENTRIES_CTE}, {ENTRY_NGRAMS_CTE}
SELECT *, row_number() OVER w AS rank, sum(pairs) OVER w / nullif(sum(pairs) OVER (), 0) AS running_share
FROM (
    SELECT gram, count(*) FILTER (side = 'X') AS x_entries, count(*) FILTER (side = 'Y') AS y_entries,
        sum(n)::BIGINT AS occurrences, x_entries * y_entries AS pairs
    FROM entry_grams GROUP BY gram
)
WINDOW w AS (ORDER BY pairs DESC, gram)"""

REVIEWED_PAIR_DISTANCES = f"""
WITH {REVIEWS_CTES}
SELECT review_id, common, union_size, distance, coalesce(distance > 0 AND {within_distance_sql(15)}, false) AS kept
FROM reviews"""

GRAMS_DIFFERING_IN_MATCHES = f"""
WITH {MATCH_DIFFERENCES_CTES}
SELECT gram, count(*) AS matches, min(distance) AS least_distance FROM match_differences GROUP BY gram"""

MATCHES_BY_THRESHOLD = f"""
WITH {ENTRIES_CTE}, {TITLE_PAIRS_CTE}
SELECT step::INT AS max_percent, count(x) AS pairs, count(DISTINCT x) AS x_entries,
    count(DISTINCT y) AS y_entries
FROM range(1, 26) steps(step)
LEFT JOIN (SELECT * FROM title_pairs WHERE distance > 0 AND {within_distance_sql(25)}) ON {within_distance_sql("step")}
GROUP BY step"""
