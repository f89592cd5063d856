"""DuckDB SQL reference queries for the plans in `titles`."""

from pairsift.domain.shared_sql import (
    ENTRIES_CTE,
    MATCHES_CTE,
    TITLE_PAIRS_CTE,
    X_ENTRIES_SQL,
    Y_ENTRIES_SQL,
    text_pairs_sql,
    trim_sql,
    within_distance_sql,
)

TRIGRAM_MATCHES = f"""
WITH {ENTRIES_CTE} SELECT * FROM {text_pairs_sql(X_ENTRIES_SQL, Y_ENTRIES_SQL, 3)} WHERE distance > 0 AND {within_distance_sql(30)}"""

# DuckDB's lower() maps code points one-to-one, but Unicode lowercases U+0130 to two code points.
FOLDED_MATCHES = f"""
WITH {ENTRIES_CTE},
forms AS (
    SELECT side, entry,
        regexp_replace(replace(lower(replace(entry, 'İ', 'i' || chr(775))), 'ς', 'σ'), '[ _-]+', '_', 'g') AS form
    FROM entries
)
SELECT a.entry AS x, b.entry AS y, distance
FROM {text_pairs_sql("SELECT form FROM forms WHERE side = 'X'", "SELECT form FROM forms WHERE side = 'Y'")} p
JOIN forms a ON a.side = 'X' AND a.form = p.x JOIN forms b ON b.side = 'Y' AND b.form = p.y
WHERE {within_distance_sql(15)} AND a.entry <> b.entry"""

SIMILAR_TITLES_WITHIN_SIDES = f"""
WITH {ENTRIES_CTE}
SELECT side, x AS a, y AS b, distance
FROM (
    SELECT 'X' AS side, * FROM {text_pairs_sql(X_ENTRIES_SQL, X_ENTRIES_SQL)}
    UNION ALL SELECT 'Y', * FROM {text_pairs_sql(Y_ENTRIES_SQL, Y_ENTRIES_SQL)}
)
WHERE x < y AND {within_distance_sql(15)}"""

ZERO_DISTANCE_PAIRS = f"WITH {ENTRIES_CTE}, {TITLE_PAIRS_CTE} SELECT x, y, x = y AS identical FROM title_pairs WHERE distance = 0"

BEST_MATCHES = f"""
WITH {ENTRIES_CTE}, {TITLE_PAIRS_CTE}
SELECT entry AS x, y, distance, count(y) OVER (PARTITION BY entry) AS candidates
FROM ({X_ENTRIES_SQL}) LEFT JOIN (SELECT * FROM title_pairs WHERE {within_distance_sql(15)}) p ON p.x = entry
QUALIFY row_number() OVER (PARTITION BY entry ORDER BY entry <> y, distance, y) = 1"""

CLOSEST_TITLES_PER_SEARCH = f"""
WITH {ENTRIES_CTE}, searches AS (SELECT search_id, {trim_sql("phrase")} AS x FROM title_searches)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY distance, y))::INT AS rank,
    y AS title, distance
FROM searches JOIN {text_pairs_sql("SELECT x FROM searches", "SELECT entry FROM entries")} USING (x)
WHERE {within_distance_sql(30)} QUALIFY rank <= 3"""

TITLES_CONTAINING_PHRASES = f"""
WITH {ENTRIES_CTE}, phrases AS (SELECT {trim_sql("phrase")} AS phrase FROM title_searches)
SELECT DISTINCT phrase, entry AS title, strpos(entry, phrase)::INT AS position
FROM phrases, entries WHERE length(phrase) > 1 AND contains(entry, phrase)"""

TITLE_CLUSTERS = f"""
WITH RECURSIVE {ENTRIES_CTE}, {TITLE_PAIRS_CTE}, {MATCHES_CTE},
links AS MATERIALIZED (SELECT x, y FROM matches UNION SELECT y, x FROM matches),
reached(title, other) AS (
    SELECT x, x FROM links UNION SELECT title, y FROM reached JOIN links ON x = other
)
SELECT title, min(other) AS cluster, count(*) AS members FROM reached GROUP BY title"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH texts AS (
    SELECT min(doc_id) AS doc, body, length(body) - 4 AS size
    FROM (SELECT doc_id, {trim_sql("text")} AS body FROM documents) WHERE length(body) >= 5 GROUP BY body
),
letters AS (SELECT doc, size, unnest(string_split(body, '')) AS letter, unnest(range(size + 4)) AS i FROM texts),
grams AS (
    SELECT doc, size, gram, count(*) AS n
    FROM (
        SELECT doc, size, letter || lead(letter, 1) OVER w || lead(letter, 2) OVER w
            || lead(letter, 3) OVER w || lead(letter, 4) OVER w AS gram
        FROM letters WINDOW w AS (PARTITION BY doc ORDER BY i)
    )
    WHERE gram IS NOT NULL GROUP BY ALL
)
SELECT a.doc AS doc_a, b.doc AS doc_b, sum(least(a.n, b.n))::INT AS common,
    (a.size + b.size - common)::INT AS union_size, (union_size - common) / union_size AS distance
FROM grams a JOIN grams b ON a.gram = b.gram AND a.doc < b.doc
GROUP BY a.doc, b.doc, a.size, b.size HAVING distance > 0 AND {within_distance_sql(15)}"""
